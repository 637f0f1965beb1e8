"""Allow and block rules for URLs, applied by a sort-merge range join.

The canonical key of ``www.example.com/en/`` is ``com.example.www#/en/``. A rule covers the interval of all keys that
have its key as a prefix, so any two intervals are nested or disjoint. A URL has one key for its host and one for each
parent domain. Rules and URLs are sorted together, and a single sweep with a stack of open intervals finds the
innermost rule containing each key. Neither side is broadcast, so the rules table can be as large as the URL table.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, or_empty
from lexmill.llm.rows import ascii_lower, join_group_results, unique_column_name
from lexmill.plans.arrays import rows_to_batch
from lexmill.plans.staging import checkpoint

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = pa.schema(
    {"address": pa.string(), "rule_key": pa.string(), "verdict": pa.string()}
)
_OPEN_RULE_SCHEMA = pa.schema(
    {"part": pa.int32(), "key": pa.string(), "verdict": pa.string()}
)

IntervalStack = list[tuple[str, str]]


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    id_column: str = "page_id",
    *,
    default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path) and that rule's ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port or user, and is
    ASCII-lowercased. The path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule wins; ties go to the longer host, and then to ``block``. A null path
    matches every path. Rules with no host, or with a verdict other than ``allow`` or ``block``, are ignored.

    Unmatched pages get a null ``rule`` and the ``default`` verdict, as do all pages if there are no rules. Empty input
    returns an empty DataFrame. URLs are compared without truncation.
    """
    parsed_col = unique_column_name(pages, "parsed")
    host, path = (
        F.regexp_extract(or_empty(url), _URL_PATTERN, group) for group in (1, 2)
    )
    url_parts = F.struct(
        ascii_lower(host).alias("host"),
        path.alias("path"),
        F.xxhash64(id_column, url).alias("draw"),
    )
    pages = pages.withColumn(parsed_col, url_parts)
    host, path, row_hash = (
        F.col(parsed_col)[name] for name in ("host", "path", "draw")
    )

    matches = _match_longest_rules(
        pages.select(host.alias("host"), path.alias("path")).distinct(), rules
    )
    joined = join_group_results(
        pages, F.concat(host, path), row_hash, matches
    ).withColumns({"host": host, "path": path})
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default))).drop(
        parsed_col
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` per matched address, with host + path as ``key``."""
    rules = rules.where((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    labels = F.reverse(F.split(ascii_lower("host"), r"\."))
    max_depth = rules.agg(F.max(F.array_size(labels))).first()[0] or 1
    intervals = rules.groupBy(_key(labels, or_empty("path")).alias("key")).agg(
        F.max("verdict").alias("verdict")
    )

    parsed = addresses.select(
        F.concat("host", "path").alias("address"), "path", labels.alias("labels")
    )
    depths = F.sequence(F.lit(1), F.least(F.array_size("labels"), F.lit(max_depth)))
    keys = F.transform(depths, lambda depth: _key(F.slice("labels", 1, depth), "path"))
    matches = _find_innermost_intervals(
        parsed.select("address", F.explode(keys).alias("key")), intervals
    )

    reversed_host, path = (F.split("rule_key", "#", 2)[index] for index in (0, 1))
    rule = F.concat(F.array_join(F.reverse(F.split(reversed_host, r"\.")), "."), path)
    longest = F.max(
        F.struct(F.length(rule), F.length(reversed_host), rule.alias("rule"), "verdict")
    ).alias("longest")
    return (
        matches.groupBy(F.col("address").alias("key"))
        .agg(longest)
        .select("key", "longest.rule", "longest.verdict")
    )


def _key(reversed_labels: Column, path: ColumnOrName) -> Column:
    return F.concat(F.array_join(reversed_labels, "."), F.lit("#"), path)


def _find_innermost_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each point ``(address, key)`` to the interval ``(key, verdict)`` with the longest prefix of its key."""
    # Intervals have a null address and nulls sort first, so an interval opens before any point with the same key.
    events = points.unionByName(intervals, allowMissingColumns=True).orderBy(
        "key", "address"
    )
    events = checkpoint(
        events.select(F.spark_partition_id().alias("part"), "key", "verdict", "address")
    )
    initial_stacks = _compute_initial_stacks(events)

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition, stack = None, []
        for batch in batches:
            matches = []
            for partition, key, verdict, address in zip(*batch.to_pydict().values()):
                if partition != current_partition:
                    current_partition = partition
                    stack = list(
                        initial_stacks[min(partition, len(initial_stacks) - 1)]
                    )
                _update_stack(stack, key, verdict)
                if stack and address is not None:
                    matches.append((address, *stack[-1]))
            yield rows_to_batch(matches, _MATCH_SCHEMA)

    return events.mapInArrow(
        sweep_partition, "address string, rule_key string, verdict string"
    )


def _compute_initial_stacks(events: DataFrame) -> list[IntervalStack]:
    """Return the intervals that may be open at the start of each partition.

    The last entry also applies to all later partitions. Each partition sends the driver only the chain of nested
    intervals still open at its end.
    """

    def find_open_intervals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stacks: dict[int, IntervalStack] = {}
        for batch in batches:
            for partition, key, verdict in zip(*batch.to_pydict().values()):
                _update_stack(stacks.setdefault(partition, []), key, verdict)
        yield rows_to_batch(
            [
                (partition, *rule)
                for partition, stack in stacks.items()
                for rule in stack
            ],
            _OPEN_RULE_SCHEMA,
        )

    intervals = events.where(F.col("address").isNull()).drop("address")
    stack, initial_stacks = [], []
    for partition, key, verdict in sorted(
        intervals.mapInArrow(
            find_open_intervals, "part int, key string, verdict string"
        ).collect()
    ):
        initial_stacks += [list(stack)] * (partition + 1 - len(initial_stacks))
        _update_stack(stack, key, verdict)
    return [*initial_stacks, stack]


def _update_stack(stack: IntervalStack, key: str, verdict: str | None) -> None:
    """Pop the intervals that end before ``key``, then push a new interval if ``verdict`` is set."""
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()
    if verdict is not None:
        stack.append((key, verdict))
