"""Document scoring with prediction by partial matching (PPM; Cleary and Witten 1984, Moffat's escape method C).

Each byte is predicted from the longest context seen in training. If the byte never occurred in that context, the model
escapes to the next shorter one and excludes the bytes that did occur. After escaping from the empty context, all
remaining bytes are equally likely. A context's escape count is its number of distinct bytes.

The context trie is stored as a table. Each node is a byte string packed into a long after a leading 1 bit, so a right
shift gives its parent. The bytes seen in a context are a subset of those seen in the next shorter one, so exclusion
only rescales the shorter context. That scale factor is folded into the escape cost at fit time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.counting import compute_partial_counts
from lexmill.llm.rows import (
    annotate,
    annotate_batches,
    document_key,
    join_document_results,
    values,
)
from lexmill.operators.vocabulary import get_cutoff_count
from lexmill.plans.lookups import (
    get_broadcast_limit,
    fits_broadcast,
    lookup,
    lookup_each,
)
from lexmill.plans.staging import Measured, checkpoint, stage

MAX_ORDER = 6

# These bytes never occur in UTF-8, so they can serve as left padding and as the end-of-text marker.
_BEFORE, _END = b"\xfe", b"\xff"
_ALPHABET = 256
_ROOT = 1
_BYTES_AT_ONCE = 2**20
_BYTES_PER_NODE = 24


@dataclass(frozen=True)
class PartialMatchModel:
    """A fitted PPM model that stores two log10 costs for each ``node`` of the ``trie``.

    ``hit`` is the cost of the node's last byte given the preceding bytes, and ``escape`` is the cost of escaping from
    the node as a context. ``leaves`` holds the training count ``n`` of each ``node`` at maximum depth.
    """

    trie: Measured
    leaves: DataFrame
    order: int
    fold_case: bool

    def score(
        self, docs: DataFrame, text: str = "text", id_column: str = "doc_id"
    ) -> DataFrame:
        """Add ``score`` (log10 probability of the text and its end marker) and ``bits_per_byte`` (mean code length).

        Null text is treated as empty, so only its end marker is scored. If the trie's measured size fits the broadcast
        limit, every task gets a copy. Otherwise, tasks get only the most frequent leaves, which cover most of any text,
        and the remaining bytes are scored with joins. Both strategies give the same result.
        """
        if fits_broadcast(self.trie):
            return annotate_batches(
                docs, text, self._coder(), "score double, bits_per_byte double"
            )
        key = document_key(id_column, text)
        return join_document_results(
            docs,
            key,
            stage(self._score_by_joins(docs.select(key.alias("key"), text))),
            "left",
        )

    def _coder(self) -> Callable[[], Callable]:
        order, fold_case = self.order, self.fold_case
        nodes, hits, escapes = (
            column.to_numpy() for column in self.trie.frame.toArrow().columns
        )

        def make_scorer() -> Callable:
            find_nodes = pd.Index(nodes).get_indexer
            # Missing nodes get index -1, which selects these sentinels: no prediction and a zero escape cost.
            hit_costs = np.append(hits, np.nan)
            escape_costs = np.append(escapes, 0.0)

            def compute_costs(leaves: np.ndarray, depth: int) -> np.ndarray:
                costs = hit_costs[find_nodes(leaves)]
                misses = np.flatnonzero(np.isnan(costs))
                costs[misses] = escape_costs[find_nodes(leaves[misses] >> 8)]
                if depth and len(misses):
                    costs[misses] += compute_costs(
                        leaves[misses] % _ALPHABET**depth + _ALPHABET**depth, depth - 1
                    )
                return costs

            def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
                scores, lengths = np.zeros((2, len(texts)))
                for row_indices, leaves in _iter_leaf_batches(
                    (text.as_py() for text in texts), order, fold_case
                ):
                    sizes = np.array(list(map(len, leaves)))
                    sums = np.add.reduceat(
                        compute_costs(np.concatenate(leaves), order),
                        sizes.cumsum() - sizes,
                    )
                    np.add.at(scores, row_indices, sums)
                    np.add.at(lengths, row_indices, sizes)
                return scores, -scores * math.log2(10) / lengths

            return score_batch

        return make_scorer

    def _score_by_joins(self, keyed_docs: DataFrame) -> DataFrame:
        fields = "sent double, length long, leaf array<long>, times array<long>"
        partial_scores = annotate(
            keyed_docs.toDF("key", "text"), "text", self._frequent_coder(), fields
        )
        # Row IDs distinguish exact duplicate rows and distribute them across tasks.
        checkpointed = checkpoint(
            partial_scores.drop("text").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_leaves = checkpointed.select(
            "row", F.inline(F.arrays_zip("leaf", "times"))
        )
        leaf_costs = lookup(
            rare_leaves,
            self._price(checkpoint(rare_leaves.select("leaf").distinct())),
            "leaf",
        )
        row_costs = leaf_costs.groupBy("row").agg(
            F.sum(F.col("times") * F.col("cost")).alias("joined")
        )
        total = F.col("sent") + F.zeroifnull("joined")
        score_cols = total.alias("score"), (
            -total * math.log2(10) / F.col("length")
        ).alias("bits_per_byte")
        return (
            checkpointed.join(row_costs, "row", "left")
            .select("key", *score_cols)
            .dropDuplicates(["key"])
        )

    def _frequent_coder(self) -> Callable[[], Callable]:
        """Build a scorer factory for the most frequent leaves that fit the broadcast limit.

        The scorer returns a text's cost over those leaves, its length, and its remaining leaves with their counts.
        """
        max_leaves = max(
            0, get_broadcast_limit(self.leaves.sparkSession) // _BYTES_PER_NODE
        )
        frequent_leaves = self.leaves.where(
            F.col("n") > get_cutoff_count(self.leaves, max_leaves + 1)
        )
        table = (
            self.trie.frame.join(frequent_leaves, "node", "semi")
            .select("node", "hit")
            .toArrow()
        )
        nodes = table["node"].to_numpy()
        hits = table["hit"].to_numpy()
        order = self.order
        fold_case = self.fold_case

        def make_scorer() -> Callable:
            find_nodes = pd.Index(nodes).get_indexer

            def score_text(
                text: str | None,
            ) -> tuple[float, int, np.ndarray, np.ndarray]:
                cost, length, rare_leaves = 0.0, 0, []
                for leaves in _iter_leaf_nodes(text, order, fold_case):
                    indices = find_nodes(leaves)
                    cost = cost + hits[indices[indices >= 0]].sum()
                    length = length + len(leaves)
                    rare_leaves.append(leaves[indices < 0])
                return (
                    cost,
                    length,
                    *np.unique(np.concatenate(rare_leaves), return_counts=True),
                )

            return score_text

        return make_scorer

    def _price(self, leaves: DataFrame) -> DataFrame:
        """Compute the ``cost`` of each ``leaf``, including unseen ones, by joining against each trie level."""
        join_keys = {}
        lookup_tables = []
        cost = F.lit(0.0)
        for depth in range(self.order + 1):
            join_keys[f"hit_{depth}"] = _suffix_node(F.col("leaf"), F.lit(depth + 1))
            join_keys[f"escape_{depth}"] = F.shiftright(join_keys[f"hit_{depth}"], 8)
            cost = F.coalesce(
                f"hit_{depth}_cost",
                F.coalesce(f"escape_{depth}_cost", F.lit(0.0)) + cost,
            )
        for name in join_keys:
            kind, depth = name.split("_")
            min_node = _ALPHABET ** (int(depth) + (kind == "hit"))
            level = self.trie.where(F.col("node").between(min_node, 2 * min_node - 1))
            lookup_tables.append(
                (
                    level.select(
                        F.col("node").alias(name), F.col(kind).alias(f"{name}_cost")
                    ).frame,
                    [name],
                )
            )
        return lookup_each(leaves.withColumns(join_keys), lookup_tables, "left").select(
            "leaf", cost.alias("cost")
        )


def fit_partial_match_model(
    docs: DataFrame, text: str = "text", *, order: int = 4, fold_case: bool = True
) -> PartialMatchModel:
    """Fit a PPM model by counting every byte in its contexts of up to ``order`` bytes, without pruning.

    ``fold_case`` lowercases ASCII letters. Null texts are treated as empty, and duplicate texts are counted each time
    they occur. With no training data, every byte has probability 1/256.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}.")

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf_batches = _iter_leaf_batches(values(batches), order, fold_case)
        return compute_partial_counts(
            (pa.array(np.concatenate(leaves)) for _, leaves in leaf_batches), "leaf"
        )

    leaves = (
        docs.select(text)
        .mapInArrow(count_leaves, "leaf long, n long")
        .groupBy("leaf")
        .agg(F.sum("n").alias("n"))
    )
    suffixes = leaves.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    )
    nodes = suffixes.groupBy(
        _suffix_node(F.col("leaf"), F.col("length")).alias("node"), "length"
    ).agg(F.sum("n").alias("n"))
    nodes = checkpoint(nodes)
    leaf_counts = nodes.where(F.col("length") == order + 1).select("node", "n")
    return PartialMatchModel(
        stage(_compute_node_costs(nodes)), leaf_counts, order, fold_case
    )


def _compute_node_costs(nodes: DataFrame) -> DataFrame:
    """Compute ``hit`` and ``escape`` costs per ``node``. Skew is bounded: no join or grouping key exceeds 256 rows."""
    suffix_counts = nodes.select(
        F.col("node").alias("shorter"), F.col("n").alias("n_shorter")
    )
    edges = nodes.withColumns(
        {
            "context": F.shiftright("node", 8),
            "shorter": _suffix_node(F.col("node"), F.col("length") - 1),
        }
    )
    contexts = (
        edges.join(suffix_counts, "shorter", "left")
        .groupBy("context", F.shiftright("shorter", 8).alias("fallback"))
        .agg(
            F.count("*").alias("distinct"),
            F.sum(F.col("n") + 1).alias("mass"),
            F.sum("n_shorter").alias("excluded"),
        )
    )
    contexts = checkpoint(contexts)
    hits = edges.join(contexts, "context").select(
        "node", F.log10(F.col("n") / F.col("mass")).alias("hit")
    )

    fallbacks = contexts.select(
        F.col("context").alias("fallback"), F.col("mass").alias("fallback_mass")
    )
    exclusion_factor = F.when(
        F.col("context") == _ROOT, 1 / (_ALPHABET - F.col("distinct"))
    ).otherwise(F.col("fallback_mass") / (F.col("fallback_mass") - F.col("excluded")))
    escapes = contexts.join(fallbacks, "fallback", "left").select(
        F.col("context").alias("node"),
        F.log10(F.col("distinct") / F.col("mass") * exclusion_factor).alias("escape"),
    )
    root = nodes.sparkSession.range(_ROOT, _ROOT + 1, numPartitions=1).toDF("node")
    costs = hits.unionByName(escapes, allowMissingColumns=True).unionByName(
        root, allowMissingColumns=True
    )
    default_escape = F.when(F.col("node") == _ROOT, -math.log10(_ALPHABET)).otherwise(
        0.0
    )
    return costs.groupBy("node").agg(
        F.max("hit").alias("hit"),
        F.coalesce(F.max("escape"), default_escape).alias("escape"),
    )


def _suffix_node(node: Column, length: Column) -> Column:
    """Return the node that encodes the last ``length`` bytes of ``node``."""
    marker_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return node % marker_bit + marker_bit


def _iter_leaf_nodes(
    text: str | None, order: int, fold_case: bool
) -> Iterator[np.ndarray]:
    """Yield a text's leaf nodes in bounded chunks. Each leaf encodes one byte and its longest context."""
    data = (text or "").encode()
    padded = _BEFORE * 7 + (data.lower() if fold_case else data) + _END
    windows = np.ndarray(len(data) + 1, ">i8", padded, strides=(1,))
    marker_bit = _ALPHABET ** (order + 1)
    for offset in range(0, len(windows), _BYTES_AT_ONCE):
        yield windows[offset : offset + _BYTES_AT_ONCE] & (marker_bit - 1) | marker_bit


def _iter_leaf_batches(
    texts: Iterable[str | None], order: int, fold_case: bool
) -> Iterator[tuple[list, list]]:
    """Yield batches of row indices and their leaf arrays, each covering many short texts or part of a long one."""
    row_indices, leaf_arrays, batch_size = [], [], 0
    for row_index, text in enumerate(texts):
        for leaves in _iter_leaf_nodes(text, order, fold_case):
            row_indices.append(row_index)
            leaf_arrays.append(leaves)
            batch_size += len(leaves)
            if batch_size >= _BYTES_AT_ONCE:
                yield row_indices, leaf_arrays
                row_indices, leaf_arrays, batch_size = [], [], 0
    if row_indices:
        yield row_indices, leaf_arrays
