"""Collocation mining: find frequent phrases whose parts rarely occur separately, at any split point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import integer_divide
from lexmill.llm.phrase_counts import PhraseCounts, count_phrases
from lexmill.plans.lookups import lookup
from lexmill.plans.ranking import number_rows_per_group
from lexmill.plans.staging import checkpoint

_UNDETERMINED_LANGUAGE = "und"
_WIDE_DECIMAL_TYPE = "decimal(24, 0)"


def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    longest: int = 4,
    min_count: int = 30,
    absorbing_percent: int = 80,
    top: int | None = 2000,
    **count_options: int,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``: 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Text is tokenized on spaces and tabs, A to Z are lowercased, and phrases never span a line break or any of
    ``.,;:!?``. A candidate has 2 to ``longest`` words and occurs ``a`` times (at least ``min_count``, overlaps
    included) among the ``n`` words of its language. Each split point gives two parts with counts ``l`` and ``r`` and
    the Dice score ``2a / (l + r)`` in integer millionths. The lowest-scoring split is used, the leftmost on a tie. A
    candidate is dropped if a longer one containing it accounts for at least ``absorbing_percent`` of its occurrences.

    Ranking ties are broken by descending frequency, then by UTF-8 byte order. A null language becomes ``und``, null
    and empty texts are ignored, and duplicate rows are each counted. Empty input returns no rows. Texts are processed
    whole; ``count_options`` is passed to ``count_phrases``, which documents memory usage. Other columns are not read.
    """
    if longest < 2:
        raise ValueError("A collocation has at least two words.")
    group = F.coalesce(F.col(lang).cast("string"), F.lit(_UNDETERMINED_LANGUAGE))
    texts = docs.select(
        F.make_valid_utf8(group).alias("group"), F.make_valid_utf8(text).alias("text")
    )
    counts = count_phrases(texts, longest, min_count, **count_options)
    paths = checkpoint(counts.paths())
    candidates = paths.where(_words() >= 2).withColumnRenamed("n", "a")

    pruned_candidates = _drop_subsumed_phrases(candidates, absorbing_percent)
    scored = _add_weakest_split_score(pruned_candidates, counts, longest).withColumns(
        {
            "lang": F.col("path")[0],
            "phrase": F.array_join(F.slice("path", 2, _words()), " "),
        }
    )
    ranked = number_rows_per_group(
        scored.drop("path"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    top_phrases = ranked if top is None else ranked.where(F.col("rank") < top)
    totals = paths.where(_words() == 0).select(F.col("path")[0].alias("lang"), "n")
    rank = (F.col("rank") + 1).alias("rank")
    return lookup(top_phrases, totals, "lang").select(
        "lang", rank, "phrase", "a", "l", "r", "n", "score"
    )


def dice_millionths(
    joint_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Return ``2 * joint_count / (left_count + right_count)`` in millionths, floored. Exact for all 64-bit counts."""
    return integer_divide(
        joint_count.cast(_WIDE_DECIMAL_TYPE) * 2_000_000,
        left_count.cast(_WIDE_DECIMAL_TYPE) + right_count,
    )


def _words() -> Column:
    return F.array_size("path") - 1


def _first(num_words: Column | int) -> Column:
    """Return the path of the first ``num_words`` words."""
    return F.slice("path", 1, num_words + 1)


def _suffix_path(num_words: Column | int) -> Column:
    """Return the path of the words after the first ``num_words``."""
    return F.concat(_first(0), F.slice("path", num_words + 2, _words()))


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop each phrase for which a longer phrase accounts for at least ``threshold_percent`` of its occurrences.

    Counts never increase as a phrase grows, so only phrases that are one word longer need to be checked.
    """
    subphrase = F.explode(F.array(_first(_words() - 1), _suffix_path(1))).alias("path")
    extension_counts = (
        candidates.where(_words() > 2)
        .select(subphrase, "a")
        .groupBy("path")
        .agg(F.max("a").alias("around"))
    )
    not_subsumed = F.isnull("around") | (
        F.col("around").cast(_WIDE_DECIMAL_TYPE) * 100
        < F.col("a").cast(_WIDE_DECIMAL_TYPE) * threshold_percent
    )
    return checkpoint(
        candidates.join(extension_counts, "path", "left")
        .where(not_subsumed)
        .drop("around")
    )


def _add_weakest_split_score(
    candidates: DataFrame, counts: PhraseCounts, longest: int
) -> DataFrame:
    """Add ``score``, ``cut``, ``l`` and ``r`` for each candidate's lowest-scoring split.

    A part is at least as frequent as the full phrase, so its count is never pruned from ``counts``.
    """
    split_point = F.col("cut")
    candidate_splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), _words() - 1))
    )
    parts = candidate_splits.select(
        "*",
        F.posexplode(F.array(_first(split_point), _suffix_path(split_point))).alias(
            "side", "part"
        ),
    )

    def score_split(position: int) -> Column:
        left, right = (
            F.max(
                F.when((split_point == position) & (F.col("side") == side), F.col("f"))
            )
            for side in (0, 1)
        )
        fields = {
            "score": dice_millionths(F.col("a"), left, right),
            "cut": F.lit(position),
            "l": left,
            "r": right,
        }
        return F.when(
            left.isNotNull(),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    weakest_split = F.array_min(F.array(*map(score_split, range(1, longest)))).alias(
        "weakest"
    )
    return (
        counts.look_up(parts, "part", into="f")
        .groupBy("path", "a")
        .agg(weakest_split)
        .select("path", "a", "weakest.*")
    )
