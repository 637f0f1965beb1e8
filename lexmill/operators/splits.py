"""Split, balance, sample and batch examples.

Sizes are exact, and random choices depend only on the seed and the example's id. Class columns
must not be null.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import count, groupby, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.expressions import (
    ColumnOrName,
    as_column,
    typed_literal,
    integer_divide,
)
from lexmill.functions.randomness import random_key
from lexmill.plans.lookups import lookup
from lexmill.plans.ranking import number_rows, number_rows_per_group, top_rows
from lexmill.plans.staging import Measured, checkpoint


def split_size(size: int, ratio: float) -> int:
    """Return ``floor(ratio * size)`` without floating-point error."""
    return math.floor(Fraction(str(ratio)) * size)


def split_in_order(
    examples: DataFrame,
    order_by: Sequence[ColumnOrName],
    ratio: float,
    by: Sequence[str] = (),
    names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Add ``split``: ``names[0]`` for the first ``floor(ratio * n)`` rows of each class, otherwise ``names[1]``.

    Only the sort keys are ranked to find the cutoff. Examples are then compared with the cutoff
    in their existing partitions, so their text is never shuffled.
    """
    fraction = Fraction(str(ratio))
    sort_keys = {f"key_{index}": as_column(key) for index, key in enumerate(order_by)}
    keyed = examples.withColumns(sort_keys)
    cutoff = F.struct(*sort_keys).alias("_cut")
    if by:
        ranked = number_rows_per_group(
            keyed.select(*by, *sort_keys), by, list(sort_keys), "place"
        )
        cutoff_rank = (
            integer_divide(
                F.col("group_size") * fraction.numerator, fraction.denominator
            )
            - 1
        )
        keyed = lookup(
            keyed,
            ranked.where(F.col("place") == cutoff_rank).select(*by, cutoff),
            by,
            "left",
        )
    else:
        ranked = number_rows(keyed.select(*sort_keys), list(sort_keys), "place")
        cutoff_row = checkpoint(
            ranked.frame.where(
                F.col("place") == split_size(ranked.rows, ratio) - 1
            ).select(cutoff)
        )
        keyed = keyed.withColumn("_cut", cutoff_row.scalar())
    split = F.when(F.struct(*sort_keys) <= F.col("_cut"), names[0]).otherwise(names[1])
    return keyed.select(*examples.columns, split.alias("split"))


def split_at_random(
    examples: DataFrame,
    id_column: str,
    ratio: float,
    seed: int,
    by: Sequence[str] = (),
    names: tuple[str, str] = ("train", "validation"),
) -> DataFrame:
    """Apply ``split_in_order`` with a seeded random order. With ``by``, the split is stratified."""
    return split_in_order(
        examples, [random_key(seed, id_column), id_column], ratio, by, names
    )


def part(examples: DataFrame, split_name: str) -> DataFrame:
    """Return the examples in the given split."""
    return examples.where(F.col("split") == split_name)


def union_with_origin(
    frames: Mapping[str, DataFrame], origin: str = "split"
) -> DataFrame:
    """Union named DataFrames, keeping duplicates, with the source name as the first column. See ``part`` to filter."""
    labelled = (
        df.select(F.lit(name).alias(origin), "*") for name, df in frames.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def assign_folds(
    examples: DataFrame, id_column: str, label: str, n_folds: int, seed: int
) -> DataFrame:
    """Add a random, 0-based, stratified ``fold``. Within a class, fold sizes differ by at most 1."""
    ranked = number_rows(
        examples, [label, random_key(seed, id_column), id_column], "fold"
    ).frame
    return ranked.withColumn("fold", (F.col("fold") % n_folds).cast("int"))


def iter_fold_splits(
    examples: DataFrame, n_folds: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the training and validation examples for each fold."""
    for fold in range(n_folds):
        yield examples.where(F.col("fold") != fold), examples.where(
            F.col("fold") == fold
        )


def undersample(
    examples: DataFrame,
    label: str,
    order_by: Sequence[ColumnOrName],
    size: int | None = None,
) -> DataFrame:
    """Return the first ``size`` examples of each class, with a 1-based ``class_rank``.

    ``size`` defaults to the size of the smallest class. ``order_by`` must not produce ties. Only the sort keys
    are ranked, so the other columns are not sorted.
    """
    keyed = examples.withColumn("_key", F.struct(*order_by))
    ranked = number_rows_per_group(
        keyed.select(label, "_key"), [label], ["_key"], "class_rank"
    )
    limit = ranked.agg(F.min("group_size")).scalar() if size is None else size
    sampled_keys = ranked.where(F.col("class_rank") < limit).select(
        "_key", (F.col("class_rank") + 1).alias("class_rank")
    )
    return lookup(keyed, sampled_keys, "_key").select(*examples.columns, "class_rank")


def oversample(examples: DataFrame, id_column: str, label: str, seed: int) -> DataFrame:
    """Replicate minority-class examples as evenly as possible until every class is as large as the largest.

    Only the ids are ranked, to find each class's cutoff for an extra copy. Examples are replicated in their
    existing partitions.
    """
    sort_key = F.struct(
        random_key(seed, id_column).alias("draw"), F.col(id_column).alias("id")
    )
    ranked = number_rows_per_group(
        examples.select(label, sort_key.alias("_cut")), [label], ["_cut"], "rank"
    )
    with_max_size = ranked.withColumn(
        "largest", ranked.agg(F.max("group_size")).scalar()
    )
    cutoffs = with_max_size.where(
        F.col("rank") == F.col("largest") % F.col("group_size")
    )
    copy_counts = cutoffs.select(
        label, "_cut", integer_divide("largest", F.col("group_size")).alias("_copies")
    )
    copies = F.sequence(
        F.lit(1), F.col("_copies") + (sort_key < F.col("_cut")).cast("int")
    )
    return (
        lookup(examples, copy_counts, label)
        .withColumn("_copy", F.explode(copies))
        .select(examples.columns)
    )


def one_hot_label_map(label: ColumnOrName, categories: Sequence[str]) -> Column:
    """One-hot encode the label as a map from category to boolean, the format that multi-label tools expect."""
    names = typed_literal(list(categories), "array<string>")
    return F.map_from_arrays(
        names, F.transform(names, lambda name: name == as_column(label).cast("string"))
    )


def index_labels(examples: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Return each label's count ``n``, ``label_index`` by frequency and balanced ``weight``, per task in ``by``."""
    counts = examples.groupBy(*by, label).agg(F.count("*").alias("n"))
    indexed = number_rows_per_group(counts, by, [F.desc("n"), label], "label_index")
    with_totals = lookup(
        indexed, indexed.groupBy(*by).agg(F.sum("n").alias("examples")), by
    )
    weight = F.col("examples") / (F.col("group_size").cast("double") * F.col("n"))
    return with_totals.select(*by, label, "n", "label_index", weight.alias("weight"))


def balancing_weights(class_sizes: Sequence[int]) -> tuple[float, ...]:
    """Return each class's per-example weight, such that all classes have the same total weight."""
    return tuple(
        sum(class_sizes) / (len(class_sizes) * max(size, 1)) for size in class_sizes
    )


def class_weights(examples: DataFrame, label: str) -> tuple[float, ...]:
    """Return the ``balancing_weights`` for classes 0 and 1."""
    return balancing_weights(
        examples.agg(*(F.count_if(F.col(label) == value) for value in (0, 1))).first()
    )


def shuffle(examples: DataFrame, ids: Sequence[str], seed: int) -> Measured:
    """Add ``position``, a random permutation of 0 to n-1."""
    return number_rows(examples, [random_key(seed, *ids), *ids], "position")


def assign_full_batches(
    examples: DataFrame, ids: Sequence[str], batch_size: int, seed: int
) -> DataFrame:
    """Shuffle and add ``batch_no`` for batches of exactly ``batch_size``; it is null for the remaining rows."""
    shuffled = shuffle(examples, ids, seed)
    batch_no = F.when(
        F.col("position") < shuffled.rows - shuffled.rows % batch_size,
        integer_divide("position", batch_size),
    )
    return shuffled.frame.withColumn("batch_no", batch_no).drop("position")


def compounding_batch_number(
    position: ColumnOrName, min_size: int = 4, max_size: int = 32, growth: float = 1.001
) -> Column:
    """Return a position's batch number, where batch k holds ``floor(min(max_size, min_size * growth**k))`` examples."""
    if min_size < 1 or growth <= 1:
        raise ValueError("Batches must start at one example or more and must grow.")
    sizes = takewhile(
        lambda size: size < max_size,
        (int(min_size * growth**batch) for batch in count()),
    )
    runs, first_position, first_batch = [], 0, 0
    for size, batches in groupby(sizes):
        runs.append((first_position, first_batch, size))
        n_batches = len(list(batches))
        first_position = first_position + n_batches * size
        first_batch = first_batch + n_batches
    runs.append((first_position, first_batch, max_size))
    position = as_column(position)
    run = F.element_at(
        F.filter(
            typed_literal(runs, "array<array<bigint>>"), lambda run: run[0] <= position
        ),
        -1,
    )
    return run[1] + integer_divide(position - run[0], run[2])


def bucket_by_length(
    examples: DataFrame, length: str, tie_break: Sequence[str], batch_size: int
) -> DataFrame:
    """Add ``batch_no`` in order of ascending length, and ``padded_length``, the maximum length in the batch."""
    ranked = number_rows(examples, [length, *tie_break], "batch_no").frame
    batched = ranked.withColumn("batch_no", integer_divide("batch_no", batch_size))
    return batched.withColumn(
        "padded_length", F.max(length).over(Window.partitionBy("batch_no"))
    )


def preview(
    documents: DataFrame, id_column: str, size: int, seed: int | None = None
) -> DataFrame:
    """Return the first ``size`` documents by id, or a uniform sample if given a seed, with a 1-based ``position``."""
    order_by = [id_column] if seed is None else [random_key(seed, id_column), id_column]
    return top_rows(documents, order_by, size).withColumnRenamed("rank", "position")
