"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lexmill.functions.expressions import ColumnOrName, as_column
from lexmill.llm.bloom import BloomFilter
from lexmill.plans.lookups import fits_broadcast
from lexmill.plans.staging import Measured

_NUM_SALTS = 256


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key(id_column: ColumnOrName, text: ColumnOrName) -> Column:
    """Build a non-null join key that distinguishes documents even if their IDs are null or duplicated."""
    return F.struct(as_column(id_column).alias("id"), F.xxhash64(text).alias("digest"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def values(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Iterate over the first column, converting values lazily to avoid holding a second copy of each batch."""
    return (value.as_py() for batch in batches for value in batch.column(0))


def annotate(
    df: DataFrame, input_col: ColumnOrName, make_fn: Callable[[], Callable], fields: str
) -> DataFrame:
    """Add ``fields`` like ``annotate_batches``, using a function that maps one value to a tuple of field values."""

    def make_batch_fn() -> Callable:
        row_fn = make_fn()
        return lambda batch: zip(*(row_fn(item.as_py()) for item in batch))

    return annotate_batches(df, input_col, make_batch_fn, fields)


def annotate_batches(
    df: DataFrame,
    input_col: ColumnOrName,
    make_fn: Callable[[], Callable],
    fields: str,
    batch_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Add ``fields`` to every row without a shuffle. Only ``input_col`` is sent to the Python workers.

    Each task calls ``make_fn`` once to create a function that maps an Arrow array to one column per field. Each input
    array holds up to about ``batch_bytes`` of data, or a single larger value.
    """
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for chunk in (
            chunk for batch in batches for chunk in split_by_size(batch, batch_bytes)
        ):
            batch_fn = batch_fn or make_fn()
            yield pa.record_batch(
                list(batch_fn(chunk)), schema=arrow_schema
            ).to_struct_array()
            # Workers are reused across tasks and would otherwise retain their peak memory in later stages.
            pa.default_memory_pool().release_unused()

    # Wrapping the UDF in explode() ensures it is evaluated once, even if the result is both filtered on and selected.
    result_name = unique_column_name(df, "result")
    return _unpack(
        df.withColumn(result_name, F.explode(F.array(compute(input_col)))), result_name
    )


def split_by_size(batch: pa.Array, max_bytes: int) -> list[pa.Array]:
    """Recursively halve an array until each chunk fits in ``max_bytes`` or holds a single value."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        return [batch] if len(batch) else []
    return split_by_size(batch[: len(batch) // 2], max_bytes) + split_by_size(
        batch[len(batch) // 2 :], max_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches close to ``max_bytes``. Only a single-row batch can exceed the limit."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in split_by_size(batch, max_bytes // 8)
    ):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            output_batch = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield output_batch
            pa.default_memory_pool().release_unused()
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def join_group_results(
    df: DataFrame, group_key: Column, salt_by: ColumnOrName, results: DataFrame
) -> DataFrame:
    """Left join ``results``, which has one row per ``key``, to ``df`` on ``group_key`` using a salted join.

    Unmatched rows get nulls. Each group is split across up to 256 salts by hashing ``salt_by``, and its result is
    replicated only for the salts that occur. This spreads out hot keys, while a single-row group needs only one copy.
    """
    salted_key = F.struct(
        group_key.alias("key"),
        F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).alias("salt"),
    )
    key_name = unique_column_name(df, "cell")
    result_name = unique_column_name(df, "result")
    salted_df = df.withColumn(key_name, salted_key)
    replicated = (
        salted_df.select(f"{key_name}.*")
        .distinct()
        .join(_pack_results(results, "key", result_name), "key")
    )
    salted_results = replicated.select(
        F.struct("key", "salt").alias(key_name), result_name
    )
    return _unpack(
        salted_df.join(salted_results, key_name, "left").drop(key_name), result_name
    )


def join_document_results(
    df: DataFrame, key: Column, results: Measured, how: str
) -> DataFrame:
    """Join ``df`` to ``results``, which has one row per document ``key``. ``how`` is ``left``, ``semi`` or ``anti``.

    The results are broadcast if their measured size allows, which avoids shuffling the texts. Otherwise, a Bloom filter
    lets rows that cannot match bypass the join. All rows are shuffled only if the Bloom filter is also too large.
    """
    key_name = unique_column_name(df, "key")
    result_name = unique_column_name(df, "result")
    keyed_df = df.withColumn(key_name, key)
    lookup_df = _pack_results(results.frame, key_name, result_name)
    unmatched_df = None
    if fits_broadcast(results):
        lookup_df = F.broadcast(lookup_df)
    elif bloom := BloomFilter.of(results, "key"):
        keyed_df, unmatched_df = bloom.sift(keyed_df, key_name)
    joined_df = keyed_df.join(lookup_df, key_name, how).drop(key_name)
    if unmatched_df is not None and how != "semi":
        null_result = [F.lit(None)] if how == "left" else []
        joined_df = joined_df.union(
            unmatched_df.drop(key_name).select("*", *null_result)
        )
    return _unpack(joined_df, result_name) if how == "left" else joined_df


def _pack_results(results: DataFrame, key_name: str, result_name: str) -> DataFrame:
    value_cols = [name for name in results.columns if name != "key"]
    return results.select(
        F.col("key").alias(key_name), F.struct(*value_cols).alias(result_name)
    )


def _unpack(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
