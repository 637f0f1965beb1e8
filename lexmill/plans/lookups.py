"""Skew-safe joins between a corpus and a lookup table.

Word frequencies are always skewed, and a lookup table fitted on the corpus grows with the corpus. The
table is therefore broadcast only if its measured size allows; otherwise the join is salted on hot keys.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StructType

from lexmill.functions.expressions import ColumnOrName, as_column, named
from lexmill.plans.arrays import by_block, slice_by_element_count
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.staging import Measured, checkpoint, new_scratch_path, stage, store
from lexmill.sources.folders import StoragePath

BROADCAST_SETTING = "spark.lexmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 2**20
HOT_KEY_SETTING = "spark.lexmill.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 1_000_000

_HEAP_PER_BROADCAST_BYTE = 16
_SAMPLED_ROWS_PER_SALT = 100
# Any key outside the 100,000 most frequent accounts for under 0.001% of the rows and is joined without salting.
_MAX_HOT_KEYS = 100_000
_BYTES_PER_BLOCK = 48 * 2**20
_ELEMENTS_PER_SLICE = 500_000
_MOST_COLLECTED_BYTES = 4 * 2**20
_SCANNED_PER_BROADCAST_BYTE = 8
_ELEMENTS_PER_SCAN = 2_000_000

# Takes distinct keys and returns the key and value arrays for a superset of the matching table entries.
_EntryReader = Callable[[pa.Array], list[pa.Array]]


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes. The default leaves headroom in the driver heap, where broadcasts are built."""
    default = min(
        DEFAULT_BROADCAST_BYTES,
        get_driver_heap_bytes(spark) // _HEAP_PER_BROADCAST_BYTE,
    )
    return int(spark.conf.get(BROADCAST_SETTING, str(default)))


def fits_broadcast(table: Measured) -> bool:
    """Return whether the table's measured size is within the session's broadcast limit."""
    return table.bytes <= get_broadcast_limit(table.frame.sparkSession)


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, with ``table``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The salt is a hash of the whole row, so
    aggregate exact duplicates first.
    """
    return lookup_each(rows, [(table, [on] if isinstance(on, str) else on)], how)


def lookup_each(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame | Measured, Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup``, but for several ``(table, join keys)`` pairs. All join keys must be columns of ``rows``.

    The tables are staged concurrently, and hot keys are sampled from ``rows``, not from intermediate join results.
    """
    staged_tables = run_concurrently(
        rows.sparkSession, stage, [table for table, _ in tables]
    )
    joined = rows
    for table, keys in zip(staged_tables, (list(keys) for _, keys in tables)):
        if fits_broadcast(table):
            joined = joined.join(F.broadcast(table.frame), keys, how)
        else:
            joined = _salted_join(
                joined, table.frame, keys, how, _estimate_hot_keys(rows, keys)
            )
    return joined


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup``, but always use a salted join. Skips staging and measuring a table that is known to be large."""
    return _salted_join(rows, table, keys, how, _estimate_hot_keys(rows, keys))


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Salt each hot key in proportion to its row count and join, replicating its table rows for every salt."""
    broadcast_hot_keys = F.broadcast(hot_keys)
    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*rows.columns)
    # Null keys never match, so those rows can go to any partition. Without a salt they would all land in one.
    has_null_key = reduce(operator.or_, map(F.isnull, keys))
    salted = rows.join(broadcast_hot_keys, keys, "left").withColumn(
        "_salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_salts))
    )
    replicated = table.join(broadcast_hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate from a sample which keys need salting. The estimate affects performance, not correctness."""
    rows_per_key = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_key)
    sample = rows.select(keys).sample(fraction, seed=0)
    salt_counts = sample.groupBy(keys).agg(
        F.ceil(F.count("*") / (fraction * rows_per_key)).alias("_salts")
    )
    return checkpoint(
        salt_counts.where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )


def lookup_elements(
    rows: DataFrame,
    ids: Sequence[str],
    elements: ColumnOrName,
    table: DataFrame | Measured,
    *,
    on: str,
    value: ColumnOrName,
    into: str,
    finish: Callable[[Column], Column] = as_column,
) -> DataFrame:
    """Look up every element of an array column and write the results, in order, to the column ``into``.

    ``table`` must be unique on the join key ``on``. Each element maps to the matching row's ``value``, or to null if
    unmatched. Null and empty arrays are preserved. ``finish`` optionally post-processes the result array. If the table
    can be broadcast, or is a few times larger and tasks can scan it, the lookup runs map-side without a shuffle.
    Otherwise the rows are packed into blocks, and each block looks up its distinct elements once.
    Only elements of a nested type are exploded and joined individually. They are then regrouped by ``ids``, which must
    uniquely identify a row; if ``ids`` is empty, a surrogate key is generated and checkpointed first.
    """
    table = stage(table).select(
        F.col(on).alias("_key"), as_column(value).alias("_value")
    )
    if isinstance(table.frame.schema["_key"].dataType, AtomicType):
        if reader_factory := _make_entry_reader(table.where(F.isnotnull("_key"))):
            # Wrap the lookup in a generator (explode) so it is evaluated once, however often its result is referenced.
            return rows.withColumn(
                into,
                F.explode(
                    F.array(finish(_lookup_in_row(elements, table, reader_factory)))
                ),
            )
        result = _lookup_by_blocks(rows, elements, table.frame, into)
        return result.withColumn(into, finish(F.col(into))).select(
            *map(named, dict.fromkeys([*rows.columns, into]))
        )
    rows_with_ids = (
        rows
        if ids
        else checkpoint(rows.withColumn("_number", F.monotonically_increasing_id()))
    )
    joined = _lookup_by_join(rows_with_ids, ids or ["_number"], elements, table, into)
    return joined.withColumn(into, finish(F.col(into))).select(
        *dict.fromkeys([*rows.columns, into])
    )


def _lookup_by_blocks(
    rows: DataFrame, elements: ColumnOrName, table: DataFrame, into: str
) -> DataFrame:
    """Shuffle rows once as compressed, dictionary-encoded blocks. Deduplicating keys per block avoids join skew."""
    keys_type, values_type = (
        ArrayType(table.schema[name].dataType).toNullable()
        for name in ("_key", "_value")
    )
    with_elements = rows.withColumn(
        "_elements", as_column(elements).cast(keys_type)
    ).drop(into)
    block_schema = (
        StructType()
        .add("turn", "integer")
        .add("keys", keys_type)
        .add("rows", BinaryType())
    )
    # Use positional column names, because ``mapInArrow`` would parse a dot in a name as a nested field path.
    renamed = with_elements.toDF(
        *map(str, range(len(with_elements.columns) - 1)), "_elements"
    )
    packed = checkpoint(
        renamed.mapInArrow(_pack_blocks, block_schema).withColumn(
            "task", F.spark_partition_id()
        )
    )
    n_partitions = max(
        packed.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    blocks = packed.withColumn(
        "block", F.col("task") + F.col("turn") * (n_partitions + 1)
    )
    block_keys = blocks.select(
        F.col("block").alias("for_block"), F.posexplode("keys").alias("place", "_key")
    )
    block_matches = block_keys.join(table.hint("merge"), "_key").drop("_key")
    cogrouped = by_block(blocks.select("block", "rows"), n_partitions).cogroup(
        by_block(block_matches, n_partitions, "for_block")
    )
    output_schema = (
        StructType(with_elements.schema.fields[:-1]).add(into, values_type).toNullable()
    )
    arrow_schema = to_arrow_schema(output_schema)
    return cogrouped.applyInArrow(
        lambda block, matches: _unpack_block(block, matches, arrow_schema),
        output_schema,
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: its distinct ``keys`` and serialized ``rows``, with elements encoded as key indices."""
    slices = (
        chunk
        for batch in batches
        for chunk in slice_by_element_count(
            batch, batch["_elements"], _ELEMENTS_PER_SLICE
        )
    )
    for block_idx, block_batches in enumerate(
        _runs(slices, lambda batch: batch.nbytes, _BYTES_PER_BLOCK)
    ):
        block = pa.Table.from_batches(block_batches)
        arrays = pa.concat_arrays(block["_elements"].chunks)
        encoded = arrays.flatten().dictionary_encode()
        key_indices = pa.ListArray.from_arrays(
            arrays.offsets, encoded.indices, mask=arrays.is_null()
        )
        block = block.drop_columns("_elements").append_column("_elements", key_indices)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_table(block)
        keys = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        yield pa.record_batch(
            {
                "turn": np.int32([block_idx]),
                "keys": keys,
                "rows": [sink.getvalue().to_pybytes()],
            }
        )


def _unpack_block(block: pa.Table, matches: pa.Table, schema: pa.Schema) -> pa.Table:
    key_indices = matches["place"].to_numpy()
    values = matches["_value"].combine_chunks()
    output_batches = []
    # The last slot is a sentinel for all key indices above the highest matched one.
    value_idx = np.full(key_indices.max(initial=-1) + 2, -1)
    value_idx[key_indices] = np.arange(len(key_indices))
    nullable_value_idx = pa.array(value_idx, mask=value_idx < 0)
    for batch in pa.ipc.open_stream(block["rows"][0].as_buffer()):
        *other_columns, arrays = batch.columns
        clamped_idx = pc.min_element_wise(
            arrays.values, len(value_idx) - 1, skip_nulls=False
        )
        results = pa.ListArray.from_arrays(
            arrays.offsets,
            values.take(nullable_value_idx.take(clamped_idx)),
            mask=arrays.is_null(),
        )
        output_batches.append(
            pa.record_batch([*other_columns, results], names=schema.names).cast(schema)
        )
    return pa.Table.from_batches(output_batches)


def _runs(items: Iterator, size_of: Callable, size: int) -> Iterator[list]:
    """Group consecutive items into chunks with a total size of at least ``size``. The last chunk may be smaller."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_of(item)
        if chunk_size >= size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _lookup_by_join(
    rows: DataFrame,
    ids: Sequence[str],
    elements: ColumnOrName,
    table: Measured,
    into: str,
) -> DataFrame:
    passthrough_cols = [name for name in rows.columns if name not in (*ids, into)]
    # Attach the other columns to each row's first element to avoid joining them back later.
    payload = F.array(
        F.struct(*passthrough_cols, F.array_size("_elements").alias("_length"))
    ).alias("_rest")
    zipped = F.arrays_zip(F.coalesce("_elements", F.array()).alias("_key"), payload)
    exploded = rows.withColumn("_elements", as_column(elements)).select(
        *ids, F.posexplode(zipped)
    )
    joined = lookup(
        exploded.select(*ids, F.col("pos").alias("_position"), "col.*"),
        table,
        "_key",
        "left",
    )
    regrouped = joined.groupBy(*ids).agg(
        # Unlike ``first``, ``collect_list`` does not copy the value again for every subsequent element.
        F.collect_list("_rest")[0].alias("_rest"),
        F.collect_list(F.struct("_position", "_value")).alias("_entries"),
    )
    values = F.slice(F.sort_array("_entries")["_value"], 1, F.col("_rest._length"))
    return regrouped.select(
        *ids,
        *(F.col("_rest")[name].alias(name) for name in passthrough_cols),
        values.alias(into),
    )


def _make_entry_reader(table: Measured) -> Callable[[], _EntryReader] | None:
    """Return a reader factory for map-side lookups, or None if the table must be joined.

    Small tables are collected to the driver and broadcast. Tasks read larger ones from shared storage, provided Arrow
    supports the file system. They keep the table in memory if it is within the broadcast limit. If it is a few times
    larger, they scan it repeatedly, which is still cheaper than the join.
    """
    spark = table.frame.sparkSession
    can_broadcast = fits_broadcast(table)
    if (
        not can_broadcast
        and table.bytes > _SCANNED_PER_BROADCAST_BYTE * get_broadcast_limit(spark)
    ):
        return None
    if not can_broadcast or table.bytes > _MOST_COLLECTED_BYTES:
        path = new_scratch_path(spark, "dictionary")
        uri = StoragePath(spark, path).uri()
        schema = to_arrow_schema(table.frame.schema.toNullable())
        store(table.frame, path)
        if _is_arrow_readable(uri):
            if can_broadcast:
                return lambda: _make_in_memory_reader(
                    _to_column_arrays(
                        ds.dataset(uri).to_table(use_threads=False).cast(schema)
                    )
                )
            return lambda: partial(_scan_entries, uri, schema)
    if not can_broadcast:
        return None
    broadcast_columns = spark.sparkContext.broadcast(
        _to_column_arrays(table.frame.toArrow())
    )
    return lambda: _make_in_memory_reader(broadcast_columns.value)


def _make_in_memory_reader(columns: list[pa.Array]) -> _EntryReader:
    return lambda _: columns


def _scan_entries(uri: str, schema: pa.Schema, keys: pa.Array) -> list[pa.Array]:
    """Return the entries of a stored table that match ``keys``, scanning one block at a time to limit memory use."""
    files = ds.dataset(uri).get_fragments()
    batches = (
        batch
        for file in files
        for batch in file.to_batches(batch_readahead=1, use_threads=False)
    )
    batch_groups = _runs(batches, lambda batch: batch.nbytes, _BYTES_PER_BLOCK)
    blocks = (pa.Table.from_batches(group).cast(schema) for group in batch_groups)
    matches = [block.filter(pc.is_in(block["_key"], keys)) for block in blocks]
    return _to_column_arrays(pa.concat_tables([schema.empty_table(), *matches]))


def _is_arrow_readable(uri: str) -> bool:
    try:
        return bool(ds.dataset(uri).files)
    except (pa.ArrowException, OSError):
        return False


def _to_column_arrays(table: pa.Table) -> list[pa.Array]:
    return [column.combine_chunks() for column in table.columns]


def _lookup_in_row(
    elements: ColumnOrName, table: Measured, reader_factory: Callable[[], _EntryReader]
) -> Column:
    batch_size = (
        table.rows if fits_broadcast(table) else min(table.rows, _ELEMENTS_PER_SCAN)
    )

    @F.arrow_udf(ArrayType(table.frame.schema["_value"].dataType).toNullable())
    def lookup_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_reader = cache(reader_factory)
        # Amortize each table scan over up to as many elements as the table has entries, so workers need no index on it.
        for arrays in _rebatch_by_elements(batches, batch_size):
            encoded = arrays.flatten().dictionary_encode()
            keys, values = get_reader()(encoded.dictionary)
            key_indices = (
                pc.index_in(keys, encoded.dictionary)
                .fill_null(len(encoded.dictionary))
                .to_numpy()
            )
            value_idx = np.full(len(encoded.dictionary) + 1, -1)
            value_idx[key_indices] = np.arange(len(keys))
            index_lists = pa.ListArray.from_arrays(
                arrays.offsets,
                pa.array(value_idx, mask=value_idx < 0).take(encoded.indices),
            )
            for index_slice, input_slice in zip(
                *(
                    slice_by_element_count(x, arrays, _ELEMENTS_PER_SLICE)
                    for x in (index_lists, arrays)
                )
            ):
                offsets = pc.subtract(index_slice.offsets, index_slice.offsets[0])
                yield pa.ListArray.from_arrays(
                    offsets,
                    values.take(index_slice.flatten()),
                    mask=input_slice.is_null(),
                )

    return lookup_udf(elements)


def _rebatch_by_elements(
    batches: Iterator[pa.Array], target_elements: int
) -> Iterator[pa.Array]:
    """Split and merge batches of lists to about ``target_elements`` each, counting one extra element per list."""
    slices = (
        chunk
        for batch in batches
        for chunk in slice_by_element_count(batch, batch, _ELEMENTS_PER_SLICE)
    )
    return map(
        pa.concat_arrays,
        _runs(slices, lambda batch: len(batch) + len(batch.flatten()), target_elements),
    )
