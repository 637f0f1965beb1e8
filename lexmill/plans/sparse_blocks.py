"""A distributed sparse matrix that stays on the executors while a model of any size is fitted to it.

Rows are packed once into *blocks*. Columns, and with them the model, are partitioned by slot into the same number of
*shards*. In each step, every shard sends each block the coefficients it uses and receives one sum per coefficient.
A step therefore shuffles two numbers per distinct column of a block, and no matrix entries or keys.

Most terms in a corpus occur only once. These *singleton* entries can be stored separately in their block, in which
case they belong to no shard.

Blocks, shards and messages are keyed by partition ID and co-partitioned, so a union co-locates them without a shuffle.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.plans.arrays import flat_values, slice_by_element_count

ENTRIES_PER_PIECE = 100_000
_ENTRIES_PER_CORE = 500_000
_ENTRIES_PER_BLOCK = 6_000_000


@dataclass(frozen=True)
class SparseBlock:
    """A block of sparse rows and their other ``fields``. Column indices refer to the block's ``width`` distinct slots.

    Singleton entries that were split off are stored in ``lone`` as ``row``, ``slot`` and ``value`` arrays.
    """

    fields: dict[str, np.ndarray]
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    lone: dict[str, np.ndarray] | None = None

    def row_sums(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product of the block and ``coefficients``."""
        return np.add.reduceat(
            coefficients.take(self.columns) * self.values,
            np.cumsum(self.lengths) - self.lengths,
        )

    def column_sums(self, factors: np.ndarray) -> np.ndarray:
        """Return the vector-matrix product of ``factors`` and the block."""
        return np.bincount(
            self.columns, factors.repeat(self.lengths) * self.values, self.width
        )


@dataclass(frozen=True)
class SparseBlocks:
    """The row ``blocks``, each shard's sorted ``slots``, and its routing table (``routes``) of the slots each block uses."""

    spark: SparkSession
    blocks: RDD
    slots: RDD
    routes: RDD
    count: int

    @classmethod
    def pack(cls, rows: DataFrame, split_singletons: bool = False) -> "SparseBlocks":
        """Build the matrix from staged rows with non-empty ``slots``, their ``values`` and other numeric columns.

        With ``split_singletons``, entries whose slot occurs only once are stored separately. Every row must then have
        a negative slot, since those are never split off.
        """
        num_partitions = count_blocks(rows)

        def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            chunks = (
                chunk
                for batch in batches
                for chunk in slice_by_element_count(
                    batch, batch["slots"], ENTRIES_PER_PIECE
                )
            )
            return (
                (i % num_partitions, chunk)
                for i, chunk in zip(count(TaskContext.get().partitionId()), chunks)
            )

        def build_block(block_id: int, items: list) -> Iterator[tuple]:
            table = _concat_batches(
                items[:-num_partitions] if split_singletons else items
            )
            slots_by_shard, columns = _index_slots(table, num_partitions)
            fields = {
                name: table[name].to_numpy()
                for name in table.column_names
                if name not in ("slots", "values")
            }
            lengths = table["slots"].combine_chunks().value_lengths().to_numpy()
            sizes = list(map(len, slots_by_shard))
            block = SparseBlock(
                fields, lengths, columns, flat_values(table["values"]), sum(sizes)
            )
            ends = np.cumsum(sizes)
            if split_singletons:
                is_shared = _concat_messages(items[-num_partitions:])
                block = _split_unshared_columns(
                    block, np.concatenate(slots_by_shard), is_shared
                )
                ends = np.append(0, np.cumsum(is_shared))[ends]
            yield block_id, (block, ends)

        def request_slots(block_id: int, pieces: list) -> Iterator[tuple]:
            slots_by_shard, columns = _index_slots(
                _concat_batches(pieces), num_partitions
            )
            is_repeated = np.split(
                np.bincount(columns) > 1, np.cumsum(list(map(len, slots_by_shard)))[:-1]
            )
            return (
                (shard_id, (block_id, *request))
                for shard_id, request in enumerate(zip(slots_by_shard, is_repeated))
            )

        def deduplicate_slots(shard_id: int, requests: list) -> Iterator[tuple]:
            _, requested, is_repeated = zip(*requests)
            shard_slots, first_index, block_counts = np.unique(
                np.concatenate(requested), return_index=True, return_counts=True
            )
            yield shard_id, (
                shard_slots[
                    (block_counts > 1)
                    | np.concatenate(is_repeated)[first_index]
                    | (shard_slots < 0)
                ]
                if split_singletons
                else shard_slots
            )

        def flag_shared_slots(shard_id: int, items: list) -> Iterator[tuple]:
            shard_slots, *requests = items
            return (
                (block_id, (shard_id, _isin_sorted(requested, shard_slots)))
                for block_id, requested, _ in requests
            )

        def build_routes(shard_id: int, items: list) -> Iterator[tuple]:
            shard_slots, *requests = items
            indices_by_block = {
                block_id: shard_slots.searchsorted(
                    requested[_isin_sorted(requested, shard_slots)]
                )
                for block_id, requested, _ in requests
            }
            yield shard_id, (
                len(shard_slots),
                {
                    block_id: indices.astype(np.int32)
                    for block_id, indices in indices_by_block.items()
                },
            )

        pieces = shuffle_batches(rows, assign_blocks, num_partitions)
        requests = shuffle_messages(
            cogroup_apply(request_slots, pieces), num_partitions
        )
        slots = cogroup_apply(deduplicate_slots, requests).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        routes = cogroup_apply(build_routes, slots, requests).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        responses = (
            [
                shuffle_messages(
                    cogroup_apply(flag_shared_slots, slots, requests), num_partitions
                )
            ]
            if split_singletons
            else []
        )
        blocks = cogroup_apply(build_block, pieces, *responses).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        for rdd in (routes, blocks):
            rdd.count()
        # The shuffle files hold an extra copy of every row. A lost block is recomputed from the staged rows.
        blocks.cleanShuffleDependencies(blocking=True)
        return cls(rows.sparkSession, blocks, slots, routes, num_partitions)

    def shards_of(self, df: DataFrame) -> RDD:
        """Convert a DataFrame with one row per matrix ``slot`` into one dictionary of column arrays per shard."""
        num_partitions = self.count
        column_names = [name for name in df.columns if name != "slot"]

        def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                shard_ids = batch["slot"].to_numpy() % num_partitions
                yield from (
                    (int(shard_id), batch.filter(shard_ids == shard_id))
                    for shard_id in np.unique(shard_ids)
                )

        def build_shard(shard_id: int, items: list) -> Iterator[tuple]:
            _, *pieces = items
            sorted_table = (
                _concat_batches(pieces).sort_by("slot")
                if pieces
                else dict.fromkeys(column_names, ())
            )
            yield shard_id, {
                name: np.asarray(sorted_table[name]) for name in column_names
            }

        return cogroup_apply(
            build_shard, self.slots, shuffle_batches(df, assign_shards, num_partitions)
        )

    def table_of(
        self, shards: RDD, columns: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Build a DataFrame by calling ``columns(slots, shard)`` on each shard."""
        return self._table(lambda items: columns(*items), schema, self.slots, shards)

    def table_of_rows(
        self, fetched: RDD, columns: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Build a DataFrame by calling ``columns(block, array)`` on each block and the values fetched for its columns."""
        return self._table(
            lambda items: columns(items[0][0], _concat_messages(items[1:])),
            schema,
            self.blocks,
            fetched,
        )

    def _table(
        self, columns: Callable[[list], dict], schema: str, *rdds: RDD
    ) -> DataFrame:
        def serialize(_: int, items: list) -> Iterator[tuple]:
            return (
                (_serialize_batch(batch),)
                for batch in pa.table(columns(items)).to_batches(ENTRIES_PER_PIECE)
            )

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(piece.as_py())
                for batch in batches
                for piece in batch["piece"]
            )

        return self.spark.createDataFrame(
            cogroup_apply(serialize, *rdds), "piece binary"
        ).mapInArrow(deserialize, schema)

    def fetch(self, shards: RDD, get_values: Callable) -> RDD:
        """Send each block the rows it needs from ``get_values(shard)``, an array with one row per slot."""

        def scatter(shard_id: int, items: list) -> Iterator[tuple]:
            shard, (_, routes) = items
            values = get_values(shard)
            return (
                (block_id, (shard_id, values.take(indices, axis=0)))
                for block_id, indices in routes.items()
            )

        return shuffle_messages(cogroup_apply(scatter, shards, self.routes), self.count)

    def step(
        self, shards: RDD, fetched: RDD, evaluate: Callable, update: Callable
    ) -> RDD:
        """Return the updated shards after one pass over all rows.

        ``evaluate(block, array)`` takes the values fetched for the block's columns and returns per-column sums and
        metrics. ``update(shard, sums, metrics)`` returns the new shard from the sums aggregated over all blocks. A
        block's metrics are sent to the shard with the same ID.
        """

        def evaluate_block(block_id: int, items: list) -> Iterator[tuple]:
            (block, ends), *messages = items
            sums, metrics = evaluate(block, _concat_messages(messages))
            for shard_id, shard_sums in enumerate(np.split(sums, ends[:-1])):
                yield shard_id, (
                    block_id,
                    shard_sums,
                    metrics if shard_id == block_id else 0,
                )

        def gather(shard_id: int, items: list) -> Iterator[tuple]:
            shard, (width, routes), *messages = items
            totals = np.zeros((width, *messages[0][1].shape[1:]))
            for block_id, sums, _ in _sort_by_sender(messages):
                totals[routes[block_id]] += sums
            yield shard_id, update(
                shard, totals, sum(metrics for *_, metrics in messages)
            )

        return cogroup_apply(
            gather,
            shards,
            self.routes,
            shuffle_messages(
                cogroup_apply(evaluate_block, self.blocks, fetched), self.count
            ),
        )

    def close(self) -> None:
        """Unpersist the cached RDDs and remove their shuffle files."""
        for rdd in (self.blocks, self.slots, self.routes):
            rdd.unpersist()
        for rdd in (self.blocks, self.routes):
            rdd.cleanShuffleDependencies(blocking=True)


def count_blocks(rows: DataFrame) -> int:
    """Return how many size-bounded blocks the rows' ``slots`` need, using every core if there is enough data."""
    num_entries = rows.agg(F.sum(F.array_size("slots"))).first()[0] or 0
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        num_entries / _ENTRIES_PER_CORE,
    )
    return math.ceil(max(1, parallelism, num_entries / _ENTRIES_PER_BLOCK))


def cogroup_apply(func: Callable[[int, list], Iterable[tuple]], *rdds: RDD) -> RDD:
    """Call ``func`` with each partition ID and its values from the co-partitioned ``rdds``, in argument order."""

    def process_partition(pairs: Iterator[tuple]) -> Iterable[tuple]:
        pairs = list(pairs)
        return func(pairs[0][0], [value for _, value in pairs]) if pairs else ()

    return reduce(RDD.union, rdds).mapPartitions(
        process_partition, preservesPartitioning=True
    )


def shuffle_messages(messages: RDD, num_partitions: int) -> RDD:
    """Shuffle each message to the partition given by its key."""
    # Messages are keyed by destination, so drop the sender's partitioner to keep Spark from skipping the shuffle.
    shuffled = messages.mapPartitions(iter).partitionBy(num_partitions, int)
    # Both serializers write pickled lists. If they differ, a union reserializes every message in an extra Python worker.
    shuffled._jrdd_deserializer = shuffled.context.serializer
    return shuffled


def shuffle_batches(
    rows: DataFrame,
    assign_partitions: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    num_partitions: int,
) -> RDD:
    """Shuffle each batch yielded by ``assign_partitions`` to its target partition, tagged with its origin."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                {"number": [partition_id], "piece": [_serialize_batch(batch)]}
            )
            for partition_id, batch in assign_partitions(batches)
        )

    serialized_df = rows.mapInArrow(serialize, "number long, piece binary").withColumn(
        "origin", F.monotonically_increasing_id()
    )
    return shuffle_messages(
        serialized_df.rdd.map(lambda row: (row.number, (row.origin, row.piece))),
        num_partitions,
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    # Copy first, because pickling a slice would include the whole parent batch.
    return pickle.dumps(batch.take(np.arange(len(batch))))


def _sort_by_sender(messages: list[tuple]) -> list[tuple]:
    """Sort messages by sender so that results do not depend on arrival order."""
    return sorted(messages, key=lambda message: message[0])


def _concat_messages(messages: list[tuple]) -> np.ndarray:
    return np.concatenate([values for _, values in _sort_by_sender(messages)])


def deserialize_batches(pieces: list[tuple]) -> list[pa.RecordBatch]:
    """Deserialize the batches that ``shuffle_batches`` sent to one partition."""
    return [pickle.loads(piece) for _, piece in _sort_by_sender(pieces)]


def _concat_batches(pieces: list[tuple]) -> pa.Table:
    return pa.Table.from_batches(deserialize_batches(pieces))


def _isin_sorted(slots: np.ndarray, sorted_slots: np.ndarray) -> np.ndarray:
    return sorted_slots.searchsorted(slots) < sorted_slots.searchsorted(slots, "right")


def _split_unshared_columns(
    block: SparseBlock, slots: np.ndarray, is_shared: np.ndarray
) -> SparseBlock:
    """Return the block with only its shared columns, moving all other entries to ``lone``."""
    keep_mask = is_shared.take(block.columns)
    rows = np.arange(len(block.lengths), dtype=np.int32).repeat(block.lengths)
    singletons = {
        "row": rows[~keep_mask],
        "slot": slots.take(block.columns[~keep_mask]),
        "value": block.values[~keep_mask],
    }
    lengths = block.lengths - np.bincount(
        singletons["row"], minlength=len(block.lengths)
    ).astype(np.int32)
    columns = (np.cumsum(is_shared, dtype=np.int32) - 1).take(block.columns[keep_mask])
    width = int(np.count_nonzero(is_shared))
    return replace(
        block,
        lengths=lengths,
        columns=columns,
        values=block.values[keep_mask],
        width=width,
        lone=singletons,
    )


def _index_slots(
    rows: pa.Table, num_shards: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the rows' distinct slots grouped by shard, and each entry's index into their concatenation."""
    encoded = rows["slots"].combine_chunks().flatten().dictionary_encode()
    slots = encoded.dictionary.to_numpy()
    order = np.lexsort((slots, slots % num_shards))
    ends = np.cumsum(np.bincount(slots % num_shards, minlength=num_shards))
    return (
        np.split(slots[order], ends[:-1]),
        np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()],
    )
