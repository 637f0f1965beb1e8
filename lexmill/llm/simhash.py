"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint is represented by its Hamming distances to a set of reference fingerprints, the pivots. By
the triangle inequality, two fingerprints within ``d`` bits differ by at most ``d`` in every coordinate of that table.
Pairs with a larger difference are pruned, and the remaining candidates are verified by exact Hamming distance.

The table also provides the blocking keys that co-locate candidates in a task. The bits are split into ``d + 2``
regions, each with pivots that are zero outside it. A near-duplicate pair matches in at least two regions, so its
distances to those regions' pivots, relative to the zero pivot, also match. These coordinates identify a *cell*, and
comparing only within cells produces no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexmill.llm.components import connected_components
from lexmill.llm.rows import (
    annotate,
    join_group_results,
    document_key,
    join_document_results,
)
from lexmill.plans.lookups import lookup
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import checkpoint, stage

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_GLOBAL_PIVOTS = 16
_PIVOTS_PER_REGION = 12


def fingerprint(
    docs: DataFrame, text: str = "text", *, shingle_words: int = 3
) -> DataFrame:
    """Add ``fingerprint``, a long with each bit set if it is set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Repeated shingles are counted each time they
    occur, and a text shorter than ``shingle_words`` forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_simhash(text: str | None) -> tuple[int]:
        words = (text or "").encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
        bit_counts = np.zeros(_BITS, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.int32)
            )
            num_shingles += len(batch)
        return (int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0]),)

    return annotate(docs, text, lambda: compute_simhash, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the ID, ``fingerprint`` and ``component_id`` of every row, dropping all other columns.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ID in the connected component, or null if all its IDs are null. Texts with no words are duplicates of each other,
    as are repeated rows. Empty input produces empty output. A text can be any length, provided that it and its
    shingles fit in task memory.
    """
    members = _assign_duplicate_groups(
        docs, text, id_column, shingle_words, max_distance
    )
    return members.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_groups`` group, choosing the smallest ID (nulls last)."""
    members = _assign_duplicate_groups(
        docs, text, id_column, shingle_words, max_distance
    ).where(F.col("rows") > 1)
    key_counts = members.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = stage(key_counts.where(~F.col("stays") | (F.col("count") > 1)))
    key = document_key(id_column, text)
    unique_docs = join_document_results(docs, key, duplicate_keys, "anti")
    tied_keys = duplicate_keys.where(F.col("stays"))
    if tied_keys.frame.isEmpty():
        return unique_docs
    tied_docs = join_document_results(docs, key, tied_keys, "semi").select(
        key.alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        top_per_group(tied_docs, ["key"], [F.col("row").cast("string")], 1).select(
            "row.*"
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, text: str, id_column: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its group's ``first`` key and row count (``rows``)."""
    keyed_docs = docs.select(
        document_key(id_column, text).alias("key"), F.col(text).alias("text")
    )
    fingerprints = checkpoint(
        fingerprint(keyed_docs, shingle_words=shingle_words).drop("text")
    )
    edges = find_spanning_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    members = lookup(
        fingerprints,
        connected_components(edges).toDF("fingerprint", "group"),
        "fingerprint",
        "left",
    )
    members = members.withColumn("group", F.coalesce("group", "fingerprint"))
    groups = members.groupBy("group").agg(
        F.min(F.struct(F.col("key.id").isNull(), "key"))["key"].alias("first"),
        F.count("*").alias("rows"),
    )
    return join_group_results(
        members, F.col("group"), "key", groups.withColumnRenamed("group", "key")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, *, tile_rows: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    The fingerprints must be distinct. A cell with more than ``tile_rows`` fingerprints is split into slices, and each
    pair of slices forms a tile that is searched independently. A tile emits at most one edge per fingerprint rather
    than every matching pair.
    """
    pivot_table = PivotTable(max_distance)
    cells = checkpoint(
        fingerprints.mapInArrow(pivot_table.place, "fingerprint long, cell long")
    )
    cell_sizes = (
        cells.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    )
    num_slices = F.ceil(F.col("size") / tile_rows)
    sliced = lookup(cells, cell_sizes, "cell").select(
        "fingerprint",
        "cell",
        F.pmod(F.xxhash64("fingerprint"), num_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("other"),
        (num_slices > 1).alias("cut"),
    )
    # Skip the diagonal tiles of split cells: pairs within a slice are already found in each of its other tiles.
    tiles = sliced.where(~F.col("cut") | (F.col("own") != F.col("other"))).select(
        F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
        "fingerprint",
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(pivot_table.link, "a long, b long")
    )


class PivotTable:
    """A fixed set of pivots: zero, random pivots over all bits, and random pivots within each region."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= _BITS - 2:
            raise ValueError(f"max_distance must be between 0 and {_BITS - 2}.")
        self.max_distance = max_distance
        num_regions = max_distance + 2
        region_masks = [
            sum(1 << bit for bit in range(region, _BITS, num_regions))
            for region in range(num_regions)
        ]
        pivot_counts = [1, _GLOBAL_PIVOTS] + [_PIVOTS_PER_REGION] * num_regions
        pivot_masks = np.repeat(
            np.array([0, 2**_BITS - 1, *region_masks], np.uint64), pivot_counts
        )
        rng = np.random.default_rng(_SEED)
        self.pivots = (
            rng.integers(2**_BITS, size=len(pivot_masks), dtype=np.uint64) & pivot_masks
        )
        self._mixers = rng.integers(
            2**_BITS, size=(num_regions, _PIVOTS_PER_REGION), dtype=np.uint64
        )

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distances to all pivots, with one row per fingerprint."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self.pivots
        ).view(np.int8)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to one cell per pair of regions by hashing its coordinates in those regions."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            distances = self.distances(fingerprints)
            relative = (
                distances[:, 1 + _GLOBAL_PIVOTS :] - distances[:, :1] + _BITS
            ).astype(np.uint64)
            region_hashes = (
                relative.reshape(len(distances), *self._mixers.shape) * self._mixers
            ).sum(axis=2)
            for hash_a, hash_b in combinations(region_hashes.T, 2):
                yield pa.record_batch(
                    {
                        "fingerprint": fingerprints,
                        "cell": (hash_a + hash_b).view(np.int64),
                    }
                )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit an edge from each non-root fingerprint to the root of its connected component within the tile."""
        for tiles, fingerprints in _rebatch_by_tile(batches):
            distances = self.distances(fingerprints)
            order = np.lexsort((distances[:, 0], tiles))
            fingerprints = fingerprints[order]
            distances = distances[order]
            roots = np.arange(len(order))
            for left, right in self._close_pairs(
                tiles, fingerprints.view(np.uint64), distances
            ):
                _union_pairs(roots, left, right)
            has_edge = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
            )

    def _close_pairs(
        self, tiles: np.ndarray, fingerprints: np.ndarray, distances: np.ndarray
    ) -> Iterator[tuple]:
        """Yield matching index pairs by sweeping along the first coordinate, comparing rows at increasing offsets."""
        active, offset = np.arange(len(tiles)), 0
        while len(active):
            offset += 1
            left = active[active + offset < len(tiles)]
            in_range = (
                distances[left + offset, 0] - distances[left, 0] <= self.max_distance
            )
            active = left[in_range & (tiles[left + offset] == tiles[left])]
            left = active[
                np.abs(distances[active + offset] - distances[active]).max(axis=1)
                <= self.max_distance
            ]
            left = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= self.max_distance
            ]
            yield left, left + offset


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup batches that are sorted by tile so that no tile spans two batches."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield tiles[:last_tile_start], fingerprints[:last_tile_start]
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield tiles, fingerprints


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place. ``roots`` must be fully path-compressed on entry and is so on exit."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
