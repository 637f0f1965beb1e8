"""Latent Dirichlet allocation by expectation maximization (Asuncion et al., 2009), without per-iteration document shuffles.

MLlib's EM optimizer shuffles every document's topic counts in each iteration. Here those counts are co-partitioned with
the packed documents, so an iteration shuffles only the topic-term counts, whose size is bounded by the vocabulary. The
initialization, priors and update rule match MLlib's, so the same seed produces the same topics.
"""

import json
import operator
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.models.topic_inference import GAMMA_SHAPE
from lexmill.plans.arrays import flat_values, slice_by_element_count
from lexmill.plans.iteration import Steps
from lexmill.plans.sparse_blocks import (
    ENTRIES_PER_PIECE,
    SparseBlock,
    deserialize_batches,
    count_blocks,
    cogroup_apply,
    shuffle_batches,
)
from lexmill.plans.staging import new_scratch_path
from lexmill.sources.folders import StoragePath

_TERM_CONCENTRATION = 1.1
# Parameters of the linear congruential generator in ``java.util.Random``.
_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 11
_MODULUS = 2**48


def fit_topics(
    documents: DataFrame,
    terms: int,
    topics: int,
    concentration: float,
    num_iterations: int,
    seed: int,
) -> LocalLDAModel:
    """Fit an LDA model on staged, non-empty sparse ``features`` vectors. ``terms`` is the vocabulary size."""
    spark = documents.sparkSession
    vector = F.unwrap_udt("features")
    rows = documents.select(
        vector["indices"].alias("slots"), vector["values"].alias("values")
    )
    num_partitions = count_blocks(rows)
    blocks = cogroup_apply(
        partial(_pack, terms),
        shuffle_batches(
            rows, partial(_distribute_round_robin, num_partitions, seed), num_partitions
        ),
    )
    with Steps(spark, spark.sparkContext.emptyRDD()) as steps:
        initial_state = cogroup_apply(
            partial(_start, topics), blocks.persist(StorageLevel.MEMORY_AND_DISK)
        )
        counts = _sum_topic_term_counts(steps.attempt(initial_state), num_partitions)
        for _ in range(num_iterations):
            steps.accept()
            smoothed = counts + (_TERM_CONCENTRATION - 1)
            term_odds_bc = spark.sparkContext.broadcast(
                smoothed / smoothed.sum(axis=1, keepdims=True)
            )
            next_state = cogroup_apply(
                partial(_update_partition, term_odds_bc, concentration),
                blocks,
                steps.state,
            )
            counts = _sum_topic_term_counts(steps.attempt(next_state), num_partitions)
            term_odds_bc.unpersist()
    blocks.unpersist()
    return _build_lda_model(spark, counts, concentration, seed)


def _distribute_round_robin(
    parts: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Assign batch slices to partitions round-robin, each tagged with its task's seed and its offset in non-zero entries."""
    partition_id = TaskContext.get().partitionId()
    entry_offset = 0
    chunks = (
        chunk
        for batch in batches
        for chunk in slice_by_element_count(batch, batch["slots"], ENTRIES_PER_PIECE)
    )
    for index, chunk in zip(count(partition_id), chunks):
        yield index % parts, chunk.replace_schema_metadata(
            {"seed": str(seed + partition_id), "before": str(entry_offset)}
        )
        entry_offset += np.count_nonzero(flat_values(chunk["values"]))


def _pack(terms: int, number: int, pieces: list) -> Iterator[tuple]:
    def to_sparse_block(batch: pa.RecordBatch) -> SparseBlock:
        metadata = {
            name.decode(): int(value) for name, value in batch.schema.metadata.items()
        }
        indices, values = batch.columns
        return SparseBlock(
            metadata,
            indices.value_lengths().to_numpy(),
            flat_values(indices),
            flat_values(values),
            terms,
        )

    yield number, list(map(to_sparse_block, deserialize_batches(pieces)))


def _start(topics: int, number: int, items: list) -> Iterator[tuple]:
    def draw_topic_weights(block: SparseBlock) -> np.ndarray:
        weights = np.ones((topics, len(block.values)))
        is_nonzero = block.values != 0
        draws = _java_random_doubles(
            block.fields["seed"],
            topics * block.fields["before"],
            topics * np.count_nonzero(is_nonzero),
        )
        weights[:, is_nonzero] = draws.reshape(-1, topics).T
        return weights

    (blocks,) = items
    yield number, _compute_expected_counts(blocks, map(draw_topic_weights, blocks))


def _update_partition(
    term_odds: Broadcast, concentration: float, number: int, items: list
) -> Iterator[tuple]:
    def compute_topic_weights(
        block: SparseBlock, block_counts: np.ndarray
    ) -> np.ndarray:
        doc_weights = (block_counts + (concentration - 1)).repeat(block.lengths, axis=1)
        return np.multiply(
            doc_weights, term_odds.value.take(block.columns, axis=1), out=doc_weights
        )

    blocks, (doc_topic_counts, _) = items
    yield number, _compute_expected_counts(
        blocks, map(compute_topic_weights, blocks, doc_topic_counts)
    )


def _compute_expected_counts(
    blocks: list[SparseBlock], topic_weights: Iterable[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Split each entry across topics in proportion to ``topic_weights``, then sum by document and by term."""
    by_document, by_term = [], None
    for block, entry_counts in zip(blocks, topic_weights):
        entry_counts *= block.values / entry_counts.sum(axis=0)
        by_document.append(
            np.add.reduceat(
                entry_counts, np.cumsum(block.lengths) - block.lengths, axis=1
            )
        )
        by_term = (
            np.zeros((len(entry_counts), block.width)) if by_term is None else by_term
        )
        # ``add.at`` is ten times slower on an array with an unpickled dtype than on a view with NumPy's built-in one.
        for term_totals, topic_entry_counts in zip(
            by_term, entry_counts.view(np.float64)
        ):
            np.add.at(term_totals, block.columns, topic_entry_counts)
    return by_document, by_term


def _sum_topic_term_counts(state: RDD, parts: int) -> np.ndarray:
    """Sum the topic-term counts across all partitions and collect them as a matrix with one row per topic."""
    by_topic = (
        state.values()
        .flatMap(lambda counts: enumerate(counts[1]))
        .reduceByKey(operator.add, parts)
    )
    totals = by_topic.collectAsMap()
    by_topic.cleanShuffleDependencies()
    return np.array([totals[topic] for topic in range(len(totals))])


def _java_random_doubles(seed: int, skip: int, size: int) -> np.ndarray:
    """Reproduce ``size`` doubles from ``java.util.Random`` for ``seed``, skipping the first ``skip``."""
    power = pow(_MULTIPLIER, 2 * skip, (_MULTIPLIER - 1) * _MODULUS)
    state = (
        power * (seed ^ _MULTIPLIER) + _INCREMENT * ((power - 1) // (_MULTIPLIER - 1))
    ) % _MODULUS
    powers = np.cumprod(np.full(2 * size, _MULTIPLIER, np.uint64))
    states = (powers * state + _INCREMENT * (np.cumsum(powers) - powers + 1)) & (
        _MODULUS - 1
    )
    return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53


def _build_lda_model(
    spark: SparkSession, counts: np.ndarray, concentration: float, seed: int
) -> LocalLDAModel:
    """Build a ``LocalLDAModel`` from counts. It has no public constructor, so write MLlib's saved format and load that."""
    path, (num_topics, vocab_size) = new_scratch_path(spark, "topics"), counts.shape
    priors = (
        Vectors.dense([concentration] * num_topics),
        _TERM_CONCENTRATION,
        GAMMA_SHAPE,
    )
    column_names = [
        "topicsMatrix",
        "docConcentration",
        "topicConcentration",
        "gammaShape",
    ]
    model_rdd = spark.sparkContext.parallelize(
        [(DenseMatrix(vocab_size, num_topics, counts.ravel()), *priors)], 1
    )
    spark.createDataFrame(model_rdd, column_names).withColumn(
        "vocabSize", F.lit(vocab_size)
    ).write.parquet(f"{path}/data")
    metadata = {
        "class": "org.apache.spark.ml.clustering.LocalLDAModel",
        "sparkVersion": spark.version,
        "uid": "topics",
    }
    params = {
        "timestamp": 0,
        "paramMap": {"k": num_topics, "seed": seed},
        "defaultParamMap": {},
    }
    StoragePath(spark, f"{path}/metadata/part-00000").create(
        json.dumps(metadata | params)
    )
    return LocalLDAModel.load(path)
