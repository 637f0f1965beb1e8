"""Variational inference of per-document topic mixtures for a fitted LDA model (Hoffman, Blei and Bach, 2010).

The initialization, update rule and convergence criterion match MLlib's ``transform``, so the mixtures are the same.
MLlib processes one document at a time; here each task vectorizes the updates over documents of similar length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexmill.plans.arrays import flat_values, from_matrix, slice_by_element_count

GAMMA_SHAPE = 100.0

_ENTRY_BATCH_SIZE = 200_000
_CONVERGENCE_TOLERANCE = 1e-3
_MIN_ODDS = 1e-100
# Removing converged documents copies the arrays, so wait until at most this fraction of the batch is still active.
_ACTIVE_FRACTION = 0.75
_DIGAMMA_SHIFT = 6
_DIGAMMA_SERIES = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
)


def infer_mixtures(
    spark: SparkSession, lda: LocalLDAModel, features_col: str
) -> Column:
    """Infer the topic mixture of each non-empty sparse vector in ``features_col``. All-zero vectors get a uniform one."""
    counts = lda.topicsMatrix().toArray().T
    prior = lda.estimatedDocConcentration().toArray()[:, None]
    with np.errstate(divide="ignore", over="ignore"):
        topic_term_weights = np.exp(
            _digamma(counts) - _digamma(counts.sum(axis=1, keepdims=True))
        )
    weights_bc = spark.sparkContext.broadcast(np.ascontiguousarray(topic_term_weights))
    initial_gamma = _start(spark, lda)

    @F.arrow_udf("array<double>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_element_count(
                batch, batch.field("indices"), _ENTRY_BATCH_SIZE
            ):
                yield from_matrix(
                    _infer_batch_mixtures(
                        chunk.field("indices"),
                        chunk.field("values"),
                        weights_bc.value,
                        prior,
                        initial_gamma,
                    )
                )

    return infer(F.unwrap_udt(features_col))


def _start(spark: SparkSession, lda: LocalLDAModel) -> np.ndarray:
    """Reproduce the initial gamma MLlib uses for every document. It uses the default seed, even if another is set."""
    seed = lda._java_obj.oldLocalModel().getSeed()
    seed_ints = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_ints[0], seed_ints[1] = np.array([seed], ">i8").view(">i4").tolist()
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_ints
    )
    rand_basis = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma_dist = getattr(spark._jvm, "breeze.stats.distributions.Gamma")(
        GAMMA_SHAPE, 1 / GAMMA_SHAPE, rand_basis
    )
    return np.array([[gamma_dist.sample()] for _ in range(lda.getK())])


def _infer_batch_mixtures(
    indices: pa.ListArray,
    values: pa.ListArray,
    topic_term_weights: np.ndarray,
    prior: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Return one mixture per document. Documents are bucketed by power-of-two length and padded within each bucket."""
    lengths = indices.value_lengths().to_numpy()
    term_ids = flat_values(indices)
    weights = flat_values(values)
    offsets = np.cumsum(lengths) - lengths
    buckets = np.ceil(np.log2(lengths.clip(1)))
    mixtures = np.full((len(lengths), len(prior)), 1 / len(prior))
    has_nonzero = (
        np.bincount(np.arange(len(lengths)).repeat(lengths), weights != 0, len(lengths))
        > 0
    )
    for bucket in np.unique(buckets[has_nonzero]):
        doc_indices = np.flatnonzero(has_nonzero & (buckets == bucket))
        positions = np.arange(lengths[doc_indices].max())[:, None]
        entry_indices = offsets[doc_indices] + np.minimum(
            positions, lengths[doc_indices] - 1
        )
        padded_weights = np.where(
            positions < lengths[doc_indices], weights[entry_indices], 0
        )
        gamma = _iterate_until_converged(
            topic_term_weights.take(term_ids[entry_indices], axis=1),
            padded_weights,
            prior,
            initial_gamma,
        )
        mixtures[doc_indices] = (gamma / gamma.sum(axis=0)).T
    return mixtures


def _iterate_until_converged(
    topic_weights: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Return each document's topic counts (gamma) when they first converge. The axes are topic, entry and document."""
    gamma = initial_gamma.repeat(weights.shape[1], axis=1)
    doc_indices = np.arange(weights.shape[1])
    final_gamma, active = np.empty_like(gamma), np.ones(len(doc_indices), bool)
    while len(doc_indices):
        doc_weights = np.exp(_digamma(gamma) - _digamma(gamma.sum(axis=0)))
        scaled_weights = weights / (
            np.einsum("ted,td->ed", topic_weights, doc_weights) + _MIN_ODDS
        )
        gamma, prev_gamma = (
            doc_weights * np.einsum("ted,ed->td", topic_weights, scaled_weights)
            + prior,
            gamma,
        )
        converged = active & ~(
            np.abs(gamma - prev_gamma).mean(axis=0) > _CONVERGENCE_TOLERANCE
        )
        final_gamma[:, doc_indices[converged]] = gamma[:, converged]
        active &= ~converged
        if np.count_nonzero(active) <= _ACTIVE_FRACTION * len(active):
            arrays = topic_weights, weights, gamma, doc_indices, active
            topic_weights, weights, gamma, doc_indices, active = [
                array.compress(active, axis=-1) for array in arrays
            ]
    return final_gamma


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma by its asymptotic series, shifting ``x`` to where the series is accurate to 13 digits."""
    shifted = x + _DIGAMMA_SHIFT
    result = np.log(shifted) - 0.5 / shifted
    inverse_square = 1 / (shifted * shifted)
    series = np.zeros_like(x)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_square
    for step in range(_DIGAMMA_SHIFT):
        result -= 1 / (x + step)
    return result + series
