"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Spherical k-means fits
several centroids per language, so different scripts, dialects and registers are not averaged together.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import typed_literal
from lexmill.llm.code_points import build_character_class_mask, to_lowercase_code_points
from lexmill.llm.rows import annotate, values
from lexmill.llm.samples import take_within_budget
from lexmill.plans.arrays import from_matrix, to_matrix
from lexmill.plans.staging import checkpoint

UNDETERMINED_LANGUAGE = "und"
# Each centroid takes 256 KB, so this caps the model size at 256 MB.
MAX_CENTROIDS = 1024

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_CHARACTER_MASK = build_character_class_mask(r"[\p{L}\p{M}]")
_MAX_CLUSTERING_STEPS = 50

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the IDF of each hash bucket, unit-length centroids (one per column) and their languages."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def identify(
        self, docs: DataFrame, text: str = "text", *, max_distance: float = 0.85
    ) -> DataFrame:
        """Add the columns ``lang_pred``, ``score``, ``distance`` and ``rejected``, computed from each full text.

        ``score`` is the cosine similarity to the nearest centroid, with ties broken by language name. Short texts
        have too few n-grams to come close to any centroid, so ``distance`` is ``1 - score / max_score``, where
        ``max_score`` is the highest similarity achievable with that many n-grams. Texts beyond ``max_distance`` are
        rejected, but ``lang_pred`` still holds the nearest language.

        Texts that are null or contain no letters are labeled ``und`` with score 0 and rejected. A model with no
        languages labels every text ``und`` but rejects only those same texts. Empty input gives empty output. Memory
        use is about 50 bytes per character of text.
        """
        output_schema = (
            "lang_pred string, score double, distance double, rejected boolean"
        )
        return annotate(
            docs,
            text,
            lambda: partial(self._judge, self._reach(), max_distance),
            output_schema,
        )

    def _reach(self) -> np.ndarray:
        """Return each centroid's maximum cosine similarity to a vector with 1, 2, ... nonzero buckets."""
        sorted_squares = np.sort(np.square(self.centroids.T, order="C"), axis=1)
        return np.sqrt(np.cumsum(sorted_squares[:, ::-1], axis=1))

    def _judge(
        self, max_scores: np.ndarray, max_distance: float, text: str | None
    ) -> tuple[str, float, float, bool]:
        buckets, weights = _normalized_tfidf_vector(text, self.idf)
        if not len(buckets) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, 1.0, not len(buckets)
        similarities = weights @ self.centroids.take(buckets, axis=0)
        nearest = similarities.argmax()
        score = min(1.0, float(similarities[nearest]))
        distance = max(0.0, 1 - score / float(max_scores[nearest, len(buckets) - 1]))
        return self.languages[nearest], score, distance, distance > max_distance


def fit_language_identifier(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    *,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    bytes_per_language: int = 32 * 2**20,
) -> LanguageIdentifier:
    """Fit a model on the rows that have a language label and at least one letter. There may be no such rows.

    Document frequencies are computed over all of these rows. Each language is then clustered in its own task, on at
    most ``examples_per_language`` distinct, untruncated texts sampled by text hash. Sampling stops early after the
    text that brings the sample to ``bytes_per_language``.
    """
    labeled = docs.select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("language")
    )
    labeled = labeled.where(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed = labeled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    grouped = hashed.groupBy("language", "draw")
    text_stats = checkpoint(
        grouped.agg(
            F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("bytes")
        )
    )
    aggregations = (
        F.sum("rows").alias("rows"),
        F.count("*").alias("texts"),
        F.min("draw").alias("least"),
    )
    language_stats = (
        text_stats.groupBy("language").agg(*aggregations).take(MAX_CENTROIDS + 1)
    )
    if len(language_stats) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"A model holds at most {MAX_CENTROIDS} centroids; use fewer languages or fewer for each."
        )
    idf = _compute_idf(
        labeled.select("text"), sum(stats.rows for stats in language_stats)
    )

    def fit_centroids(examples: pa.Table) -> pa.Table:
        texts = examples.sort_by([("draw", "ascending"), ("text", "ascending")])[
            "text"
        ][:examples_per_language]
        language_centroids = _spherical_k_means(
            [_normalized_tfidf_vector(item.as_py(), idf) for item in texts],
            centroids_per_language,
        )
        return pa.table(
            {
                "language": examples["language"][: len(language_centroids)],
                "centroid": from_matrix(language_centroids),
            }
        )

    sample_fractions = {
        stats.language: max(examples_per_language / stats.texts, stats.least)
        for stats in language_stats
    }
    within_budget = take_within_budget(
        text_stats.where(_is_within_sample_cutoff(sample_fractions)),
        "language",
        ["draw"],
        "bytes",
        bytes_per_language,
    )
    sample = hashed.where(
        _is_within_sample_cutoff(
            dict(within_budget.groupBy("language").max("draw").collect())
        )
    ).distinct()
    centroids_df = sample.groupBy("language").applyInArrow(
        fit_centroids, "language string, centroid array<float>"
    )
    table = centroids_df.toArrow().sort_by("language")
    centroids = np.ascontiguousarray(to_matrix(table["centroid"], _NUM_BUCKETS).T)
    return LanguageIdentifier(idf, centroids, table["language"].to_pylist())


def _is_within_sample_cutoff(cutoffs: dict[str, float]) -> Column:
    return (
        F.col("draw")
        <= typed_literal(cutoffs, "map<string, double>")[F.col("language")]
    )


def _compute_idf(texts: DataFrame, num_documents: int) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_BUCKETS, np.int64)
        for text in values(batches):
            counts[_count_hashed_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(
        count_document_frequencies, "bucket long, documents long"
    )
    table = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.zeros(_NUM_BUCKETS)
    doc_frequencies[table["bucket"].to_numpy()] = table["documents"].to_numpy()
    return (np.log((1 + num_documents) / (1 + doc_frequencies)) + 1).astype(np.float32)


def _count_hashed_ngrams(text: str | None) -> SparseVector:
    """Return the hash buckets and counts of the character n-grams in a text's lowercased, space-padded words."""
    code_points = to_lowercase_code_points(
        text if any(map(str.isalpha, text or "")) else None
    )
    is_word_char = _WORD_CHARACTER_MASK.take(code_points)
    normalized = np.maximum(code_points * is_word_char, ord(" "))[
        np.append(True, is_word_char[1:] | is_word_char[:-1])
    ]
    hashes = [normalized * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ normalized[length:]) * _HASH_MULTIPLIER)
    # Drop the space unigram: it occurs in every language, so it would make any text look similar to all of them.
    hashes[0] = hashes[0][normalized != ord(" ")]
    return np.unique(np.concatenate(hashes) >> (32 - _BUCKET_BITS), return_counts=True)


def _normalized_tfidf_vector(text: str | None, idf: np.ndarray) -> SparseVector:
    buckets, counts = _count_hashed_ngrams(text)
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(buckets)
    return buckets, weights / (np.linalg.norm(weights) or 1)


def _spherical_k_means(vectors: list[SparseVector], k: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids, one per row, starting from a round-robin cluster assignment."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_MAX_CLUSTERING_STEPS):
        sums = np.zeros((assignments.max() + 1, _NUM_BUCKETS), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            sums[cluster][buckets] += weights
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
        centroids_by_bucket = np.ascontiguousarray(centroids.T)
        nearest = [
            (weights @ centroids_by_bucket.take(buckets, axis=0)).argmax()
            for buckets, weights in vectors
        ]
        if np.array_equal(nearest, assignments):
            break
        assignments = np.unique(nearest, return_inverse=True)[1]
    return centroids
