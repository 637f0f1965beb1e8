"""Toxicity scoring with a factorization machine over hashed terms (Rendle 2010).

Each term has a weight and a small vector of latent factors. A text's log-odds are the sum of a bias, the weights of its
distinct terms, and the dot products of their factors for every pair of terms. This captures interactions between terms
that are harmless alone but toxic together, such as an insult and the name of a group.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.code_points import build_character_class_mask, to_lowercase_code_points
from lexmill.llm.factorization_machine import (
    Examples,
    FactorizationMachine,
    fit_factorization_machine,
    sigmoid,
)
from lexmill.llm.rows import annotate
from lexmill.llm.samples import take_within_budget
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import checkpoint

_WORD_CHAR_CLASS = build_character_class_mask(r"\w")
_POSITION_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=64, dtype=np.uint64
)
_PREFIX_LENGTHS = (4, 5, 6)

# Collect from many small partitions: small task results are streamed, while one large result is buffered several times.
_COLLECT_PARTITIONS = 128


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over 32-bit hashes. Only parameters for ``terms`` are stored; all others are 0."""

    terms: pd.Index
    machine: FactorizationMachine

    def score(
        self, docs: DataFrame, text: str = "text", *, threshold: float = 0.7
    ) -> DataFrame:
        """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= threshold``.

        A text that is null, empty or has no known terms is scored on the bias alone. Identical texts get identical
        scores, and empty input produces empty output. Scoring uses about 50 bytes of memory per character.
        """
        return annotate(
            docs,
            text,
            lambda: partial(self._judge, threshold),
            "score double, predicted int",
        )

    def _judge(self, threshold: float, text: str | None) -> tuple[float, int]:
        term_indices = _known(self.terms, _hash_terms(text))
        margins, *_ = self.machine.margins(term_indices, np.array([len(term_indices)]))
        score = float(sigmoid(margins[0]))
        return score, int(score >= threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    label: str = "toxic",
    *,
    examples_per_class: int = 10_000,
    terms_per_class: int = 10_000_000,
    rank: int = 4,
    max_epochs: int = 50,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labeled 0 or 1 in ``labels``. Conflicting labels resolve to 1.

    Training uses the full text of at most ``examples_per_class`` documents per class, sampled by ID hash, with
    identical texts deduplicated. Sampling stops earlier for a class once its per-text distinct term counts sum to
    ``terms_per_class`` (four bytes per term). The bias is then corrected for the unequal sampling rates.

    All terms in the sample are trained on, in full epochs. Regularization and the number of epochs are tuned on a 20%
    validation split of the sample. Training stops when two epochs reduce the mean validation log loss by less than
    0.001, or after ``max_epochs``.

    If either class has no examples, every text is scored with the smoothed fraction of toxic examples, which is 0.5
    when there are no examples at all.
    """
    doc_labels = labels.where(F.col(label).cast("int").isin(0, 1)).groupBy(
        F.col(id_column).alias("id")
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    doc_labels = doc_labels.agg(F.max(F.col(label).cast("int")).alias("label")).join(
        texts.select("id"), "id", "semi"
    )
    class_sizes = dict(doc_labels.groupBy("label").count().collect())
    examples, is_toxic, sample_sizes = _collect_sample(
        _sample_examples(texts, doc_labels, examples_per_class, terms_per_class)
    )

    if is_toxic.all() or not is_toxic.any():
        bias = np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 1))
        return ToxicityModel(
            pd.Index([], np.int32),
            FactorizationMachine(
                np.zeros(0, bool), np.zeros(0), np.zeros((rank, 0)), bias
            ),
        )
    terms = pd.Index(pd.unique(np.concatenate(examples)))
    examples = Examples(
        [_known(terms, example) for example in examples], is_toxic, len(terms)
    )
    machine = fit_factorization_machine(examples, rank, max_epochs)
    clean_sample_rate, toxic_sample_rate = (
        sample_sizes[value] / class_sizes[value] for value in (0, 1)
    )
    machine.bias += np.log(clean_sample_rate / toxic_sample_rate)
    return ToxicityModel(terms, machine)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, examples_per_class: int, terms_per_class: int
) -> DataFrame:
    """Return the sample's ``digest``, ``label`` and hashed ``terms``. IDs are sampled first to avoid shuffling text."""
    clean, toxic = (
        labels.where(F.col("label") == value)
        .orderBy(F.xxhash64("id"))
        .limit(examples_per_class)
        for value in (0, 1)
    )
    sampled = texts.join(F.broadcast(clean.union(toxic)), "id").withColumn(
        "digest", F.xxhash64("text", "label")
    )
    hashed = annotate(
        sampled, "text", lambda: lambda text: (_hash_terms(text),), "terms array<int>"
    )
    # Keep one text per ID so the sample limit holds even if documents have duplicate IDs.
    deduplicated = checkpoint(top_per_group(hashed.drop("text"), ["id"], ["digest"], 1))
    sizes = deduplicated.select("id", "label", F.array_size("terms").alias("size"))
    ids_within_budget = take_within_budget(
        sizes, "label", [F.xxhash64("id")], "size", terms_per_class
    ).select("id")
    return deduplicated.join(F.broadcast(ids_within_budget), "id", "semi").select(
        "digest", "label", "terms"
    )


def _collect_sample(
    sample: DataFrame,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Collect the terms and toxicity flag of each distinct text, and the number of sampled documents per class."""
    table = sample.repartition(_COLLECT_PARTITIONS).toArrow()
    _, unique_indices = np.unique(table["digest"].to_numpy(), return_index=True)
    examples = [terms.values.to_numpy() for terms in table["terms"]]
    labels = table["label"].to_numpy()
    return (
        [examples[i] for i in unique_indices],
        labels[unique_indices] == 1,
        np.bincount(labels, minlength=2),
    )


def _hash_terms(text: str | None) -> np.ndarray:
    """Return the distinct hashes of a text's lowercased words and of their prefixes, which inflected forms share."""
    code_points = to_lowercase_code_points(text)
    is_word_char = _WORD_CHAR_CLASS.take(code_points)
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    lengths = boundaries[1::2] - boundaries[::2]
    word_chars = code_points[is_word_char]
    starts = lengths.cumsum() - lengths
    # A term's hash is the sum of its code points, each multiplied by a random constant for its position in the word.
    positions = np.arange(len(word_chars)) - starts.repeat(lengths)
    sums = np.append(
        np.uint64(0),
        word_chars * _POSITION_MULTIPLIERS.take(positions % len(_POSITION_MULTIPLIERS)),
    ).cumsum()
    hashes = [~(sums[starts + lengths] - sums[starts])]
    for prefix_length in _PREFIX_LENGTHS:
        prefix_starts = starts[lengths >= prefix_length]
        hashes.append(sums[prefix_starts + prefix_length] - sums[prefix_starts])
    return np.unique_counts((np.concatenate(hashes) >> 32).astype(np.int32)).values


def _known(terms: pd.Index, hashes: np.ndarray) -> np.ndarray:
    indices = terms.get_indexer(hashes)
    return indices[indices >= 0].astype(np.int32)
