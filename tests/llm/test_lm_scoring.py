import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lexmill.llm import jobs, ppm
from lexmill.llm.counting import compute_partial_counts
from lexmill.llm.ppm import fit_partial_match_model
from lexmill.llm.word_baseline import fit_word_baseline
from lexmill.plans.lookups import BROADCAST_SETTING
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    PLAIN_TEXT,
    assert_preserves_other_columns,
)
from tests.support import assert_same_rows, read, rows

TRAINING_TEXTS = [
    "abracadabra",
    "Abracadabra alakazam",
    "",
    None,
    PLAIN_TEXT,
    PLAIN_TEXT,
    "Straße 東京",
]
SCORING_TEXTS = [
    "abracadabra",
    "cadabrax",
    "THE GULLS leave",
    "zq\x00🙂",
    "",
    None,
    "cadabrax",
]


class ReferencePPMModel:
    """Textbook PPM implementation that applies symbol exclusion on each escape to a shorter context."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.counts[context[start:]][byte] += 1

    def steps(self, text):
        data = b"\xfe" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (self.counts.get(context[start:]) for start in range(self.order + 1))
        ):
            total = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            if byte in symbol_counts:
                return escape_prob * symbol_counts[byte] / total
            escape_prob, excluded = escape_prob * len(
                symbol_counts
            ) / total, excluded | set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def reference_unigram_scores(training, texts) -> list[tuple]:
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]

    counts = Counter(token for text in training for token in tokenize(text))
    total = counts.total()
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs),
        )
        for freqs in ([counts[token] for token in tokenize(text)] for text in texts)
    ]


def frame(spark, texts):
    return spark.createDataFrame(
        [(i % 5, text) for i, text in enumerate(texts)], "doc_id long, text string"
    )


def assert_scores_match(spark, training, order: int) -> None:
    reference = ReferencePPMModel(training, order)
    scored_df = fit_partial_match_model(frame(spark, training), order=order).score(
        frame(spark, SCORING_TEXTS)
    )
    expected = [
        (
            text,
            reference.score(text),
            -reference.score(text) / math.log10(2) / len(reference.steps(text)),
        )
        for text in SCORING_TEXTS
    ]
    assert_same_rows(scored_df.drop("doc_id"), expected)


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePPMModel(TRAINING_TEXTS, 2)
    for context in (b"ra", b"za", b"??"):
        assert sum(
            reference.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_escape_with_exclusion_matches_hand_computed_score(spark):
    # Counts by context after training on "aab": BOS -> a; a -> a, b; b -> EOS; order 0 -> a twice, b and EOS once.
    model = fit_partial_match_model(frame(spark, ["aab"]), order=1)
    escape_then_b_prob = 1 / 2 * 1 / (2 + 3)
    eos_prob = 1 / 2
    assert model.score(frame(spark, ["b"])).first().score == pytest.approx(
        math.log10(escape_then_b_prob * eos_prob)
    )


@pytest.mark.parametrize(
    "training, order",
    [(TRAINING_TEXTS, 0), (TRAINING_TEXTS, 4), (TRAINING_TEXTS, 6), ([], 2)],
)
def test_scores_match_reference_ppm(spark, training, order):
    assert_scores_match(spark, training, order)


def test_scores_match_when_trie_is_too_large_to_broadcast(spark, no_broadcast):
    assert_scores_match(spark, TRAINING_TEXTS, 2)


def test_large_trie_joins_only_rare_leaves(spark, no_broadcast, awkward_docs):
    training = ["abracadabra"] * 50 + TRAINING_TEXTS
    model = fit_partial_match_model(frame(spark, training), order=2)
    reference = ReferencePPMModel(training, 2)
    spark.conf.set(BROADCAST_SETTING, model.trie.bytes // 8)
    coder = model._frequent_coder()()
    assert len(coder("abracadabra")[2]) == 0 < len(coder(PLAIN_TEXT)[2])
    result = model.score(awkward_docs)
    assert_preserves_other_columns(result, "score")
    assert_same_rows(
        result.select("doc_id", "score"),
        [(doc_id, reference.score(text)) for doc_id, text in EDGE_CASE_TEXTS],
    )


def test_bounded_buffers_preserve_counts_and_scores(spark, monkeypatch):
    totals = Counter()
    for batch in compute_partial_counts(
        (pa.array(word) for word in PLAIN_TEXT.split()), "letter", most_values=8
    ):
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == Counter(PLAIN_TEXT.replace(" ", ""))
    monkeypatch.setattr(ppm, "_BYTES_AT_ONCE", 7)
    assert_scores_match(spark, TRAINING_TEXTS, 3)


@pytest.mark.parametrize(
    "training, frequent_words", [(TRAINING_TEXTS, 0), (TRAINING_TEXTS, 2), ([], 2)]
)
def test_rare_words_are_counted_exactly(spark, no_broadcast, training, frequent_words):
    scored_df = fit_word_baseline(frame(spark, training)).score(
        frame(spark, SCORING_TEXTS), frequent_words=frequent_words
    )
    assert_same_rows(
        scored_df.drop("doc_id"), reference_unigram_scores(training, SCORING_TEXTS)
    )


def test_job_fits_on_training_fold_only(spark, sample_dir):
    texts = dict(
        sorted((doc["doc_id"], doc["text"]) for doc in read(sample_dir, "documents"))
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    training = [text for doc_id, text in texts.items() if not is_held_out[doc_id]]
    result = sorted(rows(jobs.score_predictability(spark, sample_dir)))
    expected = [
        (*fold, *baseline)
        for fold, baseline in zip(
            is_held_out.items(), reference_unigram_scores(training, texts.values())
        )
    ]
    assert_same_rows([row[:6] for row in result], expected)
    reference = ReferencePPMModel(training, 4)
    assert [row[6] for row in result[:60]] == pytest.approx(
        [reference.score(texts[row[0]]) for row in result[:60]]
    )


def test_edge_case_rows_and_empty_tables(awkward_docs, no_docs):
    model = fit_partial_match_model(awkward_docs)
    baseline = fit_word_baseline(awkward_docs)
    result = baseline.score(model.score(awkward_docs), frequent_words=100)
    assert_preserves_other_columns(result, "score")
    texts = [text for _, text in EDGE_CASE_TEXTS]
    assert_same_rows(
        result.select("n_tokens", "n_known", "train_tokens", "base_score"),
        reference_unigram_scores(texts, texts),
    )
    assert all(-math.inf < row.score < 0 for row in result.collect())
    assert baseline.score(model.score(no_docs)).collect() == []
