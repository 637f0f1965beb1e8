"""Tests that sampled text reflects the corpus, n-gram counts and temperature under every execution strategy."""

from collections import Counter
from functools import partial
from itertools import chain
from math import log
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from lexmill.jobs import language
from lexmill.operators.generation import Sampler
from lexmill.operators.language_models import CHARACTER
from lexmill.plans.lookups import BROADCAST_SETTING
from lexmill.plans.staging import measure
from tests.support import (
    assert_same_rows,
    read,
    recorded_plans,
    rows,
    override_tables,
    words_and_marks,
    get_output_path,
    read_output_csv,
)


@pytest.mark.parametrize(
    ("job", "split", "separator", "order", "length"),
    [
        (language.generate_characters, list, "", 4, 1000),
        (language.generate_words, words_and_marks, " ", 2, 25),
    ],
    ids=["characters", "words"],
)
def test_generated_text_contains_only_corpus_ngrams(
    spark, data_dir, job, split, separator, order, length
):
    def extract_ngrams(symbols):
        return set(zip(*(symbols[start:] for start in range(order + 1))))

    corpus_ngrams = set().union(
        *(
            extract_ngrams(["~"] * order + split(file["content"]))
            for file in read(data_dir, "text_files")
        )
    )
    histories = {ngram[:-1] for ngram in corpus_ngrams}
    prompts = {
        prompt["prompt_id"]: prompt["prompt"] or ""
        for prompt in read(data_dir, "prompts")
    }
    result = rows(job(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(prompts)
    for prompt_id, start_history, generated in result:
        context = (["~"] * order + split(prompts[prompt_id]))[-order:]
        sampled = split(generated)
        assert (start_history, generated) == (
            separator.join(context),
            separator.join(sampled),
        )
        assert extract_ngrams(context + sampled) <= corpus_ngrams
        assert (
            len(sampled) == length
            or tuple((context + sampled)[-order:]) not in histories
        )


@pytest.mark.parametrize("job", [language.generate_characters, language.generate_words])
def test_model_too_large_to_broadcast_generates_same_text(
    spark, edge_dir, request, job
):
    expected = rows(job(spark, edge_dir, length=3))
    request.getfixturevalue("no_broadcast")
    assert_same_rows(job(spark, edge_dir, length=3), expected)


def test_partially_broadcast_model_needs_far_fewer_joins_than_symbols(spark):
    common_transitions = [
        (history, symbol, 1000) for history in "~ab" for symbol in "ab"
    ]
    rare_transitions = [
        edge
        for code in range(0x100, 0x110)
        for edge in (("a", chr(code), 1), (chr(code), "b", 1))
    ]
    model = spark.createDataFrame(
        common_transitions + rare_transitions, "history string, next string, n bigint"
    )

    def generate():
        prompts = spark.range(5).withColumn("prompt", F.lit(""))
        return rows(
            Sampler(CHARACTER, 1, 1000, 0).generate(
                model, prompts, "id", "prompt", F.lit(1.0)
            )
        )

    expected = generate()
    assert all(len(text) == 1000 for *_, text in expected) and not all(
        text.isascii() for *_, text in expected
    )
    spark.conf.set(BROADCAST_SETTING, str(measure(model).bytes - 1))
    try:
        with recorded_plans() as plans:
            assert_same_rows(generate(), expected)
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    assert 0 < sum("_draw_from_tiers" in plan for plan in plans) < 20


@pytest.mark.parametrize(
    "train, use",
    [
        (
            partial(language.char_language_model, order=3),
            partial(language.generate_characters, length=20),
        ),
        (partial(language.word_language_model, order=3), language.generate_words),
    ],
)
def test_saved_model_generates_text_without_corpus(
    spark, edge_dir, tmp_path, train, use
):
    train(spark, edge_dir, output_dir=str(tmp_path))
    no_corpus_dir = override_tables(edge_dir, tmp_path / "data", text_files=[])
    model_path = str(get_output_path(spark, tmp_path, "model"))
    assert_same_rows(
        use(spark, no_corpus_dir, saved_model=model_path),
        rows(use(spark, edge_dir, order=3)),
    )


def reference_losses(
    training: list[list[str]], held_out: dict[int, list[str]]
) -> list[tuple]:
    """Compute the cross-entropy of each held-out file under add-one, add-k and interpolated smoothing.

    In n-gram keys, 0 is the start symbol, 1 is the unknown token and None is a wildcard.
    """
    vocab = {token for token, n in Counter(chain(*training)).items() if n >= 2}
    counts = Counter()
    vocab_size = len(vocab) + 1
    losses = []

    def extract_trigrams(tokens):
        padded = [0, 0, *(token if token in vocab else 1 for token in tokens)]
        return list(zip(padded, padded[1:], padded[2:]))

    def get_counts_and_keys(a, b, c):
        pairs = [
            ((a, b, c), (a, b, None)),
            ((None, b, c), (None, b, None)),
            ((None, None, c), (None, None, None)),
        ]
        return [(counts[ngram], counts[history]) for ngram, history in pairs], chain(
            *pairs
        )

    for trigram in chain(*map(extract_trigrams, training)):
        counts.update(get_counts_and_keys(*trigram)[1])
    for file_id, tokens in held_out.items():
        probabilities = []
        for (abc, ab), (bc, b), (c, total) in (
            get_counts_and_keys(*trigram)[0] for trigram in extract_trigrams(tokens)
        ):
            interpolated = fmean(
                num / denom
                for num, denom in ((abc, ab), (bc, b), (c + 1, total + vocab_size))
                if denom
            )
            probabilities.append(
                (
                    (abc + 1) / (ab + vocab_size),
                    (abc + 0.01) / (ab + 0.01 * vocab_size),
                    interpolated,
                )
            )
        for method, token_probs in zip(
            ("add_one", "add_k", "interpolated"), zip(*probabilities)
        ):
            losses.append(
                (
                    file_id,
                    method,
                    len(tokens),
                    sum(t not in vocab for t in tokens),
                    -fmean(map(log, token_probs)),
                )
            )
    return losses


def test_saved_trigram_model_smoothing_matches_reference(spark, edge_dir, tmp_path):
    files = sorted(
        (file["file_id"], words_and_marks(file["content"]))
        for file in read(edge_dir, "text_files")
    )
    training = [tokens for _, tokens in files[: len(files) * 4 // 5]]
    held_out = dict(files[len(files) * 4 // 5 :])
    result = language.evaluate_saved_language_model(
        spark, edge_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(result, reference_losses(training, held_out))
    assert len(read_output_csv(spark, tmp_path, "smoothings")) == 3

    texts = {1: "<s> <unk> ~ neverseen", 2: "", 3: "the"}
    new_files = [
        {"file_id": file_id, "path": str(file_id), "content": text}
        for file_id, text in texts.items()
    ]
    new_dir = override_tables(edge_dir, tmp_path / "new", text_files=new_files)
    model_path = str(get_output_path(spark, tmp_path, "model"))
    expected = reference_losses(
        training, {file_id: words_and_marks(text) for file_id, text in texts.items()}
    )
    assert_same_rows(
        language.evaluate_saved_language_model(spark, new_dir, saved_model=model_path),
        expected,
    )
    continuations = [
        row.generated.split()
        for row in language.continue_prompts(
            spark, new_dir, saved_model=model_path
        ).collect()
    ]
    assert max(map(len, continuations)) == 25 and set(chain(*continuations)) <= {
        "<unk>",
        *chain(*training),
    }


def test_generation_depends_on_seed_but_not_row_order(spark, edge_dir, tmp_path):
    result = rows(language.generate_characters(spark, edge_dir, length=50))
    reordered_dir = override_tables(
        edge_dir,
        tmp_path,
        **{table: read(edge_dir, table)[::-1] for table in ("prompts", "text_files")}
    )
    assert_same_rows(
        language.generate_characters(spark, reordered_dir, length=50), result
    )
    assert set(
        rows(language.generate_characters(spark, edge_dir, length=50, seed=1))
    ) != set(result)


@pytest.mark.parametrize("temperature", [0.5, 1.0, 2.0])
def test_sample_frequencies_match_temperature_scaled_counts(spark, temperature):
    counts = {"a": 8, "b": 2, "c": 2, "d": 1}
    transitions = [
        (history, symbol, n) for history in "~abcd" for symbol, n in counts.items()
    ]
    model = spark.createDataFrame(transitions, "history string, next string, n bigint")
    prompts = spark.range(400).withColumn("prompt", F.lit(""))
    texts = [
        row[2]
        for row in rows(
            Sampler(CHARACTER, 1, 100, 0).generate(
                model, prompts, "id", "prompt", F.lit(temperature)
            )
        )
    ]
    sample_counts = Counter("".join(texts))
    weights = {symbol: n ** (1 / temperature) for symbol, n in counts.items()}
    for symbol, weight in weights.items():
        assert sample_counts[symbol] / sample_counts.total() == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )
    assert len(set(texts)) == len(texts)


def test_plan_size_estimate_stays_bounded_across_iterative_joins(spark, no_broadcast):
    model = spark.createDataFrame(
        [("~", "a", 1), ("a", "a", 1)], "history string, next string, n bigint"
    )
    prompts = spark.range(2).withColumn("prompt", F.lit(""))
    generated_df = Sampler(CHARACTER, 1, 3, 0).generate(
        model, prompts, "id", "prompt", F.lit(1.0)
    )
    assert_same_rows(generated_df, [(0, "~", "aaa"), (1, "~", "aaa")])
    assert (
        int(
            str(
                generated_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            )
        )
        < 2**20
    )
