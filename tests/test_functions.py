"""Unit tests for column functions."""

import itertools
import random
import re
import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from lexmill.functions import annotations, cleaning, presets, tokens
from lexmill.functions.characters import (
    NON_WHITESPACE_RUNS,
    SENTENCES,
    WORDS,
    WORDS_AND_PUNCTUATION,
)
from lexmill.functions.randomness import normal, uniform
from tests.support import rows

RULES = presets.CleaningRules(
    contractions={"can't": "can not", "n't": " not"}, replacements={"colour": "color"}
)
PRICE_TEXT = "I can't pay 250 for colour TVs!"


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows(df.select(function(F.col("value"))))]


CLEANING_CASES = {
    "plain": (
        presets.plain_words,
        'Gate_7: Ann\'s "late" again?!',
        "gate_7 anns late again",
    ),
    "markup": (cleaning.strip_markup, "a<br />b < c\n> d", "a b < c\n> d"),
    "fold": (cleaning.fold_ascii, "é ß ﬁ", "e  fi"),
    "strip": (cleaning.strip, "  a \t b\n　", "a \t b"),
    "mask": (cleaning.mask_numbers, "7 42 365 2019 1234567", "7 ## ### #### #####"),
    "numbers": (cleaning.space_numbers, "a12b", "a 12 b"),
    "digits": (cleaning.space_digits, "a12b", "a 1  2 b"),
    "no numbers": (cleaning.blank_numbers, "a1٢b", "a b"),
    "glued": (
        lambda text: cleaning.pad_matches_with_spaces(text, "[Ww]hat", "how"),
        "Whatshow",
        " What s how ",
    ),
    "url": (cleaning.shorten_urls, "see https://www.example.com/a", "see www.com/a"),
    "in turn": (
        partial(cleaning.rewrite_in_turn, rules={"a": "b", "b": "c"}),
        "ab",
        "cc",
    ),
    "once": (
        partial(cleaning.rewrite_once, rules={"a": "b", "b": "c"}),
        "ab\n",
        "bc\n",
    ),
    "first listed": (
        partial(cleaning.rewrite_once, rules={"c+": "$1", "c++": "\\"}),
        "c++",
        "$1+",
    ),
    "longest": (
        partial(
            cleaning.rewrite_once, rules={"c+": "$1", "c++": "\\"}, longest_first=True
        ),
        "c++",
        "\\",
    ),
    "no rules": (partial(cleaning.rewrite_once, rules={}), "ab", "ab"),
    "social": (
        partial(presets.social, stop_words=["är", "och", "på"]),
        "Tåget är  sent. Och kallt på perrongen! http:/example.com pic.made_up",
        "tåget sent kallt perrongen example",
    ),
    "spaced": (
        partial(presets.spaced, rules=RULES),
        PRICE_TEXT,
        "I can ' t pay # # # for color TVs !",
    ),
    "stripped": (
        partial(presets.stripped, rules=RULES),
        PRICE_TEXT,
        "I can not pay for color TVs",
    ),
    "embeddings": (
        partial(presets.for_embeddings, rules=RULES, numbers=False),
        PRICE_TEXT,
        "I can not pay for color TVs !",
    ),
    "tokenizing": (
        lambda text: presets.for_tokenizing(presets.separated(text, RULES)),
        PRICE_TEXT,
        "i can not pay for colour tvs !",
    ),
}


@pytest.mark.parametrize("case", CLEANING_CASES)
def test_cleaning_rewrites_text_and_preserves_null_and_empty(spark, case):
    function, text, expected = CLEANING_CASES[case]
    assert apply_column_function(spark, function, [text, None, ""]) == [
        expected,
        None,
        "",
    ]


def test_url_and_markup_cleaning_match_reference_regexes(spark):
    fragments = ["http", "s", "://", "a", "å𝔞", ".", "/", " ", "\n", "<", ">"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=14)) for seed in range(3000)
    ]
    assert apply_column_function(spark, cleaning.shorten_urls, texts) == [
        re.sub(r"https?.*?(\w+)\.\w+(/\s)?", r"\1", t) for t in texts
    ]
    assert apply_column_function(spark, cleaning.strip_markup, texts) == [
        re.sub("<.+?>", " ", text) for text in texts
    ]


def test_ngrams_handle_short_and_null_input(spark):
    values = [["a", "b", "c"], ["a"], [], None]
    ngrams = apply_column_function(
        spark, lambda words: tokens.word_ngrams(words, 2, 3), values, "array<string>"
    )
    assert ngrams == [["a b", "b c", "a b c"], [], [], None]
    trigrams = apply_column_function(
        spark, tokens.char_ngrams, [["talking", "to", "𝔞𝔟𝔞𝔟"]], "array<string>"
    )
    assert trigrams == [["tal", "alk", "lki", "kin", "ing", "𝔞𝔟𝔞", "𝔟𝔞𝔟"]]


def test_analyzer_distinguishes_character_ngrams_from_words(spark):
    analyzer = tokens.Analyzer(stop_words=["of"], longest_ngram=2, char_ngram=3)
    assert apply_column_function(spark, analyzer, ["Cat of cats", None]) == [
        ["cat", "cats", "cat cats", " cat", " cat", " ats"],
        None,
    ]


def test_tally_computes_term_frequencies_per_row(spark):
    term_counts = apply_column_function(
        spark, tokens.tally, [["b", "a", "b"], [], None], "array<string>"
    )
    assert term_counts == [[{"term": "a", "tf": 1}, {"term": "b", "tf": 2}], [], None]


def test_pad_left_pads_start_and_truncates_end(spark):
    padded = apply_column_function(
        spark,
        lambda ids: tokens.pad_left(ids, 4),
        [[5, 6], [1, 2, 3, 4, 5], []],
        "array<int>",
    )
    assert padded == [[0, 0, 5, 6], [1, 2, 3, 4], [0, 0, 0, 0]]


@pytest.mark.parametrize(
    ("pattern", "in_python"),
    [(WORDS, r"\w+"), (WORDS_AND_PUNCTUATION, r"\w+|\S"), ("(?s).", "(?s).")],
)
def test_overlapping_chunks_contain_each_trigram_exactly_once(
    spark, pattern, in_python
):
    def extract_trigrams(text):
        matches = re.findall(in_python, text)
        return list(zip(matches, matches[1:], matches[2:]))

    texts = [
        "".join(random.Random(seed).choices("ab𝔞😀  .\n", k=seed)) for seed in range(80)
    ]
    for text, chunks in zip(
        texts,
        apply_column_function(
            spark,
            lambda text: tokens.split_overlapping_chunks(text, pattern, 2, length=5),
            texts,
        ),
    ):
        assert [
            trigram for chunk in chunks for trigram in extract_trigrams(chunk)
        ] == extract_trigrams(text)


def test_very_long_texts_do_not_overflow_the_regex_stack(spark):
    text = "word " * 200_000
    assert apply_column_function(
        spark, lambda value: F.array_size(tokens.tokenize(value, SENTENCES)), [text]
    ) == [1]
    assert apply_column_function(
        spark, partial(presets.for_embeddings, rules=RULES), [text]
    ) == [text.strip()]


def test_stop_word_removal_preserves_order_and_duplicates(spark):
    def remove_stop_words(text):
        return tokens.remove_stop_words(
            tokens.tokenize(text, NON_WHITESPACE_RUNS), ["the"], ignore_case=True
        )

    assert apply_column_function(spark, remove_stop_words, ["b The a the b"]) == [
        ["b", "a", "b"]
    ]


def test_find_phrase_spans_accepts_custom_grammar(spark):
    tags = [["NNP", "NNP", "VB", "NNS", None, "NNP"], []]
    spans = apply_column_function(
        spark,
        lambda column: annotations.find_phrase_spans(column, "(<NNP>|<NNS>)+"),
        tags,
        "array<string>",
    )
    assert [[tuple(span.values()) for span in row_spans] for row_spans in spans] == [
        [(0, 2), (3, 4), (5, 6)],
        [],
    ]


def test_iob_tags_and_spans_round_trip(spark):
    tags = [["B-PER", "O", "B-ORG", "I-ORG", "B-ORG", "O"], ["O"], []]
    round_tripped = apply_column_function(
        spark,
        lambda column: annotations.spans_to_iob_tags(
            annotations.iob_tags_to_spans(column), F.size(column)
        ),
        tags,
        "array<string>",
    )
    assert round_tripped == tags


def test_random_samples_have_expected_moments(spark):
    samples = spark.range(50_000).select(
        uniform(1, "id").alias("u"),
        uniform(2, "id").alias("v"),
        normal(1, "id").alias("z"),
    )
    moments = samples.agg(
        F.avg("u"), F.corr("u", "v"), F.avg("z"), F.stddev("z"), F.kurtosis("z")
    ).first()
    assert list(moments) == pytest.approx([0.5, 0, 0, 1, 0], abs=0.05)


@pytest.mark.parametrize(
    "function, stretch",
    [(cleaning.strip_markup, "<"), (cleaning.shorten_urls, "http ")],
)
def test_cleaning_avoids_excessive_backtracking_on_long_non_matching_input(
    spark, function, stretch
):
    non_matching_text = stretch * (1_000_000 // len(stretch))
    start_time = time.monotonic()
    first_line, last_line = apply_column_function(
        spark, function, [f"{non_matching_text}\n<b>http://a.b"]
    )[0].split("\n")
    assert first_line == non_matching_text and last_line in (" http://a.b", "<b>a")
    assert time.monotonic() - start_time < 30


def test_find_phrase_spans_avoids_excessive_backtracking_on_long_adjective_run(spark):
    tags = F.concat(F.array_repeat(F.lit("JJ"), 1_000_000), F.lit(["DT", "JJ", "NN"]))
    start_time = time.monotonic()
    assert spark.range(1).select(annotations.find_phrase_spans(tags)).first()[0] == [
        (1_000_000, 1_000_003)
    ]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "grammar",
    ["<D>?<J>*<N>", "<J><J>?<N>+", "<J>+<D>|<J><J><N>", "(<J><J>)+<N>", "<J>{20}<N>"],
)
def test_skipping_long_tag_runs_does_not_miss_phrases(spark, grammar):
    rng = random.Random(0)
    texts = [
        "".join(rng.choice("DJJNX") * rng.choice([1, 1, 2, 21, 40]) for _ in range(6))
        for _ in range(300)
    ]
    spans = apply_column_function(
        spark,
        lambda tags: annotations.find_phrase_spans(tags, grammar),
        map(list, texts),
        "array<string>",
    )
    matches = [re.finditer(re.sub("[<>]", "", grammar), text) for text in texts]
    assert spans == [
        [{"start": match.start(), "end": match.end()} for match in row_matches]
        for row_matches in matches
    ]
