"""Compare join-based spelling correction with a brute-force reference implementation."""

import random
import re
import string
from collections import Counter
from itertools import groupby, product

import pytest

from lexmill.jobs import spelling as jobs
from lexmill.operators import spelling
from lexmill.plans.lookups import BROADCAST_SETTING, lookup
from lexmill.plans.staging import stage
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read,
    settings,
    read_word_vectors,
)


def single_edit_variants(word: str, alphabet) -> set[str]:
    """Return all strings within one edit of ``word``, inserting or substituting only from ``alphabet``."""
    variants = set()
    for i in range(len(word) + 1):
        variants.add(word[:i] + word[i : i + 2][::-1] + word[i + 2 :])
        variants.update(
            word[:i] + char + word[i + num_deleted :]
            for char in ["", *alphabet]
            for num_deleted in (0, 1)
        )
    return variants


def reference_edit_distance(word: str, entry: str) -> int | None:
    if (
        abs(len(word) - len(entry)) > 2
        or len(set(entry) - set(word)) > 2
        or len(set(word) - set(entry)) > 2
    ):
        return None
    alphabet = set(entry) & set(string.ascii_lowercase)
    variants = single_edit_variants(word, alphabet)
    if entry in variants:
        return 1
    intermediates = variants & single_edit_variants(entry, set(word + entry))
    return (
        2
        if any(
            entry in single_edit_variants(variant, alphabet)
            for variant in intermediates
        )
        else None
    )


def all_candidates(words, dictionary) -> list[tuple]:
    pairs = (
        (word, entry, reference_edit_distance(word, entry))
        for word in set(words) - set(dictionary)
        for entry in dictionary
    )
    return [pair for pair in pairs if pair[2]]


def best_candidates(words, dictionary) -> dict[str, tuple]:
    worst_first = sorted(all_candidates(words, dictionary), key=lambda pair: pair[2])[
        ::-1
    ]
    return {word: (entry, distance) for word, entry, distance in worst_first}


def split_alpha_runs(text: str) -> list[str]:
    return ["".join(run) for _, run in groupby(text, str.isalpha)]


def to_dataframes(spark, words, dictionary):
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    dictionary_df = spark.createDataFrame(
        [(entry, rank) for rank, entry in enumerate(dictionary)],
        "word string, rank bigint",
    )
    return words_df, dictionary_df


def assert_operators_match_reference(spark, words, dictionary):
    words_df, dictionary_df = to_dataframes(spark, words, dictionary)
    assert_same_rows(
        spelling.known_words(words_df, dictionary_df),
        [(word,) for word in words if word in dictionary],
    )
    assert_same_rows(
        spelling.find_candidates(words_df, dictionary_df),
        all_candidates(words, dictionary),
    )
    assert_same_rows(
        spelling.find_corrections(words_df, dictionary_df),
        [(w, *best) for w, best in best_candidates(words, dictionary).items()],
    )


SHORT_STRINGS = [
    "".join(letters)
    for size in range(1, 5)
    for letters in product("abC😀", repeat=size)
]


@pytest.mark.parametrize("broadcast", [True, False])
def test_short_strings_match_reference(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    assert_operators_match_reference(
        spark, SHORT_STRINGS, random.Random(broadcast).sample(SHORT_STRINGS, 100)
    )


@pytest.mark.parametrize(
    "template, broadcast", [("{}aCb", True), ("b\n😁{}", True), ("aC{}b", False)]
)
def test_short_strings_within_longer_words_match_reference(
    spark, request, template, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    words = [template.format(substring) for substring in ["", *SHORT_STRINGS]]
    assert_operators_match_reference(
        spark, words, [words[0], *random.Random(template).sample(words[1:], 40)]
    )


def test_long_word_edit_distance_matches_reference_on_short_strings():
    for word, entry in product(SHORT_STRINGS[::3], SHORT_STRINGS):
        assert word == entry or spelling.edits_between(
            word, entry
        ) == reference_edit_distance(word, entry), (word, entry)


def test_words_around_long_word_threshold_match_reference(spark):
    rng = random.Random(0)
    dictionary = [
        "".join(rng.choices("abcD", k=length)) for length in [*range(28, 38), 90]
    ]
    words = list(dictionary)
    for _ in range(3):
        words += [
            rng.choice(sorted(single_edit_variants(word, "abE")))
            for word in rng.choices(words, k=150)
        ]
    assert_operators_match_reference(spark, words, dictionary)


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_null_empty_and_duplicate_rows(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    # The misspellings are intentional test data.
    words_df, dictionary_df = to_dataframes(
        spark,
        [None, "", "speling", "speling", "pselilng"],
        [None, "a", "spelling", "spelling"],
    )
    unique_matches = [("", "a", 1)]
    duplicated_matches = [("speling", "spelling", 1), ("pselilng", "spelling", 2)]
    assert_same_rows(
        spelling.find_candidates(words_df, dictionary_df),
        unique_matches + 2 * duplicated_matches,
    )
    assert_same_rows(
        spelling.find_corrections(words_df, dictionary_df),
        unique_matches + duplicated_matches,
    )
    assert_same_rows(spelling.find_candidates(words_df, dictionary_df.limit(0)), [])
    assert_same_rows(spelling.find_corrections(words_df.limit(0), dictionary_df), [])

    texts_df = spark.createDataFrame(
        [(1, None), (None, ""), (2, "a speling?"), (2, "a speling?")],
        "id int, text string",
    )
    assert_same_rows(
        spelling.correct_texts(texts_df, ["id"], "text", dictionary_df).drop("text"),
        [(1, None, None), (None, "", 0), (2, "a spelling?", 1), (2, "a spelling?", 1)],
    )


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the combined row count of both sides of each join. With large tables, all these rows would be shuffled."""
    row_counts = []

    def counting_lookup(df, table, *args):
        row_counts.append(df.count() + stage(table).frame.count())
        return lookup(df, table, *args)

    monkeypatch.setattr(spelling, "lookup", counting_lookup)
    return row_counts


# Ten distinct letters yield 1 + 10 + 45 variants with up to two deletions. The misspellings are intentional.
@pytest.mark.parametrize(
    "word, entry, most",
    [("bakcgroumd", "background", 2 * 56), ("a" * 28, "a" * 30, 2 * 3)],
)
def test_longer_word_is_joined_once_per_distinct_deletion_variant(
    spark, joined_rows, word, entry, most
):
    assert_same_rows(
        spelling.find_corrections(*to_dataframes(spark, [word], [entry])),
        [(word, entry, 2)],
    )
    assert max(joined_rows) <= most


def test_single_edit_search_excludes_two_deletion_variants(spark, joined_rows):
    # The misspelling is intentional test data.
    texts_df, dictionary_df = to_dataframes(spark, ["bakcground?"], ["background"])
    assert_same_rows(
        spelling.correct_texts(texts_df, [], "word", dictionary_df),
        [("bakcground?", "background?", 1)],
    )
    one_edit_count, two_edit_count = sorted(joined_rows)[-2:]
    assert (one_edit_count, two_edit_count) == (2 * 11, 56)


def test_candidates_at_both_edit_distances_use_single_join(spark, joined_rows):
    # The misspelling is intentional test data.
    candidates_df = spelling.find_candidates(
        *to_dataframes(spark, ["bakcground"], ["background", "backgrounds"])
    )
    assert_same_rows(
        candidates_df,
        [("bakcground", "background", 1), ("bakcground", "backgrounds", 2)],
    )
    # The other joins involve only the three words and the two candidate pairs.
    assert [count for count in joined_rows if count > 4] == [56 + 56 + 67]


def test_short_and_longer_words_share_single_join_on_large_index(spark):
    words_df, dictionary_df = to_dataframes(
        spark, ["an", "backgrounds"], ["a", "background"]
    )
    with settings(
        spark, {BROADCAST_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_physical_plan(spelling.find_candidates(words_df, dictionary_df))
    assert re.findall(r"(\w+)Join \[(\w+).*Inner", plan) == [
        ("BroadcastHash", "rank"),
        ("SortMerge", "hash"),
    ]


def test_question_jobs_match_reference(spark, edge_dir):
    dictionary = list(read_word_vectors(edge_dir))
    questions = sorted(
        read(edge_dir, "questions"), key=lambda question: question["row_no"]
    )
    texts = [question["question_text"] or "" for question in questions]

    lowercase_words = [
        run for text in texts for run in split_alpha_runs(text.lower()) if run.isalpha()
    ]
    assert_same_rows(
        jobs.spelling_candidates(spark, edge_dir),
        all_candidates(lowercase_words, dictionary),
    )

    for top in (300, 90_000):
        counts = dict(
            Counter(token for text in texts for token in text.split()).most_common(top)
        )
        expected = [
            (word, counts[word], *best)
            for word, best in best_candidates(counts, dictionary).items()
        ]
        assert_same_rows(jobs.find_misspellings(spark, edge_dir, top=top), expected)

    corrections = best_candidates(
        [run for text in texts for run in split_alpha_runs(text) if run.isalpha()],
        dictionary,
    )

    def correct_text(text):
        if text is None:
            return None, None
        return "".join(
            corrections.get(run, [run])[0] for run in split_alpha_runs(text)
        ), sum(run in corrections for run in split_alpha_runs(text))

    assert_same_rows(
        jobs.correct_question_spelling(spark, edge_dir),
        [(q["qid"], *correct_text(q["question_text"])) for q in questions],
    )
