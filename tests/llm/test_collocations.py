import random
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexmill.llm import jobs, jobs_sql, phrase_counts
from lexmill.llm.automata import CountAutomaton
from lexmill.llm.collocations import dice_millionths, mine_collocations
from tests.llm.conftest import EDGE_CASE_TEXTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_scalable_plans,
    recorded_plans,
    rows,
)

SCHEMA = "lang string, text string"
PATH_STRATEGY = st.lists(
    st.sampled_from(["", "a", "a\x01", "ab", "b", "é", "￿", "🙂"]),
    min_size=1,
    max_size=4,
).map(tuple)
PATH_LIST_STRATEGY = st.lists(PATH_STRATEGY, max_size=30)


def iter_ngrams(words, min_n, max_n):
    return (
        words[i : i + size]
        for size in range(min_n, max_n + 1)
        for i in range(len(words) - size + 1)
    )


def reference_ngram_counts(docs, max_n):
    counts = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            counts["und" if lang is None else lang].update(
                iter_ngrams(tuple(re.findall("[^ \t]+", segment)), 1, max_n)
            )
    return counts


def brute_force_collocations(docs, min_count, top=None, max_n=4):
    for lang, freq in reference_ngram_counts(docs, max_n).items():
        n_tokens = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            inner
            for outer in candidates
            for inner in iter_ngrams(outer, 2, len(outer) - 1)
            if 100 * freq[outer] >= 80 * freq[inner]
        }
        collocations = []
        for words in candidates - subsumed:
            score, k = min(
                (2_000_000 * freq[words] // (freq[words[:k]] + freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            collocations.append(
                (
                    " ".join(words),
                    freq[words],
                    freq[words[:k]],
                    freq[words[k:]],
                    n_tokens,
                    score,
                )
            )
        collocations.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(collocations[:top], 1)
        )


def make_random_docs(count):
    """Generate texts from edge-case words with skewed languages. About a third start with the same bigram."""
    rng = random.Random(0)
    words = ["of the"] * 5 + [
        "A",
        "a",
        "a\x01",
        "b\t",
        "É",
        "é",
        "🙂",
        "￿",
        "x y",
        "c,",
        "d\r\n",
    ]
    langs = ["en"] * 5 + ["de", "a", "", "und", None]
    return [
        (rng.choice(langs), " ".join(rng.choices(words, k=rng.randrange(40))))
        for _ in range(count)
    ]


def automaton(paths):
    lengths = np.array([len(path) for path in paths], int)
    offsets = lengths.cumsum() - lengths
    words = pa.array([word for path in paths for word in path], pa.string())
    return CountAutomaton.count(words, offsets, offsets + 1, lengths - 1, depth=4)[0]


def minimize_and_round_trip(count_automaton):
    return CountAutomaton.from_bytes(count_automaton.minimized().to_bytes())


def get_phrase_counts(count_automaton):
    return {
        tuple(path): n
        for paths, counts in count_automaton.phrases()
        for path, n in zip(paths.to_pylist(), counts)
    }


def count_prefixes(paths):
    return Counter(path[:size] for path in paths for size in range(1, len(path) + 1))


@settings(deadline=None)
@given(
    st.lists(PATH_LIST_STRATEGY, min_size=1, max_size=4),
    st.lists(PATH_STRATEGY, max_size=5).map(sorted),
    st.integers(1, 3),
)
def test_union_per_range_returns_frequent_prefixes(shards, bounds, min_count):
    expected = count_prefixes(path for shard in shards for path in shard)
    for range_id, splits in enumerate(
        zip(*(automaton(shard).split(bounds) for shard in shards), strict=True)
    ):
        merged = CountAutomaton.union(
            [minimize_and_round_trip(split) for split in splits], min_count
        )
        in_range = {
            path: n
            for path, n in expected.items()
            if bisect_right(bounds, path) == range_id and n >= min_count
        }
        assert get_phrase_counts(minimize_and_round_trip(merged)) == in_range


@settings(deadline=None)
@given(PATH_LIST_STRATEGY, PATH_LIST_STRATEGY)
def test_compose_returns_counts_of_queried_phrases(queries, corpus):
    composed = automaton(queries).compose(minimize_and_round_trip(automaton(corpus)))
    assert get_phrase_counts(composed) == {
        path: n
        for path, n in count_prefixes(corpus).items()
        if path in count_prefixes(queries)
    }


def test_minimization_merges_states_of_common_suffixes():
    paths = [(first, "and", "so", "on") for first in "abc"] + [
        ("d", "and", "so", "forth")
    ]
    assert [len(layer.fan_outs) for layer in automaton(paths).layers] == [1, 4, 4, 4]
    assert [len(layer.fan_outs) for layer in automaton(paths).minimized().layers] == [
        1,
        2,
        2,
        2,
    ]


def test_job_matches_sql(spark, sample_dir):
    with recorded_plans() as plans:
        assert_matches_sql(
            jobs.list_collocations(spark, sample_dir),
            jobs_sql.STRONGEST_COLLOCATIONS,
            sample_dir,
        )
    assert_scalable_plans(plans)


def test_matches_hand_computed_example(spark):
    docs = [
        ("en", "New York City. new york city; NEW YORK, new\nyork"),
        (None, "ha ha ha"),
        ("de", "new york"),
    ]
    assert sorted(
        rows(mine_collocations(spark.createDataFrame(docs, SCHEMA), min_count=2))
    ) == [
        ("en", 1, "new york", 3, 4, 4, 10, 750_000),
        ("en", 2, "new york city", 2, 4, 2, 10, 666_666),
        ("und", 1, "ha ha", 2, 3, 3, 3, 666_666),
    ]


def test_multiple_rounds_and_salted_lookups_match_brute_force(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "_LOOKUPS_PER_TASK", 50)
    docs = make_random_docs(400)
    result_df = mine_collocations(
        spark.createDataFrame(docs, SCHEMA),
        min_count=3,
        top=300,
        shard_bytes=2048,
        fan_out=3,
    )
    assert_same_rows(result_df, brute_force_collocations(docs, 3, top=300))


def test_hot_bigram_spans_ranges_without_splitting_counts(spark):
    docs = [
        ("en", f"of the w{number} v{number % 7}. rare{number}")
        for number in range(3000)
    ]
    texts_df = spark.createDataFrame(docs, "group string, text string")
    counts = phrase_counts.count_phrases(
        texts_df, longest=4, min_count=1, shard_bytes=4096, fan_out=6
    )
    assert len(counts.ranges.spans) == 2
    by_range = [
        get_phrase_counts(CountAutomaton.from_bytes(row.automaton))
        for row in counts.automata.collect()
    ]
    expected = {
        ("en", *words): n for words, n in reference_ngram_counts(docs, 4)["en"].items()
    } | {("en",): 15_000}
    assert sorted(entry for paths in by_range for entry in paths.items()) == sorted(
        expected.items()
    )
    assert (
        sum(any(path[1:3] == ("of", "the") for path in paths) for paths in by_range)
        >= 3
    )
    assert max(map(len, by_range)) < len(expected) / 6

    queries_df = spark.createDataFrame(
        [(["en", "the"],), (["en", "the", "of"],), (["zz"],)], "path array<string>"
    )
    assert [n for _, n in sorted(rows(counts.look_up(queries_df, "path", "n")))] == [
        3000,
        0,
        0,
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**63 - 2
    left = 2**63 - 1
    right = 2**63 - 2
    assert (
        spark.range(1)
        .select(dice_millionths(*map(F.lit, (phrase_count, left, right))))
        .first()[0]
        == 999_999
    )


def test_edge_case_rows(awkward_docs):
    result_df = mine_collocations(
        awkward_docs.withColumn("lang", F.lit(None)),
        min_count=2,
        top=None,
        shard_bytes=2**18,
    )
    assert_same_rows(
        result_df,
        brute_force_collocations([(None, text) for _, text in EDGE_CASE_TEXTS], 2),
    )


def test_empty_tables_and_texts_without_words(awkward_docs, no_docs):
    for docs_df in (no_docs, awkward_docs.where("doc_id BETWEEN 1 AND 3")):
        assert mine_collocations(docs_df, lang="group", min_count=1).collect() == []
