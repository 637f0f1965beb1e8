"""Tests for TF-IDF, ID sequences and corpus sketches against pure Python reference implementations."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from lexmill.jobs import features, profiling, sequences, social
from lexmill.models.classifiers import FOLDED_BIGRAMS
from lexmill.operators import weighting
from lexmill.operators.posts import select_existing_columns
from lexmill.operators.profiling import frequent_items
from lexmill.operators.sequences import append_ngrams
from tests.support import (
    ascii_only,
    assert_same_rows,
    read_labelled_questions,
    nfkd,
    get_physical_plan,
    read,
    rows,
    read_word_list,
    get_output_path,
    read_output_csv,
)


def count_normalized_terms(text) -> Counter:
    words = re.findall(r"\w{2,}", ascii_only(nfkd((text or "").lower())))
    return Counter(words + [" ".join(pair) for pair in pairwise(words)])


def fit(documents: list[Counter], max_share=1.0) -> dict[str, float]:
    doc_freqs = Counter(term for counts in documents for term in counts)
    n = len(documents)
    return {
        term: math.log((1 + n) / (1 + df)) + 1
        for term, df in doc_freqs.items()
        if df <= max_share * n
    }


def compute_tfidf(counts: Counter, idf) -> dict[str, float]:
    weights = {term: tf * idf[term] for term, tf in counts.items() if term in idf}
    l2_norm = math.hypot(*weights.values())
    return {term: weight / l2_norm for term, weight in weights.items()}


def test_review_tfidf_matches_reference_and_saved_idf_applies_to_new_text(
    spark, data_dir, tmp_path
):
    files = [
        file
        for file in read(data_dir, "review_files")
        if re.fullmatch("(train|test)/(neg|pos)/[^/]+", file["path"])
    ]
    reviews = {file["path"]: count_normalized_terms(file["content"]) for file in files}
    idf = fit(
        [counts for path, counts in reviews.items() if path.startswith("train")],
        max_share=0.98,
    )
    expected = [
        (path, term, counts[term], w)
        for path, counts in reviews.items()
        for term, w in compute_tfidf(counts, idf).items()
    ]
    assert_same_rows(
        features.tfidf_weights(spark, data_dir, output_dir=str(tmp_path)), expected
    )

    text = "The dihu was not a neverseenword"
    new_df = spark.createDataFrame([(1, text)], "id int, text string")
    idf_path = str(get_output_path(spark, tmp_path, "idf"))
    weights = weighting.tfidf(
        new_df, ["id"], FOLDED_BIGRAMS("text"), spark.read.parquet(idf_path)
    )
    assert_same_rows(
        weights.select("term", "tfidf"),
        compute_tfidf(count_normalized_terms(text), idf).items(),
    )


def test_log_ratios_and_scaled_features(spark, data_dir, tmp_path):
    questions = [
        (q["qid"], q["target"], count_normalized_terms(q["question_text"]))
        for q in read_labelled_questions(data_dir)
    ]
    idf = fit([counts for _, _, counts in questions])
    class_sizes = Counter(target for _, target, _ in questions)
    weights = [
        (qid, target, term, w)
        for qid, target, counts in questions
        for term, w in compute_tfidf(counts, idf).items()
    ]
    sums = defaultdict(lambda: [0.0, 0.0])
    doc_freqs = Counter(term for _, _, term, _ in weights)
    for _, target, term, weight in weights:
        sums[term][target] += weight
    ratios = {
        term: math.log(
            (pos + 1) / (class_sizes[1] + 1) / ((neg + 1) / (class_sizes[0] + 1))
        )
        for term, (neg, pos) in sums.items()
    }

    result = features.nb_log_ratios(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        result,
        [
            (term, doc_freqs[term], pos, neg, ratios[term])
            for term, (neg, pos) in sums.items()
        ],
    )
    scaled_df = spark.read.parquet(
        str(get_output_path(spark, tmp_path, "scaled_features"))
    ).select("qid", "term", "feature")
    assert_same_rows(
        scaled_df,
        [(qid, term, weight * ratios[term]) for qid, _, term, weight in weights],
    )


def test_pattern_counts_as_named_columns(spark, edge_dir):
    wide_df = features.pattern_features(spark, edge_dir, as_columns=True)
    assert wide_df.columns == ["qid", *read_word_list(edge_dir, "patterns")]
    assert_same_rows(
        wide_df.dropna(),
        [
            (qid, *counts)
            for qid, counts in rows(features.pattern_features(spark, edge_dir).dropna())
        ],
    )


def test_known_ngrams_are_appended_in_length_and_position_order(spark):
    texts = spark.createDataFrame(
        [(1, [1, 3, 4, 5]), (2, [1, 3, 7, 9, 2])], "id int, ids array<int>"
    )
    ngram_rows = [([1, 3], 50), ([9, 2], 51), ([4, 5], 52), ([7, 9, 2], 53)]
    ngrams = spark.createDataFrame(ngram_rows, "ngram array<int>, ngram_id bigint")
    result = append_ngrams(texts, ["id"], "ids", ngrams, into="ids", longest=3)
    assert_same_rows(
        result, [(1, [1, 3, 4, 5, 50, 52]), (2, [1, 3, 7, 9, 2, 50, 51, 53])]
    )


def test_every_bigram_gets_a_unique_new_id(spark, data_dir):
    questions = sorted(
        read(data_dir, "questions"), key=lambda question: question["row_no"]
    )
    words = {q["qid"]: re.findall("[^ ]+", q["question_text"] or "") for q in questions}
    word_to_id = {
        word: rank
        for rank, (word, _) in enumerate(
            Counter(w for text in words.values() for w in text).most_common(), 1
        )
    }
    result = rows(sequences.append_ngram_ids(spark, data_dir))
    bigram_to_id = {}
    assert len(result) == len(words)
    for qid, token_ids, ids, n_ids, _ in result:
        assert (
            token_ids
            == ids[: len(token_ids)]
            == [word_to_id[word] for word in words[qid]]
        )
        assert n_ids == len(ids)
        for bigram, bigram_id in zip(
            pairwise(token_ids), ids[len(token_ids) :], strict=True
        ):
            assert bigram_to_id.setdefault(bigram, bigram_id) == bigram_id
    (n_features,) = {row[-1] for row in result}
    assert sorted(bigram_to_id.values()) == list(range(len(word_to_id) + 1, n_features))


def test_terms_outside_capped_vocabulary_decode_as_unknown(spark, edge_dir):
    result = rows(
        sequences.encode_decode_sequences(spark, edge_dir, max_terms=3).dropna()
    )
    pairs = {
        pair
        for _, ids, decoded in result
        for pair in zip(ids, decoded.split(), strict=True)
    }
    assert sorted(term_id for term_id, _ in pairs) == [0, 2, 3, 4]
    assert (0, "UNK") in pairs


def test_character_batches_match_source_files(spark, data_dir, tmp_path):
    files = {file["file_id"]: file["content"] for file in read(data_dir, "text_files")}
    char_to_id = {
        character: char_id
        for char_id, character in enumerate(sorted(set("".join(files.values()))))
    }
    chunks = {
        (file_id, chunk_index): [
            char_to_id[character]
            for character in text[101 * chunk_index : 101 * (chunk_index + 1)]
        ]
        for file_id, text in files.items()
        for chunk_index in range(len(text) // 101)
    }
    result = rows(
        sequences.char_training_batches(spark, data_dir, output_dir=str(tmp_path))
    )
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, ids[:-1], ids[1:]) for key, ids in chunks.items()],
    )
    n_full_batches, remainder = divmod(len(chunks), 64)
    assert Counter(row[4] for row in result) == Counter(
        {**dict.fromkeys(range(n_full_batches), 64), None: remainder}
    )
    assert (
        spark.read.parquet(str(get_output_path(spark, tmp_path, "batches"))).count()
        == 64 * n_full_batches
    )
    assert_same_rows(
        spark.read.parquet(str(get_output_path(spark, tmp_path, "characters"))),
        char_to_id.items(),
    )


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    texts = defaultdict(list)
    for document in read(data_dir, "documents"):
        if document["text"] is not None:
            texts[document["lang"] or "unknown"].append(document["text"].split())
    result = rows(profiling.approx_corpus_profile(spark, data_dir))
    assert {row[0] for row in result} == set(texts)
    for lang, *exact_stats, n_distinct, median, p99 in result:
        lengths = [len(tokens) for tokens in texts[lang]]
        assert exact_stats == [len(lengths), sum(lengths), max(lengths)]
        assert n_distinct == pytest.approx(
            len({token for tokens in texts[lang] for token in tokens}), rel=0.05, abs=2
        )
        for quantile, value in ((0.5, median), (0.99, p99)):
            assert value in lengths
            assert sum(length < value for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)


def assert_frequent_items(
    result, counts: Counter, min_support: float, max_error: float
):
    total = counts.total()
    assert {item for item, n in counts.items() if n >= min_support * total} <= {
        row[0] for row in result
    }
    for item, estimate, reported_total in result:
        assert reported_total == total
        assert counts[item] >= (min_support - max_error) * total
        assert abs(estimate - counts[item]) <= max_error * total


def test_frequent_bigrams_are_within_error_bounds(spark, data_dir):
    texts = (
        re.findall(r"\w+", file["content"].lower())
        for file in read(data_dir, "text_files")
    )
    counts = Counter(" ".join(pair) for words in texts for pair in pairwise(words))
    assert_frequent_items(
        rows(profiling.approx_frequent_bigrams(spark, data_dir)), counts, 0.0005, 0.0001
    )


def test_frequent_items_are_within_error_bounds_when_sketch_overflows(
    spark, no_broadcast
):
    items = spark.range(1, 300_000, numPartitions=5).selectExpr(
        "string(floor(pow(1e7, pmod(hash(id), 1e6) / 1e6))) AS item"
    )
    assert_frequent_items(
        rows(frequent_items(items, "item", 0.01, 0.005)),
        Counter(item for (item,) in rows(items)),
        0.01,
        0.005,
    )


def test_selected_posts_round_trip_through_csv(spark, edge_dir, tmp_path):
    posts_df = social.search_posts(
        spark,
        edge_dir,
        author="made_up",
        columns=["tweet", "absent", "post_id"],
        output_dir=str(tmp_path),
    )
    assert posts_df.columns == ["search", "tweet", "post_id"]
    csv_rows = [
        (record["tweet"], int(record["post_id"]))
        for record in read_output_csv(spark, tmp_path, "posts")
    ]
    assert_same_rows(
        csv_rows, [(tweet or "", post_id) for _, tweet, post_id in rows(posts_df)]
    )

    social.brand_perception_report(
        spark, edge_dir, brand="NÄTBRUK", output_dir=str(tmp_path)
    )
    brand_posts = read_output_csv(spark, tmp_path, "posts")
    assert brand_posts and all(
        list(post) == ["tweet", "username"] and "nätbruk" in post["tweet"].lower()
        for post in brand_posts
    )


def test_select_existing_columns_can_cast_to_lowercase_strings(spark):
    df = spark.createDataFrame([("Ab", (True,))], "a string, b struct<c: boolean>")
    assert rows(
        select_existing_columns(df, ["a", "b.c", "b.d", "a.c"], lowercase=True)
    ) == [("ab", "true")]


def test_tfidf_with_large_vocabulary_normalizes_documents_without_window(
    spark, no_broadcast
):
    documents = spark.createDataFrame(
        [(1, ["a", "b", "a", "c"]), (2, None), (3, ["b"])],
        "id int, terms array<string>",
    )
    idf = spark.createDataFrame([("a", 2.0), ("b", 3.0)], "term string, idf double")
    weights = weighting.tfidf(documents, ["id"], "terms", idf)
    assert_same_rows(
        rows(weights),
        [(1, "a", 2, 2.0, 0.8), (1, "b", 1, 3.0, 0.6), (3, "b", 1, 3.0, 1.0)],
    )
    assert "Window" not in get_physical_plan(weights)
