"""Tests for annotators, entity taggers and topic models."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmill.functions.annotations import resolve_overlapping_spans
from lexmill.jobs import annotation, topics
from lexmill.models.annotators import GazetteerAnnotator
from lexmill.models.pretrained import PretrainedAnnotator
from lexmill.models.taggers import EntityTagger, PosTagger
from lexmill.models.topics import TopicModel
from lexmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read,
    read_report_lines,
    rows,
    override_tables,
    read_word_list,
    words_and_marks,
    get_output_path,
    read_output_csv,
)


def annotate(text: str, tag_by_token: dict, gazetteer) -> tuple:
    tokens = words_and_marks(text)
    tags = [tag_by_token.get(token, "NN") for token in tokens]
    tag_codes = "".join({"DT": "d", "JJ": "j", "NN": "n"}.get(tag, "-") for tag in tags)
    entities, start = [], 0
    while start < len(tokens):
        length = max(
            (
                n
                for n in range(1, 8)
                if " ".join(tokens[start : start + n]) in gazetteer
            ),
            default=0,
        )
        entities += [" ".join(tokens[start : start + length])] if length else []
        start += length or 1
    return (
        [
            sentence.strip()
            for sentence in re.split(r"(?<=[.!?])\s", text)
            if sentence.strip()
        ],
        tokens,
        [
            letters
            for token in tokens
            if (letters := "".join(filter(str.isalpha, token)))
        ],
        tags,
        [
            " ".join(tokens[match.start() : match.end()])
            for match in re.finditer("d?j*n", tag_codes)
        ],
        entities,
    )


def test_report_annotation(spark, data_dir):
    tag_counts = defaultdict(Counter)
    for sentence in read(data_dir, "tagged_sentences"):
        if sentence["tokens"] and len(sentence["tokens"]) == len(
            sentence["pos_tags"] or []
        ):
            for token, tag in zip(sentence["tokens"], sentence["pos_tags"]):
                tag_counts[token].update([tag] if tag else [])
    tag_by_token = {
        token: max(sorted(tags), key=tags.get)
        for token, tags in tag_counts.items()
        if tags
    }
    gazetteer = read_word_list(data_dir, "gazetteer")
    expected = [
        (file_id, line_no, *annotate(text, tag_by_token, gazetteer))
        for file_id, line_no, text in read_report_lines(data_dir)
    ]
    assert_same_rows(annotation.annotate_reports(spark, data_dir), expected)


def test_saved_tagger_annotates_custom_schema(spark, edge_dir, tmp_path):
    annotation.pos_tag_sentences(spark, edge_dir, output_dir=str(tmp_path))
    tagger = PosTagger.load(spark, str(get_output_path(spark, tmp_path, "tagger")))
    gazetteer_df = spark.createDataFrame(
        [(name, "ORG") for name in ("A", "A B", "B C", "C", "A B C D")],
        "name string, label string",
    )
    texts_df = spark.createDataFrame(
        [("x", "the dihu of A B C"), ("y", ""), ("z", None)], "key string, body string"
    )
    annotated_df = GazetteerAnnotator(tagger, gazetteer_df).annotate(
        texts_df, ["key"], "body"
    )
    assert_same_rows(
        annotated_df.select("key", "entities"),
        [("x", ["A B", "C"]), ("y", []), ("z", [])],
    )
    assert annotated_df.where("key = 'x'").first().chunks[0] == "the dihu"


def test_entity_tagger_on_held_out_sentences(spark, sample_dir, tmp_path):
    result = rows(
        annotation.train_entity_tagger(spark, sample_dir, output_dir=str(tmp_path))
    )
    split_sizes = Counter({row[0]: row[3] for row in result}.values())
    assert split_sizes["train"] == (split_sizes["train"] + split_sizes["test"]) * 4 // 5
    test_pairs = [row[4:] for row in result if row[3] == "test"]
    f1 = (
        2
        * sum(gold == pred != "O" for gold, pred in test_pairs)
        / sum(tag != "O" for pair in test_pairs for tag in pair)
    )
    assert f1 > 0.8
    assert float(read_output_csv(spark, tmp_path, "test")[0]["f1"]) == pytest.approx(f1)

    sentences_df = spark.read.parquet(f"{sample_dir}/tagged_sentences.parquet")
    loaded_tagger = EntityTagger.load(
        spark, str(get_output_path(spark, tmp_path, "tagger"))
    )
    retagged_df = loaded_tagger.tag(
        EntityTagger.token_rows(sentences_df, ["sentence_id"])
    )
    assert_same_rows(
        retagged_df.select("sentence_id", "position", "predicted"),
        [(*row[:2], row[5]) for row in result],
    )


def test_entity_tagger_returns_one_row_per_token(spark, edge_dir):
    expected = []
    for sentence in read(edge_dir, "tagged_sentences"):
        tokens, tags = sentence["tokens"] or [], sentence["entity_tags"] or []
        gold = (
            [tag or "O" for tag in tags]
            if len(tags) == len(tokens)
            else [None] * len(tokens)
        )
        expected += [
            (sentence["sentence_id"], i, token, gold[i])
            for i, token in enumerate(tokens)
        ]
    result_df = annotation.train_entity_tagger(spark, edge_dir)
    assert_same_rows(
        result_df.select("sentence_id", "position", "token", "gold"), expected
    )
    assert result_df.where(
        "predicted IS NULL OR (split = 'new') <> (gold IS NULL)"
    ).isEmpty()


def load_reference_tagger(data_dir):
    """Return a reference function that tags a line one token at a time using the pretrained models."""
    feature_weights = defaultdict(list)
    units = sorted(read(data_dir, "entity_network"), key=lambda unit: unit["unit_no"])
    for row in read(data_dir, "tagger_weights"):
        feature_weights[row["feature"], row["term"]].append((row["tag"], row["weight"]))
    vectors = {row["token"]: row["vector"] for row in read(data_dir, "token_vectors")}
    hidden_weights, output_weights = (
        np.array(
            [
                [*unit["weights"], unit["bias"]]
                for unit in units
                if unit["layer"] == layer
            ]
        )
        for layer in ("hidden", "output")
    )

    def tag_tokens(tokens: list[str]) -> tuple:
        embeddings = [
            vectors.get(token, vectors["<Unk>" if "A" <= token[0] <= "Z" else "<unk>"])
            for token in tokens
        ]
        padded = np.pad(embeddings, ((2, 2), (0, 0)))
        pos_tags = []
        entity_tags = ["O"]
        entities = []
        for i, (token, previous) in enumerate(zip(tokens, [None, *tokens])):
            pos_scores = Counter()
            for tag, weight in (
                feature_weights["word", token]
                + feature_weights["suffix", token[-3:]]
                + feature_weights["previous", previous]
            ):
                pos_scores[tag] += weight
            pos_tags.append(
                min(pos_scores, key=lambda tag: (-pos_scores[tag], tag), default="NN")
            )
            logits = output_weights @ np.append(
                (hidden_weights @ np.append(padded[i : i + 5], 1)).clip(min=0), 1
            )
            entity_tags.append(
                min(
                    zip(
                        -logits,
                        (unit["tag"] for unit in units if unit["layer"] == "output"),
                    )
                )[1]
            )
            if entity_tags[-1] == f"I-{entity_tags[-2][2:]}":
                entities[-1] += f" {token}"
            elif entity_tags[-1] != "O":
                entities.append(token)
        return tokens, pos_tags, entity_tags[1:], entities

    return tag_tokens


def test_pretrained_models_annotate_every_line(spark, edge_dir, tmp_path):
    tag_tokens = load_reference_tagger(edge_dir)
    expected = [
        (file_id, line_no, *tag_tokens(words_and_marks(text)))
        for file_id, line_no, text in read_report_lines(edge_dir)
    ]
    assert_same_rows(
        annotation.pretrained_report_annotation(
            spark, edge_dir, output_dir=str(tmp_path)
        ),
        expected,
    )
    mention_counts = Counter(entity for line in expected for entity in line[-1])
    reported = [
        (-int(record["n"]), record["entity"])
        for record in read_output_csv(spark, tmp_path, "top_entities")
    ]
    assert (
        reported
        and reported
        == sorted((-n, entity) for entity, n in mention_counts.items())[:100]
    )


def test_pretrained_models_annotate_custom_schema_without_broadcast(
    spark, edge_dir, no_broadcast
):
    texts_df = spark.createDataFrame(
        [(1, "Then Zyx Qwv left."), (2, None), (3, " ")], "n int, body string"
    )
    model_dfs = (
        read_table(spark, edge_dir, name)
        for name in ("tagger_weights", "token_vectors", "entity_network")
    )
    expected_annotations = load_reference_tagger(edge_dir)(
        ["Then", "Zyx", "Qwv", "left", "."]
    )
    annotated_df = PretrainedAnnotator(*model_dfs).annotate(texts_df, ["n"], "body")
    assert_same_rows(
        annotated_df,
        [(1, *expected_annotations), (2, [], [], [], []), (3, [], [], [], [])],
    )


def test_topic_model_trains_on_every_line(spark):
    """Each line has a unique term, so its total count across topics shows how often the last pass processed the line."""
    lines_df = spark.range(6000).withColumn(
        "terms", F.array_repeat(F.col("id").cast("string"), 50)
    )
    model = TopicModel.fit(
        lines_df, ["id"], "terms", topics=2, max_terms=6000, seed=1, passes=1
    )
    assert model.lda.topicsMatrix().toArray().sum(axis=1) == pytest.approx([50] * 6000)


def test_topic_model_recovers_synthetic_topics(spark):
    rng = np.random.default_rng(0)
    documents = [
        (n, [f"{'abc'[n % 3]}{word}" for word in rng.integers(12, size=10)])
        for n in range(600)
    ]
    documents_df = spark.createDataFrame(
        [*documents, (-1, []), (-2, None)], "id int, terms array<string>"
    )
    model = TopicModel.fit(
        documents_df, ["id"], "terms", topics=3, max_terms=100, seed=1
    )
    assert (
        len({(topic, term[0]) for topic, _, term, _ in rows(model.top_terms(10))}) == 3
    )
    mixtures = rows(model.mixtures().select("id", "mixture"))
    assert len(mixtures) == len(documents)
    assert len({(n % 3, np.argmax(mixture)) for n, mixture in mixtures}) == 3


def test_report_topics(spark, sample_dir, tmp_path):
    result = sorted(
        rows(topics.report_topics(spark, sample_dir, output_dir=str(tmp_path)))
    )
    assert [row[:2] for row in result] == [
        (topic, rank) for topic in range(5) for rank in range(1, 11)
    ]
    weights = np.array([row[3] for row in result]).reshape(5, 10)
    assert (
        (weights > 0).all()
        and (np.diff(weights) <= 0).all()
        and (weights.sum(axis=1) <= 1).all()
    )

    lines = [words_and_marks(text) for _, _, text in read_report_lines(sample_dir)]
    term_counts = Counter(t for line in lines for t in line)
    doc_freqs = Counter(t for line in lines for t in set(line))
    tfidf = Counter(
        {
            token: n * np.log((len(lines) + 1) / (doc_freqs[token] + 1))
            for token, n in term_counts.items()
        }
    )
    top_terms = dict(tfidf.most_common(1000))
    assert sum(row[2] in top_terms for row in result) > 40
    mixtures = rows(
        spark.read.parquet(str(get_output_path(spark, tmp_path, "mixtures"))).select(
            "mixture"
        )
    )
    assert np.sum(mixtures, axis=2).ravel() == pytest.approx([1] * len(lines))


def test_topic_mixtures_and_digest(spark, sample_dir, tmp_path):
    stop_words = read_word_list(sample_dir, "stop_en")
    texts = {}
    lengths = {}
    for file_id, line_no, text in read_report_lines(sample_dir):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        texts[file_id, line_no] = text
        lengths[file_id, line_no] = sum(
            len(word) > 1 and word not in stop_words for word in words
        )

    result = rows(
        topics.line_topic_mixtures(spark, sample_dir, output_dir=str(tmp_path))
    )
    assert_same_rows(
        [row[:3] for row in result],
        [(*line_key, length) for line_key, length in lengths.items() if length],
    )
    mixtures = np.array([row[3] for row in result])
    assert mixtures.sum(axis=1) == pytest.approx(1)
    assert [row[4] for row in result] == np.argsort(-mixtures, kind="stable")[
        :, :3
    ].tolist()
    assert (
        set(mixtures.argmax(axis=1)) == set(range(5))
        and mixtures.max(axis=1).mean() > 0.35
    )
    assert len(read_output_csv(spark, tmp_path, "topics")) == 50

    digest = sorted(rows(topics.report_topic_digest(spark, sample_dir)))
    assert [row[:2] for row in digest] == [
        (topic, rank) for topic in range(5) for rank in range(1, 6)
    ]
    assert all(
        text == texts[file_id, line_no] for *_, file_id, line_no, text, _ in digest
    )
    assert (np.diff(np.reshape([row[6] for row in digest], (5, 5))) <= 0).all()
    assert len({word for row in digest for word in row[2]}) >= 20


def test_overlap_resolution_matches_greedy_reference(spark):
    rng, lines, expected = random.Random(0), [], []
    for _ in range(300):
        starts = rng.choices(range(25), k=rng.randrange(30))
        spans = [
            (start, start + rng.randint(1, 5), str(n)) for n, start in enumerate(starts)
        ]
        selected = []
        for span in sorted(spans, key=lambda span: (span[0], -span[1])):
            if not selected or span[0] >= selected[-1][1]:
                selected.append(span)
        lines.append((spans,))
        expected.append((selected,))
    df = spark.createDataFrame(
        [*lines, (None,)], "spans array<struct<start: int, end: int, label: string>>"
    )
    assert df.select(resolve_overlapping_spans("spans")).collect() == [
        *expected,
        (None,),
    ]


def test_annotation_scales_to_100000_mentions_per_line(spark, edge_dir, tmp_path):
    # Fictional names. All three match in each repetition; overlaps resolve to the leftmost-longest match.
    gazetteer = {"Åsa": "PER", "Åsa Berg": "PER", "Berg AB": "ORG"}
    entries = [
        {"entry_no": entry_no, "list_name": "gazetteer", "term": name, "mapped": label}
        for entry_no, (name, label) in enumerate(gazetteer.items())
    ]
    files = [{"file_id": 1, "path": "one line", "content": "Åsa  Berg AB " * 100_000}]
    data_dir = override_tables(edge_dir, tmp_path, word_lists=entries, text_files=files)
    start_time = time.monotonic()
    mentions = rows(annotation.tag_entities(spark, data_dir))
    entity_counts = rows(annotation.report_entity_counts(spark, data_dir))
    ((entities, chunks),) = rows(
        annotation.annotate_reports(spark, data_dir).select("entities", "chunks")
    )
    # A quadratic implementation would take several minutes for each of the three jobs.
    assert time.monotonic() - start_time < 150
    assert mentions == [
        (1, 0, 13 * i, 13 * i + 9, "Åsa  Berg", "PER") for i in range(100_000)
    ]
    assert entity_counts == [(1, "Åsa Berg", 100_000)]
    assert entities == ["Åsa Berg"] * 100_000 and len(chunks) == 300_000
