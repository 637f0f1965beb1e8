import random
import re

import pytest

from lexmill.llm import jobs, jobs_sql
from lexmill.llm.decontamination import Decontaminator
from tests.llm.conftest import EDGE_CASE_TEXTS, assert_preserves_other_columns
from tests.support import assert_matches_sql, assert_same_rows, recorded_plans, rows


def tables(spark, items, texts):
    return (
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
    )


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    with recorded_plans() as plans:
        assert_matches_sql(
            jobs.report_contamination(spark, sample_dir),
            jobs_sql.CONTAMINATION_REPORT,
            sample_dir,
        )
    assert any("BroadcastHashJoin [xxhash64" in plan for plan in plans)
    assert not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)


def test_matches_hand_computed_example(spark):
    items = [
        (9, "a b c d"),
        (10, "B, C; D!"),
        (11, "Émile"),
        (12, "?!"),
        (13, None),
        (None, "no name"),
    ]
    texts = ["(x) A-b_c\nd. y Émile", "a b x c d émile", "no name", None]
    benchmark_df, docs_df = tables(spark, items, texts)
    decontaminator = Decontaminator(benchmark_df, window=3)
    report = (
        decontaminator.report(docs_df)
        .orderBy("doc_id")
        .drop("text", "doc_id")
        .collect()
    )
    assert [
        (r.n_words, r.n_hit, r.spans, r.item_ids, r.contaminated) for r in report
    ] == [
        (7, 5, [(1, 5), (6, 7)], ["10", "11", "9"], True),
        (6, 0, [], [], False),
        (2, 2, [(0, 2)], [], True),
        (0, 0, [], [], False),
    ]
    assert sorted(rows(decontaminator.drop_documents(docs_df))) == [
        (1, texts[1]),
        (3, None),
    ]
    assert sorted(rows(decontaminator.remove_spans(docs_df))) == [
        (0, "(x) y "),
        (1, texts[1]),
        (2, ""),
        (3, None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2**11])
def test_random_texts_match_brute_force(spark, no_broadcast, broadcast_bytes):
    rng = random.Random(0)
    items = [
        (item_id, rng.choices("abcdef", k=rng.randint(2, 7))) for item_id in range(15)
    ]
    docs = [rng.choices("abcdef", k=rng.randint(0, 40)) for _ in range(100)]
    expected_report, expected_words = [], []
    for doc_id, words in enumerate(docs):
        matched_positions, matched_item_ids = set(), set()
        for item_id, passage in items:
            length = min(4, len(passage))
            windows = [
                passage[start : start + length]
                for start in range(len(passage) - length + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + length] in windows
            ):
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(str(item_id))
        expected_report.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
        expected_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in matched_positions
            ]
        )

    benchmark_df, docs_df = tables(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items],
        map(" ".join, docs),
    )
    decontaminator = Decontaminator(
        benchmark_df, window=4, broadcast_bytes=broadcast_bytes
    )
    with recorded_plans() as plans:
        assert_same_rows(
            decontaminator.report(docs_df).select(
                "doc_id", "n_words", "n_hit", "item_ids"
            ),
            expected_report,
        )
    broadcast_counts = [plan.count("BroadcastExchange") for plan in plans]
    assert max(broadcast_counts) == 1 and (sum(broadcast_counts) > 1) == (
        broadcast_bytes < 2**20
    )
    assert [
        text.split() for _, text in sorted(rows(decontaminator.remove_spans(docs_df)))
    ] == expected_words


def test_edge_case_rows(spark, awkward_docs):
    decontaminator = Decontaminator(
        tables(
            spark, [(1, "the gulls follow"), (1, "the gulls follow"), (2, "and")], []
        )[0]
    )
    report_df = decontaminator.report(awkward_docs)
    assert_preserves_other_columns(report_df, "spans")
    word_counts = [
        (n, len(re.findall(r"(?:[A-Za-z0-9]|[^\x00-\x7F])+", text or "")))
        for n, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(report_df.select("doc_id", "n_words"), word_counts)
    expected_hits = [(7, 4), (7, 4), (8, 4), (None, 4), (-9, 120_000)]
    assert_same_rows(
        report_df.where("contaminated").select("doc_id", "n_hit"), expected_hits
    )
    for clean_df, count in (
        (decontaminator.drop_documents(awkward_docs), 9),
        (decontaminator.remove_spans(awkward_docs), 14),
    ):
        assert (
            clean_df.columns == awkward_docs.columns
            and len(clean_df.collect()) == count
        )
        assert_preserves_other_columns(clean_df)


def test_empty_tables(spark, awkward_docs, no_docs):
    no_items, single_item = (
        Decontaminator(tables(spark, items, [])[0]) for items in ([], [(1, "one")])
    )
    assert rows(no_items.report(awkward_docs).select("n_hit", "contaminated")) == [
        (0, False)
    ] * len(EDGE_CASE_TEXTS)
    assert (
        single_item.report(no_docs).collect()
        == single_item.remove_spans(no_docs).collect()
        == []
    )
