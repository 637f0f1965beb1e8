import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lexmill.llm import jobs
from tests.llm.conftest import assert_preserves_other_columns
from tests.support import (
    assert_scalable_plans,
    read,
    recorded_plans,
    rows,
    override_tables,
)


def test_each_stage_filters_out_its_injected_document(spark, sample_dir, tmp_path):
    docs = read(sample_dir, "documents")
    non_toxic_ids = {
        row["doc_id"] for row in read(sample_dir, "labels") if row["toxic"] == 0
    }
    words = [
        word
        for doc in docs
        if doc["lang"] == "en" and doc["doc_id"] in non_toxic_ids
        for word in doc["text"].split()
    ]
    clean_text, toxic_prefix, contaminated_prefix = (
        " ".join(random.Random(seed).choices(words, k=900)) for seed in range(3)
    )
    # Synthetic documents: a clean one, plus one for each filter stage to remove.
    injected_texts = {
        "clean": clean_text,
        "language_id": "Αυτό το κείμενο είναι γραμμένο σε μια γλώσσα που κανείς δεν έμαθε εδώ.",
        "toxicity": f"{toxic_prefix} stupid idiot, worthless moron and pathetic loser",
        "simhash_near_dedup": f"{clean_text} end",
        "benchmark_decontamination": f"{contaminated_prefix} {read(sample_dir, 'benchmark')[0]['text']}",
    }
    injected_ids = {name: 10**6 + i for i, name in enumerate(injected_texts)}
    injected_docs = [
        {"doc_id": injected_ids[name], "text": text}
        for name, text in injected_texts.items()
    ]
    data_dir = override_tables(
        sample_dir, tmp_path / "tables", documents=docs + injected_docs
    )

    current_df, remaining_ids = jobs.read_documents(spark, data_dir), set(
        injected_ids.values()
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, current_df, data_dir).write.parquet(str(tmp_path / name))
        previous_df, current_df = current_df, spark.read.parquet(str(tmp_path / name))
        remaining_ids.remove(injected_ids[name])
        assert current_df.schema == previous_df.schema and set(rows(current_df)) < set(
            rows(previous_df)
        )
        assert {row.doc_id for row in current_df.collect()} & set(
            injected_ids.values()
        ) == remaining_ids

    processor = SentencePieceProcessor(model_file=jobs.resolve_piece_model_path())
    with recorded_plans() as plans:
        result = {
            row.doc_id: row.token_ids
            for row in corpus_pipeline.run(spark, data_dir).collect()
        }
    assert_scalable_plans(plans)
    assert result == {
        row.doc_id: processor.encode(row.text) for row in current_df.collect()
    }
    assert len(result) > 0.75 * len(docs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, sample_dir, awkward_docs, name, stage
):
    docs = awkward_docs.selectExpr(
        "*", "if(doc_id = 8, NULL, 'en') AS lang", "true AS rejected", "1 AS predicted"
    )
    result = stage(spark, docs, sample_dir)
    assert result.count() == {"language_id": 10, "simhash_near_dedup": 9}.get(name, 14)
    if stage is not corpus_pipeline.encode:
        assert result.columns == docs.columns
        assert_preserves_other_columns(result)
    assert stage(spark, docs.limit(0), sample_dir).collect() == []


def test_empty_corpus_returns_empty_result(spark, sample_dir, tmp_path):
    data_dir = override_tables(
        sample_dir, tmp_path, documents=[], labels=[], benchmark=[]
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
