"""Corpus preprocessing pipeline: language ID, toxicity filtering, near-dedup, decontamination, SentencePiece encoding.

Each stage consumes the output of the previous one. The first four only filter rows and preserve the input schema.
Every stage accepts an empty DataFrame and processes texts without truncation, provided a task has memory for about
fifty times the text size. Duplicate rows are treated identically, except that near-dedup keeps only one of them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm import jobs
from lexmill.llm.decontamination import Decontaminator
from lexmill.llm.piece_encoding import encode_pieces
from lexmill.llm.simhash import drop_near_duplicates
from lexmill.plans.staging import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in ``lang``, and those whose text is null or contains no letters."""
    return _filter_by_operator(
        docs, jobs.train_language_identifier(docs).identify, ~F.col("rejected")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are also scored."""
    model = jobs.train_toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    return _filter_by_operator(docs, model.score, F.col("predicted") == 0)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with ``benchmark``. Null and empty texts are kept."""
    return Decontaminator(
        jobs.read(spark, sf_dir, "benchmark"), window=10
    ).drop_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and whether the encoding is lossless. Null text yields no tokens."""
    return encode_pieces(docs, jobs.resolve_piece_model_path()).select(
        "doc_id", "token_ids", "n_tokens", "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage for the next to read."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on an operator's output. Input rows are nested in a struct so their columns cannot be overwritten."""
    return (
        operator(docs.select("text", F.struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )
