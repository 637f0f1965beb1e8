"""Jobs that run the corpus operators on a directory of tables, using the production parameters.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.expressions import all_finite, or_empty
from lexmill.llm.collocations import mine_collocations
from lexmill.llm.decontamination import Decontaminator
from lexmill.llm.language_id import LanguageIdentifier, fit_language_identifier
from lexmill.llm.lexical_search import LexicalIndex
from lexmill.llm.line_dedup import drop_repeated_lines
from lexmill.llm.piece_encoding import encode_pieces
from lexmill.llm.ppm import fit_partial_match_model
from lexmill.llm.rows import document_key
from lexmill.llm.sharding import assign_shards
from lexmill.llm.simhash import near_duplicate_groups
from lexmill.llm.token_counts import count_tokens
from lexmill.llm.toxicity import ToxicityModel, fit_toxicity_model
from lexmill.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from lexmill.llm.vector_search import top_k_inner_products
from lexmill.llm.word_baseline import fit_word_baseline
from lexmill.sources.folders import StoragePath

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

_ROW_OVERHEAD_BYTES = 16
_MIN_SPLIT_BYTES = 4 * 2**20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to give every core an input split."""
    docs = read(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        StoragePath(spark, f"{data_dir}/documents.parquet").size()
        < num_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(num_cores) if is_small else docs


def resolve_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the production SentencePiece model path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILENAME}"


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train the language identifier, holding out one fifth of the documents."""
    return fit_language_identifier(docs.where(~_is_in_fold(0, of=5)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out one third of the labels."""
    return fit_toxicity_model(docs, labels.where(~_is_in_fold(1, of=3)))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents that are far from all known languages."""
    docs = read_documents(spark, data_dir)
    predictions = train_language_identifier(docs).identify(docs)
    return predictions.select(
        "doc_id", _is_in_fold(0, of=5), "lang_pred", "score", "distance", "rejected"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag scores of 0.7 or higher."""
    docs = read_documents(spark, data_dir)
    scored = train_toxicity_model(docs, read(spark, data_dir, "labels")).score(
        docs, threshold=0.7
    )
    return scored.select("doc_id", _is_in_fold(1, of=3), "score", "predicted")


def count_document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 4,096-token context window."""
    token_counts = count_tokens(
        read_documents(spark, data_dir),
        resolve_piece_model_path(tokenizer_dir),
        limit=4096,
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole")


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, with a count and hash of the matched items."""
    report = Decontaminator(read(spark, data_dir, "benchmark"), window=10).report(
        read_documents(spark, data_dir)
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, with components quantized in steps of 1/64."""
    quantized = F.transform(
        "embedding", lambda component: F.floor(64 * component.cast("double"))
    )
    vectors = (
        read(spark, data_dir, "embeddings")
        .where(all_finite("embedding"))
        .withColumn("embedding", quantized)
    )
    neighbors = top_k_inner_products(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20
    )
    return neighbors.withColumnRenamed("candidate_id", "vec_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def encode_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and report whether the encoding round-trips losslessly."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), resolve_piece_model_path(tokenizer_dir)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts. Null text is treated as empty.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard would require a full reassignment.
    """
    text = or_empty("text")
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(doc_sizes, shards, "size", "text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def score_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a word baseline, both trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", _is_in_fold(2, of=7)
    )
    training = docs.where(~F.col("held_out"))
    # Score in two scans and join without the text column, so no task runs two Python workers at once.
    keyed_docs = docs.withColumn("key", document_key("doc_id", "text"))
    baseline_scores = (
        fit_word_baseline(training)
        .score(keyed_docs.select("key", "text"))
        .dropDuplicates(["key"])
    )
    scored = (
        fit_partial_match_model(training).score(keyed_docs).join(baseline_scores, "key")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping them only in the one with the largest id.

    Returns each document's line count, dropped line count and a SHA-256 digest of the remaining text.
    """
    deduplicated = drop_repeated_lines(
        read_documents(spark, data_dir), min_length=20, min_documents=3, keep="largest"
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(or_empty("text"), 256).alias("kept_sha256"),
    )


def search_benchmark_items(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item by BM25. The index is written to a new ``index_dir``."""
    index = LexicalIndex.build(read_documents(spark, data_dir), path=index_dir)
    results = index.search(
        read(spark, data_dir, "benchmark"), k=10, k1_tenths=8, b_percent=75
    )
    return results.withColumnRenamed("query_id", "item_id")


def list_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's 2,000 strongest collocations of two to four words that occur at least 30 times."""
    return mine_collocations(
        read_documents(spark, data_dir),
        longest=4,
        min_count=30,
        absorbing_percent=80,
        top=2000,
    )


def _is_in_fold(fold: int, *, of: int) -> Column:
    """Return whether a row is in the held-out fold. Folds depend only on ``doc_id``; null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
