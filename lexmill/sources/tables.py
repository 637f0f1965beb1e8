"""Schemas and readers for the tables in a data directory.

Table ``x`` is stored as the Parquet file or directory ``x.parquet``. A table that represents raw files may
instead be stored as those files under ``x``; every job accepts both formats.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.sources.files import (
    read_numbered_files,
    read_numbered_lines,
    read_whole_files,
)
from lexmill.sources.folders import StoragePath
from lexmill.sources.questions import read_delivery_tree

# Spark's minimum split size and a typical row group size. Parquet is split only at row group boundaries.
_MIN_SPLIT_BYTES = 4 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20

SCHEMAS = {
    "questions": "qid string, row_no bigint, question_text string, target int",
    "question_files": "path string, received_at timestamp, content string",
    "review_files": "path string, content string",
    "text_files": "file_id bigint, path string, content string",
    "vector_lines": "line_no bigint, line string",
    "posts": (
        "post_id bigint, created_at timestamp, scraped_at timestamp, username string, lang string, "
        "tweet string, stats struct<likes: int, replies: int>"
    ),
    "model_scores": "run_id bigint, fold int, epoch int, qid string, score double",
    "tagged_sentences": "sentence_id bigint, tokens array<string>, pos_tags array<string>, entity_tags array<string>",
    "prompts": "prompt_id bigint, prompt string, temperature double",
    "screenshots": "image_id bigint, width int, height int, words array<struct<x: int, y: int, word: string>>",
    "detector_cells": "image_id bigint, y int, x int, score float, d0 float, d1 float, d2 float, d3 float, angle float",
    "word_lists": "entry_no bigint, list_name string, term string, mapped string",
    "tagger_weights": "weight_no bigint, feature string, term string, tag string, weight int",
    "token_vectors": "token string, vector array<int>",
    "entity_network": "unit_no bigint, layer string, tag string, bias int, weights array<int>",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
_RAW_READERS = {
    "question_files": read_delivery_tree,
    "review_files": read_whole_files,
    "text_files": read_numbered_files,
    "vector_lines": read_numbered_lines,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    parquet_path = f"{data_dir}/{name}.parquet"
    raw_path = f"{data_dir}/{name}"
    if StoragePath(spark, parquet_path).exists():
        return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
    if name in _RAW_READERS and StoragePath(spark, raw_path).exists():
        return _RAW_READERS[name](spark, raw_path)
    raise FileNotFoundError(f"{data_dir} holds no table {name}.")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, partitioned so that expensive per-row work uses every core. Its first column must be unique."""
    df = read_table(spark, data_dir, name)
    if _MIN_SPLIT_BYTES <= _bytes_per_core(spark, data_dir, name) < _ROW_GROUP_BYTES:
        non_empty_partition_count = df.select(F.spark_partition_id()).distinct().count()
        if non_empty_partition_count >= spark.sparkContext.defaultParallelism:
            return df
    return repartition_if_small(df, data_dir, name, df.columns[:1])


def repartition_if_small(
    df: DataFrame, data_dir: str, name: str, id_cols: Sequence[str]
) -> DataFrame:
    """Repartition rows read or derived from table ``name`` evenly across the cores if the table is small.

    A small table may have fewer row groups than there are cores, and a single long text can skew it. A
    larger table is already balanced by its file splits, so it is returned without a shuffle.
    """
    if _bytes_per_core(df.sparkSession, data_dir, name) < _ROW_GROUP_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *id_cols)
    return df


def _bytes_per_core(spark: SparkSession, data_dir: str, name: str) -> float:
    parquet_path = StoragePath(spark, f"{data_dir}/{name}.parquet")
    return (
        parquet_path.size() / spark.sparkContext.defaultParallelism
        if parquet_path.exists()
        else math.inf
    )
