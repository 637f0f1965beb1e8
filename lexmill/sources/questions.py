"""Readers for question CSV files: labeled files under ``train/`` and unlabeled files under ``test/``.

Merging needs each record's position in its file, and Spark's CSV reader exposes neither that nor the reason a
record is malformed. Records are therefore parsed from raw text, with large files first split at record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lexmill.sources.csv_parts import (
    FIELD,
    PART_BYTES,
    QUOTED_FIELD,
    RECORD,
    read_csv_parts,
)
from lexmill.sources.files import FileTree
from lexmill.sources.folders import StoragePath

TEST_SCHEMA = StructType(
    [StructField("qid", StringType()), StructField("question_text", StringType())]
)
TRAIN_SCHEMA = StructType([*TEST_SCHEMA, StructField("target", IntegerType())])

_RECORDS_PER_PART = 2**32


def read_question_files(
    spark: SparkSession,
    train_dir: str | None,
    test_dir: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the train and optional test files as ``path``, ``received_at``, ``part_no`` and ``content``."""
    if not train_dir:
        raise ValueError("A folder of training files is required.")

    def read_directory(directory: str, prefix: str) -> DataFrame:
        path = F.concat(F.lit(prefix), "path").alias("path")
        parts_df = read_csv_parts(FileTree.under(spark, directory), part_bytes)
        return parts_df.select(
            path, F.col("modified_at").alias("received_at"), "part_no", "content"
        )

    train_df = read_directory(train_dir, "train/")
    return (
        train_df.unionByName(read_directory(test_dir, "test/"))
        if test_dir
        else train_df
    )


def read_delivery_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the question files in ``root/train`` and, if it exists, ``root/test``."""
    test_dir = f"{root}/test"
    return read_question_files(
        spark,
        f"{root}/train",
        test_dir if StoragePath(spark, test_dir).exists() else None,
    )


def parse_question_records(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per record, with the file's metadata columns and the record's three fields.

    ``record_no`` increases with the position in the file, and ``record`` holds the raw text. ``reason``
    holds the validation error, or null for a valid record.
    """

    def parse_record(record: Column) -> Column:
        fields = F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1
        )
        return F.struct(
            record.alias("record"), F.transform(fields, _unquote).alias("fields")
        )

    raw_records = F.array_remove(F.regexp_extract_all("content", F.lit(RECORD), 1), "")
    metadata_cols = [
        name for name in files_df.columns if name not in ("content", "part_no")
    ]
    part_no = F.col("part_no") if "part_no" in files_df.columns else F.lit(0)
    records_df = (
        files_df.select(
            "*",
            F.posexplode(F.transform(raw_records, parse_record)).alias(
                "record_no", "line"
            ),
        )
        .withColumn("record_no", part_no * _RECORDS_PER_PART + F.col("record_no"))
        .where(F.col("record_no") > 0)
        .select(*metadata_cols, "record_no", "line.*")
        .withColumns(
            {
                name: F.get("fields", index)
                for index, name in enumerate(TRAIN_SCHEMA.names)
            }
        )
    )
    is_train = F.col("path").startswith("train/")
    expected_field_count = F.when(is_train, len(TRAIN_SCHEMA)).otherwise(
        len(TEST_SCHEMA)
    )
    reason = (
        F.when(~is_train & ~F.col("path").startswith("test/"), "unknown folder")
        .when(F.array_size("fields") != expected_field_count, "wrong number of fields")
        .when(F.col("qid") == "", "empty qid")
        .when(is_train & ~F.col("target").isin("0", "1"), "bad target")
    )
    typed_cols = {
        field.name: F.nullif(field.name, F.lit("")).try_cast(field.dataType)
        for field in TRAIN_SCHEMA
    }
    return (
        records_df.withColumn("reason", reason).withColumns(typed_cols).drop("fields")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{QUOTED_FIELD}\z"), unquoted).otherwise(field)
