"""Jobs that ingest raw files into tables and export tables for other tools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.jobs import inputs
from lexmill.operators.segmentation import split_lines
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import new_scratch_path
from lexmill.sources.csv_parts import PART_BYTES
from lexmill.sources.label_lines import format_label_line, write_label_lines
from lexmill.sources.merge_table import MergeTable
from lexmill.sources.outputs import job_output
from lexmill.sources.questions import (
    TRAIN_SCHEMA,
    parse_question_records,
    read_question_files,
)
from lexmill.sources.reviews import labelled_reviews
from lexmill.sources.tables import read_corpus, read_table


def ingest_question_files(
    spark: SparkSession,
    data_dir: str,
    *,
    train_dir: str | None = None,
    test_dir: str | None = None,
    part_bytes: int = PART_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest question CSV files into the ``records`` table and return the valid records.

    A record with the wrong number of fields, a missing qid or an invalid target is quarantined in the
    ``status=rejected`` partition with its path, raw text and rejection reason. Files are read from the data
    directory, or from ``train_dir`` and the optional ``test_dir``. In the latter case they are distributed
    across tasks in splits of about ``part_bytes``; the split size does not affect the result.
    """
    if train_dir or test_dir:
        files = read_question_files(spark, train_dir, test_dir, part_bytes)
    else:
        files = read_corpus(spark, data_dir, "question_files")
    is_rejected = F.isnotnull("reason")
    records = parse_question_records(files).withColumns(
        {
            "record": F.when(is_rejected, F.col("record")),
            "status": F.when(is_rejected, "rejected").otherwise("valid"),
        }
    )
    with job_output(spark, output_dir) as output:
        saved_records = output.table("records", records, partition_by=["status"])
    return saved_records.where(F.col("status") == "valid").select(
        "path", *TRAIN_SCHEMA.names
    )


def audit_question_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per file and rejection reason, as a data quality report for the file's producer.

    Each row includes the file's total record count and the raw text of the first record rejected for that reason.
    Files with no rejected records are omitted.
    """
    records = parse_question_records(read_corpus(spark, data_dir, "question_files"))
    first_rejected = F.min_by(
        F.when(F.isnotnull("reason"), F.col("record")), "record_no"
    ).alias("first_record")
    reason_counts = records.groupBy("path", "reason").agg(
        F.count("*").alias("n_rejected"), first_rejected
    )
    report = reason_counts.withColumn(
        "n_records", F.sum("n_rejected").over(Window.partitionBy("path"))
    )
    return report.where(F.isnotnull("reason")).select(
        "path", "reason", "n_rejected", "n_records", "first_record"
    )


def upsert_question_deliveries(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected questions into the table at ``table_dir``.

    The most recently received record is kept for each qid, with ties broken by the greatest path and then the
    highest record number. Each row stores its lineage, so merges are idempotent and order-independent.
    A new table is initialized from ``questions``; later runs write only their changes.
    """
    lineage_cols = ["received_at", "path", "record_no"]
    records = parse_question_records(read_corpus(spark, data_dir, "question_files"))
    updates = records.where(F.isnull("reason")).select(
        *TRAIN_SCHEMA.names, *lineage_cols
    )
    null_lineage_cols = (
        F.lit(None).cast(updates.schema[name].dataType).alias(name)
        for name in lineage_cols
    )

    def keep_latest(versions: DataFrame) -> DataFrame:
        return top_per_group(
            versions, ["qid"], [F.desc(name) for name in lineage_cols], 1
        ).drop("rank")

    initial_df = read_table(spark, data_dir, "questions").select(
        *TRAIN_SCHEMA.names, *null_lineage_cols
    )
    table = MergeTable(
        spark,
        table_dir or new_scratch_path(spark, "questions"),
        initial_df.schema,
        ["qid"],
        keep_latest,
        initial_df,
    )
    table.add(updates)
    return table.read().select(*TRAIN_SCHEMA.names, F.col("path").alias("source_path"))


def load_review_folders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a directory tree with one review per file into the labelled ``reviews`` table, partitioned by split."""
    with job_output(spark, output_dir) as output:
        reviews = labelled_reviews(read_table(spark, data_dir, "review_files"))
        return output.table("reviews", reviews, partition_by=["split"])


def load_word_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse a pretrained word-vector text file into the ``vectors`` table, skipping malformed lines."""
    with job_output(spark, output_dir) as output:
        return output.table(
            "vectors", inputs.read_pretrained_vectors(spark, data_dir, vector_file)
        )


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split text files into non-blank lines, numbered from 0 within each file."""
    return split_lines(
        read_corpus(spark, data_dir, "text_files"), ["file_id"], "content"
    )


def export_label_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled questions as ``__label__`` lines for tools that train on that format.

    The first 80% are written to ``lines/split=train`` and the rest to ``lines/split=test``.
    After a rerun, ``get_latest_output`` returns the new export only once it is complete.
    """
    split_df = inputs.split_questions_sequentially(spark, data_dir)
    lines = split_df.select(
        "qid", "split", format_label_line("target", "question_text").alias("line")
    )
    with job_output(spark, output_dir) as output:
        write_label_lines(lines, output.path("lines"))
    return lines
