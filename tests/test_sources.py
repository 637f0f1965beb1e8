"""Tests for raw file ingestion, stored tables and job output."""

import csv
import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexmill.jobs import ingestion
from lexmill.sources.files import read_whole_files
from lexmill.sources.folders import VersionedDirectory
from lexmill.sources.label_lines import read_label_lines
from lexmill.sources.questions import parse_question_records, read_question_files
from lexmill.sources.tables import read_table
from tests.support import assert_same_rows, read, rows, override_tables, get_output_path

LONE_CR_PLACEHOLDER = ""


def unpack_file_table(data_dir, table: str, output_dir: Path) -> str:
    """Write each row of a file table to disk as a file and return the new data directory."""
    for file in read(data_dir, table):
        path = output_dir / table / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
    return str(output_dir)


def parse_question_files(data_dir) -> tuple[list[tuple], int]:
    """Return the valid records in merge order and the number of invalid records."""
    valid_records, invalid_count = [], 0
    for file in sorted(
        read(data_dir, "question_files"),
        key=lambda file: (file["received_at"], file["path"]),
    ):
        content = (
            file["content"]
            .replace("\r", LONE_CR_PLACEHOLDER)
            .replace(f"{LONE_CR_PLACEHOLDER}\n", "\r\n")
        )
        for fields in filter(
            None, list(csv.reader(io.StringIO(content, newline="")))[1:]
        ):
            allowed_targets = (
                (["0"], ["1"]) if file["path"].startswith("train/") else ([],)
            )
            if len(fields) >= 2 and fields[0] and fields[2:] in allowed_targets:
                target = int(fields[2]) if fields[2:] else None
                valid_records.append(
                    (
                        file["path"],
                        fields[0],
                        fields[1].replace(LONE_CR_PLACEHOLDER, "\r") or None,
                        target,
                    )
                )
            else:
                invalid_count += 1
    return valid_records, invalid_count


def expected_merged_questions(data_dir) -> list[tuple]:
    by_qid = {
        q["qid"]: (q["qid"], q["question_text"], q["target"], None)
        for q in read(data_dir, "questions")
    }
    return list(
        (
            by_qid
            | {
                qid: (qid, text, target, path)
                for path, qid, text, target in parse_question_files(data_dir)[0]
            }
        ).values()
    )


def test_ingestion_separates_valid_and_rejected_records(spark, data_dir, tmp_path):
    valid_records, invalid_count = parse_question_files(data_dir)
    assert_same_rows(
        ingestion.ingest_question_files(spark, data_dir, output_dir=str(tmp_path)),
        valid_records,
    )
    rejected = rows(
        spark.read.parquet(
            str(get_output_path(spark, tmp_path, "records/status=rejected"))
        ).select("reason")
    )
    assert len(rejected) == invalid_count
    assert set(rejected) == {
        ("wrong number of fields",),
        ("empty qid",),
        ("bad target",),
    }


def test_ingests_question_files_from_directories(spark, edge_dir, tmp_path):
    raw_dir = unpack_file_table(edge_dir, "question_files", tmp_path)
    assert_same_rows(
        ingestion.ingest_question_files(spark, raw_dir),
        parse_question_files(edge_dir)[0],
    )
    train_df = ingestion.ingest_question_files(
        spark, raw_dir, train_dir=f"{raw_dir}/question_files/train"
    )
    assert all(path.startswith("train/") for (path,) in rows(train_df.select("path")))
    with pytest.raises(ValueError, match="training files"):
        ingestion.ingest_question_files(
            spark, raw_dir, test_dir=f"{raw_dir}/question_files/test"
        )


def test_upsert_keeps_latest_record(spark, data_dir):
    assert_same_rows(
        ingestion.upsert_question_deliveries(spark, data_dir),
        expected_merged_questions(data_dir),
    )


def test_upsert_handles_out_of_order_files_and_interrupted_writes(
    spark, edge_dir, tmp_path
):
    files = read(edge_dir, "question_files")
    table_dir = tmp_path / "table"
    for name, batch_files in {
        "late": files[1::2],
        "early": files[::2],
        "again": files[:2],
    }.items():
        data_dir = override_tables(
            edge_dir, tmp_path / name, question_files=batch_files
        )
        merged_df = ingestion.upsert_question_deliveries(
            spark, data_dir, table_dir=str(table_dir)
        )
        with pytest.raises(InterruptedError), VersionedDirectory(
            spark, str(table_dir)
        ).new_version("batch-9") as path:
            merged_df.limit(1).write.parquet(path)
            raise InterruptedError
    assert_same_rows(merged_df, expected_merged_questions(edge_dir))


def test_review_directory_matches_table_with_empty_files_and_special_characters(
    spark, edge_dir, tmp_path
):
    raw_dir = unpack_file_table(edge_dir, "review_files", tmp_path / "50% å+b")
    reviews_df = ingestion.load_review_folders(
        spark, raw_dir, output_dir=str(tmp_path / "out")
    )
    assert_same_rows(reviews_df, rows(ingestion.load_review_folders(spark, edge_dir)))
    assert reviews_df.where("text = ''").count() > 0
    assert {
        path.name
        for path in get_output_path(spark, tmp_path / "out", "reviews").glob("split=*")
    } == {"split=train", "split=test"}


def test_loads_reviews_regardless_of_file_prefix_or_extension(spark, tmp_path):
    files = {
        "a.txt": "plain",
        "_b.txt": "underscore",
        ".c.txt": "dot",
        "empty": "",
        "a.gz": "no zip",
        "b.bz2": "nor",
    }
    review_dir = tmp_path / "review_files/train/pos"
    review_dir.mkdir(parents=True)
    for name, content in (files | {".a.txt.crc": "checksum"}).items():
        (review_dir / name).write_text(content)
    expected = [
        (f"train/pos/{name}", "train", 1, content) for name, content in files.items()
    ]
    assert_same_rows(ingestion.load_review_folders(spark, str(tmp_path)), expected)


def test_decompresses_files_when_compression_is_set(spark, tmp_path):
    (tmp_path / "packed.txt").write_bytes(gzip.compress("två\nrader".encode()))
    decompressed_df = read_whole_files(spark, str(tmp_path), compression="gzip")
    assert rows(decompressed_df.select("path", "content")) == [
        ("packed.txt", "två\nrader")
    ]


def test_skewed_file_sizes_produce_balanced_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    sizes = [8_000_000] * 3 + [30_000 + 500 * i for i in range(200)]
    for i, size in enumerate(sizes):
        (tmp_path / f"{i}.txt").write_text("x" * size)
    files_df = read_whole_files(spark, str(tmp_path)).select(
        F.spark_partition_id().alias("task"), F.length("content")
    )
    partition_sizes = [total for *_, total in rows(files_df.groupBy("task").sum())]
    assert sum(partition_sizes) == sum(sizes) and len(partition_sizes) == 6
    assert max(partition_sizes) == 8_000_000 and min(partition_sizes) > 5_000_000


def test_large_csv_is_read_in_chunks(spark, tmp_path):
    records = [(f"q{i}", f'line\n"{i}",\r\né' * (i % 9), i % 2) for i in range(200)]
    (tmp_path / "train").mkdir()
    with (tmp_path / "train/large.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("qid", "question_text", "target"), *records])
    chunks_df = read_question_files(spark, str(tmp_path / "train"), part_bytes=64)
    assert chunks_df.count() > 100
    parsed_df = parse_question_records(chunks_df).orderBy("record_no").fillna("")
    assert rows(parsed_df.select("qid", "question_text", "target")) == records


def test_text_files_are_numbered_in_path_order(spark, edge_dir, tmp_path):
    files = sorted(read(edge_dir, "text_files"), key=lambda file: file["path"])
    files_df = read_table(
        spark, unpack_file_table(edge_dir, "text_files", tmp_path), "text_files"
    )
    assert_same_rows(
        files_df, [(i, file["path"], file["content"]) for i, file in enumerate(files)]
    )


def test_vector_file_keeps_line_order_across_splits_and_drops_invalid_bytes(
    spark, edge_dir, tmp_path
):
    lines = [row["line"] for row in read(edge_dir, "vector_lines")]
    # Deliberately corrupt the file with 0xff, which is invalid UTF-8.
    (tmp_path / "vector_lines").write_bytes(
        b"\xff\n".join(line.encode() for line in lines)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert_same_rows(
            read_table(spark, str(tmp_path), "vector_lines"), enumerate(lines)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_writes_label_lines_and_overwrites_previous_output(
    spark, sample_dir, edge_dir, tmp_path
):
    ingestion.export_label_lines(spark, sample_dir, output_dir=str(tmp_path))
    lines = rows(
        ingestion.export_label_lines(spark, edge_dir, output_dir=str(tmp_path))
    )
    for name in ("train", "test"):
        expected = [
            tuple(line.split(" ", 1)) for _, split, line in lines if split == name
        ]
        assert_same_rows(
            read_label_lines(
                spark, str(get_output_path(spark, tmp_path, f"lines/split={name}"))
            ),
            expected,
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="questions"):
        read_table(spark, str(tmp_path), "questions")
