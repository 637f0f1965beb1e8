"""Assertion helpers and pure-Python reference readers for the shared input tables."""

import csv
import math
import re
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lexmill.sources.outputs import get_latest_output


def read(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    return as_tuples(df.toArrow())


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order but counting duplicates, with a float tolerance of 1e-9."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(expected)


def _sort_key(row) -> tuple:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(df, as_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily set Spark session configs, unsetting them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of each DataFrame that is checkpointed, written, counted or collected in the block."""
    plans = []
    df_class = type(SparkSession.active().range(0))

    def with_plan_recording(method):
        def wrapper(df, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return method(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(df_class, name, with_plan_recording(getattr(df_class, name)))
        patch.setattr(
            df_class, "write", property(with_plan_recording(df_class.write.fget))
        )
        yield plans


def assert_scalable_plans(plans: list[str]) -> None:
    """Assert that no plan has a cross or nested loop join, a row-at-a-time Python UDF or an unpartitioned window."""
    assert plans
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(
            r"Window .*\n(.*(Sort|WindowGroupLimit) .*\n)*.*Exchange SinglePartition",
            plan,
        )


def get_output_path(spark, output_dir, name: str) -> Path:
    """Return the path of the named output from the latest run under ``output_dir``."""
    return Path(get_latest_output(spark, str(output_dir)).path(name))


def read_output_csv(spark, output_dir, name: str) -> list[dict]:
    records = []
    for path in sorted(
        get_output_path(spark, output_dir, f"{name}.csv").rglob("part-*")
    ):
        with path.open(newline="") as file:
            records += csv.DictReader(file)
    return records


def override_tables(data_dir, target_dir: Path, **overrides: list[dict]) -> str:
    """Mirror ``data_dir`` in ``target_dir``, replacing the rows of the given tables, and return the new path."""
    target_dir.mkdir(exist_ok=True)
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in overrides:
            pq.write_table(
                pa.Table.from_pylist(overrides[path.stem], pq.read_schema(path)),
                target_dir / path.name,
            )
        else:
            (target_dir / path.name).symlink_to(path)
    return str(target_dir)


def read_word_list(data_dir, name: str) -> dict[str, str]:
    entries = pq.read_table(
        f"{data_dir}/word_lists.parquet", filters=[("list_name", "=", name)]
    ).sort_by("entry_no")
    return dict(zip(entries["term"].to_pylist(), entries["mapped"].to_pylist()))


def read_labelled_questions(data_dir) -> list[dict]:
    return sorted(
        (q for q in read(data_dir, "questions") if q["target"] in (0, 1)),
        key=lambda q: q["row_no"],
    )


def read_latest_posts(data_dir) -> list[dict]:
    snapshots = sorted(read(data_dir, "posts"), key=lambda post: post["scraped_at"])
    return list({post["post_id"]: post for post in snapshots}.values())


def read_report_lines(data_dir) -> list[tuple[int, int, str]]:
    return [
        (file["file_id"], line_no, line)
        for file in read(data_dir, "text_files")
        for line_no, line in enumerate(
            filter(str.strip, re.split("[\r\n]", file["content"]))
        )
    ]


def read_word_vectors(data_dir) -> dict[str, np.ndarray]:
    """Return each word's vector from its last line, in line order, omitting words whose last line is invalid."""
    vectors = {}
    for row in sorted(read(data_dir, "vector_lines"), key=lambda row: row["line_no"]):
        word, *components = row["line"].rstrip(" ").split(" ")
        vectors.pop(word, None)
        is_numeric = all(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", x, re.I | re.A)
            for x in components
        )
        if (
            len(components) == 300
            and is_numeric
            and max(abs(float(x)) for x in components) < 3.4e38
        ):
            vectors[word] = np.array(components, np.float32)
    return vectors


def words_and_marks(text: str | None) -> list[str]:
    return re.findall(r"\w+|\S", text or "")


def nfkd(text: str) -> str:
    return unicodedata.normalize("NFKD", text)


def ascii_only(text: str) -> str:
    return text.encode("ascii", "ignore").decode()


def auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((differences > 0).mean() + (differences == 0).mean() / 2)
