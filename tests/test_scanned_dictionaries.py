"""Lookup tables moderately above the broadcast threshold, which tasks scan from shared storage. Data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexmill.plans import lookups
from lexmill.plans.staging import measure
from tests.support import assert_same_rows, get_physical_plan, rows, settings

TEXTS = [
    ["w7", "none", None, "w7"],
    [],
    None,
    ["none"],
    [None],
    *([f"w{n}", "w0", "w99"] for n in range(1, 20)),
]
CODES = {f"w{n}": n for n in range(1, 100)}
EXPECTED = [
    (n, words and [CODES.get(word) for word in words]) for n, words in enumerate(TEXTS)
]


def run_lookup(spark, documents, threshold_multiple: int):
    table = measure(
        spark.range(100, numPartitions=3).selectExpr(
            "if(id = 0, null, concat('w', id)) AS word", "id"
        )
    )
    with settings(
        spark, {lookups.BROADCAST_SETTING: table.bytes // threshold_multiple}
    ):
        return lookups.lookup_elements(
            documents, ["id"], "words", table, on="word", value="id", into="words"
        )


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(
        enumerate(TEXTS), "id long, words array<string>"
    ).coalesce(1)


@pytest.mark.parametrize("elements_per_scan", [1, 1000])
def test_scan_lookup_avoids_checkpoint_and_shuffle(
    spark, documents, monkeypatch, elements_per_scan
):
    monkeypatch.setattr(lookups, "_ELEMENTS_PER_SCAN", elements_per_scan, raising=False)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(documents), "toArrow", None)
            patch.setattr(type(documents), "checkpoint", None)
            result_df = run_lookup(spark, documents, 4)
        assert "Exchange" not in get_physical_plan(result_df)
        assert_same_rows(result_df, EXPECTED)


def test_uses_join_far_above_broadcast_threshold(spark, documents):
    result_df = run_lookup(spark, documents, 20)
    assert "Exchange" in get_physical_plan(result_df)
    assert_same_rows(result_df, EXPECTED)


def test_falls_back_to_join_when_arrow_cannot_read_shared_storage(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(lookups.StoragePath, "uri", lambda _: "unknown://store/folder")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(documents), "toArrow", None)
        result_df = run_lookup(spark, documents, 4)
    assert_same_rows(result_df, EXPECTED)


def test_single_scan_handles_multiple_slices_of_long_arrays(spark):
    table = measure(
        spark.range(1_500_000, numPartitions=2).selectExpr("id AS key", "-id AS value")
    )
    keys_expr = "if(id = 2, null, sequence(int(id) * 300000, int(id) * 300000 + 299999)) AS keys"
    documents = spark.range(6, numPartitions=1).selectExpr("id", keys_expr)
    with settings(spark, {lookups.BROADCAST_SETTING: table.bytes // 4}):
        result_df = lookups.lookup_elements(
            documents, ["id"], "keys", table, on="key", value="value", into="found"
        )
    check_df = result_df.selectExpr(
        "id", "found <=> transform(keys, key -> if(key < 1500000, -bigint(key), null))"
    )
    assert rows(check_df) == [(n, True) for n in range(6)]


def test_scan_returns_only_requested_keys(tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "_BYTES_PER_BLOCK", 100)
    table = pa.table({"_key": list(CODES), "_value": list(CODES.values())})
    pq.write_table(table, tmp_path / "part.parquet", row_group_size=10)
    keys, values = lookups._scan_entries(
        tmp_path.as_uri(), table.schema, pa.array(["w98", "none", "w3"])
    )
    assert (keys.to_pylist(), values.to_pylist()) == (["w3", "w98"], [3, 98])
