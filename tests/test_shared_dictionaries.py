"""Tests for lookup tables that tasks read from shared storage. Data is synthetic."""

import pytest
from lexmill.plans import lookups
from tests.support import assert_same_rows, get_physical_plan


def run_lookup(spark):
    documents = spark.createDataFrame(
        [(0, ["w7", "none", None, "w7"]), (1, []), (2, None)], ["id", "words"]
    )
    table = spark.range(200_000).selectExpr(
        "if(id = 0, null, concat('w', id)) AS word", "struct(id, id / 2) AS entry"
    )
    return lookups.lookup_elements(
        documents, ["id"], "words", table, on="word", value="entry", into="words"
    )


ENTRY = {"id": 7, "col2": 3.5}
EXPECTED = [(0, [ENTRY, None, None, ENTRY]), (1, []), (2, None)]


def test_large_lookup_table_avoids_driver_collect_and_shuffle(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "toArrow", None)
        result_df = run_lookup(spark)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, EXPECTED)


def test_falls_back_to_broadcast_when_arrow_cannot_read_shared_storage(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups.StoragePath, "uri", lambda _: "unknown://store/folder")
    assert_same_rows(run_lookup(spark), EXPECTED)
