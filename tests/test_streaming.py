"""Test that streaming results match a single batch over all rows, regardless of arrival order or restarts."""

import math
import random
import re
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexmill.jobs import streams
from lexmill.sources.merge_table import MergeTable
from tests.support import assert_same_rows, read_latest_posts, read, rows


@pytest.fixture
def deliver(spark, edge_dir, tmp_path):
    """Run a job after each of three shuffled input files, simulating a crash before each run's final commit."""

    def run_job(job, table: str, **options):
        source = pq.read_table(f"{edge_dir}/{table}.parquet")
        input_dir = tmp_path / "arrivals"
        shuffled_indices = random.Random(0).sample(range(len(source)), len(source))
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                source.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
            result_df = job(
                spark, str(input_dir), table_dir=str(tmp_path / "table"), **options
            )
            for commit_file in (tmp_path / "table/_checkpoint/commits").glob(
                f"*{batch_id}*"
            ):
                commit_file.unlink()
        return result_df

    return run_job


def test_post_archive(edge_dir, deliver):
    scraped_posts = sorted(
        read(edge_dir, "posts"), key=lambda post: post["scraped_at"], reverse=True
    )
    first_scraped_at = {post["post_id"]: post["scraped_at"] for post in scraped_posts}
    archive_df = deliver(streams.archive_arriving_posts, "posts")
    posts = [
        p
        | {
            "first_scraped_at": first_scraped_at[p["post_id"]],
            "likes": (p["stats"] or {}).get("likes"),
        }
        for p in read_latest_posts(edge_dir)
    ]
    assert_same_rows(
        archive_df, [tuple(post[name] for name in archive_df.columns) for post in posts]
    )


def test_daily_tags_use_utc_days_in_any_session_time_zone(spark, edge_dir, deliver):
    dated_posts = [
        post for post in read(edge_dir, "posts") if post["created_at"] and post["tweet"]
    ]
    post_tags = {
        (p["created_at"].date(), tag, p["post_id"])
        for p in dated_posts
        for tag in p["tweet"].split()
        if tag[0] in "#@"
    }
    counts = Counter(
        (day, tag, "hashtag" if tag[0] == "#" else "mention")
        for day, tag, _ in post_tags
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same_rows(
            deliver(streams.count_arriving_tags, "posts"),
            [(*key, n) for key, n in counts.items()],
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_document_frequencies(edge_dir, deliver):
    documents = [
        re.findall(r"\w{2,}", file["content"].lower())
        for file in read(edge_dir, "review_files")
    ]
    term_counts = Counter(t for terms in documents for t in terms)
    doc_freqs = Counter(t for terms in documents for t in set(terms))
    expected = [
        (
            term,
            term_counts[term],
            doc_freq,
            math.log((1 + len(documents)) / (1 + doc_freq)) + 1,
        )
        for term, doc_freq in doc_freqs.items()
    ]
    assert_same_rows(deliver(streams.count_arriving_terms, "review_files"), expected)


@pytest.fixture
def counters(spark, tmp_path):
    """Return two functions: one opens a table of counts, the other builds a batch with a count of 1 per key."""

    def make_batch(start: int, stop: int):
        return spark.range(start, stop).withColumn("n", F.lit(1).cast("long"))

    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return (
        partial(
            MergeTable,
            spark,
            str(tmp_path),
            make_batch(0, 0).schema,
            ["id"],
            sum_counts,
            min_runs=2,
        ),
        make_batch,
    )


def test_compaction_preserves_results_and_skips_replayed_batches(counters):
    open_table, make_batch = counters
    assert open_table().read().isEmpty()
    for batch_id in (1, 2, 3, 1, 4, 4):
        open_table(make_batch(0, 5)).add(make_batch(0, batch_id), batch_id)
    assert_same_rows(open_table().read(), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])


def test_small_batches_do_not_rewrite_other_buckets_or_large_runs(counters):
    open_table, make_batch = counters
    table = open_table(buckets=4)
    table.add(make_batch(0, 40_000))
    large_runs = set(table.paths_in_use())
    for _ in range(5):
        table.add(make_batch(0, 1))
    assert large_runs < set(table.paths_in_use()) and len(table.paths_in_use()) == 5
    for _ in range(2):
        table.add(make_batch(0, 15_000))
    assert not large_runs & set(table.paths_in_use())
    assert_same_rows(
        table.read().groupBy("n").count(), [(8, 1), (3, 14_999), (1, 25_000)]
    )
