"""Streaming tables for scraped posts. Data may arrive months late, so there is no watermark."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.operators.posts import tag_type, tags
from lexmill.streaming.arrivals import StreamingTable

_SECONDS_PER_DAY = 24 * 60 * 60


class PostArchive(StreamingTable):
    """The latest version of each post, with the time it was first scraped."""

    source = "posts"
    schema = (
        "post_id bigint, created_at timestamp, scraped_at timestamp, first_scraped_at timestamp, "
        "username string, lang string, tweet string, likes int"
    )
    keys = ("post_id",)

    def changes(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"first_scraped_at": F.col("scraped_at"), "likes": F.col("stats.likes")}
        ).drop("stats")

    def merge(self, df: DataFrame) -> DataFrame:
        version = F.struct(
            "created_at", "scraped_at", "username", "lang", "tweet", "likes"
        )
        merged_df = df.groupBy("post_id").agg(
            F.max_by(version, "scraped_at").alias("latest"),
            F.min("first_scraped_at").alias("first_scraped_at"),
        )
        return merged_df.select("post_id", "latest.*", "first_scraped_at")


class DailyTagCounts(StreamingTable):
    """The number of distinct posts that use each hashtag and mention, by UTC creation date."""

    source = "posts"
    schema = "day date, tag string, n_posts bigint"
    keys = ("day", "tag")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = F.date_from_unix_date(
            F.floor(F.unix_seconds("created_at") / _SECONDS_PER_DAY).cast("int")
        )
        tags_df = stream_df.select(
            day.alias("day"), F.explode(tags("tweet")).alias("tag"), "post_id"
        ).dropna()
        # State is keyed by post as well as tag, so a viral tag does not skew one partition. Streaming deduplication
        # has no map-side aggregation, so frequently scraped posts are deduplicated per Arrow batch before the shuffle.
        return tags_df.mapInArrow(
            _deduplicate_per_batch, tags_df.schema
        ).dropDuplicates()

    def changes(self, df: DataFrame) -> DataFrame:
        return df.select("day", "tag", F.lit(1).alias("n_posts"))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("day", "tag").agg(F.sum("n_posts").alias("n_posts"))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "day", "tag", tag_type("tag").alias("kind"), "n_posts"
        )


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
