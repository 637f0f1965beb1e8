"""Jobs that incrementally update a stored table from new Parquet files in a directory.

Each run processes the files added since the previous run and then exits, so it can be scheduled. To
run a continuous stream instead, call ``follow`` on the table classes in ``lexmill.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from lexmill.models.scoring import TermWeightModel
from lexmill.streaming.posts import DailyTagCounts, PostArchive
from lexmill.streaming.texts import DocumentFrequencies, QuestionPredictions


def archive_arriving_posts(
    spark: SparkSession, data_dir: str, *, table_dir: str
) -> DataFrame:
    """Upsert the latest version of each scraped post, handling late and duplicate records."""
    return PostArchive(spark, table_dir).catch_up(data_dir)


def count_arriving_tags(
    spark: SparkSession, data_dir: str, *, table_dir: str
) -> DataFrame:
    """Update the daily post counts for each hashtag and mention."""
    return DailyTagCounts(spark, table_dir).catch_up(data_dir)


def score_arriving_questions(
    spark: SparkSession, data_dir: str, *, saved_model: str, table_dir: str
) -> DataFrame:
    """Score new questions with a saved term weight model, writing each prediction exactly once."""
    return QuestionPredictions(
        spark, table_dir, TermWeightModel.load(spark, saved_model)
    ).catch_up(data_dir)


def count_arriving_terms(
    spark: SparkSession, data_dir: str, *, table_dir: str
) -> DataFrame:
    """Update the vocabulary's term and document frequencies from new reviews."""
    return DocumentFrequencies(spark, table_dir).catch_up(data_dir)
