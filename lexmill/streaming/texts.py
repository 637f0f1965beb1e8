"""Streaming tables for incoming questions and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.expressions import or_empty
from lexmill.functions.tokens import Analyzer
from lexmill.models.scoring import ExternalModel, TermWeightModel
from lexmill.operators.metrics import apply_threshold
from lexmill.operators.vocabulary import term_statistics, total
from lexmill.operators.weighting import smoothed_idf
from lexmill.streaming.arrivals import StreamingTable

# Sentinel term added to every document. Tokenization never produces it, so its ``df`` is the document count.
_DOCUMENT_COUNT_KEY = ""


class QuestionPredictions(StreamingTable):
    """An append-only table with one prediction per incoming question, from a model that is loaded once."""

    source = "questions"
    schema = "qid string, probability double, prediction int"

    def __init__(
        self, spark: SparkSession, path: str, model: TermWeightModel | ExternalModel
    ):
        super().__init__(spark, path)
        self.model = model

    def changes(self, df: DataFrame) -> DataFrame:
        return self.model.score(df, ["qid"], "question_text").withColumn(
            "prediction", apply_threshold("probability")
        )


class DocumentFrequencies(StreamingTable):
    """A vocabulary with term counts and document frequencies. IDF is computed at read time."""

    source = "review_files"
    schema = "term string, n bigint, df bigint"
    keys = ("term",)

    def changes(self, df: DataFrame) -> DataFrame:
        return term_statistics(
            df, F.array_append(Analyzer()(or_empty("content")), _DOCUMENT_COUNT_KEY)
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("term").agg(F.sum("n").alias("n"), F.sum("df").alias("df"))

    def read(self) -> DataFrame:
        counts = self.table.read()
        is_sentinel = F.col("term") == _DOCUMENT_COUNT_KEY
        return counts.where(~is_sentinel).withColumn(
            "idf", smoothed_idf(total(counts.where(is_sentinel), F.sum("df")))
        )
