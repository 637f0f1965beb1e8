"""Authorship attribution for social media posts."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.presets import CleaningRules
from lexmill.functions.tokens import Analyzer
from lexmill.models import classifiers
from lexmill.models.stages import TextCleaner


@dataclass(frozen=True)
class AuthorModel:
    """An SVM on the unigram and bigram TF-IDF of cleaned posts. Uses one-vs-rest for more than two authors."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        posts: DataFrame,
        id_column: str,
        text: str,
        author: str,
        stop_words: Collection[str],
    ) -> "AuthorModel":
        cleaner = TextCleaner(
            "social",
            CleaningRules(stop_words=stop_words),
            inputCol="post",
            outputCol="text",
        )
        pipeline = classifiers.prepend_cleaner(
            cleaner, classifiers.tfidf_svm(Analyzer(longest_ngram=2))
        )
        examples = posts.select(id_column, text, author).toDF("id", "post", "author")
        return cls(classifiers.fit_with_string_labels(pipeline, examples, "author"))

    def predict(self, texts: DataFrame, id_column: str, text: str) -> DataFrame:
        """Add a ``predicted`` column with the most likely author. Empty and null texts also get a prediction."""
        examples = texts.withColumns({"id": F.col(id_column), "post": F.col(text)})
        return self.pipeline.transform(examples).select(*texts.columns, "predicted")

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> "AuthorModel":
        return cls(PipelineModel.load(path))
