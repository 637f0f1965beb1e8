"""Latent Dirichlet allocation topic models, with top terms and topic mixtures exposed as DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import IDF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.models.estimators import training_tasks
from lexmill.models.topic_fitting import fit_topics
from lexmill.models.topic_inference import infer_mixtures
from lexmill.models.vectorizers import TermCounter
from lexmill.plans.lookups import lookup
from lexmill.plans.ranking import top_per_group
from lexmill.plans.staging import Measured, stage

# An LDA iteration costs more than a linear model's gradient step, so it is split into more tasks.
_WORK_PER_BYTE = 4
# Just above the EM optimizer's lower bound of 1, so that each document favours few topics.
_CONCENTRATION = 1.01


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model with its vocabulary and the vectorized training ``documents``."""

    lda: LDAModel
    vocabulary: Measured
    documents: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ids: Sequence[str],
        terms: str,
        topics: int,
        max_terms: int,
        seed: int,
        use_idf: bool = False,
        passes: int = 30,
    ) -> "TopicModel":
        """Fit on the counts, or unnormalized TF-IDF, of the most frequent terms. Documents without any are dropped.

        Uses expectation maximization, so each of the ``passes`` covers every document. MLlib's online optimizer
        samples its mini-batches with replacement, so it misses documents even at a sampling rate of 1.
        """
        counter = TermCounter(
            max_terms, inputCol=terms, outputCol="counts", idCols=list(ids)
        ).fit(documents)
        if counter.table.rows == 0:
            raise ValueError("The documents hold no terms to find topics in.")
        word_count = F.aggregate(
            F.unwrap_udt("counts")["values"], F.lit(0.0), lambda acc, x: acc + x
        )
        term_counts = stage(counter.transform(documents))
        vectors = term_counts.frame.withColumn("n_words", word_count.cast("int")).where(
            F.col("n_words") > 0
        )
        if use_idf:
            vectors = (
                IDF(inputCol="counts", outputCol="features")
                .fit(term_counts.frame)
                .transform(vectors)
            )
        else:
            vectors = vectors.withColumnRenamed("counts", "features")
        features = vectors.select("features").coalesce(
            training_tasks(term_counts, _WORK_PER_BYTE)
        )
        lda_model = fit_topics(
            features, counter.table.rows, topics, _CONCENTRATION, passes, seed
        )
        return cls(lda_model, counter.table, vectors)

    def top_terms(self, k: int) -> DataFrame:
        """Return each topic's top ``k`` terms: ``topic``, ``rank``, ``term`` and ``weight`` (probability in the topic)."""
        topic_terms = self.lda.describeTopics(k).select(
            "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights"))
        )
        ranked = topic_terms.select("topic", F.col("pos") + 1, "col.*").toDF(
            "topic", "rank", "term_id", "weight"
        )
        return lookup(ranked, self.vocabulary, "term_id").select(
            "topic", "rank", "term", "weight"
        )

    def mixtures(self) -> DataFrame:
        """Return the documents with ``n_words`` and ``mixture``, their topic distribution."""
        mixture = infer_mixtures(self.documents.sparkSession, self.lda, "features")
        return self.documents.withColumn("mixture", mixture).drop("counts", "features")


def top_topics(mixture_col: str, k: int) -> Column:
    """Return the top ``k`` topics by descending share. Ties are broken by the lower topic index."""
    sorted_topics = F.sort_array(
        F.transform(
            mixture_col, lambda share, topic: F.struct(-share, topic.alias("topic"))
        )
    )
    return F.slice(sorted_topics["topic"], 1, k)


def top_documents_per_topic(
    mixtures: DataFrame, ids: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` documents with the highest ``share`` for each ``topic``."""
    shares = mixtures.select(
        "*", F.posexplode_outer("mixture").alias("topic", "share")
    ).drop("mixture")
    return top_per_group(shares, ["topic"], [F.desc("share"), *ids], k)
