"""Topic modelling and keyword extraction jobs for the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import LONG_LETTER_RUNS, WORDS_AND_PUNCTUATION
from lexmill.functions.tokens import Analyzer, tokenize
from lexmill.jobs import inputs
from lexmill.models.topics import TopicModel, top_topics, top_documents_per_topic
from lexmill.operators.keywords import extract_keywords
from lexmill.plans.lookups import lookup
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_corpus
from lexmill.sources.word_lists import stop_words

SEED = 123
TERMS_PER_TOPIC = 10


def report_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a topic model on the TF-IDF of all tokens in the report lines and return each topic's top terms.

    Each line's topic distribution is written to ``mixtures``.
    """
    lines = inputs.read_report_lines(spark, data_dir).select(
        *inputs.LINE_KEYS, tokenize("text", WORDS_AND_PUNCTUATION).alias("terms")
    )
    model = TopicModel.fit(
        lines,
        inputs.LINE_KEYS,
        "terms",
        topics,
        max_terms=2**18,
        seed=SEED,
        use_idf=True,
    )
    with job_output(spark, output_dir) as output:
        output.table("mixtures", model.mixtures())
        return output.table("topics", model.top_terms(TERMS_PER_TOPIC))


def report_topic_digest(
    spark: SparkSession, data_dir: str, *, topics: int = 5, lines: int = 5
) -> DataFrame:
    """Summarize each topic of the reports by its keywords and its most representative lines."""
    model = _fit_word_count_topics(spark, data_dir, topics)
    terms_by_rank = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    keywords = (
        model.top_terms(TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(terms_by_rank.alias("keywords"))
    )
    top_lines = top_documents_per_topic(model.mixtures(), inputs.LINE_KEYS, lines)
    digest = lookup(
        inputs.read_report_lines(spark, data_dir),
        top_lines.join(keywords, "topic"),
        inputs.LINE_KEYS,
    )
    return digest.select(
        "topic", "rank", "keywords", *inputs.LINE_KEYS, "text", "share"
    )


def line_topic_mixtures(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each report line's topic distribution and top three topics, and write each topic's top terms."""
    model = _fit_word_count_topics(spark, data_dir, topics)
    with job_output(spark, output_dir) as output:
        output.report("topics", model.top_terms(TERMS_PER_TOPIC))
    return model.mixtures().select(
        *inputs.LINE_KEYS,
        "n_words",
        "mixture",
        top_topics("mixture", 3).alias("top_topics"),
    )


def report_keywords(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Extract keywords from each report independently, using term co-occurrence within sentences."""
    files = read_corpus(spark, data_dir, "text_files")
    return extract_keywords(
        files, "file_id", "content", stop_words(spark, data_dir, "en"), top
    )


def _fit_word_count_topics(
    spark: SparkSession, data_dir: str, num_topics: int
) -> TopicModel:
    """Fit a topic model on the counts of the 20,000 most frequent words, excluding numbers and stop words."""
    analyzer = Analyzer(
        pattern=LONG_LETTER_RUNS, stop_words=stop_words(spark, data_dir, "en")
    )
    lines = inputs.read_report_lines(spark, data_dir).select(
        *inputs.LINE_KEYS, analyzer("text").alias("terms")
    )
    return TopicModel.fit(
        lines, inputs.LINE_KEYS, "terms", num_topics, max_terms=20_000, seed=SEED
    )
