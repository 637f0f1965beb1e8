"""Jobs for text cleaning, normalization, stemming and lemmatization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions import cleaning, presets
from lexmill.functions.characters import LETTER_RUNS
from lexmill.functions.stemming import porter_stem, swedish_stem
from lexmill.functions.tokens import Analyzer
from lexmill.jobs import inputs
from lexmill.operators.conflation import (
    conflate,
    count_changes,
    summarize_stems,
    build_stem_table,
)
from lexmill.operators.posts import matches
from lexmill.plans.staging import checkpoint, measure
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_corpus
from lexmill.sources.word_lists import load_cleaning_rules, stop_words, read_word_list


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize review files to plain lowercase words, with and without stripping markup first."""
    return read_corpus(spark, data_dir, "review_files").select(
        "path",
        presets.plain_words("content").alias("cleaned"),
        presets.plain_words(cleaning.strip_markup("content")).alias(
            "cleaned_no_markup"
        ),
    )


def clean_posts(
    spark: SparkSession, data_dir: str, *, language: str = "sv"
) -> DataFrame:
    """Remove image links, URL noise, punctuation and the given language's stop words from each post."""
    cleaned = presets.social("tweet", stop_words(spark, data_dir, language))
    return inputs.posts(spark, data_dir).select(
        "post_id", "username", cleaned.alias("cleaned")
    )


def clean_spaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean questions by splitting symbols into separate tokens, masking numbers and correcting misspellings."""
    cleaned = presets.spaced("question_text", load_cleaning_rules(spark, data_dir))
    return inputs.questions(spark, data_dir).select("qid", cleaned.alias("cleaned"))


def clean_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean questions by keeping only words, expanding contractions and correcting misspellings."""
    cleaned = presets.stripped("question_text", load_cleaning_rules(spark, data_dir))
    return inputs.questions(spark, data_dir).select("qid", cleaned.alias("cleaned"))


def clean_for_analyzer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase questions for tokenization in two variants: numbers removed, and numbers masked with no punctuation."""
    separated = presets.separated("question_text", load_cleaning_rules(spark, data_dir))
    return (
        inputs.questions(spark, data_dir)
        .withColumn("separated", separated)
        .select(
            "qid",
            presets.for_tokenizing("separated").alias("without_numbers"),
            presets.for_tokenizing("separated", punctuation=False, numbers=True).alias(
                "masked_numbers"
            ),
        )
    )


def clean_for_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean questions to maximize token coverage by the pretrained embeddings."""
    cleaned = presets.for_embeddings(
        "question_text", load_cleaning_rules(spark, data_dir)
    )
    return inputs.questions(spark, data_dir).select("qid", cleaned.alias("cleaned"))


def normalize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post in three forms: NFKD-normalized, ASCII-folded, and with non-ASCII characters removed."""
    return inputs.posts(spark, data_dir).select(
        "post_id",
        cleaning.decompose("tweet").alias("decomposed"),
        cleaning.fold_ascii("tweet").alias("folded"),
        cleaning.strip(cleaning.drop_non_ascii("tweet")).alias("ascii_only"),
    )


def analyze_tokens(
    spark: SparkSession, data_dir: str, *, stem: bool = True, lemmatize: bool = False
) -> DataFrame:
    """Clean and tokenize questions and remove stop words, then optionally stem and lemmatize the tokens."""
    tokens = presets.extract_content_tokens(
        "question_text", load_cleaning_rules(spark, data_dir)
    )
    analyzed = inputs.questions(spark, data_dir).select("qid", tokens.alias("tokens"))
    if stem:
        analyzed = checkpoint(analyzed)
        analyzed = conflate(
            analyzed,
            ["qid"],
            "tokens",
            build_stem_table(analyzed, "tokens", porter_stem),
            into="tokens",
        )
    return (
        _lemmatize(analyzed, "qid", data_dir, into="tokens") if lemmatize else analyzed
    )


def lemmatize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each sentence using the lemma lookup table, and count the tokens that changed."""
    sentences = read_corpus(spark, data_dir, "tagged_sentences").select(
        "sentence_id", "tokens"
    )
    lemmatized = _lemmatize(sentences, "sentence_id", data_dir, into="lemmas")
    return lemmatized.select(
        "sentence_id", "lemmas", count_changes("tokens", "lemmas").alias("n_changed")
    )


def _lemmatize(
    documents: DataFrame, id_column: str, data_dir: str, into: str
) -> DataFrame:
    lemma_table = measure(
        read_word_list(documents.sparkSession, data_dir, "lemmas").toDF("form", "base")
    )
    return conflate(documents, [id_column], "tokens", lemma_table, into)


def stem_groups_swedish(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group the words of Swedish posts by stem, and write the stemmed posts to ``stemmed_posts``."""
    analyzer = Analyzer(
        pattern=LETTER_RUNS, stop_words=stop_words(spark, data_dir, "sv")
    )
    swedish_posts = inputs.posts(
        spark, data_dir, where=matches(language="sv") & F.isnotnull("tweet")
    )
    tokenized = checkpoint(
        swedish_posts.select("post_id", analyzer("tweet").alias("stems"))
    )
    stem_table = build_stem_table(tokenized, "stems", swedish_stem)
    with job_output(spark, output_dir) as output:
        stemmed = output.table(
            "stemmed_posts",
            conflate(tokenized, ["post_id"], "stems", stem_table, into="stems"),
        )
    return summarize_stems(stem_table.frame, stemmed, "stems").withColumnRenamed(
        "df", "n_posts"
    )
