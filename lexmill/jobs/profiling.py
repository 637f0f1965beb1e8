"""Jobs that profile a corpus to help choose vocabulary sizes and sequence lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions import presets
from lexmill.functions.characters import NON_WHITESPACE_RUNS, WORDS
from lexmill.functions.tokens import tokenize, word_ngrams
from lexmill.jobs import inputs
from lexmill.operators import splits
from lexmill.operators.profiling import (
    approximate_profile,
    frequent_items,
    profile_texts,
)
from lexmill.sources.tables import read_corpus, read_table


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, vocabulary and text lengths of the questions before and after cleaning."""
    text_by_stage = F.create_map(
        F.lit("raw"),
        "question_text",
        F.lit("cleaned"),
        presets.plain_words("question_text"),
    )
    texts = inputs.questions(spark, data_dir).select(
        F.explode(text_by_stage).alias("stage", "text")
    )
    return profile_texts(texts, "text", ["stage"])


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each language's vocabulary size and length percentiles in one pass over the documents."""
    documents = read_corpus(spark, data_dir, "documents").fillna({"lang": "unknown"})
    return approximate_profile(documents, "text", ["lang"])


def approx_frequent_bigrams(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.0005,
    max_error: float = 0.0001
) -> DataFrame:
    """Find bigrams with a relative frequency of at least ``min_share`` in the text files, without counting them all."""
    bigrams = F.explode(word_ngrams(tokenize("piece", WORDS), 2, 2)).alias("bigram")
    occurrences = inputs.read_report_chunks(
        spark, data_dir, WORDS, overlap=1, text=F.lower("content")
    ).select(bigrams)
    return frequent_items(occurrences, "bigram", min_share, max_error)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in labelled and unlabelled questions, and flag the words that have a pretrained vector."""
    words = F.explode(tokenize("question_text", NON_WHITESPACE_RUNS)).alias("word")
    word_counts = (
        inputs.questions(spark, data_dir)
        .select(words, inputs.is_labelled().alias("labelled"))
        .groupBy("word")
        .agg(
            F.count_if("labelled").alias("n_labelled"),
            F.count_if(~F.col("labelled")).alias("n_unlabelled"),
        )
    )
    joined_df = word_counts.join(inputs.dictionary(spark, data_dir), "word", "left")
    return joined_df.withColumn("known", F.isnotnull("rank")).drop("rank")


def sample_documents(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = inputs.SEED
) -> DataFrame:
    """Preview a corpus by returning its first ``size`` documents and a random sample of the same size."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    previews = {
        "first": splits.preview(documents, "doc_id", size),
        "random": splits.preview(documents, "doc_id", size, seed),
    }
    return splits.union_with_origin(previews, "mode")
