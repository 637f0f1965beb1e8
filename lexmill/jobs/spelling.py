"""Jobs that detect and correct misspellings, using the vocabulary of pretrained word vectors as the dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import NON_WHITESPACE_RUNS, LETTER_RUNS
from lexmill.functions.tokens import tokenize
from lexmill.jobs import inputs
from lexmill.operators import spelling
from lexmill.operators.vocabulary import index_by_appearance
from lexmill.plans.lookups import lookup


def find_misspellings(
    spark: SparkSession, data_dir: str, *, top: int = 90_000
) -> DataFrame:
    """Suggest corrections for the out-of-vocabulary words among the ``top`` most frequent question words."""
    tokens = tokenize("question_text", NON_WHITESPACE_RUNS)
    vocabulary = index_by_appearance(
        inputs.questions(spark, data_dir), tokens, "row_no", max_terms=top
    )
    frequent_words = vocabulary.select(F.col("term").alias("word"), "n")
    corrections = spelling.find_corrections(
        frequent_words.frame, inputs.dictionary(spark, data_dir)
    )
    return lookup(corrections, frequent_words, "word").select(
        "word", "n", "correction", "edits"
    )


def spelling_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each lowercased out-of-vocabulary question word with every dictionary word at edit distance 1 or 2."""
    words = F.explode(tokenize(F.lower("question_text"), LETTER_RUNS)).alias("word")
    return spelling.find_candidates(
        inputs.questions(spark, data_dir).select(words),
        inputs.dictionary(spark, data_dir),
    )


def correct_question_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each misspelled word in the questions with the most likely dictionary word."""
    questions = inputs.questions(spark, data_dir).select("qid", "question_text")
    corrected = spelling.correct_texts(
        questions, ["qid"], "question_text", inputs.dictionary(spark, data_dir)
    )
    return corrected.drop("question_text")
