"""Input readers and transformations shared by multiple jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import SPACE_DELIMITED_TOKENS
from lexmill.functions.expressions import ColumnOrName
from lexmill.functions.tokens import tokenize
from lexmill.operators.posts import get_latest_versions
from lexmill.operators.segmentation import split_lines, split_pieces
from lexmill.operators.splits import split_at_random, split_in_order
from lexmill.operators.vocabulary import index_by_appearance
from lexmill.plans.staging import Measured
from lexmill.sources.files import read_numbered_lines
from lexmill.sources.reviews import labelled_reviews
from lexmill.sources.tables import read_corpus, read_table, repartition_if_small
from lexmill.sources.word_vectors import parse_word_vectors, ranked_words

TRAIN_FRACTION = 0.8
SEED = 2
# Exclusive upper bound on word ids. Ids start at 1 because 0 is reserved for padding.
WORD_ID_LIMIT = 250_000
# Fixed input length of a neural network, in words.
SEQUENCE_LENGTH = 80
LINE_KEYS = ["file_id", "line_no"]
CHUNK_KEYS = ["file_id", "piece_no"]


def is_labelled() -> Column:
    """Return a predicate for questions whose target is 0 or 1. It is never null, so it is safe to negate."""
    return F.isnotnull("target") & F.col("target").isin(0, 1)


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "questions")


def read_labelled_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions(spark, data_dir).where(is_labelled())


def split_questions_sequentially(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled questions with a ``split`` column: ``train`` for the first 80% in input order, else ``test``."""
    return split_in_order(
        read_labelled_questions(spark, data_dir), ["row_no", "qid"], TRAIN_FRACTION
    )


def split_questions_randomly(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = TRAIN_FRACTION,
    stratified: bool = True,
) -> DataFrame:
    """Return labelled questions with a ``split`` column: ``train`` for a random fraction, else ``validation``."""
    return split_at_random(
        read_labelled_questions(spark, data_dir),
        "qid",
        train_fraction,
        SEED,
        by=["target"] if stratified else [],
    )


def questions_to_examples(questions_df: DataFrame) -> DataFrame:
    """Convert questions to the schema that classifiers expect."""
    return questions_df.drop("row_no").withColumnsRenamed(
        {"qid": "id", "question_text": "text", "target": "label"}
    )


def examples_to_questions(examples: DataFrame) -> DataFrame:
    """Restore the column names changed by ``questions_to_examples``."""
    return examples.withColumnsRenamed(
        {"id": "qid", "text": "question_text", "label": "target"}
    )


def tokenize_question() -> Column:
    """Split the question text on spaces, matching the tokenization of pretrained vector files."""
    return tokenize("question_text", SPACE_DELIMITED_TOKENS)


def build_word_index(questions_df: DataFrame) -> Measured:
    """Assign ids from 1 to the ``tokenize_question`` tokens, by descending frequency and then first occurrence."""
    return index_by_appearance(
        questions_df,
        tokenize_question(),
        "row_no",
        first_id=1,
        max_terms=WORD_ID_LIMIT - 1,
    )


def posts(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Return the latest version of each post, optionally keeping only those latest versions that match ``where``."""
    return get_latest_versions(read_table(spark, data_dir, "posts"), where)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled reviews with their ``split`` and ``sentiment`` columns."""
    return labelled_reviews(read_corpus(spark, data_dir, "review_files"))


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-blank lines of the text files, keyed by ``LINE_KEYS``."""
    lines = split_lines(
        read_corpus(spark, data_dir, "text_files"), ["file_id"], "content"
    )
    return repartition_if_small(lines, data_dir, "text_files", LINE_KEYS)


def read_report_chunks(
    spark: SparkSession,
    data_dir: str,
    pattern: str,
    overlap: int,
    text: ColumnOrName = "content",
) -> DataFrame:
    """Read the text files as bounded-length chunks that overlap by ``overlap`` tokens, keyed by ``CHUNK_KEYS``."""
    chunks = split_pieces(
        read_corpus(spark, data_dir, "text_files"), ["file_id"], text, pattern, overlap
    )
    return repartition_if_small(chunks, data_dir, "text_files", CHUNK_KEYS)


def read_pretrained_vectors(
    spark: SparkSession, data_dir: str, vector_file: str | None = None
) -> DataFrame:
    """Read pretrained word vectors from ``vector_file``, or from the data directory if no file is given."""
    lines = (
        read_numbered_lines(spark, vector_file)
        if vector_file
        else read_corpus(spark, data_dir, "vector_lines")
    )
    return parse_word_vectors(lines)


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that have a pretrained vector, ranked by their position in the vector file."""
    return ranked_words(read_corpus(spark, data_dir, "vector_lines"))
