"""Jobs that apply pretrained word embeddings or train embeddings from co-occurrence statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import WORDS, WORDS_AND_PUNCTUATION
from lexmill.functions.tokens import Analyzer, tokenize
from lexmill.jobs import inputs
from lexmill.models.skipgram import fit_skipgram
from lexmill.operators import embeddings
from lexmill.operators.cooccurrence import learn_word_vectors, neighbour_probabilities
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_corpus
from lexmill.sources.word_vectors import DIMENSION, write_word_vectors

# Fixed attention query vector, used when no trained one is available.
DEFAULT_ATTENTION_WEIGHTS = tuple(
    (component % 7 - 3) / 10 for component in range(DIMENSION)
)


def build_embedding_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    vector_file: str | None = None,
    seed: int = inputs.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the embedding matrix for the word index of all questions, and save it as ``embedding_matrix``.

    Vectors are read from the text file ``vector_file`` if given, otherwise from ``data_dir``. Out-of-vocabulary
    words get random vectors with the same mean and standard deviation as the pretrained ones.
    """
    vectors = inputs.read_pretrained_vectors(spark, data_dir, vector_file)
    matrix = embeddings.embedding_matrix(
        inputs.build_word_index(inputs.questions(spark, data_dir)), vectors, seed
    )
    with job_output(spark, output_dir) as output:
        return output.table("embedding_matrix", matrix)


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pretrained vector for each token in the tokenized sentences."""
    sentences = read_corpus(spark, data_dir, "tagged_sentences")
    return embeddings.embed_tokens(
        sentences,
        ["sentence_id"],
        "tokens",
        inputs.read_pretrained_vectors(spark, data_dir),
    )


def pool_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mean, max and attention pooling to each question's word vectors."""
    pooling = embeddings.Pooling(
        ["mean", "max", "attention"], DEFAULT_ATTENTION_WEIGHTS
    )
    tokens = tokenize("question_text", WORDS_AND_PUNCTUATION)
    vectors = inputs.read_pretrained_vectors(spark, data_dir)
    return embeddings.pool_vectors(
        inputs.questions(spark, data_dir), ["qid"], tokens, vectors, pooling
    )


def cooccurrence_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram and adjacent-pair probabilities and pointwise mutual information (PMI) for review words."""
    return neighbour_probabilities(
        read_corpus(spark, data_dir, "review_files"), Analyzer(pattern=WORDS)("content")
    )


def svd_word_vectors(
    spark: SparkSession, data_dir: str, *, rank: int = 32, output_dir: str | None = None
) -> DataFrame:
    """Compute word vectors for the reviews by SVD of the PMI matrix, and save them as ``vectors``."""
    vectors = learn_word_vectors(
        read_corpus(spark, data_dir, "review_files"),
        Analyzer(pattern=WORDS)("content"),
        rank,
    )
    with job_output(spark, output_dir) as output:
        return output.table("vectors", vectors)


def train_skipgram_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = 2,
    passes: int = 2,
    min_blocks: int = 4,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Train skip-gram vectors for every word in the text files, as an alternative to pretrained vectors.

    Writes the table ``vectors`` and the text output ``vector_lines``, most frequent words first. Long files are
    split into chunks of a few thousand characters, and context windows do not cross chunk boundaries. At least
    ``min_blocks`` tasks train in parallel, each on its own partition of the model.
    """
    chunks = inputs.read_report_chunks(
        spark, data_dir, WORDS, overlap=0, text=F.lower("content")
    )
    sentences = chunks.select(tokenize("piece", WORDS).alias("words"))
    trained_vectors = fit_skipgram(
        sentences, "words", DIMENSION, window, passes, seed, min_blocks
    )
    with job_output(spark, output_dir) as output:
        vectors = output.table("vectors", trained_vectors.select("word", "n", "vector"))
        write_word_vectors(vectors, output.path("vector_lines"))
    return vectors
