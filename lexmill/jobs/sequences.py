"""Jobs that index words and characters, and encode texts as id sequences for neural models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import WORDS_AND_PUNCTUATION
from lexmill.functions.tokens import pad_left, tokenize
from lexmill.jobs import inputs
from lexmill.operators import sequences
from lexmill.operators.splits import assign_full_batches
from lexmill.operators.vocabulary import index_by_frequency
from lexmill.plans.staging import checkpoint, measure
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_corpus

UNKNOWN_ID, PADDING_ID = 0, 1


def build_vocabulary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the frequency-ranked word index of all questions and save it as ``vocabulary``."""
    vocabulary = inputs.build_word_index(inputs.questions(spark, data_dir)).frame
    with job_output(spark, output_dir) as output:
        return output.table(
            "vocabulary", vocabulary.withColumnRenamed("df", "n_questions")
        )


def padded_sequences(
    spark: SparkSession, data_dir: str, *, length: int = inputs.SEQUENCE_LENGTH
) -> DataFrame:
    """Encode each question as exactly ``length`` word ids, truncating on the right or padding on the left."""
    encoded, _ = _encode_questions(spark, data_dir)
    return encoded.select(
        "qid",
        F.array_size("token_ids").alias("n_ids"),
        pad_left("token_ids", length).alias("ids"),
    )


def append_ngram_ids(
    spark: SparkSession, data_dir: str, *, longest: int = 2
) -> DataFrame:
    """Append n-gram ids to each question's word ids so that a bag-of-words model can capture word order."""
    encoded, vocab_size = _encode_questions(spark, data_dir)
    encoded = checkpoint(encoded)
    ngram_index = sequences.index_ngrams(encoded, "token_ids", vocab_size + 1, longest)
    return sequences.append_ngrams(
        encoded, ["qid"], "token_ids", ngram_index, "ids", longest
    ).select(
        "qid",
        F.col("token_ids").cast("array<bigint>"),
        "ids",
        F.array_size("ids").alias("n_ids"),
        F.lit(vocab_size + ngram_index.rows + 1).cast("bigint").alias("n_features"),
    )


def _encode_questions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the ``token_ids`` for each ``qid`` and the vocabulary size, which is also the highest id."""
    questions = inputs.questions(spark, data_dir)
    vocabulary = inputs.build_word_index(questions)
    tokenized = questions.select(
        "qid", F.coalesce(inputs.tokenize_question(), F.array()).alias("token_ids")
    )
    return (
        sequences.encode(tokenized, ["qid"], "token_ids", vocabulary, into="token_ids"),
        vocabulary.rows,
    )


def encode_decode_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    max_terms: int = 120_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save a vocabulary from the labelled questions, then encode and decode all questions with it.

    The decoded text shows the actual model input, with ``UNK`` in place of each out-of-vocabulary word.
    """
    questions = inputs.questions(spark, data_dir)
    tokens = tokenize("question_text", WORDS_AND_PUNCTUATION)
    vocabulary = index_by_frequency(
        questions.where(inputs.is_labelled()), tokens, PADDING_ID + 1, max_terms
    )
    with job_output(spark, output_dir) as output:
        saved_vocab = measure(output.table("vocabulary", vocabulary.frame))
    encoded = sequences.encode(
        questions.select("qid", tokens.alias("ids")),
        ["qid"],
        "ids",
        saved_vocab,
        "ids",
        UNKNOWN_ID,
    )
    decoded = sequences.decode(encoded, ["qid"], "ids", saved_vocab, into="decoded")
    return decoded.withColumn("decoded", F.array_join("decoded", " "))


def char_training_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 100,
    batch_size: int = 64,
    seed: int = inputs.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the text files into shuffled batches of input and target windows for a next-character model.

    Writes the ``characters`` table and a ``batches`` table containing only full batches. The result also
    includes the remaining windows, with a null batch number.
    """
    files = read_corpus(spark, data_dir, "text_files")
    alphabet = sequences.collect_alphabet(files, "content")
    key_cols = ["file_id", "chunk_no"]
    chunks = assign_full_batches(
        sequences.split_into_chunks(files, ["file_id"], "content", length + 1),
        key_cols,
        batch_size,
        seed,
    )
    windows = chunks.withColumn(
        "chunk", sequences.character_ids("chunk", alphabet)
    ).select(*key_cols, *sequences.input_and_target("chunk"), "batch_no")
    with job_output(spark, output_dir) as output:
        output.table("characters", sequences.character_table(spark, alphabet))
        batches = output.table("batches", windows.where(F.isnotnull("batch_no")))
    return batches.unionByName(windows.where(F.isnull("batch_no")))
