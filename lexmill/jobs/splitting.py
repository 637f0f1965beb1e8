"""Jobs that split, balance, weight and batch the labelled examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.characters import WORDS_AND_PUNCTUATION
from lexmill.functions.expressions import or_empty
from lexmill.functions.style import count_matches
from lexmill.jobs import inputs
from lexmill.operators import splits
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_table


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = inputs.TRAIN_FRACTION,
    seed: int = inputs.SEED
) -> DataFrame:
    """Randomly split the labelled questions into ``train`` and ``validation``, stratified by class."""
    return splits.split_at_random(
        _read_labelled_questions(spark, data_dir).select("qid", "target"),
        "qid",
        share,
        seed,
        by=["target"],
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    seed: int = inputs.SEED,
    output_dir: str | None = None
) -> DataFrame:
    """Randomly assign the labelled questions to folds, stratified by class.

    The ``folds`` table is partitioned by fold, so the training and validation sets from
    ``operators.splits.iter_fold_splits`` read only their own partitions.
    """
    folds_df = splits.assign_folds(
        _read_labelled_questions(spark, data_dir).select("qid", "target"),
        "qid",
        "target",
        folds,
        seed,
    )
    with job_output(spark, output_dir) as output:
        return output.table("folds", folds_df, partition_by=["fold"])


def shuffled_holdout_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = inputs.TRAIN_FRACTION,
    seed: int = inputs.SEED
) -> DataFrame:
    """Shuffle the labelled questions, hold out the last rows and assign the rest to training batches.

    The batch size grows from 4 to 32, so early training steps are fast and later ones are more stable.
    """
    shuffled = splits.shuffle(
        _read_labelled_questions(spark, data_dir).select("qid", "target"), ["qid"], seed
    )
    is_train = F.col("position") < splits.split_size(shuffled.rows, share)
    return shuffled.frame.withColumns(
        {
            "split": F.when(is_train, "train").otherwise("holdout"),
            "batch_no": F.when(is_train, splits.compounding_batch_number("position")),
        }
    )


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample each class to the size of the minority class, keeping the earliest questions."""
    balanced = splits.undersample(
        _read_labelled_questions(spark, data_dir), "target", ["row_no", "qid"]
    )
    return balanced.select("qid", "target", "class_rank", "question_text")


def length_buckets(
    spark: SparkSession, data_dir: str, *, batch_size: int = 512
) -> DataFrame:
    """Batch the labelled questions by token count to minimize padding."""
    n_tokens = count_matches(or_empty("question_text"), WORDS_AND_PUNCTUATION)
    lengths = inputs.read_labelled_questions(spark, data_dir).select(
        "qid", "row_no", n_tokens.alias("n_tokens")
    )
    return splits.bucket_by_length(
        lengths, "n_tokens", ["row_no", "qid"], batch_size
    ).drop("row_no")


def label_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the question targets and the post authors by frequency, and compute balanced class weights."""
    labels_by_task = {
        "target": _read_labelled_questions(spark, data_dir).select(
            F.col("target").cast("string").alias("label")
        ),
        "author": inputs.posts(spark, data_dir)
        .select(F.col("username").alias("label"))
        .dropna(),
    }
    return splits.index_labels(
        splits.union_with_origin(labels_by_task, "task"), "label", by=["task"]
    )


def _read_labelled_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions").where(inputs.is_labelled())
