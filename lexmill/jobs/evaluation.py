"""Jobs that compute evaluation metrics from the validation scores logged by training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.jobs import inputs
from lexmill.operators import metrics
from lexmill.plans.lookups import lookup
from lexmill.plans.staging import checkpoint
from lexmill.sources.outputs import job_output
from lexmill.sources.tables import read_table

RUN_EPOCH_KEYS = ["run_id", "epoch"]


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per run and epoch, under two decision rules."""
    decision_rules = F.create_map(
        F.lit("above_0.35"),
        metrics.apply_threshold("score", 0.35),
        F.lit("from_0.5"),
        metrics.apply_threshold("score", 0.5, inclusive=True),
    )
    predictions = _read_labelled_scores(spark, data_dir).select(
        "*", F.explode(decision_rules).alias("rule", "prediction")
    )
    return metrics.binary_metrics(
        predictions, "target", "prediction", [*RUN_EPOCH_KEYS, "rule"]
    )


def roc_auc_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the log loss per run and epoch."""
    scores = checkpoint(_read_labelled_scores(spark, data_dir).drop("fold"))
    losses = scores.groupBy(RUN_EPOCH_KEYS).agg(
        metrics.log_loss("target", "score").alias("log_loss")
    )
    return metrics.roc_auc(scores, "target", "score", RUN_EPOCH_KEYS).join(
        losses, RUN_EPOCH_KEYS
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, threshold: float = metrics.DECISION_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus their averages and accuracy, per run and epoch."""
    predictions = _read_labelled_scores(spark, data_dir).withColumn(
        "prediction", metrics.apply_threshold("score", threshold)
    )
    return metrics.classification_report(
        predictions, "target", "prediction", RUN_EPOCH_KEYS, classes=["0", "1"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at each threshold from 0 to 0.5 per run and epoch, and flag the best threshold."""
    return metrics.sweep_thresholds(
        _read_labelled_scores(spark, data_dir), "target", "score", RUN_EPOCH_KEYS
    ).drop("tn")


def fold_score_report(
    spark: SparkSession, data_dir: str, *, folds: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV per run with each fold's F1 by threshold at its last epoch, and the mean best threshold."""
    scores = _read_labelled_scores(spark, data_dir).where(
        F.col("fold").between(0, folds - 1)
    )
    sweeps = checkpoint(
        metrics.sweep_thresholds(scores, "target", "score", ["run_id", "fold", "epoch"])
    )
    last_epochs = sweeps.groupBy("run_id", "fold").agg(F.max("epoch").alias("epoch"))
    last_sweeps = lookup(sweeps, last_epochs, ["run_id", "fold", "epoch"])
    mean_thresholds = last_sweeps.groupBy("run_id").agg(
        metrics.mean_best_threshold().alias("mean_threshold")
    )
    report = checkpoint(
        metrics.f1_by_fold(last_sweeps, folds, ["run_id"])
        .join(mean_thresholds, "run_id")
        .repartition("run_id")
    )
    with job_output(spark, output_dir) as output:
        output.csv(
            "fold_scores",
            report.sortWithinPartitions("run_id", "threshold_pct"),
            partition_by=["run_id"],
        )
    return report


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best epoch per run and fold, separately by validation loss and by validation F1."""
    val_loss = metrics.log_loss("target", "score").alias("val_loss")
    epoch_metrics = metrics.binary_metrics(
        _read_labelled_scores(spark, data_dir),
        "target",
        metrics.apply_threshold("score"),
        ["run_id", "fold", "epoch"],
        also=[val_loss],
    )
    history = epoch_metrics.withColumnRenamed("f1", "val_f1").unpivot(
        ["run_id", "fold", "epoch"], ["val_loss", "val_f1"], "metric", "value"
    )
    return metrics.best_epochs(history, ["run_id", "fold"])


def categorical_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy and accuracy per class from the raw logits in the ``embeddings`` table."""
    return metrics.categorical_log_loss(
        read_table(spark, data_dir, "embeddings"), "label", "embedding", by=["label"]
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated scores in [0, 1] and join them to the ``target`` of each labelled question."""
    scores = (
        read_table(spark, data_dir, "model_scores")
        .where(F.col("score").between(0, 1))
        .distinct()
    )
    targets = (
        read_table(spark, data_dir, "questions")
        .where(inputs.is_labelled())
        .select("qid", "target")
    )
    return scores.join(targets, "qid").drop("qid")
