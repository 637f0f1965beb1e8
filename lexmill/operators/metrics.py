"""Exact evaluation metrics, per group or over a whole table.

Counts are global, never averaged over batches, and a ratio with a zero denominator is 0. Rows are
aggregated map-side or by score range, so skewed groups are safe.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.expressions import (
    ColumnOrName,
    all_finite,
    as_column,
    bind,
    safe_divide,
)

# The probability above which a question is flagged. It is below 0.5 because the positive class is rare.
DECISION_THRESHOLD = 0.35
_PROBABILITY_EPSILON = 1e-7


def apply_threshold(
    score: ColumnOrName,
    threshold: float | Column = DECISION_THRESHOLD,
    inclusive: bool = False,
) -> Column:
    """Return 1 where the score exceeds the threshold (or equals it, if ``inclusive``), otherwise 0."""
    score = as_column(score)
    return (score >= threshold if inclusive else score > threshold).cast("int")


def confusion_counts(label: ColumnOrName, prediction: ColumnOrName) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``, with 1 as the positive class."""
    actual = as_column(label) == 1
    predicted = as_column(prediction) == 1
    conditions = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tn": ~actual & ~predicted,
    }
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def f1_score(
    tp: ColumnOrName = "tp", fp: ColumnOrName = "fp", fn: ColumnOrName = "fn"
) -> Column:
    """Compute F1 from confusion counts."""
    twice_tp = 2 * as_column(tp)
    return safe_divide(twice_tp, twice_tp + as_column(fp) + as_column(fn))


def mean_cross_entropy(probability: ColumnOrName) -> Column:
    """Return the mean cross-entropy aggregate, given the true class probability, which is clipped to avoid 0 and 1."""
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return F.avg(-F.log(clipped))


def log_loss(label: str, probability: str) -> Column:
    """Return the mean binary cross-entropy aggregate, given the probability of class 1."""
    return mean_cross_entropy(
        F.when(F.col(label) == 1, F.col(probability)).otherwise(1 - F.col(probability))
    )


def binary_metrics(
    examples: DataFrame,
    label: str,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and any extra aggregates in ``also``."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    counts = examples.groupBy(*by).agg(*confusion_counts(label, prediction), *also)
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": f1_score(),
        }
    )


def roc_auc(
    examples: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc``. Ties count half, and AUC is null if a class is absent.

    Scores are range-partitioned into ranges of equal size. Each task counts the concordant pairs within
    its range, and the per-range totals give the pairs across ranges.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    class_totals = [
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
    ]
    counts = examples.groupBy(*by, F.col(score).alias("lowest")).agg(
        *_class_counts(label)
    )
    sorted_counts = counts.orderBy(*by, "lowest").withColumns(
        {
            "wins": positives * (negatives / 2),
            "group": F.xxhash64(F.lit(0), *by, *map(F.isnull, by)),
        }
    )
    ranges = sorted_counts.mapInArrow(_merge_score_ranges, sorted_counts.schema)

    def add_range(acc: Column, score_range: Column) -> Column:
        return F.array(
            acc[0] + score_range["wins"] + score_range["positives"] * acc[1],
            acc[1] + score_range["negatives"],
        )

    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("lowest", "positives", "negatives", "wins"))
    )
    u_statistic = F.aggregate(
        sorted_ranges, F.array(F.lit(0.0), F.lit(0.0)), add_range
    )[0]
    totals = ranges.groupBy(*by).agg(*class_totals, u_statistic.alias("wins"))
    return totals.withColumn(
        "auc", F.try_divide("wins", positives.cast("double") * negatives)
    ).drop("wins")


def _merge_score_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's score ranges, which are sorted by group and score, to one range per group."""
    merged = []
    for batch in batches:
        ranges = pa.concat_batches([*merged, batch])
        counts, groups = {
            name: ranges[name].to_numpy() for name in ("positives", "negatives", "wins")
        }, ranges["group"]
        is_group_start = np.r_[True, np.diff(groups) != 0]
        starts, negatives_below = (
            np.flatnonzero(is_group_start),
            counts["negatives"].cumsum() - counts["negatives"],
        )
        counts["wins"] = counts["wins"] + counts["positives"] * (
            negatives_below - negatives_below[starts][is_group_start.cumsum() - 1]
        ).astype(float)
        first_values = dict(zip(ranges.column_names, ranges.take(starts).columns))
        totals = {
            name: np.add.reduceat(values, starts) for name, values in counts.items()
        }
        merged = [pa.record_batch(first_values | totals, schema=ranges.schema)]
    yield from merged


def binary_metrics_with_auc(
    examples: DataFrame,
    label: str,
    score: str,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``binary_metrics`` for the predictions together with the ``auc`` of the scores."""
    metrics_df = binary_metrics(examples, label, prediction, by, also)
    auc_df = roc_auc(examples, label, score, by)
    if by:
        return metrics_df.join(auc_df.select(*by, "auc"), list(by))
    return metrics_df.withColumn("auc", auc_df.select("auc").scalar())


def _class_counts(label: str) -> list[Column]:
    is_positive = F.col(label) == 1
    return [
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    ]


def sweep_thresholds(
    examples: DataFrame,
    label: str,
    probability: str,
    by: Sequence[str] = (),
    min_pct: int = 0,
    max_pct: int = 50,
) -> DataFrame:
    """Compute confusion counts and F1 for ``probability > threshold_pct / 100``, for all thresholds in one pass.

    ``is_best`` marks the lowest threshold with the group's highest F1.
    """
    nearest_pct = F.rint(F.col(probability) * 100)
    bin_upper_bound = nearest_pct + apply_threshold(probability, nearest_pct / 100)
    bins = examples.groupBy(*by, bin_upper_bound.alias("stop")).agg(
        *_class_counts(label)
    )
    histograms = bins.groupBy(*by).agg(
        F.collect_list(F.struct("stop", "positives", "negatives")).alias("bins")
    )

    def evaluate_threshold(threshold: Column) -> Column:
        def sum_bins(class_field: str, predicted_positive: bool) -> Column:
            matching_bins = F.filter(
                "bins", lambda x: (x["stop"] > threshold) == predicted_positive
            )
            return F.aggregate(
                matching_bins,
                F.lit(0).cast("long"),
                lambda acc, x: acc + x[class_field],
            )

        tp = sum_bins("positives", True).alias("tp")
        fp = sum_bins("negatives", True).alias("fp")
        fn = sum_bins("positives", False).alias("fn")
        tn = sum_bins("negatives", False).alias("tn")
        return F.struct(
            threshold.alias("threshold_pct"),
            tp,
            fp,
            fn,
            tn,
            f1_score(tp, fp, fn).alias("f1"),
        )

    sweeps = histograms.select(
        *by,
        F.transform(
            F.sequence(F.lit(min_pct), F.lit(max_pct)), evaluate_threshold
        ).alias("sweep"),
    )
    best_threshold = min_pct - 1 + F.array_position("sweep.f1", F.array_max("sweep.f1"))
    exploded = sweeps.select(*by, best_threshold.alias("best"), F.inline_outer("sweep"))
    return exploded.withColumn("is_best", F.col("threshold_pct") == F.col("best")).drop(
        "best"
    )


def mean_best_threshold() -> Column:
    """Return an aggregate that averages the best thresholds of several sweeps, as a probability."""
    return F.avg(F.when(F.col("is_best"), F.col("threshold_pct"))) / 100


def f1_by_fold(sweeps: DataFrame, num_folds: int, by: Sequence[str] = ()) -> DataFrame:
    """Pivot sweeps on ``fold``: one row per threshold and one ``f1_fold_<k>`` column per fold."""
    fold_columns = (
        F.max(F.when(F.col("fold") == fold, F.col("f1"))).alias(f"f1_fold_{fold}")
        for fold in range(num_folds)
    )
    return sweeps.groupBy(*by, "threshold_pct").agg(*fold_columns)


def per_class_metrics(
    examples: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    classes: Sequence[str] = (),
) -> DataFrame:
    """Compute ``support``, ``predicted``, ``correct``, precision, recall and F1 per ``label``.

    Labels are cast to strings. Those in ``classes`` get a row even if they never occur.
    """
    actual = F.col("actual")
    predicted = F.col("guess")
    n = F.col("count")
    string_labels = examples.withColumns(
        {
            "actual": F.col(label).cast("string"),
            "guess": F.col(prediction).cast("string"),
        }
    )
    confusion_matrix = string_labels.groupBy(*by, actual, predicted).count()
    exploded_labels = F.explode(
        F.array_distinct(F.array(actual, predicted, *map(F.lit, classes)))
    )
    is_actual = actual == F.col("label")
    is_predicted = predicted == F.col("label")
    conditions = {
        "support": is_actual,
        "predicted": is_predicted,
        "correct": is_actual & is_predicted,
    }
    sums = (
        F.sum(F.when(condition, n).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    counts = (
        confusion_matrix.withColumn("label", exploded_labels)
        .groupBy(*by, "label")
        .agg(*sums)
    )
    return counts.withColumns(
        {
            "precision": safe_divide("correct", "predicted"),
            "recall": safe_divide("correct", "support"),
            "f1": safe_divide(
                2 * F.col("correct"), F.col("support") + F.col("predicted")
            ),
        }
    )


def classification_report(
    examples: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    classes: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus ``macro``, ``weighted`` and ``accuracy`` rows."""
    metric_names = ("precision", "recall", "f1")

    def build_contribution(
        entry: Column,
        is_class: bool,
        weight: Column,
        source_columns: Sequence[str] = metric_names,
    ) -> Column:
        metrics = (
            F.col(source).alias(name)
            for name, source in zip(metric_names, source_columns)
        )
        return F.struct(
            entry.alias("entry"),
            F.lit(is_class).alias("is_class"),
            weight.alias("weight"),
            *metrics,
        )

    unit_weight = F.lit(1).cast("long")
    support = F.col("support")
    # Accuracy is the support-weighted mean of per-class recall.
    contributions = F.array(
        build_contribution(F.col("label"), True, unit_weight),
        build_contribution(F.lit("macro"), False, unit_weight),
        build_contribution(F.lit("weighted"), False, support),
        build_contribution(F.lit("accuracy"), False, support, ["recall"] * 3),
    )
    entries = per_class_metrics(examples, label, prediction, by, classes).select(
        *by, support, F.inline(contributions)
    )
    weighted_means = (
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in metric_names
    )
    return (
        entries.groupBy(*by, "entry", "is_class")
        .agg(*weighted_means, F.sum(support).alias("support"))
        .drop("is_class")
    )


def tagging_metrics(
    tokens: DataFrame, gold: str, prediction: str, outside_tag: str
) -> DataFrame:
    """Compute token-level precision, recall and F1, micro-averaged over all tags except ``outside_tag``."""
    actual = F.count_if(F.col(gold) != outside_tag)
    predicted = F.count_if(F.col(prediction) != outside_tag)
    correct = F.count_if(
        (F.col(gold) != outside_tag) & (F.col(gold) == F.col(prediction))
    )
    metrics_df = tokens.agg(
        safe_divide(correct, predicted),
        safe_divide(correct, actual),
        safe_divide(2 * correct, actual + predicted),
    )
    return metrics_df.toDF("precision", "recall", "f1")


def categorical_log_loss(
    examples: DataFrame, label: str, logits: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``mean_loss`` from raw logits, skipping rows with invalid logits or labels."""
    logit_values = F.col(logits).cast("array<double>")
    label_index = F.col(label)
    valid_examples = examples.where(
        all_finite(logit_values)
        & (label_index >= 0)
        & (label_index < F.array_size(logit_values))
    )

    def compute_loss(max_logit: Column) -> Column:
        sum_exp = F.aggregate(
            logit_values, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        return F.log(sum_exp) + (max_logit - F.get(logit_values, label_index))

    return valid_examples.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(
            F.array_position(logit_values, F.array_max(logit_values)) == label_index + 1
        ).alias("n_correct"),
        F.avg(bind(F.array_max(logit_values), compute_loss)).alias("mean_loss"),
    )


def best_epochs(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the best ``epoch`` and its ``value`` per ``metric``: the minimum for losses, otherwise the maximum.

    Values are compared to nine decimal places, and ties go to the earliest epoch.
    """
    sort_key = F.round("value", 9) * F.when(
        F.col("metric").contains("loss"), 1
    ).otherwise(-1)
    best = F.min(F.struct(sort_key.alias("badness"), "epoch", "value"))
    return history.groupBy(*by, "metric").agg(
        best["epoch"].alias("best_epoch"),
        best["value"].alias("best_score"),
        F.count("*").cast("int").alias("n_epochs"),
    )
