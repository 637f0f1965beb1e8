"""DuckDB SQL reference queries for the evaluation jobs."""

from lexmill.jobs.inputs_sql import LABELLED_QUESTIONS

_SCORES = f"""(
    SELECT run_id, fold, epoch, score, target
    FROM (SELECT DISTINCT * FROM model_scores WHERE score BETWEEN 0 AND 1) JOIN {LABELLED_QUESTIONS} USING (qid)
)"""
_CONFUSION_COUNTS = """count(*) FILTER (flagged AND target = 1) AS tp, count(*) FILTER (flagged AND target = 0) AS fp,
    count(*) FILTER (NOT flagged AND target = 1) AS fn"""
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
_CLIPPED_SCORE = "least(greatest(score, 1e-7), 1 - 1e-7)"
_LOG_LOSS = f"avg(-ln(if(target = 1, {_CLIPPED_SCORE}, 1 - {_CLIPPED_SCORE})))"
_PREDICTIONS_BY_THRESHOLD = f"""(
    SELECT *, score > threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(51))::INT AS threshold_pct FROM {_SCORES})
)"""

BINARY_METRICS = f"""
SELECT run_id, epoch, rule, {_CONFUSION_COUNTS}, count(*) - tp - fp - fn AS tn, (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, {_F1} AS f1
FROM (
    SELECT *, unnest(['above_0.35', 'from_0.5']) AS rule, unnest([score > 0.35, score >= 0.5]) AS flagged
    FROM {_SCORES}
) GROUP BY run_id, epoch, rule
"""

ROC_AUC_AND_LOG_LOSS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, epoch ORDER BY score)
        + (count(*) OVER (PARTITION BY run_id, epoch, score) - 1) / 2 AS mid_rank
    FROM {_SCORES}
)
SELECT run_id, epoch, count(*) FILTER (target = 1) AS positives, count(*) - positives AS negatives,
    (sum(mid_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
    {_LOG_LOSS} AS log_loss
FROM ranked GROUP BY run_id, epoch
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, epoch, class, count(*) FILTER (target = class AND guess = class) AS correct,
        count(*) FILTER (target = class) AS n,
        coalesce(correct / nullif(count(*) FILTER (guess = class), 0), 0) AS p,
        coalesce(correct / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, (score > 0.35)::INT AS guess, unnest([0, 1]) AS class FROM {_SCORES})
    GROUP BY run_id, epoch, class
)
SELECT run_id, epoch, class::VARCHAR AS entry, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT run_id, epoch, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY ALL
UNION ALL SELECT run_id, epoch, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT FROM classes GROUP BY ALL
UNION ALL SELECT run_id, epoch, 'accuracy', sum(correct) / sum(n), sum(correct) / sum(n), sum(correct) / sum(n),
    sum(n)::BIGINT FROM classes GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY f1 DESC, threshold_pct) = 1 AS is_best FROM (
    SELECT run_id, epoch, threshold_pct, {_CONFUSION_COUNTS}, {_F1} AS f1
    FROM {_PREDICTIONS_BY_THRESHOLD} GROUP BY run_id, epoch, threshold_pct
)
"""

FOLD_SCORE_REPORT = f"""
WITH sweeps AS (
    SELECT run_id, fold, epoch, threshold_pct, {_CONFUSION_COUNTS}, {_F1} AS f1
    FROM {_PREDICTIONS_BY_THRESHOLD} WHERE fold BETWEEN 0 AND 4 GROUP BY run_id, fold, epoch, threshold_pct
    QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, fold)
), means AS (
    SELECT run_id, avg(best) / 100 AS mean_threshold FROM (
        SELECT run_id, fold, first(threshold_pct ORDER BY f1 DESC, threshold_pct) AS best FROM sweeps GROUP BY ALL
    ) GROUP BY run_id
)
SELECT run_id, threshold_pct,
    {", ".join(f"max(f1) FILTER (fold = {fold}) AS f1_fold_{fold}" for fold in range(5))}, mean_threshold
FROM sweeps JOIN means USING (run_id) GROUP BY ALL
"""

BEST_EPOCH = f"""
WITH epochs AS (
    SELECT run_id, fold, epoch, {_CONFUSION_COUNTS}, {_F1} AS f1, {_LOG_LOSS} AS loss
    FROM (SELECT *, score > 0.35 AS flagged FROM {_SCORES}) GROUP BY run_id, fold, epoch
), history AS (
    SELECT *, unnest(['val_loss', 'val_f1']) AS metric, unnest([loss, f1]) AS value,
        round(unnest([loss, -f1]), 9) AS badness
    FROM epochs
)
SELECT run_id, fold, metric, first(epoch ORDER BY badness, epoch) AS best_epoch,
    first(value ORDER BY badness, epoch) AS best_score, count(*)::INT AS n_epochs
FROM history GROUP BY ALL
"""

CATEGORICAL_LOG_LOSS = """
WITH usable AS (
    SELECT label, embedding::DOUBLE[] AS logits, list_max(embedding)::DOUBLE AS top FROM embeddings
    WHERE label >= 0 AND label < len(embedding) AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT label, count(*) AS n, count(*) FILTER (list_position(logits, top) = label + 1) AS n_correct,
    avg(ln(list_sum([exp(x - top) FOR x IN logits])) + (top - logits[label + 1])) AS mean_loss
FROM usable GROUP BY label
"""
