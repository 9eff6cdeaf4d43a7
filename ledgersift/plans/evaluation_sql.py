"""DuckDB SQL equivalents of the evaluation jobs."""

from ledgersift.plans.features_sql import ACCOUNT_FEATURES
from ledgersift.plans.preparation_sql import STRATIFIED_SPLIT
from ledgersift.plans.scoring_sql import (
    CURRENT_MODEL,
    CURRENT_SCORES,
    SAVED_MODEL_SCORES,
    leaf_assignments_sql,
)

_TEST_SCORES = f"FROM ({SAVED_MODEL_SCORES}) JOIN ({STRATIFIED_SPLIT}) USING (acct) WHERE split = 'test'"
_CURRENT_TEST_SCORES = f"FROM ({CURRENT_SCORES}) JOIN ({STRATIFIED_SPLIT}) USING (acct) WHERE split = 'test'"


def _metrics_sql(scores_query: str, group_cols: str) -> str:
    """Build a query for AUC (via the Mann-Whitney rank sum), log loss, accuracy and F1 per group."""
    return f"""
    SELECT {group_cols}, count(*) AS accounts, count(*) FILTER (label = 1) AS positives,
           (sum(place * label) - positives * (positives + 1) / 2)
               / nullif(positives * (accounts - positives), 0) AS auc,
           avg(-ln(if(label = 1, clamped, 1 - clamped))) AS log_loss,
           avg(((score > 0.5)::INT = label)::INT) AS accuracy,
           coalesce(2 * sum((score > 0.5)::INT * label) / nullif(sum((score > 0.5)::INT + label), 0), 0) AS f1
    FROM (
        SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS clamped,
               rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                   + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS place
        FROM ({scores_query}))
    GROUP BY {group_cols}
    """


def _learning_curves_sql(models: str) -> str:
    staged_scores_query = f"""
    SELECT model_id, split, label, tree AS round_no,
           1 / (1 + exp(-base_margin - sum(leaf_value) OVER (PARTITION BY model_id, acct ORDER BY tree))) AS score
    FROM ({leaf_assignments_sql(ACCOUNT_FEATURES, models)}) JOIN ({STRATIFIED_SPLIT}) USING (acct)
    """
    return _metrics_sql(staged_scores_query, "model_id, split, round_no")


THRESHOLD_SWEEP = f"""
SELECT *, f1 > 0 AND row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, step) = 1 AS is_best
FROM (
    SELECT model_id, step, threshold,
           count(*) FILTER (score >= threshold AND label = 1) AS tp,
           count(*) FILTER (score >= threshold AND label = 0) AS fp,
           count(*) FILTER (score < threshold AND label = 1) AS fn,
           count(*) FILTER (score < threshold AND label = 0) AS tn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, 1e-1 + 5e-2 * step AS threshold FROM (SELECT *, unnest(range(17))::INT AS step {_TEST_SCORES}))
    GROUP BY model_id, step, threshold)
"""

EVALUATE_SAVED_MODELS = f"""
SELECT quality.*, coalesce(best.threshold, 0.5) AS best_threshold, coalesce(best.f1, 0) AS best_f1
FROM ({_metrics_sql(_TEST_SCORES, "model_id")}) quality
LEFT JOIN ({THRESHOLD_SWEEP}) best ON best.model_id = quality.model_id AND is_best
"""

CLASSIFICATION_REPORT = f"""
WITH predicted AS MATERIALIZED (SELECT label, (score > 0.5)::INT AS guess {_CURRENT_TEST_SCORES}),
classes AS (
    SELECT k::VARCHAR AS entry, coalesce(correct / nullif(guessed, 0), 0) AS precision,
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM (
        SELECT k, (SELECT count(*) FROM predicted WHERE label = k) AS support,
               (SELECT count(*) FROM predicted WHERE guess = k) AS guessed,
               (SELECT count(*) FROM predicted WHERE guess = k AND label = k) AS correct
        FROM range(2) labels(k)))
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((label = guess)::INT), 0), count(*) FROM predicted
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
                 sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
                 sum(support)::BIGINT FROM classes
"""

ROC_CURVE = f"""
SELECT DISTINCT dense_rank() OVER down AS point, score, (sum(label) OVER down)::BIGINT AS tp,
       (sum(1 - label) OVER down)::BIGINT AS fp,
       tp / nullif(sum(label) OVER (), 0) AS tpr, fp / nullif(sum(1 - label) OVER (), 0) AS fpr
{_CURRENT_TEST_SCORES} WINDOW down AS (ORDER BY score DESC)
"""

LEARNING_CURVE = f"SELECT split, round_no, auc, log_loss FROM ({_learning_curves_sql(CURRENT_MODEL)})"

EARLY_STOPPING_ROUND = f"""
SELECT model_id, trees, best.round_no AS best_round, best.log_loss AS best_log_loss, round_no AS stop_round,
       round_no - best.round_no >= 100 AS stopped
FROM (
    SELECT *, max(round_no) OVER (PARTITION BY model_id) AS trees,
           min(struct_pack(log_loss, round_no)) OVER (PARTITION BY model_id ORDER BY round_no) AS best
    FROM ({_learning_curves_sql("saved_models")}) WHERE split = 'test')
WHERE stopped OR round_no = trees
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY round_no) = 1
"""
