"""DuckDB SQL equivalents of the jobs in :mod:`lapsewatch.plans.evaluation`."""

from lapsewatch.plans.common_sql import ratio, union


def roc_auc_by(group_col: str, scores_query: str) -> str:
    """Build a query for ROC AUC per group using the rank-sum formula, assigning tied scores their mean rank."""
    return f"""
    SELECT {group_col}, (sum(is_churn * mean_rank) - sum(is_churn) * (sum(is_churn) + 1) / 2)
                    / nullif(sum(is_churn) * sum(1 - is_churn), 0) AS roc_auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
          FROM ({scores_query}) WINDOW rising AS (PARTITION BY {group_col} ORDER BY score))
    GROUP BY {group_col}
    """


THRESHOLD_SWEEP = f"""
SELECT *, tp + fp AS flagged, {ratio("tp + tn", "tp + fp + fn + tn")} AS accuracy,
       {ratio("tp", "tp + fp")} AS precision, {ratio("tp", "tp + fn")} AS recall,
       {ratio("2 * tp", "2 * tp + fp + fn")} AS f1
FROM (SELECT model, threshold,
             count(*) FILTER (score < threshold AND is_churn = 0) AS tn,
             count(*) FILTER (score >= threshold AND is_churn = 0) AS fp,
             count(*) FILTER (score < threshold AND is_churn = 1) AS fn,
             count(*) FILTER (score >= threshold AND is_churn = 1) AS tp
      FROM (SELECT *, unnest([0.5, 0.4, 0.3, 0.2, 0.1])::DOUBLE AS threshold FROM model_scores) GROUP BY ALL)
"""

_METRICS_AT_DEFAULT_THRESHOLD = (
    f"SELECT * FROM ({THRESHOLD_SWEEP}) WHERE threshold = 0.5"
)

_AVERAGE_PRECISION = """
SELECT model, count(*) AS user_count, count(*) FILTER (is_churn = 1) AS churners,
       coalesce(avg(precision_so_far) FILTER (is_churn = 1), 0) AS avg_precision
FROM (SELECT *, avg(is_churn) OVER (PARTITION BY model ORDER BY score DESC) AS precision_so_far FROM model_scores)
GROUP BY model
"""

MODEL_LEADERBOARD = f"""
SELECT model, row_number() OVER (ORDER BY avg_precision DESC, model)::INT AS position, user_count, churners,
       roc_auc, avg_precision, accuracy, precision, recall, f1
FROM ({_AVERAGE_PRECISION})
JOIN ({roc_auc_by("model", "FROM model_scores")}) USING (model)
JOIN ({_METRICS_AT_DEFAULT_THRESHOLD}) USING (model)
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS ({_METRICS_AT_DEFAULT_THRESHOLD}), classes AS (
    SELECT *, {ratio("2 * precision * recall", "precision + recall")} AS f1
    FROM (SELECT model, 'churn' AS line, precision, recall, tp + fn AS support FROM counts
          UNION ALL SELECT model, 'no churn', {ratio("tn", "tn + fn")}, {ratio("tn", "tn + fp")}, tn + fp FROM counts)
)
SELECT model, line, precision, recall, f1, support FROM classes
UNION ALL SELECT model, 'accuracy', NULL, NULL, accuracy, tp + fp + fn + tn FROM counts
UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
          FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT
          FROM classes GROUP BY model
"""

_CURVE_POINTS = """
SELECT *, max(tp) OVER (PARTITION BY model) AS churners, max(fp) OVER (PARTITION BY model) AS stayers
FROM (SELECT DISTINCT model, dense_rank() OVER falling AS point, score AS threshold,
             (sum(is_churn) OVER falling)::BIGINT AS tp, (sum(1 - is_churn) OVER falling)::BIGINT AS fp
      FROM model_scores WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
      UNION SELECT model, 0, NULL, 0, 0 FROM model_scores)
"""

ROC_CURVE = f"""
SELECT model, point, threshold, tp, fp, fp / nullif(stayers, 0) AS fpr, tp / nullif(churners, 0) AS tpr
FROM ({_CURVE_POINTS})
"""

PRECISION_RECALL_CURVE = f"""
SELECT model, point, threshold, tp, fp, if(point = 0, 1, tp / (tp + fp)) AS precision,
       {ratio("tp", "churners")} AS recall, churners / (churners + stayers) AS prevalence
FROM ({_CURVE_POINTS})
"""

_RANKED_CONTACTS = """
SELECT model, row_number() OVER riskiest AS k, (sum(is_churn) OVER riskiest)::BIGINT AS churners_reached,
       count(*) OVER (PARTITION BY model) AS n, sum(is_churn) OVER (PARTITION BY model) AS churners
FROM model_scores WINDOW riskiest AS (PARTITION BY model ORDER BY score DESC, msno)
"""
_FIXED_BUDGETS = "least(5000, n), least(10000, n), least(25000, n), least(50000, n), least(100000, n)"
_RECALL = ratio("churners_reached", "churners")

METRICS_AT_K = f"""
SELECT model, k, churners_reached, {_RECALL} AS recall_at_k, churners_reached / k AS precision_at_k, k / n AS user_share
FROM ({_RANKED_CONTACTS})
WHERE k IN ({_FIXED_BUDGETS}, greatest(1, n // 50), greatest(1, n // 20), greatest(1, n // 10))
"""

CUMULATIVE_GAIN = f"""
SELECT model, k, churners_reached, {_RECALL} AS model_recall, k / n AS random_recall
FROM ({_RANKED_CONTACTS}) WHERE k % 1000 = 0 OR k = n
"""

PIVOT_METRICS_AT_K = union(
    f"""SELECT '{metric}' AS metric, k,
               max({metric}_at_k) FILTER (model = 'champion') AS champion,
               max({metric}_at_k) FILTER (model = 'challenger') AS challenger,
               max({metric}_at_k) FILTER (model = 'legacy') AS legacy,
               max({metric}_at_k) FILTER (model = 'scorecard') AS scorecard
        FROM ({METRICS_AT_K}) WHERE model IN ('champion', 'challenger', 'legacy', 'scorecard') GROUP BY k"""
    for metric in ("recall", "precision")
)

METRICS_REPORT_JSON = f"""
SELECT model, k, recall_at_k, round_even(roc_auc, 4) AS roc_auc, round_even(avg_precision, 4) AS avg_precision,
       round_even(precision, 4) AS precision_at_half, round_even(recall, 4) AS recall_at_half,
       round_even(f1, 4) AS f1_at_half, round_even(churners / user_count, 4) AS val_churn_rate,
       user_count AS n_val, churners AS n_val_churners
FROM ({MODEL_LEADERBOARD})
JOIN (SELECT model, k, round_even({_RECALL}, 4) AS recall_at_k FROM ({_RANKED_CONTACTS}) WHERE k IN ({_FIXED_BUDGETS}))
USING (model)
"""
