"""DuckDB SQL equivalents of the jobs in :mod:`lapsewatch.plans.ranking`."""

from lapsewatch.plans.common_sql import ratio
from lapsewatch.plans.features_sql import FEATURE_TABLE_V1

_RANKED_SCORES = """
SELECT *, round_even(score, 6) AS churn_proba, count(*) OVER own AS n,
       CASE WHEN score >= quantile_cont(score, 0.9) OVER own THEN 'high'
            WHEN score >= quantile_cont(score, 0.75) OVER own THEN 'medium' ELSE 'low' END AS risk_tier,
       row_number() OVER (PARTITION BY model ORDER BY round_even(score, 6) DESC, msno) AS rank
FROM model_scores WINDOW own AS (PARTITION BY model)
"""

RISK_RANKING_EXPORT = f"SELECT model, msno, is_churn, churn_proba, risk_tier, rank FROM ({_RANKED_SCORES})"

TOP_PERCENT_LISTS = f"""
SELECT model, pct, msno, churn_proba, risk_tier, rank
FROM (SELECT *, unnest([1, 5, 10]) AS pct FROM ({_RANKED_SCORES})) WHERE rank <= greatest(1, n * pct // 100)
"""

RISK_TIER_PROFILE = f"""
SELECT model, risk_tier, count(*) AS user_count, sum(is_churn)::BIGINT AS churners, avg(is_churn) AS churn_rate,
       {ratio("sum(is_churn)", "sum(sum(is_churn)) OVER (PARTITION BY model)")} AS churner_share,
       avg(score) AS mean_score, avg(auto_renew_last) AS mean_auto_renew_last,
       avg(days_since_last_txn) AS mean_days_since_last_txn, avg(avg_payment) AS mean_avg_payment,
       avg(active_days) AS mean_active_days, avg(total_secs_sum) AS mean_total_secs_sum
FROM ({_RANKED_SCORES}) LEFT JOIN (SELECT * EXCLUDE (is_churn) FROM ({FEATURE_TABLE_V1})) USING (msno)
GROUP BY model, risk_tier
"""

TOP_LIST_OVERLAP = f"""
WITH listed AS (SELECT * FROM ({_RANKED_SCORES}) WHERE rank <= greatest(1, n // 10)),
     sizes AS (SELECT model, count(*) AS size FROM listed GROUP BY model)
SELECT a.model AS model_a, other.model AS model_b, count(*) AS size_a, other.size AS size_b,
       count(b.msno) AS shared_users, count(b.msno) FILTER (a.is_churn = 1) AS shared_churners,
       shared_users / (size_a + size_b - shared_users) AS jaccard
FROM listed a
JOIN sizes other ON a.model < other.model
LEFT JOIN listed b ON b.model = other.model AND b.msno = a.msno
GROUP BY a.model, other.model, other.size
"""
