"""DuckDB SQL equivalents of the jobs in :mod:`lapsewatch.plans.signals`."""

from lapsewatch.feature_sets import FEATURES_BY_VERSION
from lapsewatch.plans.common_sql import union
from lapsewatch.plans.evaluation_sql import roc_auc_by
from lapsewatch.plans.features_sql import (
    BASELINE_DATASET,
    FEATURE_TABLE_V1,
    LABELLED_USAGE,
    LOG_FEATURE_TABLE,
    PAYMENT_DERIVED_FEATURES,
    unpivot_features,
)
from lapsewatch.plans.profiling_sql import NUMERIC_SUMMARY
from lapsewatch.plans.signals import (
    HISTOGRAM_FEATURES,
    KEY_PAYMENT_FEATURES,
    KEY_USAGE_FEATURES,
    SEGMENT_DIMENSIONS,
)

_UNFILLED_FEATURES = f"""
SELECT * FROM ({BASELINE_DATASET})
JOIN ({PAYMENT_DERIVED_FEATURES}) USING (msno) JOIN ({LOG_FEATURE_TABLE}) USING (msno)
"""
_V1_VALUES = unpivot_features(FEATURE_TABLE_V1, FEATURES_BY_VERSION[1])
_HAS_LOGS = "EXISTS (FROM user_logs WHERE user_logs.msno = churn_labels.msno)"

LABEL_RATE_BY_PRESENCE = union(
    f"""SELECT '{segment}' AS segment, count(*) AS user_count, count(*) FILTER (is_churn = 1) AS churners,
               count(*) / nullif((SELECT count(*) FROM churn_labels), 0) AS user_share, avg(is_churn) AS churn_rate
        FROM churn_labels WHERE {condition}"""
    for segment, condition in (
        ("with_logs", _HAS_LOGS),
        ("without_logs", f"NOT {_HAS_LOGS}"),
        ("all", "true"),
    )
)

CLASS_MEANS = f"""
SELECT feature, avg(value) FILTER (is_churn = 0) AS mean_no_churn, avg(value) FILTER (is_churn = 1) AS mean_churn,
       round_even(round_even(mean_churn, 3) / (round_even(mean_no_churn, 3) + 1e-6), 2) AS ratio
FROM ({unpivot_features(_UNFILLED_FEATURES, KEY_USAGE_FEATURES + KEY_PAYMENT_FEATURES)}) GROUP BY feature
"""

CLASS_HISTOGRAMS = f"""
WITH capped AS (
    SELECT feature, is_churn, least(value, quantile_cont(value, 0.99) OVER (PARTITION BY feature, is_churn)) AS v
    FROM ({unpivot_features(LABELLED_USAGE, HISTOGRAM_FEATURES)})
), ranges AS (
    SELECT feature, is_churn, count(*) AS n, if(min(v) = max(v), 0.5, 0) AS padding,
           min(v) - padding AS lo, max(v) + padding AS hi, (hi - lo) / 40 AS width
    FROM capped GROUP BY feature, is_churn
), filled AS (
    SELECT feature, is_churn, least(40, 1 + floor(40 * (v - lo) / (hi - lo)))::INT AS bin, count(*) AS users
    FROM capped JOIN ranges USING (feature, is_churn) GROUP BY ALL
)
SELECT feature, is_churn, bin, lo + (bin - 1) * width AS bin_low, bin_low + width AS bin_high,
       coalesce(users, 0) AS user_count, user_count / (n * width) AS density
FROM (SELECT *, unnest(range(1, 41))::INT AS bin FROM ranges) LEFT JOIN filled USING (feature, is_churn, bin)
"""

TARGET_CORRELATIONS = f"""
SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INT AS position
FROM (SELECT feature,
             if(count(DISTINCT value) > 1 AND count(DISTINCT is_churn) > 1, corr(value, is_churn), NULL) AS correlation
      FROM ({unpivot_features(LABELLED_USAGE, KEY_USAGE_FEATURES)}) GROUP BY feature)
"""

DESCRIBE_FEATURES = (
    f"SELECT feature, {NUMERIC_SUMMARY} FROM ({_V1_VALUES}) GROUP BY feature"
)

CHURN_RATE_BY_SEGMENT = f"WITH baseline AS ({BASELINE_DATASET})" + union(
    f"""SELECT '{dimension}' AS dimension, coalesce({dimension}::VARCHAR, 'unknown') AS segment,
               count(*) AS user_count, count(*) FILTER (is_churn = 1) AS churners, avg(is_churn) AS churn_rate,
               count(*) / (SELECT count(*) FROM churn_labels) AS user_share
        FROM baseline GROUP BY segment"""
    for dimension in SEGMENT_DIMENSIONS
)

_FEATURES_AS_SCORES = (
    f"SELECT feature, is_churn, round_even(value, 6) AS score FROM ({_V1_VALUES})"
)

SINGLE_FEATURE_AUC = f"""
SELECT *, greatest(roc_auc, 1 - roc_auc) AS strength FROM ({roc_auc_by("feature", _FEATURES_AS_SCORES)})
"""
