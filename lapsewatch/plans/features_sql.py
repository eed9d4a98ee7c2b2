"""DuckDB SQL equivalents of the jobs in :mod:`lapsewatch.plans.features`."""

from collections.abc import Iterable

from lapsewatch.feature_sets import (
    BASELINE_FEATURES,
    INTERACTION_FEATURES,
    TREND_FEATURES,
    USAGE_FEATURES,
    FEATURES_BY_VERSION,
)
from lapsewatch.plans.common_sql import CUTOFF, PLAYS, SECS, day, union
from lapsewatch.plans.sampling_sql import STRATIFIED_FRACTION


def fill_nulls_with_zero(columns: Iterable[str]) -> str:
    """Build a select list that replaces nulls with 0 in the given columns."""
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns)


def _capped(expr: str, cap: int) -> str:
    return f"if({expr} > {cap}, {cap}, {expr})"


DATED_PAYMENTS = f"""
SELECT * REPLACE ({day("transaction_date")} AS transaction_date,
                  {day("membership_expire_date")} AS membership_expire_date)
FROM payments
"""

DATED_MEMBERS = f"SELECT * REPLACE ({day('registration_init_time')} AS registration_init_time) FROM members"

CLEAN_LOGS = f"""
SELECT msno, {day("log_date")} AS log_date, {SECS} AS secs, {PLAYS} AS plays, num_100, num_unq FROM user_logs
"""


def _payment_history(cutoff: str) -> str:
    return f"""
    SELECT msno, count(*) AS txn_count,
           max(transaction_date) AS txn_last_date, min(transaction_date) AS txn_first_date,
           coalesce(sum(is_cancel), 0)::BIGINT AS cancel_count, max(is_cancel) AS has_cancelled,
           arg_max(is_auto_renew, seq) FILTER (is_auto_renew IS NOT NULL) AS auto_renew_last,
           arg_max(payment_plan_days, seq) FILTER (payment_plan_days IS NOT NULL) AS payment_plan_days_last,
           arg_max(plan_list_price, seq) FILTER (plan_list_price IS NOT NULL) AS plan_list_price_last,
           arg_max(actual_amount_paid, seq) FILTER (actual_amount_paid IS NOT NULL) AS actual_amount_paid_last,
           median(payment_plan_days::DOUBLE) AS payment_plan_days_median,
           median(actual_amount_paid::DOUBLE) AS actual_amount_paid_median,
           (max(transaction_date) - min(transaction_date))::INT AS days_between_first_last_txn
    FROM ({DATED_PAYMENTS})
    WHERE transaction_date <= {cutoff} AND msno IN (SELECT msno FROM churn_labels)
    GROUP BY msno
    """


def _baseline_dataset(cutoff: str) -> str:
    return f"""
    SELECT * REPLACE (CASE WHEN bd BETWEEN 0 AND 100 THEN bd END AS bd,
                      coalesce(nullif(gender, ''), 'unknown') AS gender,
                      {fill_nulls_with_zero(["txn_count", "cancel_count", "has_cancelled"])}),
           (txn_last_date IS NOT NULL)::INT AS has_txn_history,
           ({cutoff} - registration_init_time)::INT AS days_since_registration
    FROM churn_labels
    LEFT JOIN ({DATED_MEMBERS}) USING (msno)
    LEFT JOIN ({_payment_history(cutoff)}) USING (msno)
    """


def _payment_derived_features(cutoff: str) -> str:
    return f"""
    SELECT msno,
           coalesce({cutoff} - txn_last_date, coalesce(max({cutoff} - txn_last_date) OVER (), 0) + 1)::INT
               AS days_since_last_txn,
           (days_since_last_txn < 30)::INT AS has_recent_txn,
           coalesce(txn_count / (days_between_first_last_txn + 1), 0) AS txn_per_day,
           coalesce(actual_amount_paid_median, 0) AS avg_payment,
           greatest(coalesce(plan_list_price_last, 0)::BIGINT - coalesce(actual_amount_paid_last, 0), 0)
               AS price_discount,
           coalesce(payment_plan_days_last = payment_plan_days_median, false)::INT AS plan_consistency
    FROM churn_labels LEFT JOIN ({_payment_history(cutoff)}) USING (msno)
    """


def _payment_and_tenure_features(cutoff: str) -> str:
    return f"""
    SELECT * FROM (SELECT msno, is_churn, {fill_nulls_with_zero(BASELINE_FEATURES)} FROM ({_baseline_dataset(cutoff)}))
    JOIN ({_payment_derived_features(cutoff)}) USING (msno)
    """


def _listener_usage(logs_query: str) -> str:
    return f"""
    SELECT msno, count(*) AS row_count, max(log_date) AS last_log_date,
           coalesce(sum(secs), 0) AS total_secs_sum, avg(secs) AS total_secs_mean,
           count(DISTINCT log_date) AS active_days, coalesce(sum(num_100), 0)::BIGINT AS num_100_sum,
           coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum, avg(num_unq) AS num_unq_mean,
           {_capped("avg(num_100) / (avg(plays) + 1e-6)", 1)} AS completion_rate,
           (max(max(log_date)) OVER () - max(log_date))::INT AS days_since_last_log,
           coalesce(days_since_last_log <= 7, false)::INT AS has_recent_activity,
           max(secs) AS peak_day_secs, stddev_samp(secs) / (avg(secs) + 1e-6) AS activity_cv
    FROM ({logs_query}) GROUP BY msno
    """


def _usage_features(logs_query: str) -> str:
    return f"""
    SELECT msno, {fill_nulls_with_zero(USAGE_FEATURES)} FROM churn_labels LEFT JOIN ({_listener_usage(logs_query)}) USING (msno)
    """


def _window_aggregates(measure: str, window_days: int, sql_type: str) -> str:
    head_col = f"{measure}_first_{window_days}d"
    tail_col = f"{measure}_last_{window_days}d"
    return f"""
    coalesce(sum({measure}) FILTER (days_from_first < {window_days}), 0)::{sql_type} AS {head_col},
    coalesce(sum({measure}) FILTER (days_before_last < {window_days}), 0)::{sql_type} AS {tail_col},
    {_capped(f"{tail_col} / ({head_col} + 1e-6)", 50)} AS {measure}_{window_days}d_tail_head_ratio
    """


TRANSACTION_AGGREGATES = _payment_history(CUTOFF)
BASELINE_DATASET = _baseline_dataset(CUTOFF)
PAYMENT_DERIVED_FEATURES = _payment_derived_features(CUTOFF)
LISTENER_USAGE = _listener_usage(CLEAN_LOGS)
LOG_FEATURE_TABLE = _usage_features(CLEAN_LOGS)
LABELLED_USAGE = f"SELECT * FROM churn_labels JOIN ({LOG_FEATURE_TABLE}) USING (msno)"
FEATURE_TABLE_V1 = f"SELECT * FROM ({_payment_and_tenure_features(CUTOFF)}) JOIN ({LOG_FEATURE_TABLE}) USING (msno)"

_LOGS_WITH_OFFSETS = f"""
SELECT *, (log_date - min(log_date) OVER (PARTITION BY msno))::INT AS days_from_first,
          (max(log_date) OVER (PARTITION BY msno) - log_date)::INT AS days_before_last
FROM ({CLEAN_LOGS}) WHERE msno IS NOT NULL
"""

ACTIVITY_SPAN_OFFSETS = f"""
SELECT msno, log_date, secs AS total_secs, plays AS total_songs, days_from_first, days_before_last FROM ({_LOGS_WITH_OFFSETS})
"""

ACTIVITY_WINDOW_FEATURES = f"""
SELECT msno,
       {_capped("coalesce(sum(num_100), 0) / (sum(plays) + 1e-6)", 1)} AS completion_ratio,
       coalesce(sum(secs), 0) / (count(DISTINCT log_date) + 1e-6) AS avg_secs_per_active_day,
       stddev_samp(secs) AS std_usage,
       {_window_aggregates("secs", 10, "DOUBLE")}, {_window_aggregates("plays", 10, "BIGINT")},
       {_window_aggregates("secs", 30, "DOUBLE")}, {_window_aggregates("plays", 30, "BIGINT")}
FROM ({_LOGS_WITH_OFFSETS}) GROUP BY msno
"""

ACTIVITY_AGGREGATES = f"SELECT * EXCLUDE (row_count, last_log_date) FROM ({LISTENER_USAGE}) WHERE msno IS NOT NULL"

ACTIVITY_AGGREGATES_WINDOWED = f"""
SELECT * EXCLUDE (completion_rate) FROM ({ACTIVITY_AGGREGATES}) JOIN ({ACTIVITY_WINDOW_FEATURES}) USING (msno)
"""

INTERACTION_FLAGS = f"""
SELECT msno, is_churn, total_secs_sum, in_sample AS in_calibration, usage_median,
       (total_secs_sum <= usage_median AND auto_renew_last < 0.5)::INT AS low_usage_no_autorenew,
       (total_secs_sum > usage_median AND auto_renew_last >= 0.5)::INT AS high_usage_autorenew,
       has_recent_activity * has_recent_txn AS recent_activity_recent_txn,
       (total_secs_sum <= usage_median AND has_recent_txn = 0)::INT AS low_usage_no_recent_txn
FROM (SELECT *, median(total_secs_sum) FILTER (in_sample) OVER () AS usage_median
      FROM ({FEATURE_TABLE_V1}) JOIN ({STRATIFIED_FRACTION}) USING (msno, is_churn))
"""

FEATURE_TABLE_V2 = f"""
SELECT v1.* EXCLUDE (completion_rate), {fill_nulls_with_zero(TREND_FEATURES)}, {", ".join(INTERACTION_FEATURES)}
FROM ({FEATURE_TABLE_V1}) v1
LEFT JOIN ({ACTIVITY_WINDOW_FEATURES}) USING (msno)
JOIN ({INTERACTION_FLAGS}) USING (msno)
"""


def unpivot_features(query: str, feature_names: Iterable[str]) -> str:
    """Build a query that unpivots per-user features into ``(msno, is_churn, feature, value)`` rows, keeping nulls."""
    select_list = ", ".join(f"{name}::DOUBLE AS {name}" for name in feature_names)
    return f"""
    SELECT * FROM (SELECT msno, is_churn, {select_list} FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(feature_names)}))
    """


FEATURE_VERSION_PARITY = f"""
SELECT v1.feature AS feature_v1, v2.feature AS feature_v2, count(*) AS user_count,
       count(*) FILTER (abs(v1.value - v2.value) > 0.0001 * greatest(1, abs(v1.value))) AS differing_users,
       avg(v1.value) AS mean_v1, avg(v2.value) AS mean_v2
FROM ({unpivot_features(FEATURE_TABLE_V1, FEATURES_BY_VERSION[1])}) v1
JOIN ({unpivot_features(FEATURE_TABLE_V2, FEATURES_BY_VERSION[2])}) v2
  ON v1.msno = v2.msno AND v2.feature = replace(v1.feature, 'completion_rate', 'completion_ratio')
GROUP BY ALL
"""

LIFETIME_HISTORY = f"""
SELECT msno, count(*) AS txn_count, nullif(count(*) FILTER (is_cancel = 0), 0) AS valid_txn_count,
       (max(membership_expire_date) - max(transaction_date) FILTER (is_cancel = 0))::INT AS txn_recency_days,
       coalesce(sum(is_cancel), 0)::BIGINT AS cancel_count, (cancel_count > 0)::INT AS has_cancelled,
       cancel_count / txn_count AS cancel_ratio,
       coalesce(sum(is_auto_renew), 0)::BIGINT AS auto_renew_count, (auto_renew_count > 0)::INT AS has_auto_renew,
       median(payment_plan_days::DOUBLE) FILTER (is_cancel = 0) AS plan_days_median,
       last(payment_plan_days ORDER BY transaction_date NULLS FIRST, seq)
           FILTER (is_cancel = 0 AND payment_plan_days IS NOT NULL) AS last_plan_days,
       avg(plan_list_price) FILTER (is_cancel = 0) AS avg_plan_price
FROM ({DATED_PAYMENTS}) WHERE msno IS NOT NULL GROUP BY msno
"""

LIFETIME_MEMBER_PROFILE = f"""
SELECT * FROM churn_labels LEFT JOIN ({DATED_MEMBERS}) USING (msno) LEFT JOIN ({LIFETIME_HISTORY}) USING (msno)
"""

LATEST_EXPIRY = f"""
SELECT msno, max(membership_expire_date) AS cutoff_date
FROM ({DATED_PAYMENTS}) JOIN churn_labels USING (msno) GROUP BY msno
"""

PAYMENT_FEATURES_AT_CUTOFFS = union(
    f"SELECT {cutoff} AS cutoff, * EXCLUDE (is_churn) FROM ({_payment_and_tenure_features(cutoff)})"
    for cutoff in (
        "DATE '2016-11-30'",
        "DATE '2016-12-31'",
        "DATE '2017-01-31'",
        "DATE '2017-02-28'",
    )
)

LOG_FEATURES_AS_OF = union(
    f"SELECT {as_of} AS as_of, * FROM ({_usage_features(f'SELECT * FROM ({CLEAN_LOGS}) WHERE log_date <= {as_of}')})"
    for as_of in (
        "DATE '2017-03-07'",
        "DATE '2017-03-14'",
        "DATE '2017-03-21'",
        "DATE '2017-03-28'",
    )
)
