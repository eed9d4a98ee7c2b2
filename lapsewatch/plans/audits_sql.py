"""DuckDB SQL reference queries for :mod:`lapsewatch.plans.audits`."""

from lapsewatch.plans.common_sql import CUTOFF, union
from lapsewatch.plans.features_sql import DATED_MEMBERS, DATED_PAYMENTS

_IS_LABELLED = "msno IN (SELECT msno FROM churn_labels)"
_OTHER_TABLES = ("members", "payments", "user_logs")

_STAGE_FILTERS = {
    "all": "true",
    "keyed": "msno IS NOT NULL",
    "labelled": _IS_LABELLED,
    "dated": f"{_IS_LABELLED} AND transaction_date IS NOT NULL",
    "before_cutoff": f"{_IS_LABELLED} AND transaction_date <= {CUTOFF}",
}
_STAGE_COUNTS = union(
    f"""SELECT '{stage}' AS stage, {position} AS position, count(*) AS row_count, count(DISTINCT msno) AS user_count
        FROM ({DATED_PAYMENTS}) WHERE {condition}"""
    for position, (stage, condition) in enumerate(_STAGE_FILTERS.items(), start=1)
)

PAYMENT_CUTOFF_FUNNEL = f"""
SELECT *, coalesce(lag(row_count) OVER (ORDER BY position) - row_count, 0) AS rows_dropped FROM ({_STAGE_COUNTS})
"""

LAST_VALUE_ORDER_AUDIT = union(
    f"""SELECT msno, '{column}' AS column_name,
               last({column} ORDER BY seq) AS value_by_seq,
               last({column} ORDER BY transaction_date, seq) AS value_by_date,
               (max(transaction_date) - last(transaction_date ORDER BY seq))::INT AS days_stale
        FROM ({DATED_PAYMENTS}) WHERE {_STAGE_FILTERS["before_cutoff"]} AND {column} IS NOT NULL
        GROUP BY msno HAVING value_by_seq <> value_by_date"""
    for column in (
        "is_auto_renew",
        "payment_plan_days",
        "plan_list_price",
        "actual_amount_paid",
    )
)

MINOR_MEMBERS = f"{DATED_MEMBERS} WHERE bd < 18"

ONE_TO_ONE_JOIN_CHECK = union(
    f"""WITH label_keys AS (SELECT count(*) AS n FROM churn_labels WHERE msno IS NOT NULL GROUP BY msno),
             other_keys AS (SELECT count(*) AS n FROM {table} WHERE msno IS NOT NULL GROUP BY msno)
        SELECT '{table}' AS right_table,
               (SELECT count(*) FROM label_keys WHERE n > 1) AS left_repeated_keys,
               (SELECT count(*) FROM other_keys WHERE n > 1) AS right_repeated_keys,
               NOT EXISTS (FROM label_keys WHERE n > 1 UNION ALL FROM other_keys WHERE n > 1) AS is_one_to_one,
               (SELECT coalesce(max(n), 0) FROM other_keys) AS max_rows_per_key,
               (SELECT count(*) FROM churn_labels LEFT JOIN {table} USING (msno)) AS joined_rows"""
    for table in _OTHER_TABLES
)

KEY_OVERLAP = union(
    f"""SELECT *, base_keys - shared_keys AS base_only, other_keys - shared_keys AS other_only,
               shared_keys / nullif(base_keys, 0) AS coverage
        FROM (SELECT '{table}' AS other_table, (SELECT count(DISTINCT msno) FROM churn_labels) AS base_keys,
                     count(DISTINCT msno) AS other_keys, count(DISTINCT msno) FILTER ({_IS_LABELLED}) AS shared_keys
              FROM {table})"""
    for table in _OTHER_TABLES
)

TOP_PAYMENTS = union(
    f"""SELECT '{column}' AS ranked_by, row_number() OVER (ORDER BY {column} DESC, seq)::INT AS position, *
        FROM ({DATED_PAYMENTS}) WHERE {column} IS NOT NULL QUALIFY position <= {limit}"""
    for column, limit in (
        ("membership_expire_date", 40),
        ("actual_amount_paid", 10),
        ("payment_plan_days", 30),
    )
)

DUPLICATE_AUDIT = union(
    f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_rows,
               coalesce(sum(n - 1), 0)::BIGINT AS surplus_copies, count(*) FILTER (n > 1) AS duplicate_groups,
               coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS rows_in_duplicate_groups
        FROM (SELECT {key_cols}, count(*) AS n FROM {table} GROUP BY ALL)"""
    for table, key_cols in (("payments", "* EXCLUDE (seq)"), ("user_logs", "*"))
)

DUPLICATE_PAYMENT_ROWS = """
SELECT *, count(*) OVER (
              PARTITION BY msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
                           is_auto_renew, transaction_date, membership_expire_date, is_cancel
          ) AS copies
FROM payments QUALIFY copies > 1
"""

PLAN_DURATION_AUDIT = f"""
SELECT count(gap) AS comparable_rows, count(*) FILTER (gap = 0) AS matching_rows,
       count(*) FILTER (gap <> 0) AS differing_rows, count(*) - count(gap) AS incomparable_rows
FROM (SELECT membership_expire_date - transaction_date - payment_plan_days AS gap FROM ({DATED_PAYMENTS}))
"""
