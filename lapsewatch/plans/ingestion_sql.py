"""DuckDB SQL equivalents of the jobs in :mod:`lapsewatch.plans.ingestion`."""

from lapsewatch.plans.common_sql import RAW_COLUMNS, day, nan_to_null, union
from lapsewatch.plans.features_sql import BASELINE_DATASET, CLEAN_LOGS


def control_totals(empty_text_is_null: bool) -> str:
    """Build a query for counts and totals per raw column. Unlike Parquet, CSV cannot tell empty strings from nulls."""

    def build_column_query(table: str, column: str, data_type: str) -> str:
        text_expr = f"nullif({column}, '')" if empty_text_is_null else column
        value_expr = (
            f"length({text_expr})" if data_type == "string" else nan_to_null(column)
        )
        return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                          count({value_expr}) AS non_null_count, coalesce(sum({value_expr}), 0)::DOUBLE AS control_total
                   FROM {table}"""

    return union(build_column_query(*column_spec) for column_spec in RAW_COLUMNS)


LOAD_CONTROL_TOTALS = control_totals(empty_text_is_null=False)

STORE_LOGS_BY_DAY = f"""
SELECT coalesce(log_date::VARCHAR, 'undated') AS log_day, count(*) AS row_count, sum(plays)::BIGINT AS plays,
       coalesce(sum(secs), 0) AS total_secs
FROM ({CLEAN_LOGS}) GROUP BY log_day
"""

READ_STAGED_TABLE = f"""
SELECT msno, is_churn, gender, registration_init_time, txn_first_date, txn_last_date, txn_count,
       actual_amount_paid_median
FROM ({BASELINE_DATASET})
"""

_CAST_EXPRESSIONS = {
    "payment_method_id": "TRY_CAST(payment_method_id AS SMALLINT)",
    "payment_plan_days": "TRY_CAST(payment_plan_days AS SMALLINT)",
    "is_auto_renew": "TRY_CAST(is_auto_renew AS TINYINT)",
    "transaction_date": day("transaction_date"),
    "membership_expire_date": day("membership_expire_date"),
    "is_cancel": "TRY_CAST(is_cancel AS TINYINT)",
}
_CAST_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in _CAST_EXPRESSIONS.items()
)
_FAILED_CASTS = ", ".join(
    f"if({name} IS NOT NULL AND {expr} IS NULL, '{name}', NULL)"
    for name, expr in _CAST_EXPRESSIONS.items()
)

TYPED_PAYMENTS = f"SELECT * REPLACE ({_CAST_COLUMNS}), nullif(concat_ws(',', {_FAILED_CASTS}), '') AS bad_columns FROM payments"

NUMBER_LOG_ROWS = """
SELECT row_number() OVER (
           ORDER BY log_date NULLS FIRST, msno NULLS FIRST, num_25 NULLS FIRST, num_50 NULLS FIRST, num_75 NULLS FIRST,
                    num_985 NULLS FIRST, num_100 NULLS FIRST, num_unq NULLS FIRST, total_secs NULLS FIRST
       ) - 1 AS row_id, *
FROM user_logs
"""

DISTINCT_LOG_ROWS = "SELECT *, count(*) AS copies FROM user_logs GROUP BY ALL"
