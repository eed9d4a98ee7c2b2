"""DuckDB SQL equivalents of the jobs in :mod:`lapsewatch.plans.profiling`."""

from lapsewatch.plans.common_sql import RAW_COLUMNS, RAW_DATES, day, nan_to_null, union
from lapsewatch.plans.features_sql import (
    DATED_MEMBERS,
    LIFETIME_HISTORY,
    LIFETIME_MEMBER_PROFILE,
    TRANSACTION_AGGREGATES,
)
from lapsewatch.schema import TABLE_SCHEMAS

_DISTRIBUTION_STATS = """
avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
"""
NUMERIC_SUMMARY = f"count(value) AS value_count, {_DISTRIBUTION_STATS}"


def _column_identifiers(table: str, column: str) -> str:
    return f"'{table}' AS table_name, '{column}' AS column_name"


def _epoch_day_to_date(epoch_day: str) -> str:
    return f"DATE '1970-01-01' + floor({epoch_day})::INT"


TABLE_OVERVIEW = union(
    f"""SELECT {_column_identifiers(table, column)}, {TABLE_SCHEMAS[table].names.index(column) + 1} AS position, '{data_type}' AS data_type,
               count(*) AS row_count, count({nan_to_null(column)}) AS non_null_count
        FROM {table}"""
    for table, column, data_type in RAW_COLUMNS
)

DESCRIBE_NUMERIC_COLUMNS = union(
    f"SELECT {_column_identifiers(table, column)}, {NUMERIC_SUMMARY} FROM (SELECT ({nan_to_null(column)})::DOUBLE AS value FROM {table})"
    for table, column, data_type in RAW_COLUMNS
    if data_type != "string" and column != "seq" and (table, column) not in RAW_DATES
)

DESCRIBE_DATE_COLUMNS = union(
    f"""SELECT {_column_identifiers(table, column)}, count(n) AS value_count, count(raw) - count(n) AS bad_count,
               count(*) - count(raw) AS null_count, {_epoch_day_to_date("avg(n)")} AS mean_date, {_epoch_day_to_date("min(n)")} AS min_date,
               {_epoch_day_to_date("quantile_cont(n, 0.25)")} AS p25, {_epoch_day_to_date("quantile_cont(n, 0.5)")} AS p50,
               {_epoch_day_to_date("quantile_cont(n, 0.75)")} AS p75, {_epoch_day_to_date("max(n)")} AS max_date
        FROM (SELECT {column} AS raw, {day(column)} - DATE '1970-01-01' AS n FROM {table})"""
    for table, column in RAW_DATES
)

DESCRIBE_TEXT_COLUMNS = union(
    f"""SELECT {_column_identifiers(table, column)}, coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
               first({column} ORDER BY n DESC, {column}) AS top_value, coalesce(max(n), 0) AS top_count
        FROM (SELECT {column}, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""
    for table, column, data_type in RAW_COLUMNS
    if data_type == "string"
)

DISTINCT_COUNTS = union(
    f"SELECT {_column_identifiers(table, column)}, count(DISTINCT {nan_to_null(column)}) AS distinct_count FROM {table}"
    for table, column, _ in RAW_COLUMNS
)

_FREQUENCIES = """
count(*) AS frequency, count(*) / sum(count(*)) OVER (PARTITION BY variable) AS share,
row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value)::INT AS position
FROM observed WHERE value IS NOT NULL GROUP BY variable, value
"""

VALUE_COUNTS = f"""
WITH observed AS (
    SELECT 'is_churn' AS variable, is_churn AS value FROM churn_labels
    UNION ALL SELECT 'registered_via', registered_via FROM members
    UNION ALL SELECT 'is_cancel', is_cancel FROM payments
    UNION ALL SELECT 'is_auto_renew', is_auto_renew FROM payments
    UNION ALL SELECT 'cancel_count', coalesce(sum(is_cancel), 0) FROM payments WHERE msno IS NOT NULL GROUP BY msno
    UNION ALL SELECT 'auto_renew_count', coalesce(sum(is_auto_renew), 0)
              FROM payments WHERE msno IS NOT NULL GROUP BY msno
)
SELECT variable, value::BIGINT AS value, {_FREQUENCIES}
"""

PLAN_VALUE_COUNTS = f"""
WITH observed AS (
    UNPIVOT (SELECT plan_days_median, last_plan_days::DOUBLE AS last_plan_days, avg_plan_price
             FROM ({LIFETIME_HISTORY}))
    ON COLUMNS(*) INTO NAME variable VALUE value
)
SELECT variable, value, {_FREQUENCIES}
"""

_JOINED_USERS = f"""
SELECT * REPLACE (nullif(gender, '') AS gender)
FROM churn_labels LEFT JOIN ({DATED_MEMBERS}) USING (msno) LEFT JOIN ({TRANSACTION_AGGREGATES}) USING (msno)
"""


def _describe_table(query: str) -> str:
    """Build a query that profiles every column. Values are unpivoted as strings, then cast back by column type."""
    return f"""
    WITH described AS (
        SELECT column_name, row_number() OVER ()::INT AS position,
               replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type
        FROM (DESCRIBE {query})
    ), cells AS (
        SELECT *, if(data_type = 'string', cell, NULL) AS text, count(text) OVER (PARTITION BY column_name, cell) AS n,
               CASE WHEN data_type = 'date' THEN cell::DATE - DATE '1970-01-01' END AS day,
               CASE WHEN data_type NOT IN ('string', 'date') THEN cell::DOUBLE END AS value
        FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM ({query})) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*)))
        JOIN described USING (column_name)
    )
    SELECT column_name, position, data_type, count(*) AS row_count, count(cell) AS non_null_count,
           count(DISTINCT cell) AS distinct_count, {_DISTRIBUTION_STATS},
           {_epoch_day_to_date("avg(day)")} AS mean_date, {_epoch_day_to_date("min(day)")} AS min_date,
           {_epoch_day_to_date("quantile_cont(day, 0.25)")} AS p25_date, {_epoch_day_to_date("quantile_cont(day, 0.5)")} AS p50_date,
           {_epoch_day_to_date("quantile_cont(day, 0.75)")} AS p75_date, {_epoch_day_to_date("max(day)")} AS max_date,
           first(text ORDER BY n DESC, text) AS top_value, max(n) FILTER (data_type = 'string') AS top_count
    FROM cells GROUP BY column_name, position, data_type
    """


DESCRIBE_JOINED_USERS = _describe_table(_JOINED_USERS)
DESCRIBE_MEMBER_PROFILE = _describe_table(LIFETIME_MEMBER_PROFILE)

NULL_COUNTS = f"""
WITH joined AS ({_JOINED_USERS}), gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM joined) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS position, null_count,
       null_count / nullif((SELECT count(*) FROM churn_labels), 0) AS null_share
FROM gaps QUALIFY position <= 10
"""

TEMPORAL_COVERAGE = union(
    f"""SELECT {_column_identifiers(table, column)}, min(dated) AS first_date, max(dated) AS last_date,
               count(DISTINCT dated) AS day_count, count(DISTINCT msno) AS user_count, count(*) AS row_count
        FROM (SELECT msno, {day(column)} AS dated FROM {table})"""
    for table, column in RAW_DATES
)
