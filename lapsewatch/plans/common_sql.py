"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules provide a reference query for each job, over views named after the input tables. They favour clarity
over performance and share no code with the jobs, so that the tests can compare two independent implementations.
"""

from collections.abc import Iterable

from lapsewatch.schema import DATE_COLUMNS, RAW_TABLES, TABLE_SCHEMAS

CUTOFF = "DATE '2017-02-28'"
SECS = "CASE WHEN NOT isnan(total_secs) THEN total_secs END"
PLAYS = """(coalesce(num_25, 0)::BIGINT + coalesce(num_50, 0) + coalesce(num_75, 0)
    + coalesce(num_985, 0) + coalesce(num_100, 0))"""

# Every raw column as (table, column, type), and every raw date column as (table, column).
RAW_COLUMNS = [
    (table, field.name, field.dataType.simpleString())
    for table in RAW_TABLES
    for field in TABLE_SCHEMAS[table]
]
RAW_DATES = [
    (table, column) for table, columns in DATE_COLUMNS.items() for column in columns
]


def day(column: str) -> str:
    """Return SQL that parses a YYYYMMDD column as a date, or null if the value is invalid."""
    text = f"CAST({column} AS VARCHAR)"
    return f"CASE WHEN regexp_full_match({text}, '[1-9][0-9]{{7}}') THEN try_strptime({text}, '%Y%m%d')::DATE END"


def nan_to_null(column: str) -> str:
    """Return SQL for a raw column with NaN replaced by null."""
    return SECS if column == "total_secs" else column


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is zero or either operand is null."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def union(queries: Iterable[str]) -> str:
    """Combine ``queries`` with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
