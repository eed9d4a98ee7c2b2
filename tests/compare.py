"""Assertion helpers and independent reference implementations: DuckDB, Python's CSV reader and textbook metrics."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from lapsewatch.schema import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as db:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                db.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        schema_rows = db.execute(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, db.execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of ``sql``."""
    columns, rows = run_sql(sql, data_dir)
    assert result.dtypes == columns
    assert_same_rows(result.collect(), rows)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ],
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including exchanges, with one operator per line and parents above their children."""
    return df._jdf.queryExecution().executedPlan().treeString()


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    """Read the records from a directory of CSV files with headers, in file name order."""
    records = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of (churner, non-churner) pairs where the churner scores higher, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the mean precision, using each churner's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def log_loss(
    labels: Sequence[int],
    scores: Sequence[float],
    weights: Sequence[float] | None = None,
) -> float:
    """Return the mean negative log-likelihood of the labels."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.average(-np.log(np.where(labels == 1, scores, 1 - scores)), weights=weights)
    )
