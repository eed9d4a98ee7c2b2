"""Small test corpora and related helpers. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Null, empty and blank text, null IDs, a duplicate ID, a duplicate row and non-ASCII whitespace.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (None, None),
    (None, "a text that has lost its id along the way here"),
    (9004, "one id stands for this text"),
    (9004, "and also for quite another"),
    (9005, "a row that was delivered twice"),
    (9005, "a row that was delivered twice"),
    (9006, "Ünï\u00a0cödé 😀 stays\u2003one\x1cword \x00 İ"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with internal columns or need escaping. Each holds its own name as its value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in ("row", "count", "a.b", *names)]
    )


def assert_conflicting_columns_preserved(row, *names: str) -> None:
    assert all(row[name] == name for name in ("row", "count", "a.b", *names))


def random_words(rng: random.Random, length: int, vocab_size: int = 5_000) -> list[str]:
    """Generate alphabetic words with a Zipf-like frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(length))
    return [
        "w" + "".join(chr(ord("a") + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def is_similar(a: set, b: set, threshold_pct: int) -> bool:
    intersection_size = len(a & b)
    return intersection_size > 0 and 100 * intersection_size >= threshold_pct * (
        len(a) + len(b) - intersection_size
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as db:
        for table in ("documents", "pages"):
            db.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = db.sql(sql)
        assert_same_rows(
            result.select(*expected.columns).collect(), expected.fetchall()
        )


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().sparkPlan().treeString()
    )
