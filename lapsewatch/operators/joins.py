"""Skew-resistant joins and joins that validate their keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lapsewatch.functions.numeric import null_to_zero, sum_or_zero
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import SEED, USER_COL, InputError

MAX_BROADCAST_BYTES = 32 << 20
# Maximum number of hot keys to salt in a skewed join. Every other key holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 50_000
# Using more salts than a cluster has tasks adds no parallelism.
MAX_SALTS = 200_000

_FIELD_BYTES = 16
# Hot key detection samples about this many rows for each salt that a key needs.
_SAMPLES_PER_SALT = 50


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``max_bytes``. Estimating its size takes a scan, so materialize it first.

    A larger DataFrame is returned unchanged and uses a shuffle join, where adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if _estimate_table_bytes(df) <= max_bytes else df


def _estimate_table_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += null_to_zero(F.octet_length(field.name))
        elif field.dataType.typeName() in ("array", "map", "struct"):
            row_bytes += null_to_zero(F.octet_length(F.to_json(field.name)))
    return df.agg(sum_or_zero(row_bytes)).first()[0]


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null keys treated as equal, as in ``groupBy``. The key columns come from ``left``."""
    right_keys = {key: f"_their_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    size_col: str,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join each row to its group's row in ``summary``, without shuffling a large group into a single task.

    Use this instead of a window over a key that may be skewed. ``summary`` must be materialized, with one row per group
    and the group's row count in ``size_col``; rows with no matching group are dropped. A small summary is broadcast.
    Otherwise each hot key is salted in proportion to its row count, and its summary row is replicated once per salt.
    """
    if _estimate_table_bytes(summary) <= max_broadcast_bytes:
        return null_safe_join(df, F.broadcast(summary), on)

    hot_keys = (
        summary.filter(F.col(size_col) > rows_per_salt)
        .orderBy(F.desc(size_col), *on)
        .limit(MAX_HOT_KEYS)
    )
    required_salts = F.least(F.ceil(F.col(size_col) / rows_per_salt), F.lit(MAX_SALTS))
    salt_counts = broadcast_if_small(
        checkpoint(hot_keys.select(*on, required_salts.alias("_salts")))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(table, salt_counts, on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    hashed = df.withColumn("_salt", row_hash(df))
    salted = with_salt(hashed, F.pmod("_salt", num_salts))
    replicated_summary = with_salt(
        summary, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated_summary, [*on, "_salt"]).drop("_salt")


def row_hash(df: DataFrame) -> Column:
    """Hash each row for salting. The partition id separates duplicates and, unlike a random number, is stable on rerun."""
    return F.xxhash64(F.spark_partition_id(), *df.columns)


def find_hot_keys(
    df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys estimated to exceed ``rows_per_salt`` rows, with the ``salts`` each needs.

    Counts are estimated from a sample to minimize the shuffle. Use them to plan partitioning, not to compute results.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    required_salts = F.least(
        F.ceil(F.count("*") / (fraction * rows_per_salt)), F.lit(MAX_SALTS)
    )
    salt_counts = (
        df.select(key)
        .sample(fraction, SEED)
        .groupBy(key)
        .agg(required_salts.alias("salts"))
    )
    return checkpoint(
        salt_counts.filter("salts > 1")
        .orderBy(F.desc("salts"), key)
        .limit(MAX_HOT_KEYS)
    )


def filter_to_population(
    df: DataFrame, population: DataFrame, key: str = USER_COL
) -> DataFrame:
    """Keep the rows whose key is in ``population``. Aggregate a skewed table to one row per key before calling this."""
    return df.join(population.select(key), key, "left_semi")


def join_to_population(
    population: DataFrame,
    *tables: DataFrame,
    on: Sequence[str] = (USER_COL,),
    how: str = "left",
) -> DataFrame:
    """Join per-user ``tables`` to ``population``, with nulls where a table has no matching user.

    With ``how="full"``, users that appear only in ``tables`` are included too.
    """
    for table in tables:
        population = population.join(table, list(on), how)
    return population


def count_rows_per_key(
    df: DataFrame, output_col: str, key: str = USER_COL
) -> DataFrame:
    """Count the rows for each non-null key, as ``output_col``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(output_col))
    )


def join_one_to_one(
    left: DataFrame, right: DataFrame, key: str = USER_COL
) -> DataFrame:
    """Left join on ``key``. If either side has a duplicate key, raise ``InputError`` naming the side and the key."""
    for side, table in (("left", left), ("right", right)):
        duplicate = (
            count_rows_per_key(table, "copies", key).filter(F.col("copies") > 1).first()
        )
        if duplicate:
            raise InputError(
                f"the {side} side of a one-to-one join repeats the key {duplicate[key]!r}"
            )
    return left.join(right, key, "left")
