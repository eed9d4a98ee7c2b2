"""Streaming aggregations of listening activity, updated as log files arrive.

Rows can arrive weeks late and must all be counted, so there is no watermark. State is instead bounded by the number
of users and days.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.dates import parse_yyyymmdd
from lapsewatch.functions.numeric import sum_or_zero
from lapsewatch.operators import activity
from lapsewatch.operators.cleaning import fill_missing
from lapsewatch.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROWS_PER_SALT,
    join_to_population,
    broadcast_if_small,
    find_hot_keys,
)
from lapsewatch.operators.reshaping import alias_columns, union_all
from lapsewatch.runtime import checkpoint, num_shuffle_partitions
from lapsewatch.schema import LABEL_COL, USER_COL
from lapsewatch.sources.batch_table import BatchTable
from lapsewatch.sources.daily_keys import DailyKeyStore
from lapsewatch.streaming.inbox import Inbox

_USER_DAY = ["log_date", USER_COL]
_SEGMENT_DAY = ("log_date", "segment")
_DAILY_MEASURES = ("row_count", "user_count", "plays", "total_secs")
# Broadcast size of one (day, user) pair, excluding the user ID string.
_PAIR_BYTES = 32


def _listeners_table(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/listeners", key=(USER_COL,))


def track_listeners(spark: SparkSession, inbox: Inbox, out_dir: str) -> StreamingQuery:
    """Maintain per-listener activity totals in ``<out_dir>/listeners``. Each batch upserts only the affected users."""
    totals = activity.activity_totals(inbox.read(spark, "user_logs"))
    return inbox.start(totals, out_dir, _listeners_table(spark, out_dir).write)


def read_listener_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the eleven usage features for every listener processed by :func:`track_listeners`.

    Recency is computed at read time. It changes for all users with each new day, so storing it would rewrite every row.
    """
    totals_table = _listeners_table(spark, out_dir)
    # A user's last log date never decreases, so superseded rows cannot affect the maximum and need no deduplication.
    features = activity.usage_features(
        totals_table.history().agg(F.max("last_log_date")).scalar()
    )
    listeners = totals_table.read().filter(F.col(USER_COL).isNotNull())
    return fill_missing(
        listeners.select(
            USER_COL, "row_count", "last_log_date", *alias_columns(features)
        ),
        features,
    )


def _daily_activity_table(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/days", key=_SEGMENT_DAY)


def track_daily_activity(
    spark: SparkSession, inbox: Inbox, labels: DataFrame, out_dir: str
) -> StreamingQuery:
    """Maintain daily listener counts, plays and listening seconds per churn segment in ``<out_dir>/days``.

    Each batch is added to the stored totals, so late rows update earlier days. To count each listener once per day,
    previously seen (day, user) pairs are stored in ``<out_dir>/seen``. Spark's streaming deduplication is unsuitable
    because it shuffles raw rows and would send all of a hot key's rows for a day to one task.
    """

    def process_batch(logs: DataFrame, batch_id: int) -> None:
        key_store = DailyKeyStore(spark, f"{out_dir}/seen")
        daily_table = _daily_activity_table(spark, out_dir)
        rows = _valid_log_rows(logs)
        daily_stats = _daily_size_stats(logs).collect()
        affected_days = [stats.day for stats in daily_stats]
        row_count = sum(stats.rows for stats in daily_stats)

        seen_keys = key_store.read_before(batch_id, affected_days)
        seen_count = 0
        if (
            seen_keys is not None
            and sum(stats.bytes for stats in daily_stats) <= MAX_BROADCAST_BYTES
        ):
            # When the batch is small enough to broadcast, filter the stored keys to it before the shuffle.
            seen_keys = seen_keys.join(
                F.broadcast(rows.select(_USER_DAY)), _USER_DAY, "left_semi"
            )
        elif seen_keys is not None:
            seen_count = seen_keys.count()
        if row_count > ROWS_PER_SALT:
            rows = _preaggregate_hot_keys(
                rows, find_hot_keys(logs, USER_COL, ROWS_PER_SALT).select(USER_COL)
            )
        user_days = _aggregate_user_days(
            rows, seen_keys, num_shuffle_partitions(spark, row_count + seen_count)
        )
        user_days = checkpoint(
            join_to_population(user_days, labels.select(USER_COL, LABEL_COL))
        )
        key_store.add(
            user_days.filter(F.col("user_count") == 1).select(_USER_DAY),
            batch_id,
            affected_days,
        )

        segment = (
            F.when(F.col(LABEL_COL) == 1, "churn")
            .when(F.col(LABEL_COL) == 0, "no_churn")
            .otherwise("unlabelled")
        )
        dfs = [
            user_days.withColumn("segment", segment),
            daily_table.read_before(batch_id),
        ]
        combined_df = union_all(
            df.select(*_SEGMENT_DAY, *_DAILY_MEASURES) for df in dfs if df is not None
        )
        daily_table.write(
            combined_df.groupBy(*_SEGMENT_DAY).agg(
                *[F.sum(name).alias(name) for name in _DAILY_MEASURES]
            ),
            batch_id,
        )

    return inbox.start(inbox.read(spark, "user_logs"), out_dir, process_batch)


def _valid_log_rows(logs: DataFrame) -> DataFrame:
    """Select the daily measures of each log row that has a user ID and a valid date."""
    measures = {
        "row_count": F.lit(1),
        "plays": F.col("total_songs"),
        "total_secs": F.col("total_secs"),
    }
    return (
        activity.clean_logs(logs)
        .dropna(subset=_USER_DAY)
        .select(*_USER_DAY, *alias_columns(measures))
    )


def _daily_size_stats(logs: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and key size (``bytes``) of :func:`_valid_log_rows` per ISO ``day`` string."""
    by_date = logs.dropna(subset=USER_COL).groupBy("log_date")
    stats_df = by_date.agg(
        F.count("*").alias("rows"),
        F.sum(F.octet_length(USER_COL) + _PAIR_BYTES).alias("bytes"),
    )
    return stats_df.select(
        parse_yyyymmdd(F.col("log_date")).cast("string").alias("day"), "rows", "bytes"
    ).dropna()


def _sum_aggregates() -> list[Column]:
    return alias_columns(
        {name: sum_or_zero(name) for name in ("row_count", "plays", "total_secs")}
    )


def _preaggregate_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Pre-aggregate ``hot_keys`` to one row per user and day so that ``rows`` can be partitioned by user without skew."""
    if hot_keys.isEmpty():
        return rows
    hot_keys = broadcast_if_small(hot_keys)
    hot_totals = (
        rows.join(hot_keys, USER_COL, "left_semi")
        .groupBy(*_USER_DAY)
        .agg(*_sum_aggregates())
    )
    return rows.join(hot_keys, USER_COL, "left_anti").unionByName(hot_totals)


def _aggregate_user_days(
    rows: DataFrame, seen_keys: DataFrame | None, tasks: int
) -> DataFrame:
    """Aggregate ``rows`` by user and day, with ``user_count`` 0 for pairs in ``seen_keys`` and 1 otherwise.

    A single shuffle by user covers the aggregation, the check against seen keys and the downstream join on user.
    """
    rows = rows.withColumn("user_count", F.lit(1))
    if seen_keys is not None:
        rows = rows.unionByName(
            seen_keys.withColumn("user_count", F.lit(0)), allowMissingColumns=True
        )
    by_user_day = rows.repartition(tasks, USER_COL).groupBy(*_USER_DAY)
    return by_user_day.agg(
        *_sum_aggregates(), F.min("user_count").alias("user_count")
    ).filter(F.col("row_count") > 0)


def daily_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by :func:`track_daily_activity`, with one row per day and segment."""
    return _daily_activity_table(spark, out_dir).read()
