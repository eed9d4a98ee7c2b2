"""Trend features, updated incrementally by merging named log deliveries instead of reprocessing the full log.

Each user's stored row holds their features and the underlying daily totals. A late delivery can change a user's first
or last day and so shift both windows, so features for the affected users are recomputed from their daily totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import runtime
from lapsewatch.functions.numeric import sum_or_zero
from lapsewatch.operators import activity
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import USER_COL, InputError
from lapsewatch.sources.batch_table import BatchTable


def _shuffle_partitions_override(spark: SparkSession, row_count: int) -> int | None:
    """Return a shuffle partition count, or None to use the session default if the rows fit in a single task."""
    return (
        runtime.num_shuffle_partitions(spark, row_count)
        if row_count > runtime.MAX_TASK_ROWS
        else None
    )


class TrendStore:
    """Per-listener trend features stored under ``path``, with a ledger of merged deliveries.

    A merge is committed only when its ledger entry is written. If it fails before then, readers still see the last
    committed state, and the next merge overwrites the partial output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._users = BatchTable(spark, f"{path}/users", key=(USER_COL,))
        self._ledger = BatchTable(spark, f"{path}/ledger")

    def merge(self, delivery_id: str, logs: DataFrame) -> bool:
        """Merge ``logs`` as ``delivery_id``. Return False without changing anything if that ID was already merged."""
        batch_id = self._next_batch()
        if (
            batch_id
            and not self.deliveries().filter(F.col("delivery") == delivery_id).isEmpty()
        ):
            return False

        keyed_logs = logs.filter(F.col(USER_COL).isNotNull())
        row_count = keyed_logs.count()
        num_partitions = _shuffle_partitions_override(logs.sparkSession, row_count)
        new_totals = checkpoint(
            activity.partial_daily_totals(keyed_logs, num_partitions)
            if num_partitions
            else activity.daily_totals(keyed_logs)
        )
        dfs = [new_totals]
        if batch_id:
            stored_totals, stored_row_count = self._stored_days(
                batch_id, checkpoint(new_totals.select(USER_COL).distinct())
            )
            dfs = [stored_totals, new_totals]
            num_partitions = _shuffle_partitions_override(
                logs.sparkSession, stored_row_count + row_count
            )
        daily_totals = activity.merge_daily_totals(*dfs, tasks=num_partitions)

        # The array holds one entry per calendar day, regardless of how many log rows the user has.
        days_col = F.collect_list(F.struct(*daily_totals.drop(USER_COL).columns)).alias(
            "days"
        )
        user_totals = activity.totals_with_windows(
            daily_totals, activity.WINDOW_DAYS, days_col
        )
        self._users.write(
            user_totals.select(
                USER_COL, "row_count", *alias_columns(activity.trend_features()), "days"
            ),
            batch_id,
        )
        self._ledger.write(
            new_totals.agg(
                F.lit(delivery_id).alias("delivery"),
                sum_or_zero("row_count").alias("row_count"),
            ),
            batch_id,
        )
        return True

    def features(self) -> DataFrame:
        """Return one row per listener with their log row count and trend features."""
        users = self._users.read_before(self._next_batch())
        if users is None:
            raise InputError(
                f"missing input: no delivery has been merged into {self._users.path}"
            )
        return users.drop("days")

    def deliveries(self) -> DataFrame:
        """Return each merged delivery's ID and its count of rows with a non-null user ID."""
        return self._ledger.read()

    def _stored_days(self, batch_id: int, users: DataFrame) -> tuple[DataFrame, int]:
        """Return the daily totals stored for ``users`` before ``batch_id`` and the underlying log row count."""
        keys = broadcast_if_small(users)
        (row_count,) = (
            self._users.read_before(batch_id, keys)
            .agg(sum_or_zero("row_count"))
            .first()
        )
        if keys is users:
            # Too large to broadcast. The join reuses the keys' partitioning, so size it for the exploded daily totals.
            keys = users.repartition(
                runtime.num_shuffle_partitions(users.sparkSession, row_count), USER_COL
            )
        return (
            self._users.read_before(batch_id, keys).select(USER_COL, F.inline("days")),
            row_count,
        )

    def _next_batch(self) -> int:
        last_batch_id = self._ledger.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1
