"""Per-user listening activity aggregates and features.

Logs are first aggregated into *totals*: counts, sums, and the maximum and sum of squared deviations of listening
seconds. Totals from different days merge exactly, so the batch, point-in-time, incremental and streaming jobs all
derive their features from the same columns with the same expressions. To avoid skew, either the first aggregation
combines map-side to at most one row per user and calendar day, or hot keys are salted.

Every log row is counted, including duplicates and rows with a null date. Means and the maximum are per row, not per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import explode_on_or_after, first_on_or_after
from lapsewatch.functions.numeric import (
    to_indicator,
    nan_to_null,
    null_to_zero,
    sample_stddev,
    smoothed_ratio,
    between_group_sum_of_squares,
    sum_or_zero,
)
from lapsewatch.operators.cleaning import filter_up_to_date, parse_dates
from lapsewatch.operators.joins import (
    ROWS_PER_SALT,
    broadcast_if_small,
    find_hot_keys,
    null_safe_join,
    join_group_summary,
    row_hash,
)
from lapsewatch.operators.reshaping import alias_columns, union_all
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import PLAY_COLUMNS, USER_COL

# Lengths of the windows at the start and end of a user's activity.
WINDOW_DAYS = (10, 30)
# A user is recently active if their last log is at most this many days old.
RECENT_ACTIVITY_DAYS = 7
# Cap on the ratio of the last window to the first. An empty first window would otherwise give ratios in the millions.
MAX_TAIL_HEAD_RATIO = 50.0

_ADDITIVE_COLUMNS = (
    "row_count",
    "secs_count",
    "secs",
    "plays",
    "num_100_count",
    "num_100_sum",
    "num_unq_count",
    "num_unq_sum",
)
_WINDOW_MEASURES = ("secs", "plays")


def clean_logs(logs_df: DataFrame) -> DataFrame:
    """Parse log dates, replace NaN seconds with null, and sum each row's play counts into ``total_songs``."""
    plays = sum(null_to_zero(F.col(name)).cast("long") for name in PLAY_COLUMNS)
    secs = nan_to_null(F.col("total_secs"))
    return parse_dates(logs_df, "log_date").withColumns(
        {"total_secs": secs, "total_songs": plays}
    )


def _log_aggregates() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "secs_count": F.count("total_secs"),
        "secs": sum_or_zero("total_secs"),
        "plays": sum_or_zero("total_songs"),
        "num_100_count": F.count("num_100"),
        "num_100_sum": sum_or_zero("num_100"),
        "num_unq_count": F.count("num_unq"),
        "num_unq_sum": sum_or_zero("num_unq"),
        "secs_peak": F.max("total_secs"),
        "secs_squares": null_to_zero(F.var_pop("total_secs") * F.count("total_secs")),
    }


def _rollup_aggregates() -> dict[str, Column]:
    between_group_ss = between_group_sum_of_squares(
        F.col("secs_count"), F.try_divide("secs", "secs_count")
    )
    return {
        **{name: F.sum(name) for name in _ADDITIVE_COLUMNS},
        "secs_peak": F.max("secs_peak"),
        "secs_squares": F.sum("secs_squares") + between_group_ss,
    }


def activity_totals(logs_df: DataFrame, windows: Sequence[int] = ()) -> DataFrame:
    """Aggregate logs to one row of totals per user, including ``active_days`` and ``last_log_date``.

    Rows with a null key are kept as their own group because they count towards the latest log date. For each length
    in ``windows``, the totals include the seconds and plays in the user's first and last N days.
    """
    if windows:
        return windowed_totals(logs_df, windows)
    if logs_df.isStreaming:
        # Streaming allows a single aggregation, so keep each user's distinct dates in state, at most one per day.
        date_aggs = {
            "active_days": F.size(F.collect_set("log_date")).cast("long"),
            "last_log_date": F.max("log_date"),
        }
        return (
            clean_logs(logs_df)
            .groupBy(USER_COL)
            .agg(*alias_columns(_log_aggregates() | date_aggs))
        )
    return _merge_periods(
        _aggregate_by_period(clean_logs(logs_df), [USER_COL]), [USER_COL]
    )


def activity_totals_as_of(logs_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Compute :func:`activity_totals` over the logs on or before each ``as_of`` date, in a single pass."""
    keys = ["as_of", USER_COL]
    cleaned_df = clean_logs(filter_up_to_date(logs_df, "log_date", max(as_of_dates)))
    periods_df = _aggregate_by_period(
        cleaned_df.withColumn(
            "as_of", first_on_or_after(F.col("log_date"), as_of_dates)
        ),
        keys,
    )
    return _merge_periods(
        periods_df.withColumn(
            "as_of", explode_on_or_after(F.col("as_of"), as_of_dates)
        ),
        keys,
    )


def windowed_totals(
    logs_df: DataFrame, windows: Sequence[int], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Compute :func:`activity_totals` with window sums, shuffling the logs once.

    Rows are partitioned by user, so one task finds a user's first and last dates and aggregates their rows. Hot keys
    are salted across multiple tasks instead, with their first and last dates precomputed and joined in.
    """
    df = clean_logs(logs_df).select(
        USER_COL, "log_date", "total_secs", "total_songs", "num_100", "num_unq"
    )
    keys = [USER_COL]
    first_date = F.col("log_date")
    last_date = F.col("log_date")
    if not (hot_keys_df := find_hot_keys(df, USER_COL, rows_per_salt)).isEmpty():
        date_ranges = null_safe_join(
            df, broadcast_if_small(hot_keys_df), [USER_COL]
        ).groupBy(USER_COL, "salts")
        date_ranges = checkpoint(
            date_ranges.agg(
                F.min("log_date").alias("first"), F.max("log_date").alias("last")
            )
        )
        joined_df = null_safe_join(
            df.withColumn("salt", row_hash(df)),
            broadcast_if_small(date_ranges),
            [USER_COL],
            "left",
        )
        df = joined_df.withColumn("salt", F.pmod("salt", "salts"))
        keys = [USER_COL, "salt"]
        first_date = F.coalesce("first", first_date)
        last_date = F.coalesce("last", last_date)
    key_window = Window.partitionBy(*keys)
    window_aggs = _window_sums(windows, F.col("total_secs"), F.col("total_songs"))
    offsets_df = df.withColumns(
        _day_offsets(
            F.min(first_date).over(key_window), F.max(last_date).over(key_window)
        )
    )
    periods_df = _aggregate_by_period(offsets_df, keys, *alias_columns(window_aggs))
    window_rollups = alias_columns({name: F.sum(name) for name in window_aggs})
    if "salt" in keys:
        date_aggs = {
            "day_bits": F.bit_or("day_bits"),
            "last_log_date": F.max("last_log_date"),
        }
        periods_df = (
            periods_df.repartition(USER_COL)
            .groupBy(USER_COL, "period")
            .agg(*alias_columns(_rollup_aggregates() | date_aggs), *window_rollups)
        )
    return _merge_periods(periods_df, [USER_COL], *window_rollups)


def _aggregate_by_period(
    cleaned_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate totals per key and 64-day period.

    The active days of each period are stored as a 64-bit bitmap. This gives an exact distinct day count without
    shuffling a row per user and day twice, as ``count_distinct`` would.
    """
    epoch_day = F.unix_date("log_date")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, F.lit(64))
    )
    date_aggs = {"day_bits": F.bit_or(day_bit), "last_log_date": F.max("log_date")}
    return cleaned_df.groupBy(*keys, F.shiftright(epoch_day, 6).alias("period")).agg(
        *alias_columns(_log_aggregates() | date_aggs), *extra_aggs
    )


def _merge_periods(
    periods_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    date_aggs = {
        "active_days": sum_or_zero(F.bit_count("day_bits")),
        "last_log_date": F.max("last_log_date"),
    }
    return periods_df.groupBy(*keys).agg(
        *alias_columns(_rollup_aggregates() | date_aggs), *extra_aggs
    )


def daily_totals(logs_df: DataFrame) -> DataFrame:
    """Aggregate logs to one row of totals per user and ``log_date``. Null dates form one group per user."""
    return (
        clean_logs(logs_df)
        .groupBy(USER_COL, "log_date")
        .agg(*alias_columns(_log_aggregates()))
    )


def partial_daily_totals(logs_df: DataFrame, tasks: int) -> DataFrame:
    """Compute :func:`daily_totals` separately for each input partition, using ``tasks`` shuffle partitions.

    The input partition ID acts as a salt for hot keys. Combine the partial results with :func:`merge_daily_totals`.
    """
    keys = [USER_COL, "log_date", "_part"]
    partitioned_df = (
        clean_logs(logs_df)
        .withColumn("_part", F.spark_partition_id())
        .repartition(tasks, *keys)
    )
    return (
        partitioned_df.groupBy(*keys)
        .agg(*alias_columns(_log_aggregates()))
        .drop("_part")
    )


def merge_daily_totals(*daily_dfs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Merge several :func:`daily_totals` results, using ``tasks`` partitions or the session default.

    The inputs are already aggregated by day, so they are repartitioned directly by user, which the downstream window
    functions also require.
    """
    union_df = union_all(daily_dfs)
    partitioned_df = (
        union_df.repartition(tasks, USER_COL)
        if tasks
        else union_df.repartition(USER_COL)
    )
    return partitioned_df.groupBy(USER_COL, "log_date").agg(
        *alias_columns(_rollup_aggregates())
    )


def totals_with_windows(
    daily_df: DataFrame, windows: Sequence[int] = WINDOW_DAYS, *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`daily_totals` to one row per user, with window sums and any ``extra_aggs``.

    Windows are measured in calendar days from each user's first and last dates. They may overlap, and they exclude
    rows with a null date. The date range lookup and the aggregation share one shuffle.
    """
    user_window = Window.partitionBy(USER_COL)
    offsets_df = daily_df.withColumns(
        _day_offsets(
            F.min("log_date").over(user_window), F.max("log_date").over(user_window)
        )
    )
    window_aggs = _window_sums(windows, F.col("secs"), F.col("plays"))
    date_aggs = {"active_days": F.count("log_date"), "last_log_date": F.max("log_date")}
    return offsets_df.groupBy(USER_COL).agg(
        *alias_columns(_rollup_aggregates() | date_aggs | window_aggs), *extra_aggs
    )


def _window_sums(
    windows: Sequence[int], secs: Column, plays: Column
) -> dict[str, Column]:
    return {
        f"{measure}_{anchor}_{length}d": sum_or_zero(
            F.when(F.col(offset_col) < length, value)
        )
        for length in windows
        for measure, value in zip(_WINDOW_MEASURES, (secs, plays), strict=True)
        for anchor, offset_col in (
            ("first", "days_from_first"),
            ("last", "days_before_last"),
        )
    }


def _day_offsets(first_date: Column, last_date: Column) -> dict[str, Column]:
    return {
        "days_from_first": F.datediff("log_date", first_date),
        "days_before_last": F.datediff(last_date, "log_date"),
    }


def with_span_offsets(logs_df: DataFrame) -> DataFrame:
    """Return the cleaned log rows with a non-null key, with day offsets from each user's first and last dates."""
    cleaned_df = clean_logs(logs_df.filter(F.col(USER_COL).isNotNull())).select(
        USER_COL, "log_date", "total_secs", "total_songs"
    )
    date_ranges_df = cleaned_df.groupBy(USER_COL).agg(
        F.min("log_date").alias("first"),
        F.max("log_date").alias("last"),
        F.count("*").alias("rows"),
    )
    joined_df = join_group_summary(
        cleaned_df, checkpoint(date_ranges_df), [USER_COL], "rows"
    )
    return joined_df.select(
        *cleaned_df.columns, *alias_columns(_day_offsets(F.col("first"), F.col("last")))
    )


def usage_features(
    latest_date: Column, recent_days: int = RECENT_ACTIVITY_DAYS
) -> dict[str, Column]:
    """Return the eleven volume, completion, recency and regularity features as expressions over totals.

    Recency is measured from ``latest_date``. A feature that is undefined for a user is null.
    """
    secs_mean = F.try_divide("secs", "secs_count")
    days_since_last_log = F.datediff(latest_date, "last_log_date")
    return {
        "total_secs_sum": F.col("secs"),
        "total_secs_mean": secs_mean,
        "active_days": F.col("active_days"),
        "num_100_sum": F.col("num_100_sum"),
        "num_unq_sum": F.col("num_unq_sum"),
        "num_unq_mean": F.try_divide("num_unq_sum", "num_unq_count"),
        "completion_rate": smoothed_ratio(
            F.try_divide("num_100_sum", "num_100_count"),
            F.try_divide("plays", "row_count"),
            cap=1.0,
        ),
        "days_since_last_log": days_since_last_log,
        "has_recent_activity": to_indicator(days_since_last_log <= recent_days),
        "peak_day_secs": F.col("secs_peak"),
        "activity_cv": smoothed_ratio(_secs_stddev(), secs_mean),
    }


def trend_features(windows: Sequence[int] = WINDOW_DAYS) -> dict[str, Column]:
    """Return features comparing a user's first and last days, as expressions over totals built with ``windows``."""
    features = {
        "completion_ratio": smoothed_ratio(
            F.col("num_100_sum"), F.col("plays"), cap=1.0
        ),
        "avg_secs_per_active_day": smoothed_ratio(F.col("secs"), F.col("active_days")),
        "std_usage": _secs_stddev(),
    }
    for length in windows:
        for measure in _WINDOW_MEASURES:
            head_col = f"{measure}_first_{length}d"
            tail_col = f"{measure}_last_{length}d"
            ratio = smoothed_ratio(
                F.col(tail_col), F.col(head_col), cap=MAX_TAIL_HEAD_RATIO
            )
            features |= {
                head_col: F.col(head_col),
                tail_col: F.col(tail_col),
                f"{measure}_{length}d_tail_head_ratio": ratio,
            }
    return features


def _secs_stddev() -> Column:
    return sample_stddev(F.col("secs_squares"), F.col("secs_count"))
