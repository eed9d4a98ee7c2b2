"""Exact row numbers and running totals over groups of any size.

A window function processes each group in a single task, and the groups here (a model's scores, a whole table) can be
most of the data. Rows are therefore split by sort key into evenly sized range buckets. Each bucket's offset is the
sum of the preceding buckets' subtotals, and a row's result is that offset plus its row number or running total within
the bucket. Bucket boundaries affect only load balance, never the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import null_to_zero, sum_or_zero
from lapsewatch.operators.joins import broadcast_if_small, null_safe_join
from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import SEED

_SLICE = "_slice"
_SEAT = "_seat"
_FIRST_SEAT = "_first_seat"
_SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 4


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sort_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], has_copies: bool
) -> DataFrame:
    """Range-partition and sort ``df``, adding a bucket id and row ids that are consecutive within each bucket."""
    # Break ties by source partition id, so that many duplicate rows do not skew a single bucket.
    tagged = df.withColumn("_origin", F.spark_partition_id())
    range_keys = [*order_by, "_origin"]
    if has_copies:
        # Duplicate rows compress so well that adaptive execution would coalesce their partitions, so fix the count.
        partitioned = tagged.repartitionByRange(
            _get_shuffle_partitions(df), *range_keys
        )
    else:
        partitioned = tagged.repartitionByRange(*range_keys)
    ordered = partitioned.drop("_origin").sortWithinPartitions(*order_by)
    # Range boundaries are resampled on each evaluation. Checkpoint to keep them stable for downstream use.
    return checkpoint(
        ordered.withColumns(
            {_SLICE: F.spark_partition_id(), _SEAT: F.monotonically_increasing_id()}
        )
    )


def _with_range_bucket_ids(materialized: DataFrame, key: Column) -> DataFrame:
    """Assign each row a range bucket id for ``key`` without shuffling it, by binary search over sampled bounds."""
    num_buckets = _SLICES_PER_PARTITION * _get_shuffle_partitions(materialized)
    sample = materialized.sample(
        min(1.0, _SAMPLES_PER_SLICE * num_buckets / max(materialized.count(), 1)), SEED
    )
    bounds = F.filter(
        F.sort_array(F.collect_list(key)),
        lambda _, index: index % _SAMPLES_PER_SLICE == 0,
    )
    bounds = checkpoint(sample.agg(bounds)).scalar()
    bucketed = materialized.withColumn(_SLICE, F.lit(0))
    for bit in reversed(range(num_buckets.bit_length())):
        candidate_id = F.col(_SLICE) + 2**bit
        bucketed = bucketed.withColumn(
            _SLICE,
            F.when(F.get(bounds, candidate_id) <= key, candidate_id).otherwise(
                F.col(_SLICE)
            ),
        )
    return bucketed


def _with_bucket_offsets(
    bucketed: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Add each measure's sum over the group's preceding buckets (``<name>_before``) and all buckets (``<name>_total``).

    ``extra_aggs`` are additional aggregates computed per group and bucket.
    """
    subtotals = bucketed.groupBy(*by, _SLICE).agg(
        *extra_aggs,
        *[sum_or_zero(measure).alias(name) for name, measure in measures.items()],
    )
    # Each group has one row per bucket here, so window size scales with the partition count rather than the row count.
    bucket_window = Window.partitionBy(*by).orderBy(_SLICE)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in measures:
        sums[f"{name}_before"] = F.sum(name).over(running_window) - F.col(name)
        sums[f"{name}_total"] = F.sum(name).over(full_window)
    offsets = checkpoint(subtotals.withColumns(sums).drop(*measures))
    return null_safe_join(bucketed, broadcast_if_small(offsets), [*by, _SLICE])


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    by: Sequence[str] = (),
    start: int = 1,
    size: str | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``, sorted by ``order_by``, with one shuffle.

    Tied rows get consecutive numbers in nondeterministic order. ``size`` names an output column for the group's row
    count. Set ``has_copies`` for a table without a unique key, where a large share of the rows may be duplicates.
    """
    bucketed = _sort_into_slices(df, [*by, *order_by], has_copies)
    bucketed = _with_bucket_offsets(
        bucketed, by, {"_rows": F.lit(1)}, F.min(_SEAT).alias(_FIRST_SEAT)
    )
    row_number = F.col("_rows_before") + (F.col(_SEAT) - F.col(_FIRST_SEAT)) + start
    return bucketed.select(
        *df.columns,
        row_number.alias(output_col),
        *([F.col("_rows_total").alias(size)] if size else []),
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each measure, add its running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` is ascending, so negate a numeric column to sort descending. Tied rows share a bucket, so the sort key
    should be nearly unique. Rows are shuffled and sorted once.
    """
    running_window = (
        Window.partitionBy(*by, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.col(f"{name}_before")
        + null_to_zero(F.sum(measure).over(running_window))
        for name, measure in measures.items()
    }
    bucketed = _with_bucket_offsets(
        _with_range_bucket_ids(checkpoint(df), F.struct(*by, *order_by)), by, measures
    )
    return bucketed.select(
        *df.columns,
        *alias_columns(running_totals),
        *[f"{name}_total" for name in measures],
    )


def with_position(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small report (one row per feature, column or model) and add a 1-based ``position``.

    This sorts in a single task. For data that scales with the number of users, use :func:`with_row_numbers`.
    """
    return report.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with their ``position``. Each task keeps only its local top ``n``."""
    return with_position(df.orderBy(*order_by).limit(n), *order_by)
