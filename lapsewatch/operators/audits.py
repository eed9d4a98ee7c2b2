"""Data quality checks. Each aggregates its input to one row per key or value before any join."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import null_to_zero, sum_or_zero
from lapsewatch.operators.cleaning import parse_dates
from lapsewatch.operators.joins import join_group_summary, count_rows_per_key
from lapsewatch.operators.reshaping import aggregate_each
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import CUTOFF, DATE_COLUMNS, USER_COL

# Two versions of a feature match if abs(v1 - v2) <= PARITY_TOLERANCE * max(abs(v1), 1).
PARITY_TOLERANCE = 1e-4

_COPIES_PER_CHUNK = 100_000
_COPIES_PER_TASK = 500_000


def count_duplicates(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return each distinct row, excluding the ``ignore`` columns, with its occurrence count in ``copies``."""
    return df.groupBy(*[name for name in df.columns if name not in ignore]).agg(
        F.count("*").alias("copies")
    )


def duplicate_groups(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return the rows of :func:`count_duplicates` that occur more than once, checkpointed for reuse."""
    return checkpoint(count_duplicates(df, ignore).filter(F.col("copies") > 1))


def summarize_duplicates(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return a single row of duplicate statistics for ``df``, given its :func:`duplicate_groups`."""
    surplus_copies = F.col("rows_in_duplicate_groups") - F.col("duplicate_groups")
    return (
        groups_df.agg(
            F.count("*").alias("duplicate_groups"),
            sum_or_zero("copies").alias("rows_in_duplicate_groups"),
        )
        .withColumn("row_count", df.agg(F.count("*")).scalar())
        .withColumns(
            {
                "distinct_rows": F.col("row_count") - surplus_copies,
                "surplus_copies": surplus_copies,
            }
        )
        .select(
            "row_count",
            "distinct_rows",
            "surplus_copies",
            "duplicate_groups",
            "rows_in_duplicate_groups",
        )
    )


def get_duplicate_rows(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return every row that belongs to one of the :func:`duplicate_groups`, with its group size in ``copies``."""
    key_cols = groups_df.drop("copies").columns
    if len(key_cols) < len(df.columns):
        return join_group_summary(df, groups_df, key_cols, "copies")

    # The groups contain every column, so explode them back into rows, spreading large groups across tasks in chunks.
    # Set the partition count explicitly, because adaptive query execution only sees the size before the explode.
    num_partitions = (
        groups_df.agg(sum_or_zero("copies")).first()[0] // _COPIES_PER_TASK + 1
    )
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK))
    chunks_df = groups_df.withColumn("_start", F.explode(chunk_starts)).repartition(
        num_partitions
    )
    chunk_size = F.least(F.col("copies") - F.col("_start"), F.lit(_COPIES_PER_CHUNK))
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).select(*df.columns, "copies")


def check_plan_duration(payments_df: DataFrame) -> DataFrame:
    """Return a single row counting how often the membership duration equals the plan length."""
    parsed_df = parse_dates(payments_df, *DATE_COLUMNS["payments"])
    matches_plan = F.datediff("membership_expire_date", "transaction_date") == F.col(
        "payment_plan_days"
    )
    return parsed_df.select(matches_plan.alias("matches")).agg(
        F.count("matches").alias("comparable_rows"),
        F.count_if("matches").alias("matching_rows"),
        F.count_if(~F.col("matches")).alias("differing_rows"),
        F.count_if(F.col("matches").isNull()).alias("incomparable_rows"),
    )


def _count_rows_by_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return ``left_rows`` and ``right_rows`` counts per non-null key, null where the key is missing from that side."""
    return count_rows_per_key(left_df, "left_rows").join(
        count_rows_per_key(right_df, "right_rows"), USER_COL, "full"
    )


def compute_key_overlap(base_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return a single row with the distinct and shared key counts, and the fraction of ``base_df`` keys covered."""
    in_base = F.col("left_rows").isNotNull()
    in_other = F.col("right_rows").isNotNull()
    counts_df = _count_rows_by_key(base_df, other_df).agg(
        F.count_if(in_base).alias("base_keys"),
        F.count_if(in_other).alias("other_keys"),
        F.count_if(in_base & in_other).alias("shared_keys"),
        F.count_if(~in_other).alias("base_only"),
        F.count_if(~in_base).alias("other_only"),
    )
    return counts_df.withColumn("coverage", F.try_divide("shared_keys", "base_keys"))


def check_join_cardinality(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return a single row reporting whether a left join is one-to-one and its output size, without running it."""
    left_duplicate_keys = F.count_if(F.col("left_rows") > 1)
    right_duplicate_keys = F.count_if(F.col("right_rows") > 1)
    return _count_rows_by_key(left_df, right_df).agg(
        left_duplicate_keys.alias("left_repeated_keys"),
        right_duplicate_keys.alias("right_repeated_keys"),
        (left_duplicate_keys + right_duplicate_keys == 0).alias("is_one_to_one"),
        null_to_zero(F.max("right_rows")).alias("max_rows_per_key"),
        sum_or_zero(F.col("left_rows") * F.coalesce("right_rows", F.lit(1))).alias(
            "joined_rows"
        ),
    )


def payment_funnel(
    labels_df: DataFrame, payments_df: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Count the payments and users remaining after each filter in the feature pipeline, in a single pass."""
    user_counts_df = (
        parse_dates(payments_df, "transaction_date")
        .groupBy(USER_COL)
        .agg(
            F.count("*").alias("rows"),
            F.count("transaction_date").alias("dated"),
            F.count_if(F.col("transaction_date") <= F.lit(cutoff)).alias("in_time"),
        )
        .join(count_rows_per_key(labels_df, "labels"), USER_COL, "left")
    )
    has_key = F.col(USER_COL).isNotNull()
    has_label = F.col("labels").isNotNull()
    rows_by_stage = {
        "all": F.col("rows"),
        "keyed": F.when(has_key, F.col("rows")),
        "labelled": F.when(has_label, F.col("rows")),
        "dated": F.when(has_label, F.col("dated")),
        "before_cutoff": F.when(has_label, F.col("in_time")),
    }
    stages = list(rows_by_stage)

    def build_stage_aggs(stage: str) -> dict[str, Column]:
        index = stages.index(stage)
        return {
            "position": F.lit(index + 1),
            "row_count": sum_or_zero(rows_by_stage[stage]),
            "user_count": F.count_if(has_key & (rows_by_stage[stage] > 0)),
            "rows_dropped": sum_or_zero(rows_by_stage[stages[max(0, index - 1)]])
            - sum_or_zero(rows_by_stage[stage]),
        }

    return aggregate_each(user_counts_df, stages, "stage", build_stage_aggs)


def compare_versions(
    v1_df: DataFrame, v2_df: DataFrame, feature_mapping: Mapping[str, str]
) -> DataFrame:
    """For each pair of v1 and v2 features, return the number of users whose values differ and both means."""
    joined_df = v1_df.alias("v1").join(v2_df.alias("v2"), USER_COL)

    def build_comparison_aggs(name: str) -> dict[str, Column]:
        v1_value = F.col(f"v1.{name}").cast("double")
        v2_value = F.col(f"v2.{feature_mapping[name]}").cast("double")
        return {
            "feature_v2": F.lit(feature_mapping[name]),
            "user_count": F.count("*"),
            "differing_users": F.count_if(
                F.abs(v1_value - v2_value)
                > PARITY_TOLERANCE * F.greatest(F.abs(v1_value), F.lit(1.0))
            ),
            "mean_v1": F.avg(v1_value),
            "mean_v2": F.avg(v2_value),
        }

    return aggregate_each(
        joined_df, list(feature_mapping), "feature_v1", build_comparison_aggs
    )
