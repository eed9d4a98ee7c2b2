"""Column profiling: row counts, distributions, distinct counts and null counts. NaN is treated as null throughout."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from lapsewatch.functions.numeric import null_to_zero, sum_or_zero
from lapsewatch.operators.cleaning import (
    column_as_date,
    parse_dates,
    column_nan_to_null,
)
from lapsewatch.operators.joins import join_to_population
from lapsewatch.operators.ordering import with_running_totals, top_n_rows
from lapsewatch.operators.quantiles import QUARTILES, SKETCH_ACCURACY, exact_quantiles
from lapsewatch.operators.reshaping import aggregate_each, union_with_tag, union_all
from lapsewatch.runtime import run_in_parallel
from lapsewatch.schema import USER_COL

TABLE, COLUMN = "table_name", "column_name"

# A distinct-count sketch keeps 2^15 hashes: exact up to that many values, with a standard error of 0.6% beyond.
_SKETCH_SIZE_BITS = 15


def select_columns_by_type(table: DataFrame, data_type: type[DataType]) -> DataFrame:
    """Select the columns of ``table`` whose type is an instance of ``data_type``."""
    return table.select(
        [field.name for field in table.schema if isinstance(field.dataType, data_type)]
    )


def overview(table: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the table's row count."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "position": F.lit(table.columns.index(name) + 1),
            "data_type": F.lit(table.schema[name].dataType.simpleString()),
            "row_count": F.count("*"),
            "non_null_count": F.count(column_nan_to_null(table, name)),
        }

    return aggregate_each(table, table.columns, COLUMN, build_aggs)


def control_totals(table: DataFrame) -> DataFrame:
    """Compute totals to reconcile a load against its source: sums of numeric columns, total lengths of string ones."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = column_nan_to_null(table, name)
        amount = (
            F.length(value)
            if isinstance(table.schema[name].dataType, StringType)
            else value
        )
        return {
            "row_count": F.count("*"),
            "non_null_count": F.count(value),
            "control_total": sum_or_zero(amount.cast("double")),
        }

    return aggregate_each(table, table.columns, COLUMN, build_aggs)


def describe_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column of numeric tables."""

    def summarize(table: DataFrame) -> DataFrame:
        def build_aggs(name: str) -> dict[str, Column]:
            value = column_nan_to_null(table, name).cast("double")
            return {
                "value_count": F.count(value),
                "mean": F.avg(value),
                "std": F.stddev_samp(value),
                "min_value": F.min(value),
                "max_value": F.max(value),
            }

        return aggregate_each(table, table.columns, COLUMN, build_aggs)

    summary = _with_quartiles(
        union_with_tag(
            {name: summarize(table) for name, table in tables.items()}, TABLE
        ),
        tables,
    )
    return summary.select(
        TABLE,
        COLUMN,
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute valid, invalid and null counts, mean, min, max and exact quartiles per column of raw date tables.

    A mean or quartile that falls between two days is rounded down to the earlier one.
    """

    def to_epoch_days(table: DataFrame) -> DataFrame:
        return table.select(
            [
                F.unix_date(column_as_date(table, name)).alias(name)
                for name in table.columns
            ]
        )

    def summarize(table: DataFrame) -> DataFrame:
        def build_aggs(name: str) -> dict[str, Column]:
            day = F.col(f"{name}_day")
            day_sum = F.sum(F.unix_date(day))
            divisor = F.greatest(F.count(day), F.lit(1))
            return {
                "value_count": F.count(day),
                "bad_count": F.count(name) - F.count(day),
                "null_count": F.count("*") - F.count(name),
                "mean_date": _epoch_day_to_date(
                    F.call_function("div", day_sum - F.pmod(day_sum, divisor), divisor)
                ),
                "min_date": F.min(day),
                "max_date": F.max(day),
            }

        parsed_df = table.withColumns(
            {f"{name}_day": column_as_date(table, name) for name in table.columns}
        )
        return aggregate_each(parsed_df, table.columns, COLUMN, build_aggs)

    summary = _with_quartiles(
        union_with_tag(
            {name: summarize(table) for name, table in tables.items()}, TABLE
        ),
        {name: to_epoch_days(table) for name, table in tables.items()},
    )
    quartiles = [_epoch_day_to_date(F.col(name)).alias(name) for name in QUARTILES]
    return summary.select(
        TABLE,
        COLUMN,
        "value_count",
        "bad_count",
        "null_count",
        "mean_date",
        "min_date",
        *quartiles,
        "max_date",
    )


def _epoch_day_to_date(epoch_day: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_day).cast("int"))


def _with_quartiles(summary: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add the quartiles of every column of every table to ``summary``, computing them all together.

    Values are keyed by an integer column index, which is much cheaper to group by than table and column names.
    """
    column_keys, value_dfs = [], []
    for name, table in tables.items():
        exploded_df = table.select(
            F.posexplode(
                F.array(*[F.col(column).cast("double") for column in table.columns])
            )
        )
        value_dfs.append(
            exploded_df.select(
                (F.col("pos") + len(column_keys)).alias("number"),
                F.col("col").alias("value"),
            )
        )
        column_keys += [
            F.struct(F.lit(name).alias(TABLE), F.lit(column).alias(COLUMN))
            for column in table.columns
        ]
    quartiles = exact_quantiles(union_all(value_dfs), "value", QUARTILES, by=["number"])
    column_quartiles = quartiles.withColumn(
        "names", F.get(F.array(*column_keys), "number")
    ).select("names.*", *QUARTILES)
    return summary.join(F.broadcast(column_quartiles), [TABLE, COLUMN], "left")


def _count_values(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("frequency"))
    )


def describe_text(table: DataFrame) -> DataFrame:
    """Compute count, distinct count and mode per column of a table of strings. Ties go to the smallest value."""

    def profile_column(name: str) -> DataFrame:
        most_frequent = F.min(
            F.struct((-F.col("frequency")).alias("rarity"), F.col(name).alias("text"))
        )
        return _count_values(table, name).agg(
            sum_or_zero("frequency").alias("value_count"),
            F.count("*").alias("distinct_count"),
            most_frequent["text"].alias("top_value"),
            null_to_zero(F.max("frequency")).alias("top_count"),
        )

    return union_with_tag(
        {name: profile_column(name) for name in table.columns}, COLUMN
    )


def describe_table(table: DataFrame) -> DataFrame:
    """Profile a table of numeric, date and string columns. Statistics that do not apply to a column's type are null.

    Date statistics have the suffix ``_date``. ``table`` is scanned several times, so it should be materialized.
    """

    def profile_dates(dates_df: DataFrame) -> DataFrame:
        summary = describe_dates({"dates": dates_df}).drop("bad_count", "null_count")
        return summary.withColumnsRenamed({name: f"{name}_date" for name in QUARTILES})

    profilers = {
        NumericType: lambda df: describe_numeric({"numbers": df}),
        DateType: profile_dates,
        StringType: lambda df: describe_text(df).drop("distinct_count"),
    }
    dfs_by_type = {
        data_type: select_columns_by_type(table, data_type) for data_type in profilers
    }
    summaries = run_in_parallel(
        table.sparkSession,
        *[
            partial(profilers[data_type], df)
            for data_type, df in dfs_by_type.items()
            if df.columns
        ],
    )
    stats_df = union_all(summaries).drop(TABLE, "value_count")
    return join_to_population(
        overview(table), distinct_counts(table), stats_df, on=[COLUMN]
    )


def distinct_counts(table: DataFrame) -> DataFrame:
    """Return the exact distinct count of each column."""
    return aggregate_each(
        table,
        table.columns,
        COLUMN,
        lambda name: {
            "distinct_count": F.count_distinct(column_nan_to_null(table, name))
        },
    )


def estimated_distinct_counts(table: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, without shuffling the values.

    A theta sketch keeps the smallest hashes it has seen, so the estimate does not depend on row order.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        value = column_nan_to_null(table, name)
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        sketch = F.theta_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_SIZE_BITS
        )
        return {
            "value_count": F.count(value),
            "approx_distinct": null_to_zero(F.theta_sketch_estimate(sketch)),
        }

    return aggregate_each(table, table.columns, COLUMN, build_aggs)


def approx_percentiles(table: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of every column of a numeric table in one pass, using a fixed-size sketch per column."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = column_nan_to_null(table, name).cast("double")
        estimates = F.percentile_approx(
            value, [percent / 100 for percent in percents], SKETCH_ACCURACY
        )
        return {"value_count": F.count(value), "estimates": estimates}

    row_structs = [
        F.struct(
            F.lit(percent).alias("percent"),
            "value_count",
            F.get("estimates", index).alias("estimate"),
        )
        for index, percent in enumerate(percents)
    ]
    return aggregate_each(table, table.columns, COLUMN, build_aggs).select(
        COLUMN, F.inline(F.array(*row_structs))
    )


def frequency_tables(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's non-null values with their frequency, share and rank. Ties go to the smaller value."""
    increments = {"position": F.lit(1), "counted": F.col("frequency")}
    ranked_df = with_running_totals(
        _count_values(df, value_col, by),
        [-F.col("frequency"), value_col],
        increments,
        by=by,
    )
    share = F.col("frequency") / F.col("counted_total")
    return ranked_df.select(
        *by, value_col, "frequency", share.alias("share"), F.col("position").cast("int")
    )


def top_null_columns(table: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` columns with the highest null counts."""

    def build_aggs(name: str) -> dict[str, Column]:
        null_count = F.count_if(column_nan_to_null(table, name).isNull())
        return {
            "null_count": null_count,
            "null_share": F.try_divide(null_count, F.count("*")),
        }

    top_df = top_n_rows(
        aggregate_each(table, table.columns, COLUMN, build_aggs),
        n,
        F.desc("null_count"),
        COLUMN,
    )
    return top_df.select(COLUMN, "position", "null_count", "null_share")


def date_coverage(table: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Return the date range and distinct day count of each of ``date_cols``, with the table's user and row counts."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "first_date": F.min(name),
            "last_date": F.max(name),
            "day_count": F.count_distinct(name),
            "user_count": F.count_distinct(USER_COL),
            "row_count": F.count("*"),
        }

    return aggregate_each(parse_dates(table, *date_cols), date_cols, COLUMN, build_aggs)
