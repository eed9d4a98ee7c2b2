"""Row-level casting, filtering and null handling. None of these transformations shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegralType

from lapsewatch.functions.dates import parse_yyyymmdd, to_yyyymmdd
from lapsewatch.functions.numeric import nan_to_null


def column_nan_to_null(df: DataFrame, col_name: str) -> Column:
    """Return the column, replacing NaN with null if it has a floating-point type."""
    is_floating_point = isinstance(df.schema[col_name].dataType, DoubleType | FloatType)
    return nan_to_null(F.col(col_name)) if is_floating_point else F.col(col_name)


def column_as_date(df: DataFrame, col_name: str) -> Column:
    """Return the column as a date, parsing YYYYMMDD values unless it is already a date column."""
    return (
        F.col(col_name)
        if isinstance(df.schema[col_name].dataType, DateType)
        else parse_yyyymmdd(F.col(col_name))
    )


def parse_dates(df: DataFrame, *col_names: str) -> DataFrame:
    """Parse YYYYMMDD columns as dates. Invalid dates become null."""
    return df.withColumns(
        {col_name: column_as_date(df, col_name) for col_name in col_names}
    )


def filter_up_to_date(df: DataFrame, col_name: str, cutoff: date) -> DataFrame:
    """Parse ``col_name`` as a date and keep the rows with a valid date on or before ``cutoff``.

    YYYYMMDD integers sort chronologically, so the filter is also applied to the raw column, where predicate pushdown
    can skip files and row groups.
    """
    if isinstance(df.schema[col_name].dataType, IntegralType):
        df = df.filter(F.col(col_name) <= to_yyyymmdd(cutoff))
    return parse_dates(df, col_name).filter(F.col(col_name) <= F.lit(cutoff))


def filter_on_date(df: DataFrame, col_name: str, day: date) -> DataFrame:
    """Keep the rows where ``col_name`` equals ``day``, without changing its type. Supports predicate pushdown."""
    if isinstance(df.schema[col_name].dataType, IntegralType):
        return df.filter(F.col(col_name) == to_yyyymmdd(day))
    return df.filter(column_as_date(df, col_name) == F.lit(day))


def cast_columns(
    df: DataFrame, types: Mapping[str, str], *, strict: bool = False
) -> DataFrame:
    """Cast columns to narrower types, or from YYYYMMDD to ``"date"``.

    Values that cannot be cast become null, and an added ``bad_columns`` column lists the affected columns for each
    row. With ``strict``, an invalid value fails the job instead.
    """
    cast_exprs, bad_column_exprs = {}, []
    for col_name in (col_name for col_name in df.columns if col_name in types):
        value = (
            column_as_date(df, col_name)
            if types[col_name] == "date"
            else F.col(col_name).try_cast(types[col_name])
        )
        cast_failed = F.col(col_name).isNotNull() & value.isNull()
        if strict:
            error_message = F.concat(
                F.lit(f"{col_name} is not a valid {types[col_name]}: "),
                F.col(col_name).cast("string"),
            )
            value = F.when(cast_failed, F.raise_error(error_message)).otherwise(value)
        cast_exprs[col_name] = value
        bad_column_exprs.append(F.when(cast_failed, col_name))
    return df.withColumns(
        {
            **cast_exprs,
            "bad_columns": F.nullif(F.concat_ws(",", *bad_column_exprs), F.lit("")),
        }
    )


def nullify_out_of_range(
    df: DataFrame, col_name: str, low: float, high: float
) -> DataFrame:
    """Set values of ``col_name`` outside ``[low, high]`` to null, without dropping rows."""
    return df.withColumn(
        col_name, F.when(F.col(col_name).between(low, high), F.col(col_name))
    )


def fill_missing(
    df: DataFrame, col_names: Sequence[str], value: float = 0
) -> DataFrame:
    """Replace null and NaN with ``value`` in the given numeric columns, preserving their types."""
    return df.fillna(value, list(col_names))
