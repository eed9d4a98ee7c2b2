"""Helpers to union DataFrames and unpivot columns into rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.cleaning import column_nan_to_null

Item = TypeVar("Item")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the expressions in ``columns``, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_tag(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union ``tables``, prepending a ``tag_col`` column with the name of each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in tables.items()
    )


def melt(
    df: DataFrame, value_cols: Sequence[str], tag_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric ``value_cols`` into ``(*keep, tag_col, value)`` rows, dropping null and NaN values."""
    wide_df = df.select(
        *keep,
        *[
            column_nan_to_null(df, name).cast("double").alias(name)
            for name in value_cols
        ]
    )
    return wide_df.unpivot(list(keep), list(value_cols), tag_col, "value").filter(
        F.col("value").isNotNull()
    )


def aggregate_each(
    df: DataFrame,
    items: Iterable[Item],
    tag_col: str,
    build_aggs: Callable[[Item], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of ``build_aggs(item)`` aggregates per group and item, with the item in ``tag_col``.

    All aggregates are computed in a single pass, and only the results are unpivoted into rows.
    """
    row_structs = [
        F.struct(F.lit(item).alias(tag_col), *alias_columns(build_aggs(item)))
        for item in items
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*row_structs).alias("lines"))
        .select(*by, F.inline("lines"))
    )
