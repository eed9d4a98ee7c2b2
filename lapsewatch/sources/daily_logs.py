"""Listening logs stored as a typed Parquet table, partitioned by day so that jobs read only the days they need."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lapsewatch.operators.cleaning import (
    filter_on_date,
    parse_dates,
    column_nan_to_null,
)
from lapsewatch.schema import TABLE_SCHEMAS
from lapsewatch.sources import files

DAY_COL = "log_day"
# Partition value for rows without a valid date.
UNDATED_PARTITION = "undated"

_SCHEMA = StructType(
    [
        StructField(field.name, DateType()) if field.name == "log_date" else field
        for field in TABLE_SCHEMAS["user_logs"]
    ]
).add(DAY_COL, StringType())


def _to_storage_schema(logs: DataFrame) -> DataFrame:
    typed_df = parse_dates(logs, "log_date").withColumn(
        "total_secs", column_nan_to_null(logs, "total_secs")
    )
    return typed_df.withColumn(
        DAY_COL, F.coalesce(F.col("log_date").cast("string"), F.lit(UNDATED_PARTITION))
    ).select(_SCHEMA.names)


def write_by_day(logs: DataFrame, path: str) -> None:
    """Overwrite the table with ``logs``, keeping every row, including duplicates and rows with a null key."""
    # Rebalancing compacts each day into a few files while letting adaptive execution split a skewed day across tasks.
    rebalanced_df = _to_storage_schema(logs).hint("rebalance", DAY_COL)
    rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(DAY_COL).parquet(path)


def overwrite_day(logs: DataFrame, path: str, day: date) -> None:
    """Overwrite the partition for ``day`` with that day's rows from ``logs``, leaving other partitions unchanged."""
    day_df = _to_storage_schema(filter_on_date(logs, "log_date", day)).drop(DAY_COL)
    day_df.hint("rebalance").write.mode("overwrite").parquet(
        f"{path}/{DAY_COL}={day.isoformat()}"
    )


def read_days(
    spark: SparkSession, path: str, between: tuple[date, date] | None = None
) -> DataFrame:
    """Read the stored logs, pruning partitions to the inclusive date range ``between`` if given."""
    logs = spark.read.schema(_SCHEMA).parquet(files.escape_glob(path))
    return (
        logs.filter(F.col(DAY_COL).between(*map(date.isoformat, between)))
        if between
        else logs
    )
