"""Helpers for input DataFrames that may have conflicting column names, null or duplicate keys, or data skew."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.runtime import new_scratch_path
from lapsewatch.sources import files

ROW_COLUMN = "row"


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into the ``row`` struct so their names cannot collide with ``working_columns``."""
    return rows.select(F.struct("*").alias(ROW_COLUMN), *alias_columns(working_columns))


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the ``results`` columns, replacing any columns of the same name."""
    names = packed_df.schema[ROW_COLUMN].dataType.names
    fields = {
        name: F.col(ROW_COLUMN)[name]
        for name in names
        if name in results or name.lower() not in results
    }
    return packed_df.select(ROW_COLUMN, *alias_columns(results)).select(
        *alias_columns(fields | {name: F.col(name) for name in results})
    )


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared storage.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics. Iterative jobs need
    those: a checkpoint inherits its plan's size estimate, each join multiplies the estimates, and the planner
    eventually stalls on arithmetic with huge numbers.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_meanwhile(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`store`, and delete the scratch directory on exit."""
    path = new_scratch_path(rows.sparkSession, purpose)
    sc = rows.sparkSession.sparkContext
    stored_df = _write_and_reload(rows, path)
    try:
        yield stored_df
    finally:
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disks and unpersist on exit. For long arrays this is faster than writing Parquet."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly, or two branches of one query would race to fill it on different executors.
        rows.count()
        yield rows
    finally:
        rows.unpersist(blocking=True)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


def text_key(text: Column) -> Column:
    """Return a 16-byte hash of ``text``, treating null as the empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def id_sort_key(id_column: str, *tie_breakers: Column | str) -> Column:
    """Build a struct that sorts by ``id_column``, nulls last, and then by ``tie_breakers``."""
    return F.struct(
        F.col(id_column).isNull().alias("unnumbered"), id_column, *tie_breakers
    )
