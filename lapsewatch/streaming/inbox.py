"""Streaming source for a landing directory that receives one table's files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.schema import DATE_COLUMNS, FREE_TEXT_TABLES, TABLE_SCHEMAS, InputError
from lapsewatch.sources import files
from lapsewatch.sources.csv_tables import (
    CSV_OPTIONS,
    parse_lines,
    string_schema,
    cast_columns,
)

# Streaming reads bind CSV columns by position, so have Spark validate each file's header against the schema order.
_CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
# By default Spark ignores files more than a week older than the newest one, which could skip backfilled files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A file source defined by its directory, ``format`` (``parquet`` or ``csv``), batch size and trigger.

    Without an ``interval``, the query processes the available files and stops, which suits scheduled runs. With
    one, such as ``"5 minutes"``, it keeps running. In both cases, a restart resumes from the checkpoint.

    Files must appear atomically, and CSV files must have the table's columns in schema order. CSV files are split
    across tasks, and a quoted value that spans lines fails the job. With ``multi_line``, and for free-text tables,
    values may span lines and each file is read by a single task.
    """

    path: str
    format: str = "parquet"
    files_per_batch: int = 1_000
    interval: str | None = None
    multi_line: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of ``table``."""
        if not files.exists(spark, self.path):
            raise InputError(f"missing input: there is no folder {self.path}")
        schema = TABLE_SCHEMAS[table]
        path = files.escape_glob(self.path)
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        if self.format != "csv":
            return reader.load(path, self.format, schema)
        if self.multi_line or table in FREE_TEXT_TABLES:
            raw_df = (
                reader.schema(string_schema(schema.names))
                .options(**_CSV_READ_OPTIONS)
                .csv(path)
            )
        else:
            raw_df = parse_lines(reader.text(path), schema.names, schema.names)
        return raw_df.select(cast_columns(schema, lenient=DATE_COLUMNS.get(table, ())))

    def start(
        self,
        rows: DataFrame,
        out_dir: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch's new or updated ``rows`` and batch ID.

        Offsets and state are stored in ``<out_dir>/checkpoint``. On restart, Spark replays the unfinished batch with
        the same ID, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode("update").option(
            "checkpointLocation", f"{out_dir}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
