"""Streaming ingestion of payments and reseller files, supporting late and out-of-order data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.operators.cleaning import fill_missing
from lapsewatch.operators.joins import filter_to_population
from lapsewatch.operators.payments import payment_history
from lapsewatch.runtime import checkpoint, run_in_parallel
from lapsewatch.schema import CUTOFF, USER_COL
from lapsewatch.sources import payment_exports
from lapsewatch.sources.batch_table import BatchTable
from lapsewatch.streaming.inbox import Inbox


def _payment_history_table(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/payment_history", key=(USER_COL,))


def track_payment_history(
    spark: SparkSession,
    inbox: Inbox,
    labels: DataFrame,
    out_dir: str,
    cutoff: date = CUTOFF,
) -> StreamingQuery:
    """Maintain each labelled user's payment history as of ``cutoff`` in ``<out_dir>/payment_history``.

    Latest values are determined by ``seq`` and medians are exact, so arrival order does not matter. Labels are joined
    to each batch's updated users rather than to its raw payments, which avoids join skew from hot keys.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Spark commits a partition's state only after it is fully consumed, which a join does not guarantee.
        labelled_df = filter_to_population(checkpoint(updates_df), labels)
        _payment_history_table(spark, out_dir).write(
            fill_missing(labelled_df, ["has_cancelled"]), batch_id
        )

    return inbox.start(
        payment_history(inbox.read(spark, "payments"), cutoff), out_dir, process_batch
    )


def read_payment_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by :func:`track_payment_history`, with one row per labelled user who has paid."""
    return _payment_history_table(spark, out_dir).read()


def load_exports(spark: SparkSession, inbox: Inbox, out_dir: str) -> StreamingQuery:
    """Ingest each incoming reseller file exactly once.

    Valid lines are appended to ``<out_dir>/payments`` and invalid lines to ``<out_dir>/quarantine``. One row per file
    is then appended to ``<out_dir>/ledger``, so any file listed in the ledger is fully loaded.
    """

    def process_batch(exports: DataFrame, batch_id: int) -> None:
        def append(table: str, df: DataFrame) -> None:
            BatchTable(spark, f"{out_dir}/{table}").write(df, batch_id)

        lines = checkpoint(payment_exports.parse_exports(exports))
        run_in_parallel(
            spark,
            partial(append, "payments", payment_exports.accepted_rows(lines)),
            partial(append, "quarantine", payment_exports.rejected_lines(lines)),
        )
        append("ledger", payment_exports.build_file_ledger(exports, lines))

    return inbox.start(inbox.read(spark, "payment_exports"), out_dir, process_batch)


def read_export_table(
    spark: SparkSession, out_dir: str, table: str = "ledger"
) -> DataFrame:
    """Read a table written by :func:`load_exports`: ``ledger``, ``payments`` or ``quarantine``."""
    return BatchTable(spark, f"{out_dir}/{table}").read()
