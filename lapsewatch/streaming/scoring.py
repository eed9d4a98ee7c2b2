"""Streaming churn scoring for incoming member records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.models.model import ChurnModel
from lapsewatch.operators import features
from lapsewatch.operators.joins import (
    join_to_population,
    broadcast_if_small,
    filter_to_population,
)
from lapsewatch.operators.payments import payment_history
from lapsewatch.schema import CUTOFF, SCORE_COL, USER_COL
from lapsewatch.sources import files
from lapsewatch.sources.batch_table import BatchTable
from lapsewatch.streaming.inbox import Inbox

# Feature columns written alongside each score.
OUTPUT_FEATURES = ("txn_count", "auto_renew_last", "days_since_registration")


def _history_path(scorer_dir: str, cutoff: date) -> str:
    """Return the payment history path. It includes the cutoff so that tenure and history always use the same date."""
    return f"{scorer_dir}/payment_history_{cutoff.isoformat()}"


def publish_scorer(
    model: ChurnModel, payments: DataFrame, scorer_dir: str, cutoff: date = CUTOFF
) -> None:
    """Save the artifacts for :func:`start_scoring_stream`: a baseline-feature model and all users' payment history."""
    payment_history(payments, cutoff).write.mode("overwrite").parquet(
        _history_path(scorer_dir, cutoff)
    )
    model.save(f"{scorer_dir}/model")


def _scores_table(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/scores")


def start_scoring_stream(
    spark: SparkSession,
    inbox: Inbox,
    scorer_dir: str,
    out_dir: str,
    cutoff: date = CUTOFF,
) -> StreamingQuery:
    """Score each incoming member record and append the result to ``<out_dir>/scores`` exactly once.

    The stored history is first filtered to the batch's members. For typical batch sizes this is a broadcast join,
    which avoids shuffling the large history table.
    """
    model = ChurnModel.load(f"{scorer_dir}/model")
    history = spark.read.parquet(files.escape_glob(_history_path(scorer_dir, cutoff)))

    def process_batch(members: DataFrame, batch_id: int) -> None:
        member_history = filter_to_population(
            history, broadcast_if_small(members.select(USER_COL))
        )
        users = features.with_history_defaults(
            join_to_population(features.parse_member_profiles(members), member_history)
        )
        scored_df = model.score(features.with_tenure(users, cutoff))
        _scores_table(spark, out_dir).write(
            scored_df.select(USER_COL, *OUTPUT_FEATURES, SCORE_COL, "prediction"),
            batch_id,
        )

    return inbox.start(inbox.read(spark, "members"), out_dir, process_batch)


def member_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table written by :func:`start_scoring_stream`, with one row per member record."""
    return _scores_table(spark, out_dir).read()
