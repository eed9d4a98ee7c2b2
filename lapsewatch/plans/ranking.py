"""Jobs that build and profile contact lists from the ``model_scores`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import features, ranking
from lapsewatch.runtime import run_in_parallel, new_scratch_path
from lapsewatch.schema import LABEL_COL, MODEL_COL, SCORE_COL, USER_COL
from lapsewatch.sources import reports
from lapsewatch.sources.csv_tables import write_csv
from lapsewatch.sources.tables import DataLocation, load_table, load_tables

PROFILE_FEATURES = (
    "auto_renew_last",
    "days_since_last_txn",
    "avg_payment",
    "active_days",
    "total_secs_sum",
)


def risk_ranking_export(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Assign a risk tier and a consecutive rank to every scored user.

    Writes each model's ranking under ``<out_dir>/ranking`` and the user count per tier to ``<out_dir>/tier_sizes``.
    """
    out_dir = out_dir or new_scratch_path(spark, "ranking")
    ranked_df = ranking.rank_users(load_table(spark, data_dir, "model_scores"))
    export_df = ranked_df.select(
        MODEL_COL, USER_COL, LABEL_COL, "churn_proba", "risk_tier", "rank"
    )
    run_in_parallel(
        spark,
        lambda: reports.write_in_rank_order(
            export_df, f"{out_dir}/ranking", one_per=[MODEL_COL]
        ),
        lambda: write_csv(
            reports.count_users(export_df, MODEL_COL, "risk_tier"),
            f"{out_dir}/tier_sizes",
        ),
    )
    return export_df


def top_percent_lists(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    percents: Sequence[int] = ranking.TOP_PERCENTS,
) -> DataFrame:
    """Return each model's top 1, 5 and 10 percent of users by churn risk, without labels.

    Writes one list per model and percentage under ``<out_dir>/top_lists`` and their sizes to ``<out_dir>/list_sizes``.
    """
    out_dir = out_dir or new_scratch_path(spark, "top-lists")
    top_lists_df = ranking.top_lists(
        ranking.rank_users(load_table(spark, data_dir, "model_scores")), percents
    )
    run_in_parallel(
        spark,
        lambda: reports.write_in_rank_order(
            top_lists_df, f"{out_dir}/top_lists", one_per=[MODEL_COL, "pct"]
        ),
        lambda: write_csv(
            reports.count_users(top_lists_df, MODEL_COL, "pct"), f"{out_dir}/list_sizes"
        ),
    )
    return top_lists_df


def approx_risk_tiers(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Assign risk tiers from approximate score percentiles, avoiding a sort when no exact ranking is needed."""
    scores_df = load_table(spark, data_dir, "model_scores").select(
        MODEL_COL, USER_COL, SCORE_COL
    )
    return ranking.with_risk_tiers(
        scores_df, ranking.estimated_tier_thresholds(scores_df)
    )


def risk_tier_profile(
    spark: SparkSession, data_dir: DataLocation, names: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Summarize each risk tier: user count, observed churn, and mean payment and listening features."""
    scores_df, *raw_dfs = load_tables(
        spark, data_dir, "model_scores", "churn_labels", "payments", "user_logs"
    )
    tiered_df, features_df = run_in_parallel(
        spark,
        lambda: ranking.with_risk_tiers(scores_df, ranking.tier_thresholds(scores_df)),
        lambda: features.build_feature_matrix(
            features.build_behaviour_features(*raw_dfs), names, keep=[USER_COL]
        ),
    )
    return ranking.tier_profile(tiered_df, features_df, names)


def top_list_overlap(
    spark: SparkSession, data_dir: DataLocation, percent: int = 10
) -> DataFrame:
    """Compute the pairwise overlap of the models' top contact lists, to assess the impact of replacing a model."""
    return ranking.top_list_overlap(
        load_table(spark, data_dir, "model_scores"), percent
    )
