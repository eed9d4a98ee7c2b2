"""Tests for metrics, tiers and ranked lists: hand-computed values for ten scores, exports and approximation error."""

import json

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lapsewatch.operators import evaluation
from lapsewatch.operators.reshaping import union_with_tag
from lapsewatch.plans import evaluation as evaluation_jobs
from lapsewatch.plans import ranking as ranking_jobs
from lapsewatch.sources.tables import load_table
from tests.compare import (
    assert_same_rows,
    average_precision,
    read_csv_records,
    pairwise_auc,
)
from tests.samples import TEN_SCORE_ROWS, create_df


@pytest.fixture
def ten_scores(spark):
    return create_df(spark, TEN_SCORE_ROWS, "model_scores")


def test_metrics_match_hand_computed_values(ten_scores):
    assert_same_rows(
        evaluation.threshold_sweep(ten_scores, [0.5]).collect(),
        [("m", 0.5, 4, 2, 1, 3, 5, 0.7, 0.6, 0.75, 2 / 3)],
    )
    assert_same_rows(
        evaluation.model_metrics(ten_scores).collect(),
        [("m", 10, 4, 0.75, 83 / 120, 0.7, 0.6, 0.75, 2 / 3)],
    )


def test_metrics_at_k_caps_k_at_user_count_and_breaks_ties_by_key(ten_scores):
    metrics_df = evaluation.metrics_at_k(
        ten_scores, budgets=[0, 2, 50, 60], percents=[]
    )
    assert_same_rows(
        metrics_df.collect(), [("m", 2, 1, 0.25, 0.5, 0.2), ("m", 10, 4, 1.0, 0.4, 1.0)]
    )


def test_cumulative_gain_includes_last_rank(ten_scores):
    gains_df = evaluation.cumulative_gain(ten_scores, step=4)
    assert_same_rows(
        gains_df.collect(),
        [("m", 4, 3, 0.75, 0.4), ("m", 8, 4, 1.0, 0.8), ("m", 10, 4, 1.0, 1.0)],
    )


def test_ranking_metrics_match_reference_implementations_and_mllib(
    spark, medium_dir, like_a_cluster
):
    scores_df = load_table(spark, medium_dir, "model_scores")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_churn", numBins=0
    )
    for metrics in evaluation.model_metrics(scores_df).collect():
        model_scores_df = scores_df.filter(F.col("model") == metrics.model)
        labels, scores = zip(
            *model_scores_df.select("is_churn", "score").collect(), strict=True
        )
        assert metrics.roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)
        assert metrics.roc_auc == pytest.approx(
            evaluator.evaluate(model_scores_df), abs=1e-12
        )
        assert metrics.avg_precision == pytest.approx(
            average_precision(labels, scores), abs=1e-12
        )


def test_models_with_identical_rankings_tie_exactly_and_sort_by_name(
    spark, medium_dir, like_a_cluster
):
    champion_df = (
        load_table(spark, medium_dir, "model_scores")
        .filter("model = 'champion'")
        .drop("model")
    )
    tied_df = union_with_tag(
        {
            "c": champion_df,
            "a": champion_df.withColumn("score", F.col("score") / 4),
            "b": champion_df,
        },
        "model",
    )
    leaderboard = evaluation.leaderboard(
        evaluation.model_metrics(tied_df), "avg_precision"
    ).collect()
    assert [(row.position, row.model) for row in leaderboard] == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert len({(row.roc_auc, row.avg_precision) for row in leaderboard}) == 1


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    count = 10**11
    points_df = create_df(
        spark,
        [("m", 0.9, count, 0, count, 0), ("m", 0.1, count, count, 2 * count, count)],
        "model STRING, score DOUBLE, churned BIGINT, stayed BIGINT, tp BIGINT, fp BIGINT",
    )
    assert evaluation.metrics_from_operating_points(points_df).first()[
        "roc_auc"
    ] == pytest.approx(0.75)


def test_estimated_metrics_are_accurate_for_narrow_tied_and_imbalanced_scores(spark):
    def generate_scores(churn_rate: float, score_fn) -> object:
        users_df = spark.range(150_000, numPartitions=4).select(
            (F.rand(1) < churn_rate).cast("int").alias("is_churn")
        )
        return users_df.withColumn(
            "score", score_fn((F.rand(100) + F.rand(200) + F.col("is_churn") / 2) / 2.5)
        )

    scores_by_model = {
        "smooth": generate_scores(0.3, lambda raw: raw),
        "narrow": generate_scores(0.3, lambda raw: 0.5 + raw * 1e-9),
        "tied": generate_scores(0.3, lambda raw: F.greatest(F.round(raw, 1), raw)),
        "rare": generate_scores(0.001, lambda raw: raw),
        "no churners": generate_scores(0.0, lambda raw: raw),
    }
    scores_df = union_with_tag(scores_by_model, "model")
    exact_df = evaluation.model_metrics(scores_df).select(
        "model", "user_count", "churners", "roc_auc", "avg_precision"
    )
    assert_same_rows(
        evaluation.estimated_ranking_metrics(scores_df).collect(),
        exact_df.collect(),
        tolerance=5e-4,
    )


def test_exported_lists_are_sorted_by_rank_across_part_files(
    spark, small_dir, tmp_path, like_a_cluster
):
    for _ in range(2):
        ranked_df = ranking_jobs.risk_ranking_export(spark, small_dir, str(tmp_path))
    ranking_jobs.top_percent_lists(spark, small_dir, str(tmp_path))

    list_sizes = {
        (row["model"], row["pct"]): int(row["user_count"])
        for row in read_csv_records(tmp_path / "list_sizes")
    }
    for model, user_count in ranked_df.groupBy("model").count().collect():
        full_ranking = read_csv_records(tmp_path / "ranking" / f"model={model}")
        assert [int(row["rank"]) for row in full_ranking] == list(
            range(1, user_count + 1)
        )
        unlabelled = [
            {name: value for name, value in row.items() if name != "is_churn"}
            for row in full_ranking
        ]
        assert (
            read_csv_records(tmp_path / "top_lists" / f"model={model}" / "pct=10")
            == unlabelled[: user_count // 10]
        )
        assert list_sizes[model, "10"] == user_count // 10
    assert (
        sum(int(row["user_count"]) for row in read_csv_records(tmp_path / "tier_sizes"))
        == ranked_df.count()
    )


def test_metrics_report_is_strict_json_with_nested_recall_map(
    spark, awkward_dir, tmp_path
):
    evaluation_jobs.metrics_report_json(spark, awkward_dir, str(tmp_path))
    lines = [
        line
        for part in (tmp_path / "metrics").glob("*.json")
        for line in part.read_text("utf-8").splitlines()
    ]
    records = {
        record["model"]: record
        for record in (json.loads(line, parse_constant=pytest.fail) for line in lines)
    }
    assert len(records) == len(lines) == 4
    assert records["Champion"]["roc_auc"] is None
    assert records["Champion"]["recall_at_k"] == {"1": 1.0}


def test_recorded_results_merge_by_model_and_metric_name(spark, ten_scores, tmp_path):
    def record_iteration(iteration: int, models: list[str], *metrics: str) -> None:
        scores_df = union_with_tag(
            dict.fromkeys(models, ten_scores.drop("model")), "model"
        )
        evaluation_jobs.record_results(scores_df, str(tmp_path), iteration, metrics)

    record_iteration(1, ["old", "kept"], "roc_auc", "accuracy")
    record_iteration(2, ["abandoned"], "roc_auc")
    record_iteration(2, ["new", "old"], "roc_auc", "recall")
    assert evaluation_jobs.recorded_leaderboard(spark, str(tmp_path)).collect() == [
        ("kept", 1, 1, 0.75, None, 0.7, None, None, None),
        ("new", 2, 2, 0.75, None, None, None, 0.75, None),
        ("old", 2, 3, 0.75, None, None, None, 0.75, None),
    ]
