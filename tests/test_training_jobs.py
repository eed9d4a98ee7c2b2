"""Test the training jobs end to end by checking holdout performance and recomputing their reported metrics.

Boosting recipes are limited to a few trees here, since each tree costs several Spark jobs.
"""

import json
import logging
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from lapsewatch.models import recipes
from lapsewatch.models.learners import GradientBoostingLearner, EarlyStopping
from lapsewatch.plans import features, training
from lapsewatch.plans.sampling_sql import STRATIFIED_SPLIT
from tests.compare import (
    assert_same_rows,
    read_csv_records,
    log_loss,
    pairwise_auc,
    run_sql,
)

MAX_BOOSTING_ROUNDS = 6


def limit_boosting_rounds(learner):
    return (
        replace(learner, rounds=MAX_BOOSTING_ROUNDS)
        if isinstance(learner, GradientBoostingLearner)
        else learner
    )


def compute_holdout_auc(rows, score_col: str = "score") -> float:
    holdout_rows = [row for row in rows if row.split == "holdout"]
    return pairwise_auc(
        [row.is_churn for row in holdout_rows], [row[score_col] for row in holdout_rows]
    )


def test_logistic_baseline_uses_shared_split_and_writes_reports(
    spark, medium_dir, tmp_path
):
    scored_rows = training.baseline_logistic_model(
        spark, medium_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        [row[:3] for row in scored_rows], run_sql(STRATIFIED_SPLIT, medium_dir)[1]
    )
    assert compute_holdout_auc(scored_rows) >= 0.65

    (metrics,) = read_csv_records(tmp_path / "reports" / "metrics")
    assert float(metrics["roc_auc"]) == pytest.approx(compute_holdout_auc(scored_rows))
    row_counts = {
        report_dir.name: len(read_csv_records(report_dir))
        for report_dir in (tmp_path / "reports").iterdir()
    }
    assert row_counts == {
        "metrics": 1,
        "classification_report": 5,
        "threshold_sweep": 5,
        "coefficients": 10,
    }


def test_auto_renewal_lowers_churn_odds(spark, medium_dir):
    coefficients = {
        row.feature: row.coefficient
        for row in training.logistic_coefficients(spark, medium_dir).collect()
    }
    assert len(coefficients) == 10
    assert coefficients["auto_renew_last"] < 0


@pytest.mark.parametrize(
    "job, learner, extra_columns, least_auc",
    [
        (training.fit_decision_tree, recipes.TREE, [], 0.55),
        (training.fit_random_forest, recipes.DEEP_FOREST, [], 0.65),
        (training.fit_boosted_subsample, recipes.BOOSTED_SUBSAMPLE, ["in_fit"], 0.6),
        (
            training.fit_boosted_early_stop,
            recipes.BOOSTED_EARLY_STOP,
            ["best_round"],
            0.6,
        ),
        (
            training.fit_boosted_inner_holdout,
            recipes.BOOSTED_INNER_HOLDOUT,
            ["rounds_used"],
            0.6,
        ),
        (training.fit_boosted_pos_weight, recipes.BOOSTED_POS_WEIGHT, [], 0.6),
    ],
)
def test_single_model_scores_all_users_and_meets_min_auc(
    spark, medium_dir, job, learner, extra_columns, least_auc
):
    result_df = job(spark, medium_dir, limit_boosting_rounds(learner))
    assert result_df.columns == [
        "msno",
        "is_churn",
        "split",
        "score",
        "prediction",
        *extra_columns,
    ]
    scored_rows = result_df.collect()
    assert len({row.msno for row in scored_rows}) == len(scored_rows) == 2_000
    assert compute_holdout_auc(scored_rows) >= least_auc


def test_boosting_without_early_stopping_logs_holdout_loss_on_edge_case_data(
    spark, awkward_dir, caplog, monkeypatch
):
    monkeypatch.setattr(training, "LOSS_REPORT_EVERY", 3)
    with caplog.at_level(logging.INFO, "lapsewatch.plans.training"):
        scored_rows = training.fit_boosted_pos_weight(
            spark, awkward_dir, limit_boosting_rounds(recipes.BOOSTED_POS_WEIGHT)
        ).collect()
    assert [record.args[0] for record in caplog.records] == [3, 6]
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_loss_curve_stops_early_and_best_round_matches_scoring_model(spark, small_dir):
    # A high learning rate overfits within a few trees, which triggers early stopping.
    overfitting_learner = replace(
        recipes.BOOSTED_EARLY_STOP, rate=1.0, early_stop=EarlyStopping(patience=2)
    )
    curve = sorted(
        training.boosting_loss_curve(spark, small_dir, overfitting_learner).collect()
    )
    losses = [row.holdout_logloss for row in curve]
    assert [row.round for row in curve] == list(range(1, len(curve) + 1))
    assert [row.best_so_far for row in curve] == [
        np.argmin(losses[: row.round]) + 1 for row in curve
    ]
    assert [row.round for row in curve if row.round - row.best_so_far >= 2] == [
        len(curve)
    ]

    (best_row,) = (row for row in curve if row.is_kept)
    holdout_rows = (
        training.fit_boosted_early_stop(spark, small_dir, overfitting_learner)
        .where("split = 'holdout'")
        .collect()
    )
    assert best_row.round == curve[-1].best_so_far == holdout_rows[0].best_round
    assert best_row.holdout_logloss == pytest.approx(
        log_loss([r.is_churn for r in holdout_rows], [r.score for r in holdout_rows])
    )


def test_forest_importances_sum_within_and_across_feature_groups(spark, small_dir):
    importance_pdf = (
        training.forest_feature_importance(spark, small_dir, recipes.FOREST)
        .toArrow()
        .to_pandas()
    )
    assert importance_pdf.source.value_counts().to_dict() == {
        "logs": 11,
        "baseline": 9,
        "txn-new": 6,
    }
    assert importance_pdf.importance.sum() == pytest.approx(1)
    assert list(importance_pdf.source_importance) == pytest.approx(
        list(importance_pdf.groupby("source").importance.transform("sum"))
    )
    assert importance_pdf.sort_values("position").importance.is_monotonic_decreasing


def test_feature_group_importances_sum_to_one(spark, small_dir):
    groups = training.importance_by_group(spark, small_dir, recipes.FOREST).collect()
    assert dict(row[:2] for row in groups) == {
        "baseline": 9,
        "txn-new": 6,
        "logs": 25,
        "interactions": 4,
    }
    assert sum(row.importance for row in groups) == pytest.approx(1)
