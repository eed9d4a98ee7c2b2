"""Test the hyperparameters that the standard recipes pass to MLlib. Other tests train them with only a few trees."""

import inspect

import pytest

from lapsewatch.models import recipes
from lapsewatch.models.learners import (
    EarlyStopping,
    RandomForestLearner,
    LogisticLearner,
    DecisionTreeLearner,
    unweighted,
)
from lapsewatch.operators.sampling import balanced_weight, positive_weight
from lapsewatch.plans import training

PARAM_NAMES = (
    "maxIter",
    "stepSize",
    "maxDepth",
    "minInstancesPerNode",
    "subsamplingRate",
    "featureSubsetStrategy",
)
EXPECTED_EARLY_STOP_RECIPE = (
    (500, 0.05, 6, 20, 1.0, "all"),
    balanced_weight,
    EarlyStopping(50),
    None,
)
EXPECTED_FINAL_RECIPE = (
    (1_000, 0.05, 8, 20, 1.0, "all"),
    balanced_weight,
    EarlyStopping(50),
    None,
)


def default_learner(job):
    return inspect.signature(job).parameters["learner"].default


@pytest.mark.parametrize(
    "job, settings, weighting, early_stop, max_rows",
    [
        (
            training.fit_boosted_subsample,
            (120, 0.08, 4, 1, 0.5, "all"),
            unweighted,
            None,
            200_000,
        ),
        (
            training.fit_boosted_pos_weight,
            (400, 0.05, 6, 1, 0.8, "0.8"),
            positive_weight,
            None,
            None,
        ),
        (
            training.fit_boosted_inner_holdout,
            (300, 0.06, 10, 50, 1.0, "all"),
            balanced_weight,
            EarlyStopping(20, own_fraction=0.05),
            None,
        ),
        (training.fit_boosted_early_stop, *EXPECTED_EARLY_STOP_RECIPE),
        (training.boosting_loss_curve, *EXPECTED_EARLY_STOP_RECIPE),
        (training.boosted_split_importance, *EXPECTED_FINAL_RECIPE),
    ],
)
def test_boosting_job_uses_expected_hyperparameters(
    spark, job, settings, weighting, early_stop, max_rows
):
    recipe = default_learner(job)
    get_param = recipe._learner(recipe.rounds).getOrDefault
    assert tuple(map(get_param, PARAM_NAMES)) == settings
    assert (get_param("maxBins"), get_param("seed"), get_param("lossType")) == (
        255,
        42,
        "logistic",
    )
    assert (recipe.weighting, recipe.early_stop, recipe.max_rows) == (
        weighting,
        early_stop,
        max_rows,
    )


def test_non_boosting_jobs_and_model_comparisons_use_expected_learners():
    logistic = LogisticLearner(max_iterations=1_000)
    tree = DecisionTreeLearner(depth=5, bins=256, seed=42)
    forest = RandomForestLearner(100, 10, 1, bins=32, seed=42)
    deep_forest = RandomForestLearner(200, 15, 50, bins=32, seed=42)
    jobs = (
        training.baseline_logistic_model,
        training.fit_decision_tree,
        training.fit_random_forest,
    )
    assert list(map(default_learner, jobs)) == [logistic, tree, deep_forest]

    names = (
        "boosted_inner_holdout",
        "boosted_subsample",
        "boosted_early_stop",
        "boosted_pos_weight",
    )
    boosted_learners = {
        name: default_learner(getattr(training, f"fit_{name}")) for name in names
    }
    assert recipes.PAYMENT_CANDIDATES == {
        "logistic": logistic,
        "tree": tree,
        "forest": forest,
    }
    assert list(recipes.ACTIVITY_CANDIDATES.values()) == [
        forest,
        deep_forest,
        boosted_learners["boosted_early_stop"],
    ]
    assert recipes.ENSEMBLE_CANDIDATES == {
        "random_forest": deep_forest,
        **boosted_learners,
    }
