"""Jobs that train a single model, score every labelled user, and explain the fitted model.

All jobs share the same stratified 80/20 split. Each takes a learner argument that defaults to its standard recipe.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.feature_sets import (
    BASELINE_FEATURES,
    PAYMENT_AND_TENURE_FEATURES,
    get_feature_names,
)
from lapsewatch.models import explain, recipes
from lapsewatch.models.learners import (
    GradientBoostingLearner,
    FitResult,
    RandomForestLearner,
    Learner,
    LogisticLearner,
    DecisionTreeLearner,
)
from lapsewatch.models.model import ChurnModel
from lapsewatch.operators import evaluation, features
from lapsewatch.operators.sampling import HOLDOUT, SPLIT_COL, TRAIN, with_split
from lapsewatch.plans.features import baseline_dataset, compute_features
from lapsewatch.runtime import checkpoint, new_scratch_path
from lapsewatch.schema import LABEL_COL, MODEL_COL, SCORE_COL, USER_COL
from lapsewatch.sources.csv_tables import write_reports
from lapsewatch.sources.tables import DataLocation, load_tables

log = logging.getLogger(__name__)

LOSS_REPORT_EVERY = 100

_SCORED = (USER_COL, LABEL_COL, SPLIT_COL, SCORE_COL, "prediction")


def _build_baseline_table(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return features.build_baseline_table(
        *load_tables(spark, data_dir, "churn_labels", "members", "payments")
    )


def fit_on_features(
    spark: SparkSession, data_dir: DataLocation, learner: Learner, version: int = 2
) -> FitResult:
    """Build the given version of the feature table, split it, and fit ``learner`` on all its features."""
    features_df, _ = compute_features(spark, data_dir, version)
    return learner.fit(checkpoint(with_split(features_df)), get_feature_names(version))


def baseline_logistic_model(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    learner: LogisticLearner = recipes.LOGISTIC,
) -> DataFrame:
    """Train the logistic baseline on the nine features of the staged baseline table, and score every user.

    Writes the coefficients and the holdout metrics, classification report and threshold sweep to ``<out_dir>/reports``.
    """
    out_dir = out_dir or new_scratch_path(spark, "baseline-model")
    features_df = checkpoint(
        baseline_dataset(spark, data_dir, out_dir).select(
            USER_COL, LABEL_COL, *BASELINE_FEATURES
        )
    )
    fit_result = learner.fit(with_split(features_df), tuple(BASELINE_FEATURES))
    scored_df = checkpoint(fit_result.scores().select(*_SCORED))
    holdout_df = scored_df.filter(F.col(SPLIT_COL) == HOLDOUT).withColumn(
        MODEL_COL, F.lit("logistic")
    )
    reports = {
        "metrics": evaluation.model_metrics(holdout_df),
        "classification_report": evaluation.classification_report(holdout_df),
        "threshold_sweep": evaluation.threshold_sweep(holdout_df),
        "coefficients": explain.coefficients(spark, fit_result.model),
    }
    write_reports(f"{out_dir}/reports", reports)
    return scored_df


def fit_baseline_on_everyone(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: LogisticLearner = recipes.LOGISTIC,
) -> ChurnModel:
    """Fit the logistic baseline on all labelled users, with no holdout."""
    features_df = checkpoint(
        _build_baseline_table(spark, data_dir).select(
            USER_COL, LABEL_COL, *BASELINE_FEATURES
        )
    )
    return learner.fit(
        features_df.withColumn(SPLIT_COL, F.lit(TRAIN)), tuple(BASELINE_FEATURES)
    ).model


def logistic_coefficients(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: LogisticLearner = recipes.LOGISTIC,
) -> DataFrame:
    """Return each baseline feature's log-odds coefficient in its original units, fitted on all labelled users."""
    return explain.coefficients(
        spark, fit_baseline_on_everyone(spark, data_dir, learner)
    )


def fit_decision_tree(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: DecisionTreeLearner = recipes.TREE,
) -> DataFrame:
    """Train a shallow, interpretable decision tree on the payment and tenure features, and score every user."""
    features_df = with_split(
        features.with_payment_features(
            checkpoint(_build_baseline_table(spark, data_dir))
        )
    )
    return (
        learner.fit(features_df, PAYMENT_AND_TENURE_FEATURES).scores().select(*_SCORED)
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: RandomForestLearner = recipes.DEEP_FOREST,
) -> DataFrame:
    """Train the class-balanced deep random forest on the 44 features, and score every user."""
    return fit_on_features(spark, data_dir, learner).scores().select(*_SCORED)


def fit_boosted_subsample(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: GradientBoostingLearner = recipes.BOOSTED_SUBSAMPLE,
) -> DataFrame:
    """Train unweighted boosted trees on a stratified subsample of the training rows, and score every user."""
    return fit_on_features(spark, data_dir, learner).scores().select(*_SCORED, "in_fit")


def fit_boosted_early_stop(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: GradientBoostingLearner = recipes.BOOSTED_EARLY_STOP,
) -> DataFrame:
    """Train class-balanced boosted trees with early stopping on the holdout loss, and score every user."""
    fit_result = fit_on_features(spark, data_dir, learner)
    return fit_result.scores().select(
        *_SCORED, F.lit(fit_result.trees).alias("best_round")
    )


def fit_boosted_inner_holdout(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: GradientBoostingLearner = recipes.BOOSTED_INNER_HOLDOUT,
) -> DataFrame:
    """Train boosted trees with early stopping on a validation split of the training set, leaving the holdout unseen."""
    fit_result = fit_on_features(spark, data_dir, learner)
    return fit_result.scores().select(
        *_SCORED, F.lit(fit_result.trees).alias("rounds_used")
    )


def fit_boosted_pos_weight(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: GradientBoostingLearner = recipes.BOOSTED_POS_WEIGHT,
) -> DataFrame:
    """Train boosted trees with up-weighted churners and row and feature subsampling, and score every user.

    Early stopping is disabled; the holdout loss is logged every 100 trees.
    """
    fit_result = fit_on_features(spark, data_dir, learner)
    for num_trees in range(
        LOSS_REPORT_EVERY, len(fit_result.losses) + 1, LOSS_REPORT_EVERY
    ):
        log.info(
            "holdout log-loss after %d trees: %.5f",
            num_trees,
            fit_result.losses[num_trees - 1],
        )
    return fit_result.scores().select(*_SCORED)


def boosting_loss_curve(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: GradientBoostingLearner = recipes.BOOSTED_EARLY_STOP,
) -> DataFrame:
    """Return the holdout loss per boosting round, showing where training stops and how many trees are kept."""
    return explain.loss_curve(spark, fit_on_features(spark, data_dir, learner))


def forest_feature_importance(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: RandomForestLearner = recipes.DEEP_FOREST,
) -> DataFrame:
    """Rank the 26 version 1 features by importance in the deep random forest, with totals per feature group."""
    return explain.impurity_importance(
        spark, fit_on_features(spark, data_dir, learner, version=1).model
    )


def importance_by_group(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: RandomForestLearner = recipes.DEEP_FOREST,
) -> DataFrame:
    """Aggregate the deep random forest's feature importance by the four groups of the 44 version 2 features."""
    forest_model = fit_on_features(spark, data_dir, learner).model
    return explain.importance_by_source(
        explain.impurity_importance(spark, forest_model)
    )


def boosted_split_importance(
    spark: SparkSession,
    data_dir: DataLocation,
    learner: GradientBoostingLearner = recipes.FINAL_LEARNER,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the final model's top 25 features by split count.

    Trains the model first, unless ``model_dir`` points to one saved by the ranking job.
    """
    if model_dir is None:
        model_dir = new_scratch_path(spark, "model")
        fit_on_features(spark, data_dir, learner).model.save(model_dir)
    return explain.split_importance(spark, model_dir)
