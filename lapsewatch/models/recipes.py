"""Default learner configurations for the training jobs. Override parameters with :func:`dataclasses.replace`."""

from lapsewatch.models.learners import (
    GradientBoostingLearner,
    EarlyStopping,
    RandomForestLearner,
    LogisticLearner,
    DecisionTreeLearner,
)
from lapsewatch.operators.sampling import balanced_weight, positive_weight

LOGISTIC = LogisticLearner(max_iterations=1_000)
TREE = DecisionTreeLearner(depth=5)
FOREST = RandomForestLearner(trees=100, depth=10)
DEEP_FOREST = RandomForestLearner(trees=200, depth=15, leaf_rows=50)

BOOSTED_SUBSAMPLE = GradientBoostingLearner(
    rounds=120, rate=0.08, depth=4, row_fraction=0.5, max_rows=200_000
)
BOOSTED_EARLY_STOP = GradientBoostingLearner(
    rounds=500,
    rate=0.05,
    depth=6,
    leaf_rows=20,
    weighting=balanced_weight,
    early_stop=EarlyStopping(patience=50),
)
BOOSTED_INNER_HOLDOUT = GradientBoostingLearner(
    rounds=300,
    rate=0.06,
    depth=10,
    leaf_rows=50,
    weighting=balanced_weight,
    early_stop=EarlyStopping(patience=20, own_fraction=0.05),
)
BOOSTED_POS_WEIGHT = GradientBoostingLearner(
    rounds=400,
    rate=0.05,
    depth=6,
    weighting=positive_weight,
    row_fraction=0.8,
    feature_fraction=0.8,
)

# Trains the model used for the contact ranking.
FINAL_LEARNER = GradientBoostingLearner(
    rounds=1_000,
    rate=0.05,
    depth=8,
    leaf_rows=20,
    weighting=balanced_weight,
    early_stop=EarlyStopping(patience=50),
)

# Candidate learners for each model comparison, keyed by the name used in reports.
PAYMENT_CANDIDATES = {"logistic": LOGISTIC, "tree": TREE, "forest": FOREST}
ACTIVITY_CANDIDATES = {
    "forest": FOREST,
    "deep_forest": DEEP_FOREST,
    "boosted": BOOSTED_EARLY_STOP,
}
ENSEMBLE_CANDIDATES = {
    "random_forest": DEEP_FOREST,
    "boosted_inner_holdout": BOOSTED_INNER_HOLDOUT,
    "boosted_subsample": BOOSTED_SUBSAMPLE,
    "boosted_early_stop": BOOSTED_EARLY_STOP,
    "boosted_pos_weight": BOOSTED_POS_WEIGHT,
}
