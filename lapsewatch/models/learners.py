"""The four learner types. Each is a frozen dataclass of hyperparameters with a ``fit`` method.

``fit`` takes a DataFrame with a user key, a label, the features and a ``split`` column, and trains on the ``train``
rows only. It scans its input several times, so pass a materialized table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.models import forests, layout, stopping
from lapsewatch.models.model import VECTOR_COLUMN, ChurnModel, with_feature_vector
from lapsewatch.operators import sampling
from lapsewatch.operators.sampling import (
    HOLDOUT,
    SPLIT_COL,
    STOPPING,
    TRAIN,
    ClassCounts,
)
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import LABEL_COL, SEED, USER_COL, InputError

Weighting = Callable[[ClassCounts], Column]

_FIRST_TASK_ROWS = 2_000
_MAX_ROWS_PER_TASK = 250_000
_ENSEMBLE_TASKS = 12
_MAX_ENSEMBLE_ROWS_PER_TASK = 1_000_000
_FEW_TASKS = 4
_MIN_BOOSTING_ROWS_PER_TASK = 40_000
# Below this row count, boosting histograms are mostly empty regardless of how the rows are partitioned.
_ALIKE_TOGETHER_FROM = 100_000
_WEIGHT = "weight"
_COLUMNS = {"featuresCol": VECTOR_COLUMN, "labelCol": LABEL_COL, "weightCol": _WEIGHT}


def unweighted(sizes: ClassCounts) -> Column:
    """Return a constant sample weight of 1, regardless of the class counts."""
    return F.lit(1.0)


@dataclass(frozen=True)
class FitResult:
    """A trained model, the users with their split assignments and, for boosting, the validation loss per iteration."""

    model: ChurnModel
    users: DataFrame
    losses: Sequence[float] = ()

    def scores(self) -> DataFrame:
        """Return the score and prediction for the users in all splits."""
        return self.model.score(self.users)

    @property
    def trees(self) -> int:
        """The number of trees in the fitted ensemble."""
        return self.model.fitted.getNumTrees


class Learner(Protocol):
    """Interface for training a churn model."""

    def fit(self, users_df: DataFrame, features: tuple[str, ...]) -> FitResult:
        """Fit a model on the ``train`` split of ``users_df``."""


def _get_num_partitions(rows: int) -> int:
    """Scale partition count and size together, up to a size cap, as each partition adds statistics to merge per pass."""
    return math.ceil(max(math.sqrt(rows / _FIRST_TASK_ROWS), rows / _MAX_ROWS_PER_TASK))


def _get_ensemble_num_partitions(rows: int) -> int:
    """Return the partition count for a tree ensemble, which favors fewer, larger partitions.

    Each task shuffles a histogram for every node of every tree regardless of its row count, so shuffle volume scales
    with the number of partitions. Tasks stream their rows, so larger partitions need no extra working memory.
    """
    return min(
        _get_num_partitions(rows),
        max(_ENSEMBLE_TASKS, math.ceil(rows / _MAX_ENSEMBLE_ROWS_PER_TASK)),
    )


def _boosting_tasks_for(rows: int) -> int:
    """Return the partition count for boosting, where fine-grained histograms of all features dominate small tasks."""
    return min(
        _get_ensemble_num_partitions(rows),
        max(_FEW_TASKS, rows // _MIN_BOOSTING_ROWS_PER_TASK),
    )


def _build_training_set(
    rows: DataFrame,
    features: tuple[str, ...],
    weighting: Weighting,
    num_partitions_fn: Callable[[int], int] = _get_num_partitions,
    alike_together: bool = False,
) -> tuple[DataFrame, ClassCounts]:
    """Return the weighted feature vectors for MLlib and the class counts.

    MLlib's sampling depends on partitioning and row order, so both are derived only from the user key and row count.
    The same users therefore produce the same model on any storage layout or cluster. The result is checkpointed, so
    cached partitions lost with an executor are recovered with a plain read. With ``alike_together``, large datasets
    are also partitioned by feature magnitude, which is equally deterministic.
    """
    vectors_df = with_feature_vector(rows, features)
    class_counts = sampling.class_sizes(rows)
    if not all(class_counts.values()):
        raise InputError(
            f"training needs both classes, but found {class_counts[1]} churners and {class_counts[0]} other users"
        )
    num_partitions = num_partitions_fn(sum(class_counts.values()))
    if alike_together and sum(class_counts.values()) >= _ALIKE_TOGETHER_FROM:
        partitioned_df = layout.partition_by_magnitude(
            vectors_df, features, [VECTOR_COLUMN, LABEL_COL], num_partitions
        )
    else:
        partitioned_df = (
            vectors_df.select(USER_COL, VECTOR_COLUMN, LABEL_COL)
            .repartition(num_partitions, USER_COL)
            .sortWithinPartitions(USER_COL)
        )
    return (
        checkpoint(
            partitioned_df.select(
                VECTOR_COLUMN, LABEL_COL, weighting(class_counts).alias(_WEIGHT)
            )
        ),
        class_counts,
    )


def _is_in_split(split: str) -> Column:
    return F.col(SPLIT_COL) == split


@dataclass(frozen=True)
class LogisticLearner:
    """Unweighted, L2-regularized logistic regression that minimises total log-loss plus half the squared coefficients.

    The penalty applies to the unstandardized coefficients and excludes the intercept.
    """

    max_iterations: int = 1_000

    def fit(self, users_df: DataFrame, features: tuple[str, ...]) -> FitResult:
        """Fit a model on the ``train`` split of ``users_df``."""
        train_df, class_counts = _build_training_set(
            users_df.filter(_is_in_split(TRAIN)), features, unweighted
        )
        # MLlib averages the loss over the rows, so divide the penalty by the row count too.
        reg_param = 1 / sum(class_counts.values())
        estimator = LogisticRegression(
            maxIter=self.max_iterations,
            regParam=reg_param,
            standardization=False,
            **_COLUMNS,
        )
        return FitResult(ChurnModel(features, estimator.fit(train_df)), users_df)


@dataclass(frozen=True)
class DecisionTreeLearner:
    """An unweighted decision tree that scores each user with the churn rate of their leaf.

    It is trained as a regression tree. On a 0/1 label, variance is half the Gini impurity, so the splits match those
    of a classification tree. MLlib's classifier merges sibling leaves with the same majority class, which would lose
    most of the ranking when churn is rare.
    """

    depth: int = 5
    bins: int = 256
    seed: int = SEED

    def fit(self, users_df: DataFrame, features: tuple[str, ...]) -> FitResult:
        """Fit a model on the ``train`` split of ``users_df``."""
        train_df, _ = _build_training_set(
            users_df.filter(_is_in_split(TRAIN)), features, unweighted
        )
        estimator = DecisionTreeRegressor(
            maxDepth=self.depth, maxBins=self.bins, seed=self.seed, **_COLUMNS
        )
        return FitResult(ChurnModel(features, estimator.fit(train_df)), users_df)


@dataclass(frozen=True)
class RandomForestLearner:
    """A class-balanced random forest of regression trees, as in :class:`DecisionTreeLearner`.

    Each tree uses a bootstrap sample, and each split considers the square root of the number of features. Averaging
    trees smooths out coarse thresholds, so more ``bins`` add training time without improving the ranking.
    """

    trees: int
    depth: int
    leaf_rows: int = 1
    bins: int = 32
    seed: int = SEED

    def fit(self, users_df: DataFrame, features: tuple[str, ...]) -> FitResult:
        """Fit a model on the ``train`` split of ``users_df``."""
        train_users_df = users_df.filter(_is_in_split(TRAIN))
        train_df, class_counts = _build_training_set(
            train_users_df,
            features,
            sampling.balanced_weight,
            _get_ensemble_num_partitions,
        )
        estimator = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            maxBins=self.bins,
            featureSubsetStrategy="sqrt",
            # Caching node IDs halves the training time of a deep forest.
            cacheNodeIds=True,
            seed=self.seed,
            **_COLUMNS,
        )
        return FitResult(
            ChurnModel(
                features,
                forests.fit_in_parts(estimator, train_df, sum(class_counts.values())),
            ),
            users_df,
        )


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` iterations without improvement, and keep the trees up to the best iteration.

    By default the unweighted holdout loss is monitored, which makes holdout metrics slightly optimistic. With
    ``own_fraction``, that fraction of the training rows forms a ``stopping`` split whose class-weighted loss is used.
    """

    patience: int
    own_fraction: float | None = None

    def first_budget(self, num_train_rows: int) -> int:
        """Estimate the number of trees needed to trigger early stopping.

        Small training sets overfit early, especially with a class-weighted loss. Large ones rarely do, so they get
        all their trees in the first fit, which avoids refitting.
        """
        rows_per_useful_tree = 200 if self.own_fraction else 12
        return 2 * self.patience + num_train_rows // rows_per_useful_tree


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees that minimise log-loss.

    Each tree samples ``row_fraction`` of the rows and each split ``feature_fraction`` of the features. With
    ``max_rows``, the model trains on a stratified subsample of that size. The users in the returned
    :class:`FitResult` have an ``in_fit`` column that flags the rows used for training.
    """

    rounds: int
    rate: float
    depth: int
    leaf_rows: int = 1
    weighting: Weighting = unweighted
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    max_rows: int | None = None
    early_stop: EarlyStopping | None = None
    bins: int = 255
    seed: int = SEED

    def fit(self, users_df: DataFrame, features: tuple[str, ...]) -> FitResult:
        """Fit a model on the ``train`` split of ``users_df``."""
        users_df = self._assign_parts(users_df)
        train_users_df = users_df.filter("in_fit")
        train_df, class_counts = _build_training_set(
            train_users_df,
            features,
            self.weighting,
            _boosting_tasks_for,
            alike_together=True,
        )
        validation_df = self._watched_set(users_df, features, class_counts)

        def fit_gbt(trees: int) -> GBTClassificationModel:
            return self._learner(trees).fit(train_df)

        if self.early_stop:
            if validation_df.isEmpty():
                raise InputError(
                    "early stopping needs users that are left out of the fit"
                )
            initial_trees = self.early_stop.first_budget(sum(class_counts.values()))
            model, losses = stopping.fit_with_patience(
                fit_gbt,
                validation_df,
                self.early_stop.patience,
                initial_trees,
                self.rounds,
            )
        else:
            model = fit_gbt(self.rounds)
            losses = (
                []
                if validation_df.isEmpty()
                else stopping.log_losses(model, validation_df)
            )
        return FitResult(ChurnModel(features, model), users_df, losses)

    @property
    def _own_fraction(self) -> float | None:
        return self.early_stop.own_fraction if self.early_stop else None

    def _assign_parts(self, users_df: DataFrame) -> DataFrame:
        if self._own_fraction:
            is_validation = sampling.holdout_condition(
                users_df.filter(_is_in_split(TRAIN)), self._own_fraction, self.seed
            )
            users_df = users_df.withColumn(
                SPLIT_COL,
                F.when(_is_in_split(TRAIN) & is_validation, STOPPING).otherwise(
                    F.col(SPLIT_COL)
                ),
            )
        in_fit = _is_in_split(TRAIN)
        if self.max_rows:
            in_fit &= sampling.in_subsample(
                users_df.filter(in_fit), self.max_rows, self.seed
            )
        return users_df.withColumn("in_fit", in_fit)

    def _watched_set(
        self, users_df: DataFrame, features: tuple[str, ...], sizes: ClassCounts
    ) -> DataFrame:
        split, weighting = (
            (STOPPING, self.weighting) if self._own_fraction else (HOLDOUT, unweighted)
        )
        return with_feature_vector(
            users_df.filter(_is_in_split(split)), features
        ).select(VECTOR_COLUMN, LABEL_COL, weighting(sizes).alias(_WEIGHT))

    def _learner(self, trees: int) -> GBTClassifier:
        return GBTClassifier(
            maxIter=trees,
            stepSize=self.rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            subsamplingRate=self.row_fraction,
            featureSubsetStrategy=(
                "all" if self.feature_fraction >= 1 else str(self.feature_fraction)
            ),
            maxBins=self.bins,
            seed=self.seed,
            **_COLUMNS,
        )
