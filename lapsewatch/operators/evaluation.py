"""Exact threshold and ranking metrics for any number of models at once.

Every function takes a score table ``(model, msno, is_churn, score)`` and evaluates each model independently. Scores
are not binned, and users with tied scores share one curve point. MLlib's evaluator is not used, because it bins scores
by default and its area under the precision-recall curve is not average precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import to_indicator, share, sum_or_zero
from lapsewatch.operators.joins import broadcast_if_small
from lapsewatch.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    with_position,
)
from lapsewatch.operators.quantiles import SKETCH_ACCURACY
from lapsewatch.operators.reshaping import aggregate_each, alias_columns
from lapsewatch.runtime import checkpoint, run_in_parallel
from lapsewatch.schema import (
    DECISION_THRESHOLD,
    LABEL_COL,
    MODEL_COL,
    SCORE_COL,
    USER_COL,
)

SWEEP_THRESHOLDS = (0.5, 0.4, 0.3, 0.2, 0.1)
# Campaign sizes, as user counts and as percentages of the scored users.
BUDGETS = (5_000, 10_000, 25_000, 50_000, 100_000)
BUDGET_PERCENTS = (2, 5, 10)
GAIN_STEP = 1_000
REPORT_DECIMALS = 4

# Approximate metrics bucket the scores at up to 2^11 - 1 quantiles of the churners' scores.
_QUANTILE_BITS = 11


def _threshold_metrics(
    tp: Column, fp: Column, fn: Column, tn: Column
) -> dict[str, Column]:
    return {
        "accuracy": share(tp + tn, tp + fp + fn + tn),
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
    }


def threshold_sweep(
    scores: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix and its metrics at each threshold. Scores at or above it are predicted positive."""
    is_churn = F.col(LABEL_COL) == 1

    def build_confusion_aggregates(threshold: float) -> dict[str, Column]:
        is_flagged = F.col(SCORE_COL) >= threshold
        return {
            "tn": F.count_if(~is_flagged & ~is_churn),
            "fp": F.count_if(is_flagged & ~is_churn),
            "fn": F.count_if(~is_flagged & is_churn),
            "tp": F.count_if(is_flagged & is_churn),
        }

    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    confusion_matrices = aggregate_each(
        scores, thresholds, "threshold", build_confusion_aggregates, by=[MODEL_COL]
    )
    return confusion_matrices.withColumns(
        {"flagged": tp + fp, **_threshold_metrics(tp, fp, fn, tn)}
    )


def classification_report(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, then accuracy (in ``f1``) and macro and weighted averages."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    neg_support = tn + fp
    pos_support = tp + fn
    total_support = tp + fp + fn + tn
    neg_metrics = _threshold_metrics(tn, fn, fp, tp)
    pos_metrics = _threshold_metrics(tp, fp, fn, tn)
    metric_names = ("precision", "recall", "f1")
    weighted_avg = {
        name: share(
            neg_metrics[name] * neg_support + pos_metrics[name] * pos_support,
            total_support,
        )
        for name in metric_names
    }

    def build_report_row(
        title: str, values: dict[str, Column], support: Column
    ) -> Column:
        metric_cols = {
            name: values.get(name, F.lit(None).cast("double")) for name in metric_names
        }
        return F.struct(
            F.lit(title).alias("line"),
            *alias_columns(metric_cols),
            support.alias("support"),
        )

    report_rows = F.array(
        build_report_row("no churn", neg_metrics, neg_support),
        build_report_row("churn", pos_metrics, pos_support),
        build_report_row("accuracy", {"f1": F.col("accuracy")}, total_support),
        build_report_row(
            "macro avg",
            {
                name: (neg_metrics[name] + pos_metrics[name]) / 2
                for name in metric_names
            },
            total_support,
        ),
        build_report_row("weighted avg", weighted_avg, total_support),
    )
    return threshold_sweep(scores, [threshold]).select(MODEL_COL, F.inline(report_rows))


def _count_classes_by_score(scores: DataFrame) -> DataFrame:
    """Count the users who ``churned`` and ``stayed`` for each model and distinct score."""
    return scores.groupBy(MODEL_COL, SCORE_COL).agg(
        F.count_if(F.col(LABEL_COL) == 1).alias("churned"),
        F.count_if(F.col(LABEL_COL) == 0).alias("stayed"),
    )


def operating_points(scores: DataFrame) -> DataFrame:
    """Return one row per model and distinct score, numbered in ``point`` by descending score.

    ``tp`` and ``fp`` count the churners and non-churners at or above that score; ``tp_total`` and ``fp_total`` are
    the class sizes. Ties are aggregated before the shuffle, so a score shared by most users causes no skew.
    """
    increments = {"point": F.lit(1), "tp": F.col("churned"), "fp": F.col("stayed")}
    return with_running_totals(
        _count_classes_by_score(scores), [-F.col(SCORE_COL)], increments, by=[MODEL_COL]
    )


def _ranking_metrics() -> dict[str, Column]:
    """Build the aggregate expressions for ranking metrics over a model's operating points.

    The sums use decimals: pair counts can overflow 64 bits, and identical models must tie under any partitioning.
    """
    tp, fp, churned, stayed = map(F.col, ("tp", "fp", "churned", "stayed"))
    positives = F.sum(churned)
    negatives = F.sum(stayed)
    doubled_concordant_pairs = F.sum(
        stayed.cast("decimal(18, 0)") * (2 * tp - churned).cast("decimal(18, 0)")
    )
    precision_sum = F.sum(
        F.when(churned > 0, (churned * (tp / (tp + fp))).cast("decimal(36, 18)"))
    )
    return {
        "user_count": positives + negatives,
        "churners": positives,
        "roc_auc": F.try_divide(
            doubled_concordant_pairs.cast("double"), 2.0 * positives * negatives
        ),
        "avg_precision": share(precision_sum.cast("double"), positives),
    }


def metrics_from_operating_points(
    points: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute :func:`model_metrics` from the output of :func:`operating_points`."""
    is_flagged = F.col(SCORE_COL) >= threshold
    tp = sum_or_zero(F.when(is_flagged, F.col("churned")))
    fp = sum_or_zero(F.when(is_flagged, F.col("stayed")))
    threshold_metrics = _threshold_metrics(
        tp, fp, F.sum("churned") - tp, F.sum("stayed") - fp
    )
    return points.groupBy(MODEL_COL).agg(
        *alias_columns(_ranking_metrics() | threshold_metrics)
    )


def model_metrics(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's user counts, ROC AUC, average precision, accuracy, precision, recall and F1.

    Tied pairs count half in ``roc_auc``, which is null if a class is absent. Other undefined metrics are 0.
    """
    return metrics_from_operating_points(operating_points(scores), threshold)


def leaderboard(metrics: DataFrame, by: str) -> DataFrame:
    """Rank models in ``position`` by the metric ``by``, highest first, breaking ties by model name."""
    ranked = with_position(metrics, F.desc_nulls_last(by), MODEL_COL)
    return ranked.select(MODEL_COL, "position", *metrics.drop(MODEL_COL).columns)


def _with_origin_point(points: DataFrame) -> DataFrame:
    """Prepend point 0, at which no user is flagged, to each model's operating points."""
    is_operating_point = F.col("point") > 0
    point_numbers = F.when(F.col("point") == 1, F.array(F.lit(0), "point")).otherwise(
        F.array("point")
    )
    return points.withColumn("point", F.explode(point_numbers)).select(
        MODEL_COL,
        "point",
        F.when(is_operating_point, F.col(SCORE_COL)).alias("threshold"),
        *[
            F.when(is_operating_point, F.col(count_col)).otherwise(0).alias(count_col)
            for count_col in ("tp", "fp")
        ],
        "tp_total",
        "fp_total",
    )


def roc_curve(points: DataFrame) -> DataFrame:
    """Compute FPR and TPR at the origin and all :func:`operating_points`. A rate is null if its class is absent."""
    rates = {
        "fpr": F.try_divide("fp", "fp_total"),
        "tpr": F.try_divide("tp", "tp_total"),
    }
    return _with_origin_point(points).withColumns(rates).drop("tp_total", "fp_total")


def precision_recall_curve(points: DataFrame) -> DataFrame:
    """Compute precision and recall at all :func:`operating_points` and the endpoint (1, 0), with the churn rate."""
    tp, positives = F.col("tp"), F.col("tp_total")
    rates = {
        "precision": F.coalesce(F.try_divide(tp, tp + F.col("fp")), F.lit(1.0)),
        "recall": share(tp, positives),
        "prevalence": positives / (positives + F.col("fp_total")),
    }
    return _with_origin_point(points).withColumns(rates).drop("tp_total", "fp_total")


def percent_to_k(user_count: Column, percent: Column | int) -> Column:
    """Return ``percent`` percent of ``user_count``, rounded down, with a minimum of 1."""
    return F.greatest(
        F.call_function("div", user_count * percent, F.lit(100)), F.lit(1)
    )


def metrics_at_k(
    scores: DataFrame,
    budgets: Sequence[int] = BUDGETS,
    percents: Sequence[int] = BUDGET_PERCENTS,
) -> DataFrame:
    """Compute precision and recall for each model's top ``k`` users at each budget. Ties are broken by user key.

    Budgets are capped at the user count and deduplicated. All budgets share a single sort.
    """
    user_count = F.col("users")
    k = F.col("k")
    churners_reached = F.col("churners_reached")
    k_values = [F.least(F.lit(budget), user_count) for budget in budgets] + [
        percent_to_k(user_count, percent) for percent in percents
    ]
    outcomes = [
        F.struct(
            k_value.alias("k"),
            sum_or_zero(F.when(F.col("rank") <= k_value, F.col(LABEL_COL))).alias(
                "churners_reached"
            ),
        )
        for k_value in k_values
    ]
    return (
        with_row_numbers(
            scores.select(MODEL_COL, USER_COL, LABEL_COL, SCORE_COL),
            [F.desc(SCORE_COL), USER_COL],
            "rank",
            by=[MODEL_COL],
            size="users",
        )
        .groupBy(MODEL_COL, user_count)
        .agg(
            F.sum(LABEL_COL).alias("churners"),
            F.array_distinct(F.array(*outcomes)).alias("outcomes"),
        )
        .select(MODEL_COL, user_count, "churners", F.inline("outcomes"))
        .filter(k > 0)
        .select(
            MODEL_COL,
            k,
            churners_reached,
            share(churners_reached, F.col("churners")).alias("recall_at_k"),
            (churners_reached / k).alias("precision_at_k"),
            (k / user_count).alias("user_share"),
        )
    )


def pivot_by_model(top_k_metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot :func:`metrics_at_k` to one row per metric and budget, with a column for each of ``models``."""
    metrics = top_k_metrics.filter(F.col(MODEL_COL).isin(*models)).select(
        MODEL_COL,
        "k",
        F.col("recall_at_k").alias("recall"),
        F.col("precision_at_k").alias("precision"),
    )
    unpivoted = metrics.unpivot(
        [MODEL_COL, "k"], ["recall", "precision"], "metric", "value"
    )
    return unpivoted.groupBy("metric", "k").pivot(MODEL_COL, list(models)).max("value")


def cumulative_gain(scores: DataFrame, step: int = GAIN_STEP) -> DataFrame:
    """Compute cumulative recall every ``step`` users and at the last user, alongside a random baseline."""
    k = F.col("k")
    churners_reached = F.col("churners_reached")
    increments = {"k": F.lit(1), "churners_reached": F.col(LABEL_COL)}
    running_totals = with_running_totals(
        scores.select(MODEL_COL, USER_COL, LABEL_COL, SCORE_COL),
        [-F.col(SCORE_COL), USER_COL],
        increments,
        by=[MODEL_COL],
    )
    return running_totals.filter((k % step == 0) | (k == F.col("k_total"))).select(
        MODEL_COL,
        k,
        churners_reached,
        share(churners_reached, F.col("churners_reached_total")).alias("model_recall"),
        (k / F.col("k_total")).alias("random_recall"),
    )


def metrics_record(scores: DataFrame, budgets: Sequence[int] = BUDGETS) -> DataFrame:
    """Build one report row per model, with rounded summary metrics and a map from budget to recall."""

    def round_metric(value: Column | str) -> Column:
        return F.bround(value, REPORT_DECIMALS)

    metrics, top_k_metrics = run_in_parallel(
        scores.sparkSession,
        lambda: model_metrics(scores),
        lambda: metrics_at_k(scores, budgets, percents=()),
    )
    recall_by_budget = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("k", round_metric("recall_at_k"))))
    )
    return metrics.join(
        top_k_metrics.groupBy(MODEL_COL).agg(recall_by_budget.alias("recall_at_k")),
        MODEL_COL,
    ).select(
        MODEL_COL,
        *[round_metric(name).alias(name) for name in ("roc_auc", "avg_precision")],
        *[
            round_metric(name).alias(f"{name}_at_half")
            for name in ("precision", "recall", "f1")
        ],
        round_metric(F.col("churners") / F.col("user_count")).alias("val_churn_rate"),
        F.col("user_count").alias("n_val"),
        F.col("churners").alias("n_val_churners"),
        "recall_at_k",
    )


def estimated_ranking_metrics(scores: DataFrame) -> DataFrame:
    """Approximate ROC AUC and average precision in two scans, without sorting or shuffling user rows.

    The first scan computes boundaries at quantiles of each model's churner scores. The second counts both classes
    exactly at each boundary and in each interval between boundaries, treating users in one interval as tied. The
    boundaries adapt to the data, so heavy ties and narrow score ranges do not reduce accuracy: an interval holds under
    0.1% of the churners, and the error in ``approx_roc_auc`` is at most half of that.
    """
    num_intervals = 2**_QUANTILE_BITS - 2
    quantiles = F.expr(
        f"array({', '.join(f'{index / num_intervals!r}D' for index in range(num_intervals + 1))})"
    )
    boundaries = checkpoint(
        scores.filter(F.col(LABEL_COL) == 1)
        .groupBy(MODEL_COL)
        .agg(
            F.array_distinct(
                F.percentile_approx(SCORE_COL, quantiles, SKETCH_ACCURACY)
            ).alias("marks")
        )
    )

    # Binary search for the number of boundaries at or below each score.
    boundary_count = F.col("passed")
    score = F.col(SCORE_COL)
    bucketed = scores.join(
        broadcast_if_small(boundaries), MODEL_COL, "left"
    ).withColumn("passed", F.lit(0))
    for stride in (2**bit for bit in reversed(range(_QUANTILE_BITS))):
        bucketed = bucketed.withColumn(
            "passed",
            boundary_count
            + stride
            * to_indicator(F.get("marks", boundary_count + stride - 1) <= score),
        )
    bucket_counts = _count_classes_by_score(
        bucketed.withColumn(
            SCORE_COL,
            2 * boundary_count
            - to_indicator(F.get("marks", boundary_count - 1) == score),
        )
    )

    # Each model has at most two buckets per boundary, so its window fits in a single task.
    score_window = Window.partitionBy(MODEL_COL).orderBy(F.desc(SCORE_COL))
    points = bucket_counts.withColumns(
        {
            "tp": F.sum("churned").over(score_window),
            "fp": F.sum("stayed").over(score_window),
        }
    )
    estimates = points.groupBy(MODEL_COL).agg(*alias_columns(_ranking_metrics()))
    return estimates.withColumnsRenamed(
        {name: f"approx_{name}" for name in ("roc_auc", "avg_precision")}
    )
