"""Jobs that evaluate the models in a ``model_scores`` table, regardless of where they were trained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import evaluation
from lapsewatch.runtime import new_scratch_path
from lapsewatch.schema import MODEL_COL
from lapsewatch.sources import reports
from lapsewatch.sources.batch_table import BatchTable
from lapsewatch.sources.tables import DataLocation, load_table

# Production models; each gets a column in the pivoted metrics-at-k table.
SERVED_MODELS = ("champion", "challenger", "legacy", "scorecard")
RECORDED_METRICS = ("roc_auc", "avg_precision", "accuracy", "precision", "recall", "f1")


def _load_scores(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return load_table(spark, data_dir, "model_scores")


def model_leaderboard(
    spark: SparkSession, data_dir: DataLocation, by: str = "avg_precision"
) -> DataFrame:
    """Rank the models, by default on exact average precision, with exact ROC AUC and the metrics at threshold 0.5."""
    return evaluation.leaderboard(
        evaluation.model_metrics(_load_scores(spark, data_dir)), by
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Closely approximate each model's ROC AUC and average precision without sorting, for very large score tables."""
    return evaluation.estimated_ranking_metrics(_load_scores(spark, data_dir))


def threshold_sweep(
    spark: SparkSession,
    data_dir: DataLocation,
    thresholds: Sequence[float] = evaluation.SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute each model's confusion matrix and precision-recall trade-off at each threshold."""
    return evaluation.threshold_sweep(_load_scores(spark, data_dir), thresholds)


def classification_report(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute each model's precision, recall and F1 per class, with accuracy and macro and weighted averages."""
    return evaluation.classification_report(_load_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return every point of each model's exact ROC curve."""
    return evaluation.roc_curve(
        evaluation.operating_points(_load_scores(spark, data_dir))
    )


def precision_recall_curve(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return every point of each model's exact precision-recall curve, with the churn rate as its baseline."""
    return evaluation.precision_recall_curve(
        evaluation.operating_points(_load_scores(spark, data_dir))
    )


def metrics_at_k(
    spark: SparkSession,
    data_dir: DataLocation,
    budgets: Sequence[int] = evaluation.BUDGETS,
) -> DataFrame:
    """Measure how many churners each model captures in its top k users by score, for each contact budget k."""
    return evaluation.metrics_at_k(_load_scores(spark, data_dir), budgets)


def cumulative_gain(
    spark: SparkSession, data_dir: DataLocation, step: int = evaluation.GAIN_STEP
) -> DataFrame:
    """Compute the share of churners captured as the contact list grows, compared with a random baseline."""
    return evaluation.cumulative_gain(_load_scores(spark, data_dir), step)


def pivot_metrics_at_k(
    spark: SparkSession, data_dir: DataLocation, models: Sequence[str] = SERVED_MODELS
) -> DataFrame:
    """Return recall and precision by contact budget, pivoted to one column per model."""
    scores = _load_scores(spark, data_dir).filter(F.col(MODEL_COL).isin(*models))
    return evaluation.pivot_by_model(evaluation.metrics_at_k(scores), models)


def metrics_report_json(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write each model's final metrics as a JSON record.

    The records are written to ``<out_dir>/metrics``, then read back and returned with one row per model and budget.
    """
    path = f"{out_dir or new_scratch_path(spark, 'report')}/metrics"
    reports.write_metrics(
        evaluation.metrics_record(_load_scores(spark, data_dir)), path
    )
    records = reports.read_metrics(spark, path)
    scalar_cols = records.drop(MODEL_COL, "recall_at_k").columns
    exploded_df = records.select(
        MODEL_COL, F.explode("recall_at_k").alias("k", "recall_at_k"), *scalar_cols
    )
    return exploded_df.withColumn("k", F.col("k").cast("long"))


def _results_table(spark: SparkSession, results_dir: str) -> BatchTable:
    # Never compact iterations into a full snapshot, so that any of them can be rerun.
    return BatchTable(
        spark, results_dir, key=(MODEL_COL,), max_changes=None, columns_vary=True
    )


def record_results(
    scores: DataFrame,
    results_dir: str,
    iteration: int,
    metrics: Sequence[str] = RECORDED_METRICS,
) -> None:
    """Upsert the selected ``metrics`` for the models in ``scores`` into the results table.

    Rerunning an iteration overwrites its rows, and a re-evaluated model keeps only its latest result.
    """
    results = evaluation.model_metrics(scores).select(
        MODEL_COL, F.lit(iteration).alias("iteration"), *metrics
    )
    _results_table(scores.sparkSession, results_dir).write(results, iteration)


def recorded_leaderboard(
    spark: SparkSession, results_dir: str, by: str = "roc_auc"
) -> DataFrame:
    """Rank all models in the results table. Metrics that a model's iteration did not record are null."""
    results = _results_table(spark, results_dir).read()
    missing_metrics = {
        name: F.lit(None).cast("double")
        for name in RECORDED_METRICS
        if name not in results.columns
    }
    ranked_df = evaluation.leaderboard(results.withColumns(missing_metrics), by)
    return ranked_df.select(MODEL_COL, "iteration", "position", *RECORDED_METRICS)
