"""Jobs that split, sample and weight labelled users for training. Results are deterministic given the users and seed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import sampling
from lapsewatch.operators.features import CALIBRATION_FRACTION
from lapsewatch.runtime import run_in_parallel
from lapsewatch.schema import LABEL_COL, SEED, USER_COL
from lapsewatch.sources.tables import DataLocation, load_table

# Sample sizes for slow learners and for pilot runs, respectively.
SUBSAMPLE_SIZES = (200_000, 1_000)


def _load_labels(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return load_table(spark, data_dir, "churn_labels").select(USER_COL, LABEL_COL)


def stratified_split(
    spark: SparkSession,
    data_dir: DataLocation,
    holdout: float = sampling.HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled users 80/20 into training and holdout sets, with exact class proportions."""
    return sampling.with_split(_load_labels(spark, data_dir), holdout, seed)


def stratified_fraction(
    spark: SparkSession,
    data_dir: DataLocation,
    fraction: float = CALIBRATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag an exact fraction of each class as ``in_sample``. A fraction of 1 or more flags every user."""
    labels_df = _load_labels(spark, data_dir)
    return labels_df.withColumn(
        "in_sample", sampling.sample_fraction_condition(labels_df, fraction, seed)
    )


def stratified_subsample(
    spark: SparkSession,
    data_dir: DataLocation,
    sizes: Sequence[int] = SUBSAMPLE_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Flag a stratified sample of each given size, preserving class proportions."""
    labels_df = _load_labels(spark, data_dir)
    sample_conditions = run_in_parallel(
        spark,
        *[partial(sampling.in_subsample, labels_df, size, seed) for size in sizes],
    )
    sample_structs = [
        F.struct(
            F.lit(size).alias("sample_size"),
            USER_COL,
            LABEL_COL,
            in_sample.alias("in_sample"),
        )
        for size, in_sample in zip(sizes, sample_conditions, strict=True)
    ]
    return labels_df.select(F.inline(F.array(*sample_structs)))


def class_weights(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the labelled users with two training weights that compensate for class imbalance."""
    labels_df = _load_labels(spark, data_dir)
    class_counts = sampling.class_sizes(labels_df)
    return labels_df.withColumns(
        {
            "balanced_weight": sampling.balanced_weight(class_counts),
            "positive_weight": sampling.positive_weight(class_counts),
        }
    )
