"""Test that stratified samples have exact sizes and depend only on the users, labels and seed."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.operators import sampling
from lapsewatch.schema import InputError
from tests.samples import TEN_SCORE_ROWS, create_df


def labels(spark, num_retained: int, num_churned: int, partitions: int = 3):
    users_df = spark.range(num_retained + num_churned, numPartitions=partitions)
    return users_df.select(
        F.col("id").alias("msno"),
        (F.col("id") >= num_retained).cast("int").alias("is_churn"),
    )


def collect_sampled_rows(users_df, condition) -> set[tuple]:
    return set(map(tuple, users_df.filter(condition).collect()))


def count_per_class(users_df, condition) -> tuple[int, int]:
    counts = Counter(
        dict(users_df.filter(condition).groupBy("is_churn").count().collect())
    )
    return counts[0], counts[1]


@given(
    stayed=st.integers(0, 10**12),
    churned=st.integers(1, 10**12),
    part=st.fractions(0, 1),
)
def test_quotas_sum_to_sample_size_and_are_proportional(stayed, churned, part):
    class_sizes = {0: stayed, 1: churned}
    num_users = stayed + churned
    sample_size = int(part * num_users)
    quotas = sampling.allocate_proportionally(sample_size, class_sizes)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[label] * num_users - sample_size * size) < num_users
        for label, size in class_sizes.items()
    )


@pytest.mark.parametrize(
    "sizes, holdout",
    [
        ((91_003, 9_000), (18_201, 1_800)),
        ((7, 7), (2, 1)),
        ((1, 0), (1, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_holdout_has_exact_class_sizes(spark, sizes, holdout):
    users_df = sampling.with_split(labels(spark, *sizes))
    assert count_per_class(users_df, F.col("split") == "holdout") == holdout
    assert users_df.filter(F.col("split") == "train").count() == sum(sizes) - sum(
        holdout
    )


def test_fraction_is_interpreted_as_exact_decimal(spark):
    users_df = labels(spark, 100, 0)
    assert count_per_class(users_df, sampling.holdout_condition(users_df, 0.07)) == (
        7,
        0,
    )
    assert count_per_class(
        users_df, sampling.sample_fraction_condition(users_df, 0.29)
    ) == (29, 0)


@pytest.mark.parametrize(
    "fraction, expected", [(0.8, (8, 1)), (1, (11, 1)), (2.5, (11, 1))]
)
def test_fractional_sample_rounds_down_but_includes_every_class(
    spark, fraction, expected
):
    users_df = labels(spark, 11, 1)
    assert (
        count_per_class(
            users_df, sampling.sample_fraction_condition(users_df, fraction)
        )
        == expected
    )


@pytest.mark.parametrize(
    "size, expected", [(0, (0, 0)), (100, (91, 9)), (5_000, (910, 90))]
)
def test_subsample_has_requested_size(spark, size, expected):
    users_df = labels(spark, 910, 90)
    assert count_per_class(users_df, sampling.in_subsample(users_df, size)) == expected


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    users_df = labels(spark, 4_000, 400, partitions=1)
    shuffled_df = labels(spark, 4_000, 400, partitions=16).repartition(5)
    holdout = collect_sampled_rows(users_df, sampling.holdout_condition(users_df, 0.2))
    assert (
        collect_sampled_rows(shuffled_df, sampling.holdout_condition(shuffled_df, 0.2))
        == holdout
    )

    reseeded_holdout = collect_sampled_rows(
        users_df, sampling.holdout_condition(users_df, 0.2, seed=43)
    )
    assert len(reseeded_holdout) == len(holdout)
    assert len(reseeded_holdout & holdout) == pytest.approx(
        0.2 * len(holdout), rel=0.25
    )
    assert sum(key < 2_200 for key, _ in holdout) == pytest.approx(
        len(holdout) / 2, rel=0.1
    )


def test_calibration_sample_has_minimal_overlap_with_holdout(spark):
    users_df = labels(spark, 913, 87)
    assert (
        len(
            collect_sampled_rows(
                users_df,
                sampling.sample_fraction_condition(users_df, 0.8)
                & sampling.holdout_condition(users_df, 0.2),
            )
        )
        <= 2
    )


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ([("a", 0)] * 5, "not unique"),
        ([("a", 0), ("b", 2)], "0 or 1"),
        ([("a", 0), (None, 1)], "needs a msno"),
    ],
)
def test_split_rejects_duplicate_keys_null_keys_and_invalid_labels(
    spark, rows, complaint
):
    with pytest.raises(InputError, match=complaint):
        sampling.with_split(create_df(spark, rows, "churn_labels"))


def test_class_weights_balance_classes(spark):
    users_df = create_df(spark, TEN_SCORE_ROWS, "model_scores")
    sizes = sampling.class_sizes(users_df)
    weights_df = users_df.select(
        "is_churn", sampling.balanced_weight(sizes), sampling.positive_weight(sizes)
    ).distinct()
    assert sorted(weights_df.collect()) == [(0, 10 / 12, 1.0), (1, 1.25, 1.5)]
