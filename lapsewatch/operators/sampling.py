"""Exact-size stratified sampling and class weights.

Each user's key is hashed with the seed, and a sample takes the lowest hashes in each class. The hash threshold is
found from histograms of hash prefixes, so users are never sorted or shuffled. A sample is then just a filter
condition on key and label: it is deterministic for any table of the same users, regardless of row order or task
retries.

All samples with the same seed use the same hashes. The 80% calibration sample therefore matches the training set to
within one user per class, and constants calibrated on it do not leak information about the holdout.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.schema import LABEL_COL, SEED, USER_COL, InputError

SPLIT_COL = "split"
TRAIN = "train"
STOPPING = "stopping"
HOLDOUT = "holdout"
HOLDOUT_FRACTION = 0.2

_CLASS_LABELS = (0, 1)
_HASH_DIGITS = 32
# With three hex digits, a histogram has at most 4,096 buckets per class, and a trillion users take four passes.
_DIGITS_PER_PASS = 3
_HEX_UPPER_BOUND = "g"

ClassCounts = Mapping[int, int]


def stratified_sample_condition(
    users: DataFrame, get_quotas: Callable[[ClassCounts], ClassCounts], seed: int = SEED
) -> Column:
    """Return a condition that selects exactly ``get_quotas(class sizes)`` users from each class."""
    user_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(USER_COL).cast("string")))
    histograms = _hash_prefix_histograms(users, user_hash, _DIGITS_PER_PASS)
    remaining_quotas = dict(
        get_quotas(
            {label: sum(buckets.values()) for label, buckets in histograms.items()}
        )
    )
    thresholds = dict.fromkeys(_CLASS_LABELS, "")

    while histograms:
        boundary_prefixes = {}
        for label, buckets in histograms.items():
            for prefix, count in sorted(buckets.items()):
                if count > remaining_quotas[label]:
                    if remaining_quotas[label]:
                        boundary_prefixes[label] = prefix
                    break
                remaining_quotas[label] -= count
                thresholds[label] = prefix + _HEX_UPPER_BOUND
        histograms = (
            _refine_hash_histograms(users, user_hash, boundary_prefixes)
            if boundary_prefixes
            else {}
        )
    return user_hash < _value_for_class(thresholds)


def _refine_hash_histograms(
    users: DataFrame, user_hash: Column, prefixes: Mapping[int, str]
) -> dict[int, dict[str, int]]:
    """Split each class's boundary bucket, which exceeds the remaining quota, using longer hash prefixes."""
    prefix_len = max(map(len, prefixes.values()))
    if prefix_len >= _HASH_DIGITS:
        raise InputError(
            f"cannot draw an exact sample, because {USER_COL} is not unique"
        )
    return _hash_prefix_histograms(
        users.filter(user_hash.startswith(_value_for_class(prefixes))),
        user_hash,
        prefix_len + _DIGITS_PER_PASS,
    )


def _hash_prefix_histograms(
    users: DataFrame, user_hash: Column, prefix_len: int
) -> dict[int, dict[str, int]]:
    histograms = defaultdict(dict)
    for label, prefix, count in (
        users.groupBy(_valid_label(), F.substring(user_hash, 1, prefix_len))
        .count()
        .collect()
    ):
        if label is None or prefix is None:
            raise InputError(
                f"every user needs a {USER_COL}, and an {LABEL_COL} of 0 or 1"
            )
        histograms[label][prefix] = count
    return histograms


def _valid_label() -> Column:
    """Return the label if it is 0 or 1, else null. Grouping by it yields at most three groups, even on bad data."""
    return F.when(F.col(LABEL_COL).isin(*_CLASS_LABELS), F.col(LABEL_COL).cast("int"))


def _value_for_class(values_by_label: Mapping[int, object]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(LABEL_COL) == label, value)
            for label, value in values_by_label.items()
        ]
    )


def allocate_proportionally(sample_size: int, sizes: ClassCounts) -> dict[int, int]:
    """Allocate ``sample_size`` in proportion to class sizes, using the largest remainder method. Ties go to class 0."""
    total = sum(sizes.values())
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert ``fraction`` to its exact decimal value, capped at 1. As a float, 0.07 of 100 users rounds up to 8."""
    if fraction < 0:
        raise InputError(f"a sampling fraction cannot be negative: {fraction}")
    return min(Fraction(str(fraction)), Fraction(1))


def holdout_condition(users: DataFrame, fraction: float, seed: int = SEED) -> Column:
    """Return a condition that selects a stratified holdout of ``fraction`` of the users, rounded up."""

    def get_train_quotas(sizes: ClassCounts) -> ClassCounts:
        holdout_sizes = allocate_proportionally(
            math.ceil(_to_exact_fraction(fraction) * sum(sizes.values())), sizes
        )
        return {label: size - holdout_sizes[label] for label, size in sizes.items()}

    return ~stratified_sample_condition(users, get_train_quotas, seed)


def sample_fraction_condition(
    users: DataFrame, fraction: float, seed: int = SEED
) -> Column:
    """Return a condition that selects ``fraction`` of each class, rounded down, with at least one user per class."""
    exact_fraction = _to_exact_fraction(fraction)
    return stratified_sample_condition(
        users,
        lambda sizes: {
            label: max(1, math.floor(exact_fraction * size))
            for label, size in sizes.items()
        },
        seed,
    )


def in_subsample(users: DataFrame, size: int, seed: int = SEED) -> Column:
    """Return a condition that selects a stratified sample of ``size`` users, or all users if there are fewer."""
    if size < 0:
        raise InputError(f"a sample size cannot be negative: {size}")
    return stratified_sample_condition(
        users,
        lambda sizes: allocate_proportionally(min(size, sum(sizes.values())), sizes),
        seed,
    )


def with_split(
    users: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: ``holdout`` for a stratified ``fraction`` of the users, and ``train`` for the rest."""
    return users.withColumn(
        SPLIT_COL,
        F.when(holdout_condition(users, fraction, seed), HOLDOUT).otherwise(TRAIN),
    )


def class_sizes(users: DataFrame) -> dict[int, int]:
    """Count the retained (0) and churned (1) users."""
    sizes = dict(users.groupBy(_valid_label()).count().collect())
    if None in sizes:
        raise InputError(f"every user needs an {LABEL_COL} of 0 or 1")
    return {label: sizes.get(label, 0) for label in _CLASS_LABELS}


def balanced_weight(sizes: ClassCounts) -> Column:
    """Return sample weights that sum to the user count, with each class contributing half."""
    return _value_for_class(
        {
            label: sum(sizes.values()) / (2 * max(1, size))
            for label, size in sizes.items()
        }
    )


def positive_weight(sizes: ClassCounts) -> Column:
    """Return sample weights that balance the classes: 1 for retained users, the retained-to-churned ratio for churners."""
    return _value_for_class({0: 1.0, 1: sizes[0] / max(1, sizes[1])})
