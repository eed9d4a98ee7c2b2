"""Assembly of the per-user feature tables.

Payments and logs are aggregated to one row per user before any join. The aggregates are already partitioned by user,
so later joins shuffle only the narrow label and member tables. The joined table is checkpointed once; the few
population-wide constants are computed from that checkpoint, and all features are column expressions over it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.feature_sets import (
    DEFAULT_VERSION,
    INTERACTION_FEATURES,
    PAYMENT_AND_TENURE_FEATURES,
    TREND_FEATURES,
    USAGE_FEATURES,
    get_feature_names,
)
from lapsewatch.functions.numeric import to_indicator, nan_to_null, null_to_zero
from lapsewatch.operators import activity
from lapsewatch.operators.cleaning import (
    fill_missing,
    nullify_out_of_range,
    parse_dates,
)
from lapsewatch.operators.joins import join_to_population
from lapsewatch.operators.payments import payment_history, payment_history_at_cutoffs
from lapsewatch.operators.quantiles import exact_quantiles
from lapsewatch.operators.reshaping import alias_columns, union_with_tag
from lapsewatch.operators.sampling import sample_fraction_condition
from lapsewatch.runtime import checkpoint
from lapsewatch.schema import (
    CUTOFF,
    SEED,
    TABLE_SCHEMAS,
    USER_COL,
    InputError,
    require_columns,
)

# Self-reported ages outside this range are data entry errors.
VALID_AGE_RANGE = (0, 100)
# A payment counts as recent if it is less than this many days old.
RECENT_PAYMENT_DAYS = 30
# Fraction of each class sampled to compute the usage median.
CALIBRATION_FRACTION = 0.8


@dataclass(frozen=True)
class FeatureConstants:
    """Constants fitted on the labelled population. New users must be scored with the same values.

    ``absent_recency`` is the ``days_since_last_txn`` imputed for users with no payments. ``usage_median`` is the
    threshold between low and high usage, and is None for a feature version without interaction flags.
    """

    absent_recency: int
    usage_median: float | None


def validate_population(labels: DataFrame, members: DataFrame) -> None:
    """Raise ``InputError`` if a label has a null key, or a labelled user has duplicate label or member rows."""
    keys = union_with_tag(
        {"churn_labels": labels.select(USER_COL), "members": members.select(USER_COL)},
        "table",
    )
    counts = keys.groupBy(USER_COL).agg(
        F.count_if(F.col("table") == "churn_labels").alias("labels"),
        F.count_if(F.col("table") == "members").alias("profiles"),
    )
    is_invalid = (
        F.col(USER_COL).isNull() | (F.col("labels") > 1) | (F.col("profiles") > 1)
    )
    invalid_row = (
        counts.filter((F.col("labels") > 0) & is_invalid).orderBy(USER_COL).first()
    )
    if invalid_row is None:
        return
    if invalid_row[USER_COL] is None:
        raise InputError(f"churn_labels has a row with a null {USER_COL}")
    raise InputError(
        f"{'churn_labels' if invalid_row.labels > 1 else 'members'} repeats the labelled user {invalid_row[USER_COL]!r}"
    )


def parse_member_profiles(members: DataFrame) -> DataFrame:
    """Select the member schema's columns and parse the registration date."""
    return parse_dates(
        members.select(TABLE_SCHEMAS["members"].names), "registration_init_time"
    )


def join_history(
    population: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Left join member profiles and payment history to ``population``. An empty gender becomes null."""
    profiles = parse_member_profiles(members).withColumn(
        "gender", F.nullif("gender", F.lit(""))
    )
    return join_to_population(population, profiles, payment_history(payments, cutoff))


def with_history_defaults(users: DataFrame) -> DataFrame:
    """Add ``has_txn_history``, then fill missing payment counts with zero."""
    flagged_users = users.withColumn(
        "has_txn_history", to_indicator(F.col("txn_count").isNotNull())
    )
    return fill_missing(flagged_users, ["txn_count", "cancel_count", "has_cancelled"])


def with_tenure(users: DataFrame, cutoff: date | Column = CUTOFF) -> DataFrame:
    """Add ``days_since_registration``, which is negative for users who signed up after ``cutoff``."""
    return users.withColumn(
        "days_since_registration", F.datediff(F.lit(cutoff), "registration_init_time")
    )


def build_baseline_table(
    population: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Build one wide row per user from the cleaned member profile and the payment history as of ``cutoff``."""
    joined = join_history(population, members, payments, cutoff)
    cleaned = nullify_out_of_range(joined, "bd", *VALID_AGE_RANGE).fillna(
        {"gender": "unknown"}
    )
    return with_tenure(with_history_defaults(cleaned), cutoff)


def _with_global_aggregate(
    df: DataFrame, output_col: str, aggregate: Column, snapshot: str | None
) -> DataFrame:
    """Add ``aggregate`` as a column, computed over the whole table or per ``snapshot`` date if given."""
    if snapshot is None:
        return df.withColumn(output_col, df.agg(aggregate).scalar())
    # Safe to broadcast: the aggregate has one row per requested snapshot date.
    return df.join(
        F.broadcast(df.groupBy(snapshot).agg(aggregate.alias(output_col))), snapshot
    )


def _default_recency(cutoff: date | Column) -> Column:
    """Build an aggregate expression for the maximum days since last payment across users, plus one."""
    return null_to_zero(F.max(F.datediff(F.lit(cutoff), "txn_last_date"))) + 1


def with_payment_features(
    users: DataFrame,
    cutoff: date | Column = CUTOFF,
    absent_recency: int | Column | None = None,
) -> DataFrame:
    """Add the six features derived from a payment history.

    Recency is imputed as ``absent_recency`` for users with no payments. The default is the maximum recency plus one,
    which takes a second pass over ``users``, so pass a materialized DataFrame. ``avg_payment`` is the median amount.
    """
    if absent_recency is None:
        absent_recency = users.agg(_default_recency(cutoff)).scalar()
    recency = F.coalesce(
        F.datediff(F.lit(cutoff), "txn_last_date"), F.lit(absent_recency)
    )
    discount = null_to_zero(F.col("plan_list_price_last")).cast("long") - null_to_zero(
        F.col("actual_amount_paid_last")
    )
    return users.withColumn("days_since_last_txn", recency).withColumns(
        {
            "has_recent_txn": to_indicator(
                F.col("days_since_last_txn") < RECENT_PAYMENT_DAYS
            ),
            "txn_per_day": null_to_zero(
                F.col("txn_count") / (F.col("days_between_first_last_txn") + 1)
            ),
            "avg_payment": null_to_zero(F.col("actual_amount_paid_median")),
            "price_discount": F.greatest(discount, F.lit(0)),
            "plan_consistency": to_indicator(
                F.col("payment_plan_days_last") == F.col("payment_plan_days_median")
            ),
        }
    )


def with_activity_features(
    users: DataFrame,
    totals: DataFrame,
    windows: Sequence[int] = (),
    snapshot: str | None = None,
    fill: bool = True,
) -> DataFrame:
    """Add features derived from activity ``totals``, with zeros for users without logs and for undefined values.

    Recency is measured from the latest log date of any listener, including those not in ``users``. A full outer join
    retains all listeners until that date is computed, which avoids a second scan of the logs. The result depends on a
    checkpoint of the join.

    Zeros are filled in last, so a user without logs has ``days_since_last_log`` 0 but is not recently active. With
    ``fill=False``, undefined values stay null, as do all features of a user without logs.
    """
    join_keys = [snapshot, USER_COL] if snapshot else [USER_COL]
    all_users = checkpoint(
        join_to_population(
            users.withColumn("_wanted", F.lit(True)), totals, on=join_keys, how="full"
        )
    )
    features = _activity_features(F.col("_latest"), windows)
    requested_users = _with_global_aggregate(
        all_users, "_latest", F.max("last_log_date"), snapshot
    ).filter("_wanted")
    if not fill:
        has_logs = F.col("row_count").isNotNull()
        return requested_users.select(
            *users.columns,
            *[F.when(has_logs, value).alias(name) for name, value in features.items()],
        )
    return fill_missing(
        requested_users.withColumns(features).select(*users.columns, *features),
        features,
    )


def build_listener_features(logs: DataFrame, windows: Sequence[int] = ()) -> DataFrame:
    """Build activity features for every user in ``logs``, labelled or not. Undefined values stay null."""
    totals = checkpoint(activity.activity_totals(logs, windows))
    features = _activity_features(totals.agg(F.max("last_log_date")).scalar(), windows)
    return totals.filter(F.col(USER_COL).isNotNull()).select(
        USER_COL, *alias_columns(features)
    )


def _activity_features(
    latest_date: Column, windows: Sequence[int]
) -> dict[str, Column]:
    return activity.usage_features(latest_date) | (
        activity.trend_features(windows) if windows else {}
    )


def usage_median(sample: DataFrame) -> float:
    """Return the exact median of ``total_secs_sum``, or 0 if there are no users."""
    median = exact_quantiles(sample, "total_secs_sum", {"median": 0.5}).first()[
        "median"
    ]
    return 0.0 if median is None else median


def in_calibration(users: DataFrame, seed: int = SEED) -> Column:
    """Return the filter condition for the stratified sample used to compute the usage median."""
    return sample_fraction_condition(users, CALIBRATION_FRACTION, seed)


def with_interaction_flags(users: DataFrame, median: float) -> DataFrame:
    """Add the four flags that combine usage, auto-renewal and recency. Usage at or below ``median`` is low."""
    is_low_usage = F.col("total_secs_sum") <= median
    is_auto_renew = (
        null_to_zero(nan_to_null(F.col("auto_renew_last").try_cast("double"))) >= 0.5
    )
    has_recent_txn = F.col("has_recent_txn") == 1
    return users.withColumns(
        {
            "low_usage_no_autorenew": to_indicator(is_low_usage & ~is_auto_renew),
            "high_usage_autorenew": to_indicator(~is_low_usage & is_auto_renew),
            "recent_activity_recent_txn": to_indicator(
                (F.col("has_recent_activity") == 1) & has_recent_txn
            ),
            "low_usage_no_recent_txn": to_indicator(is_low_usage & ~has_recent_txn),
        }
    )


def build_feature_matrix(
    users: DataFrame, features: Sequence[str], keep: Sequence[str], fill: float = 0
) -> DataFrame:
    """Select ``keep``, then ``features`` in order with nulls and NaNs filled. Raise an error naming missing columns."""
    require_columns(users.columns, [*keep, *features], "the feature table")
    return fill_missing(users.select(*keep, *features), features, fill)


def build_behaviour_features(
    population: DataFrame, payments: DataFrame, logs: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Build each user's payment history, payment features and usage features, none of which need a member profile."""
    history = with_history_defaults(
        join_to_population(population, payment_history(payments, cutoff))
    )
    return with_payment_features(
        with_activity_features(history, activity.activity_totals(logs)), cutoff
    )


def build_feature_table(
    population: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    logs: DataFrame,
    *,
    version: int = DEFAULT_VERSION,
    cutoff: date = CUTOFF,
    constants: FeatureConstants | None = None,
) -> tuple[DataFrame, FeatureConstants]:
    """Return ``population`` with model-ready features appended, and the constants used to compute them.

    If ``constants`` is omitted, they are fitted on the population, which must be labelled. Payments are included up to
    ``cutoff``. Logs are not filtered, because declining usage in the expiry month is the signal; to predict ahead of
    that month, pass them through :func:`~lapsewatch.operators.cleaning.filter_up_to_date` first.
    """
    features = get_feature_names(version)
    windows = activity.WINDOW_DAYS if TREND_FEATURES.keys() & set(features) else ()
    has_interaction_flags = bool(INTERACTION_FEATURES.keys() & set(features))

    baseline = build_baseline_table(population, members, payments, cutoff).drop(
        "city", "bd", "gender", "registered_via"
    )
    users = with_activity_features(
        baseline, activity.activity_totals(logs, windows), windows
    )
    if constants is None:
        constants = FeatureConstants(
            absent_recency=users.agg(_default_recency(cutoff)).first()[0],
            usage_median=(
                usage_median(users.filter(in_calibration(population)))
                if has_interaction_flags
                else None
            ),
        )
    users = with_payment_features(users, cutoff, constants.absent_recency)
    if has_interaction_flags:
        users = with_interaction_flags(users, constants.usage_median)
    return build_feature_matrix(users, features, population.columns), constants


def _explode_by_date(
    population: DataFrame, date_col: str, dates: Sequence[date]
) -> DataFrame:
    return population.select(
        F.explode(F.array(*map(F.lit, sorted(set(dates))))).alias(date_col), "*"
    )


def payment_features_at(
    population: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build point-in-time payment and tenure features for each user and ``cutoff``, excluding later payments."""
    join_keys = ["cutoff", USER_COL]
    cutoff = F.col("cutoff")
    registrations = join_to_population(
        population, parse_member_profiles(members)
    ).select(USER_COL, "registration_init_time")
    joined = join_to_population(
        _explode_by_date(registrations, "cutoff", cutoffs),
        payment_history_at_cutoffs(payments, cutoffs),
        on=join_keys,
    )
    history = checkpoint(with_tenure(with_history_defaults(joined), cutoff))
    users = _with_global_aggregate(
        history, "absent_recency", _default_recency(cutoff), "cutoff"
    )
    return build_feature_matrix(
        with_payment_features(users, cutoff, F.col("absent_recency")),
        PAYMENT_AND_TENURE_FEATURES,
        join_keys,
    )


def usage_features_as_of(
    population: DataFrame, logs: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build point-in-time usage features for each user and ``as_of`` date, excluding later and undated logs."""
    snapshots = _explode_by_date(population.select(USER_COL), "as_of", as_of_dates)
    totals = activity.activity_totals_as_of(logs, as_of_dates)
    return with_activity_features(snapshots, totals, snapshot="as_of").select(
        "as_of", USER_COL, *USAGE_FEATURES
    )
