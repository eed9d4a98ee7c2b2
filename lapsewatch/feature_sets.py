"""Model feature names and data types, in the column order used by feature tables and models."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lapsewatch.schema import LABEL_COL, USER_COL, InputError

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

# Payment history and tenure, taken directly from the baseline table.
BASELINE_FEATURES = {
    "txn_count": _LONG,
    "has_txn_history": _INT,
    "auto_renew_last": _INT,
    "payment_plan_days_last": _INT,
    "plan_list_price_last": _INT,
    "actual_amount_paid_last": _INT,
    "cancel_count": _LONG,
    "has_cancelled": _INT,
    "days_since_registration": _INT,
}
# Payment recency, frequency, amount and stability.
PAYMENT_FEATURES = {
    "days_since_last_txn": _INT,
    "has_recent_txn": _INT,
    "txn_per_day": _DOUBLE,
    "avg_payment": _DOUBLE,
    "price_discount": _LONG,
    "plan_consistency": _INT,
}
# Listening volume, completion, recency and regularity.
USAGE_FEATURES = {
    "total_secs_sum": _DOUBLE,
    "total_secs_mean": _DOUBLE,
    "active_days": _LONG,
    "num_100_sum": _LONG,
    "num_unq_sum": _LONG,
    "num_unq_mean": _DOUBLE,
    "completion_rate": _DOUBLE,
    "days_since_last_log": _INT,
    "has_recent_activity": _INT,
    "peak_day_secs": _DOUBLE,
    "activity_cv": _DOUBLE,
}
# Listening activity in a user's first and last 10 and 30 days.
TREND_FEATURES = {
    "completion_ratio": _DOUBLE,
    "avg_secs_per_active_day": _DOUBLE,
    "std_usage": _DOUBLE,
    "secs_first_10d": _DOUBLE,
    "secs_last_10d": _DOUBLE,
    "secs_10d_tail_head_ratio": _DOUBLE,
    "plays_first_10d": _LONG,
    "plays_last_10d": _LONG,
    "plays_10d_tail_head_ratio": _DOUBLE,
    "secs_first_30d": _DOUBLE,
    "secs_last_30d": _DOUBLE,
    "secs_30d_tail_head_ratio": _DOUBLE,
    "plays_first_30d": _LONG,
    "plays_last_30d": _LONG,
    "plays_30d_tail_head_ratio": _DOUBLE,
}
# Interactions between usage, renewal and recency.
INTERACTION_FEATURES = {
    "low_usage_no_autorenew": _INT,
    "high_usage_autorenew": _INT,
    "recent_activity_recent_txn": _INT,
    "low_usage_no_recent_txn": _INT,
}

FEATURE_GROUPS = {
    "baseline": BASELINE_FEATURES,
    "payment": PAYMENT_FEATURES,
    "usage": USAGE_FEATURES,
    "trend": TREND_FEATURES,
    "interaction": INTERACTION_FEATURES,
}
_FEATURE_TYPES = {
    name: dtype for group in FEATURE_GROUPS.values() for name, dtype in group.items()
}

PAYMENT_AND_TENURE_FEATURES = (*BASELINE_FEATURES, *PAYMENT_FEATURES)

# Version 1 features dropped in version 2, mapped to their replacements.
REPLACED_IN_V2 = {"completion_rate": "completion_ratio"}
FEATURES_BY_VERSION = {
    1: (*PAYMENT_AND_TENURE_FEATURES, *USAGE_FEATURES),
    2: tuple(name for name in _FEATURE_TYPES if name not in REPLACED_IN_V2),
}
DEFAULT_VERSION = 1

# Groups used to aggregate feature importance.
FEATURES_BY_SOURCE = {
    "baseline": (*BASELINE_FEATURES,),
    "txn-new": (*PAYMENT_FEATURES,),
    "logs": (*USAGE_FEATURES, *TREND_FEATURES),
    "interactions": (*INTERACTION_FEATURES,),
}


def get_feature_names(version: int) -> tuple[str, ...]:
    """Return the feature names for ``version``. If it is unknown, raise ``InputError`` listing the valid versions."""
    if version not in FEATURES_BY_VERSION:
        raise InputError(
            f"unknown feature version {version}; available versions: {', '.join(map(str, FEATURES_BY_VERSION))}"
        )
    return FEATURES_BY_VERSION[version]


def feature_table_schema(version: int) -> StructType:
    """Return the schema of a stored feature table: user key, label and features."""
    types = {USER_COL: StringType(), LABEL_COL: _INT} | {
        name: _FEATURE_TYPES[name] for name in get_feature_names(version)
    }
    return StructType([StructField(name, dtype) for name, dtype in types.items()])
