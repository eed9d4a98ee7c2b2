"""Input table schemas and column names shared across the library."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

USER_COL = "msno"
LABEL_COL = "is_churn"
MODEL_COL = "model"
SCORE_COL = "score"

# Last payment date (inclusive) that features may use. Later payments would leak the label.
CUTOFF = date(2017, 2, 28)
# Random seed for all sampling and model training.
SEED = 42
# Scores at or above this threshold predict churn.
DECISION_THRESHOLD = 0.5

# Play counts bucketed by the percentage of the song played. Each play falls in exactly one bucket.
PLAY_COLUMNS = ("num_25", "num_50", "num_75", "num_985", "num_100")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "churn_labels": _build_schema(msno=StringType(), is_churn=IntegerType()),
    "members": _build_schema(
        msno=StringType(),
        city=IntegerType(),
        bd=IntegerType(),
        gender=StringType(),
        registered_via=IntegerType(),
        registration_init_time=IntegerType(),
    ),
    "payments": _build_schema(
        seq=LongType(),
        msno=StringType(),
        payment_method_id=IntegerType(),
        payment_plan_days=IntegerType(),
        plan_list_price=IntegerType(),
        actual_amount_paid=IntegerType(),
        is_auto_renew=IntegerType(),
        transaction_date=IntegerType(),
        membership_expire_date=IntegerType(),
        is_cancel=IntegerType(),
    ),
    "user_logs": _build_schema(
        msno=StringType(),
        log_date=IntegerType(),
        **dict.fromkeys(PLAY_COLUMNS, IntegerType()),
        num_unq=IntegerType(),
        total_secs=DoubleType(),
    ),
    "model_scores": _build_schema(
        model=StringType(),
        msno=StringType(),
        is_churn=IntegerType(),
        score=DoubleType(),
    ),
    "payment_exports": _build_schema(file_name=StringType(), body=StringType()),
}

# Source tables for feature engineering.
RAW_TABLES = ("churn_labels", "members", "payments", "user_logs")

# Tables with free-text columns, which may contain multi-line values in CSV.
FREE_TEXT_TABLES = ("members", "payment_exports")

# Columns that store dates as YYYYMMDD integers.
DATE_COLUMNS = {
    "members": ("registration_init_time",),
    "payments": ("transaction_date", "membership_expire_date"),
    "user_logs": ("log_date",),
}


class InputError(ValueError):
    """Raised when an argument or input table is invalid. The message identifies the input and the reason."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], table_name: str
) -> None:
    """Raise :class:`InputError` listing all required columns missing from the table, if any."""
    available = set(actual_columns)
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise InputError(f"{table_name} lacks the columns: {', '.join(missing)}")
