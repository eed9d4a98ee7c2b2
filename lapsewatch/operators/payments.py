"""Payment history per user.

Every summary starts with a map-side partial aggregation, so a hot key, such as a shared account with a third of all
payments, is reduced to a few rows before the shuffle. Joins happen only after this step.

A column's "last" value is its non-null value with the greatest ``seq``: last in the source file, not by date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import explode_on_or_after, first_on_or_after
from lapsewatch.functions.numeric import to_indicator, last_value, sum_or_zero
from lapsewatch.operators.cleaning import filter_up_to_date, parse_dates
from lapsewatch.operators.reshaping import alias_columns
from lapsewatch.schema import CUTOFF, DATE_COLUMNS, USER_COL

# Maps each payment column to the output column for its last value.
LAST_VALUE_COLUMNS = {
    "is_auto_renew": "auto_renew_last",
    "payment_plan_days": "payment_plan_days_last",
    "plan_list_price": "plan_list_price_last",
    "actual_amount_paid": "actual_amount_paid_last",
}
# Maps each payment column to the output column for its median.
MEDIAN_COLUMNS = {
    "payment_plan_days": "payment_plan_days_median",
    "actual_amount_paid": "actual_amount_paid_median",
}


def payments_up_to(payments: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Keep payments with a non-null user key dated on or before ``cutoff``, including cancellations and duplicates."""
    return filter_up_to_date(
        payments.filter(F.col(USER_COL).isNotNull()), "transaction_date", cutoff
    )


def payment_history(payments: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Aggregate payments up to ``cutoff`` per user: count, date span, cancellations, last values and exact medians.

    ``has_cancelled`` is null if ``is_cancel`` is null for all of the user's payments.
    """
    eligible_payments = payments_up_to(payments, cutoff)
    if eligible_payments.isStreaming:
        # Streaming allows only one aggregation. Like the batch path, its median state is a count per distinct value.
        medians = {
            median_col: F.median(source_col)
            for source_col, median_col in MEDIAN_COLUMNS.items()
        }
        return _with_transaction_span(
            eligible_payments.groupBy(USER_COL).agg(
                *alias_columns(_payment_history_aggregates() | medians)
            )
        )
    return _merge_partial_histories(
        _aggregate_partial_history(eligible_payments, [USER_COL]), [USER_COL]
    )


def payment_history_at_cutoffs(
    payments: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute :func:`payment_history` for each ``cutoff`` in a single pass over the payments.

    Each payment is aggregated once, under the first cutoff that includes it. Only the partial aggregates are
    replicated for later cutoffs.
    """
    keys = ["cutoff", USER_COL]
    first_cutoff = first_on_or_after(F.col("transaction_date"), cutoffs)
    partial_histories = _aggregate_partial_history(
        payments_up_to(payments, max(cutoffs)).withColumn("cutoff", first_cutoff), keys
    )
    return _merge_partial_histories(
        partial_histories.withColumn(
            "cutoff", explode_on_or_after(F.col("cutoff"), cutoffs)
        ),
        keys,
    )


def _payment_history_aggregates() -> dict[str, Column]:
    return {
        "txn_count": F.count("*"),
        "txn_last_date": F.max("transaction_date"),
        "txn_first_date": F.min("transaction_date"),
        "cancel_count": sum_or_zero("is_cancel"),
        "has_cancelled": F.max("is_cancel"),
        **{
            last_col: last_value(F.col(source_col), F.col("seq"))
            for source_col, last_col in LAST_VALUE_COLUMNS.items()
        },
    }


def _aggregate_partial_history(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate payments by ``keys``, plan length and amount paid."""
    last_seqs = {
        f"{last_col}_seq": F.max(F.when(F.col(source_col).isNotNull(), F.col("seq")))
        for source_col, last_col in LAST_VALUE_COLUMNS.items()
    }
    return payments.groupBy(*keys, *MEDIAN_COLUMNS).agg(
        *alias_columns(_payment_history_aggregates() | last_seqs)
    )


def _merge_partial_histories(
    partial_histories: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for source_col, median_col in MEDIAN_COLUMNS.items():
        partial_histories = partial_histories.withColumn(
            median_col, _median_candidate(source_col, "txn_count", keys)
        )
    history = partial_histories.groupBy(*keys).agg(
        F.sum("txn_count").alias("txn_count"),
        F.max("txn_last_date").alias("txn_last_date"),
        F.min("txn_first_date").alias("txn_first_date"),
        F.sum("cancel_count").alias("cancel_count"),
        F.max("has_cancelled").alias("has_cancelled"),
        *[
            F.max_by(last_col, f"{last_col}_seq").alias(last_col)
            for last_col in LAST_VALUE_COLUMNS.values()
        ],
        *[
            F.avg(median_col).alias(median_col)
            for median_col in MEDIAN_COLUMNS.values()
        ],
    )
    return _with_transaction_span(history)


def _median_candidate(value_col: str, count_col: str, keys: Sequence[str]) -> Column:
    """Return ``value_col`` on the one or two rows holding a user's middle payments, else null. Their mean is the median.

    The window runs over pre-aggregated rows, so its size depends on the user's distinct prices, not the payment count.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col))
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_weight = F.sum(weight).over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum(weight).over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return F.when(
        (2 * cumulative_weight - total_weight).between(0, 2 * weight), F.col(value_col)
    )


def _with_transaction_span(history: DataFrame) -> DataFrame:
    return history.withColumn(
        "days_between_first_last_txn", F.datediff("txn_last_date", "txn_first_date")
    )


def latest_expiry(payments: DataFrame) -> DataFrame:
    """Return each paying user's latest valid expiry date as ``cutoff_date``, or null if they have none."""
    parsed_payments = parse_dates(
        payments.filter(F.col(USER_COL).isNotNull()), "membership_expire_date"
    )
    return parsed_payments.groupBy(USER_COL).agg(
        F.max("membership_expire_date").alias("cutoff_date")
    )


def lifetime_history(payments: DataFrame) -> DataFrame:
    """Aggregate all payments to one row per paying user, without a cutoff.

    Cancellation and auto-renewal counts cover every payment. Plan, price and recency use only valid (non-cancellation)
    payments, and are null for a user who has none. Recency is the days from the last valid payment to the latest
    expiry on record. Here "last" is by date, with undated payments sorted first and ties broken by the highest ``seq``.
    """
    is_valid = F.col("is_cancel") == 0
    parsed_payments = parse_dates(
        payments.filter(F.col(USER_COL).isNotNull()), *DATE_COLUMNS["payments"]
    )
    plan_totals = parsed_payments.groupBy(
        USER_COL, F.when(is_valid, F.col("payment_plan_days")).alias("plan_days")
    ).agg(
        F.count("*").alias("payments"),
        F.sum(F.when(is_valid, 1)).alias("valid_payments"),
        sum_or_zero("is_cancel").alias("cancellations"),
        sum_or_zero("is_auto_renew").alias("renewals"),
        F.max("membership_expire_date").alias("expiry"),
        F.max(F.when(is_valid, F.struct("transaction_date", "seq"))).alias("latest"),
        F.sum(F.when(is_valid, F.col("plan_list_price"))).alias("price_sum"),
        F.count(F.when(is_valid, F.col("plan_list_price"))).alias("price_count"),
    )
    return (
        plan_totals.withColumn(
            "middle", _median_candidate("plan_days", "payments", [USER_COL])
        )
        .groupBy(USER_COL)
        .agg(
            F.sum("payments").alias("txn_count"),
            F.sum("valid_payments").alias("valid_txn_count"),
            F.datediff(F.max("expiry"), F.max("latest.transaction_date")).alias(
                "txn_recency_days"
            ),
            F.sum("cancellations").alias("cancel_count"),
            to_indicator(F.sum("cancellations") > 0).alias("has_cancelled"),
            (F.sum("cancellations") / F.sum("payments")).alias("cancel_ratio"),
            F.sum("renewals").alias("auto_renew_count"),
            to_indicator(F.sum("renewals") > 0).alias("has_auto_renew"),
            F.avg("middle").alias("plan_days_median"),
            last_value(F.col("plan_days"), F.col("latest")).alias("last_plan_days"),
            F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias(
                "avg_plan_price"
            ),
        )
    )


def find_stale_last_values(payments: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return one row per user and column whose last value in file order differs from its last value by date.

    ``days_stale`` is how many days older the row used by the features is than the latest row by date.
    """
    last_value_aggs, comparisons = [], []
    for source_col in LAST_VALUE_COLUMNS:
        value = F.col(source_col).alias("value")
        is_not_null = F.col(source_col).isNotNull()
        last_value_aggs += [
            F.max(
                F.when(is_not_null, F.struct("seq", "transaction_date", value))
            ).alias(f"{source_col}_by_seq"),
            F.max(
                F.when(is_not_null, F.struct("transaction_date", "seq", value))
            ).alias(f"{source_col}_by_date"),
        ]
        last_by_seq = F.col(f"{source_col}_by_seq")
        last_by_date = F.col(f"{source_col}_by_date")
        comparison = {
            "column_name": F.lit(source_col),
            "value_by_seq": last_by_seq["value"],
            "value_by_date": last_by_date["value"],
            "days_stale": F.datediff(
                last_by_date["transaction_date"], last_by_seq["transaction_date"]
            ),
        }
        comparisons.append(F.struct(*alias_columns(comparison)))
    last_values = (
        payments_up_to(payments, cutoff).groupBy(USER_COL).agg(*last_value_aggs)
    )
    return last_values.select(USER_COL, F.inline(F.array(*comparisons))).filter(
        F.col("value_by_seq") != F.col("value_by_date")
    )
