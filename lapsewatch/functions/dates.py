"""Helpers for dates in YYYYMMDD format."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def parse_yyyymmdd(raw: Column) -> Column:
    """Parse a YYYYMMDD value into a date. Return null unless it has eight digits and is a valid calendar date.

    Uses integer arithmetic, which is several times faster than string parsing and never raises. An out-of-range day
    is detected because it rolls over into the next month.
    """
    date_int = raw.try_cast("int")
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    parsed = F.date_add(
        F.add_months(F.lit(_EPOCH), (year - _EPOCH.year) * 12 + month - 1), day - 1
    )
    is_valid_day = day.between(1, 28) | (F.dayofmonth(parsed) == day)
    return F.when(
        date_int.between(1000_01_01, 9999_12_31) & month.between(1, 12) & is_valid_day,
        parsed,
    )


def to_yyyymmdd(day: date) -> int:
    """Convert ``day`` to a YYYYMMDD integer."""
    return day.year * 10_000 + day.month * 100 + day.day


def first_on_or_after(day: Column, candidates: Sequence[date]) -> Column:
    """Return the earliest date in ``candidates`` on or after ``day``, or null if there is none."""
    return F.coalesce(
        *[
            F.when(day <= F.lit(candidate), F.lit(candidate))
            for candidate in sorted(candidates)
        ]
    )


def explode_on_or_after(day: Column, candidates: Sequence[date]) -> Column:
    """Explode into one row per distinct date in ``candidates`` on or after ``day``."""
    dates = F.array(*[F.lit(candidate) for candidate in sorted(set(candidates))])
    return F.explode(F.filter(dates, lambda candidate: candidate >= day))
