"""Tests for date parsing, type casting, null filling and the numeric helpers."""

import statistics
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_yyyymmdd
from lapsewatch.functions.numeric import (
    round_half_even,
    smoothed_ratio,
    between_group_sum_of_squares,
)
from lapsewatch.operators.cleaning import (
    cast_columns,
    filter_up_to_date,
    fill_missing,
    nullify_out_of_range,
    parse_dates,
)
from lapsewatch.sources.tables import load_table
from tests.samples import INT_MAX, INT_MIN, NAN, create_df


def parse_date_int(value: int) -> date | None:
    try:
        return (
            date(value // 10_000, value // 100 % 100, value % 100)
            if len(str(value)) == 8
            else None
        )
    except ValueError:
        return None


def test_parse_yyyymmdd_matches_python_dates(spark):
    years = (999, 1000, 1582, 1900, 2000, 2016, 2017, 9999, 10_000)
    values = [year * 10_000 + mmdd for year in years for mmdd in range(1_400)] + [
        0,
        -1,
        -2017031,
        INT_MAX,
        INT_MIN,
    ]
    parsed_df = create_df(spark, [(value,) for value in values], "raw INT").select(
        "raw", parse_yyyymmdd(F.col("raw"))
    )
    assert dict(parsed_df.collect()) == {
        value: parse_date_int(value) for value in values
    }


def test_parse_dates_accepts_any_column_type(spark):
    rows = [
        ("20170301", 20170301.0, 20170301, date(2017, 3, 1)),
        ("n/a", NAN, 2**40, None),
    ]
    parsed_df = parse_dates(
        create_df(spark, rows, "a STRING, b DOUBLE, c BIGINT, d DATE"),
        "a",
        "b",
        "c",
        "d",
    )
    assert parsed_df.collect() == [(date(2017, 3, 1),) * 4, (None,) * 4]


def test_cutoff_filter_is_inclusive_and_drops_invalid_dates(spark):
    df = create_df(
        spark, [(20170228,), (20170301,), (20160231,), (0,), (None,)], "day INT"
    )
    assert filter_up_to_date(df, "day", date(2017, 2, 28)).collect() == [
        (date(2017, 2, 28),)
    ]


def test_cutoff_filter_is_pushed_down_to_parquet_scan(spark, small_dir, capsys):
    filter_up_to_date(
        load_table(spark, small_dir, "payments"), "transaction_date", date(2017, 2, 28)
    ).explain("formatted")
    assert "LessThanOrEqual(transaction_date,20170228)" in capsys.readouterr().out


def test_cast_nullifies_invalid_values_and_reports_their_columns(spark):
    df = create_df(
        spark,
        [(32_767, 20170301), (32_768, 20170231), (None, None)],
        "days INT, paid INT",
    )
    cast_df = cast_columns(df, {"paid": "date", "days": "smallint"})
    assert cast_df.collect() == [
        (32_767, date(2017, 3, 1), None),
        (None, None, "days,paid"),
        (None, None, None),
    ]


@pytest.mark.parametrize("kind, value", [("tinyint", 128), ("date", 20170231)])
def test_strict_cast_raises_on_invalid_value(spark, kind, value):
    assert cast_columns(
        create_df(spark, [(None,)], "x INT"), {"x": kind}, strict=True
    ).collect() == [(None, None)]
    with pytest.raises(
        SparkRuntimeException, match=f"x is not a valid {kind}: {value}"
    ):
        cast_columns(
            create_df(spark, [(value,)], "x INT"), {"x": kind}, strict=True
        ).collect()


def test_out_of_range_values_become_null_without_dropping_rows(spark):
    ages_df = nullify_out_of_range(
        create_df(spark, [(-3,), (0,), (100,), (101,)], "bd INT"), "bd", 0, 100
    )
    assert [age for (age,) in ages_df.collect()] == [None, 0, 100, None]


def test_fill_missing_replaces_nan_and_preserves_types(spark):
    df = create_df(spark, [(None, NAN, None)], "a INT, b DOUBLE, untouched INT")
    filled_df = fill_missing(df, ["a", "b"])
    assert filled_df.dtypes == df.dtypes
    assert filled_df.collect() == [(0, 0.0, None)]


def test_capped_ratio_is_null_when_undefined(spark):
    df = create_df(
        spark,
        [(9.0, 0.0), (None, 1.0), (NAN, 1.0), (1.0, -1e-6), (-2.0, 1.0)],
        "a DOUBLE, b DOUBLE",
    )
    ratios = [
        ratio
        for (ratio,) in df.select(
            smoothed_ratio(F.col("a"), F.col("b"), cap=50.0)
        ).collect()
    ]
    assert ratios == [50.0, None, None, None, pytest.approx(-2.0, rel=1e-5)]


def test_halves_round_to_even(spark):
    df = create_df(spark, [(0.125,), (0.375,), (-0.125,)], "x DOUBLE")
    assert df.select(round_half_even(F.col("x"), 2)).collect() == [
        (0.12,),
        (0.38,),
        (-0.12,),
    ]


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_between_group_sum_of_squares_is_numerically_stable(spark, offset):
    groups = [
        (3, offset + 0.25),
        (1, offset + 1.5),
        (7, offset - 0.5),
        (2, offset + 0.25),
        (0, None),
    ]
    values = [mean for count, mean in groups for _ in range(count)]
    group_stats_df = create_df(spark, groups, "n BIGINT, mean DOUBLE").repartition(3)
    (sum_of_squares,) = group_stats_df.agg(
        between_group_sum_of_squares(F.col("n"), F.col("mean"))
    ).first()
    assert sum_of_squares == pytest.approx(
        statistics.pvariance(values) * len(values), rel=1e-5
    )
