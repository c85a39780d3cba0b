"""Exact money helpers and calendar expressions."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailstar.functions.dates import calendar_columns, month_start, months_between_starts
from retailstar.functions.money import line_cents, money_from_cents, rounded_ratio


@pytest.mark.parametrize(
    "num, den, scale, want",
    [
        (1, 8, 100, D("0.13")),        # 0.125 rounds away from zero
        (-1, 8, 100, D("-0.13")),
        (1, -8, 100, D("-0.13")),
        (-1, -8, 100, D("0.13")),
        (10000, 20001, 1, D("0.00")),  # 100.00 over 20,001 lines
        (5, 1, 1, D("0.05")),
        (1, 3, 10000, D("33.33")),
        (2, 3, 10000, D("66.67")),
        (0, 7, 100, D("0.00")),
        (7, 0, 100, None),
        (None, 7, 100, None),
        (7, None, 100, None),
    ],
)
def test_rounded_ratio(spark, num, den, scale, want):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    got = df.select(rounded_ratio("n", "d", scale).alias("r")).first().r
    assert got == want


def test_rounding_acts_on_the_exact_quotient(spark):
    # 0.0049999... must not round up through an intermediate 6-place result.
    df = spark.createDataFrame([(49_999_999, 10_000_000_000)], "n bigint, d bigint")
    assert df.select(rounded_ratio("n", "d", 100).alias("r")).first().r == D("0.00")


def test_cents_round_trip_and_large_sums(spark):
    df = spark.createDataFrame(
        [(3, D("19.99")), (-2, D("5.05")), (0, D("7.00")), (99999, D("99999999.99"))],
        "quantity int, unit_price decimal(12,2)",
    )
    total = df.agg(money_from_cents(F.sum(line_cents())).alias("t")).first().t
    assert total == D("59.97") - D("10.10") + 99999 * D("99999999.99")


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2023, 1, 1),)], "d date")
    cols = calendar_columns("d")
    rows = df.select(
        month_start("d").alias("m"),
        months_between_starts(F.lit(dt.date(2024, 3, 1)), month_start("d")).alias("p"),
        *[cols[k].alias(k) for k in ("day_of_week", "day_name", "is_weekend", "month_name", "quarter")],
    ).collect()
    assert tuple(rows[0]) == (dt.date(2024, 2, 1), 1, 4, "Thursday", False, "February", 1)
    assert tuple(rows[1]) == (dt.date(2023, 1, 1), 14, 7, "Sunday", True, "January", 1)


def _exact_round(num, den, scale):
    from fractions import Fraction

    q = Fraction(num * scale, den)
    whole = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    cents = whole if q >= 0 else -whole
    return D(cents) / 100


def test_rounded_ratio_matches_exact_arithmetic(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(
        st.tuples(
            st.integers(-10**15, 10**15),
            st.integers(-10**12, 10**12).filter(lambda d: d != 0),
            st.sampled_from([1, 100, 10000]),
        ),
        min_size=50,
        max_size=200,
    )

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "n bigint, d bigint, s int")
        got = [
            r.r for r in df.select(
                F.when(F.col("s") == 1, rounded_ratio("n", "d", 1))
                .when(F.col("s") == 100, rounded_ratio("n", "d", 100))
                .otherwise(rounded_ratio("n", "d", 10000)).alias("r")
            ).collect()
        ]
        assert got == [_exact_round(n, d, s) for n, d, s in rows]

    check()
