"""Rounding helpers against Python's Decimal, on generated values including ties."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantwatch.functions import half_up_ratio_decimal, mean_of_hundredths


def _half_up(x: Decimal, places: str = "0.01") -> Decimal:
    return x.quantize(Decimal(places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_ratio_decimal_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "num bigint, den bigint")
    got = [r[0] for r in df.select(half_up_ratio_decimal("num", "den")).collect()]
    want = [_half_up(Decimal(n) * 100 / Decimal(d)) for n, d in pairs]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-10**7, 10**7), min_size=1, max_size=30))
def test_mean_of_hundredths_is_exact_half_up(spark, cents):
    df = spark.createDataFrame([(c / 100,) for c in cents], "v double")
    got = df.agg(mean_of_hundredths("v")).first()[0]
    exact = Decimal(sum(cents)) / Decimal(len(cents)) / 100
    assert Decimal(str(got)) == _half_up(exact)


def test_known_ties(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (-1, 8), (0, 5)], "num bigint, den bigint")
    got = [str(r[0]) for r in df.select(half_up_ratio_decimal("num", "den")).collect()]
    assert got == ["14.38", "12.50", "-12.50", "0.00"]
    means = spark.createDataFrame([(1.0,), (1.01,)], "v double").agg(mean_of_hundredths("v"))
    assert means.first()[0] == 1.01
    empty = spark.createDataFrame([(None,)], "v double").agg(mean_of_hundredths(F.col("v")))
    assert empty.first()[0] is None
