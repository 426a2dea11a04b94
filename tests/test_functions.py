"""Column functions: link keys, strict measure parsing and exact rounding."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmart.functions.keys import link_id, url_key, url_key_id
from feedmart.functions.measures import is_decimal_text, parse_height, parse_mass
from feedmart.functions.rounding import exact_mean_2dp, exact_share_2dp


def test_url_keys(spark):
    urls = ["https://h/api/people/12", "https://h/api/people/12/", "https://h/api/people/12///",
            "https://h/api/people/007/", "https://h/api/people/12/?format=json", "abc", None, ""]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = df.select(url_key(F.col("u")), url_key_id(F.col("u")), link_id(F.col("u"))).collect()
    assert [tuple(r) for r in got] == [
        ("12", 12, 12), ("12", 12, 12), ("12", 12, 12), ("007", 7, 7),
        ("?format=json", None, None), ("abc", None, None), (None, None, None), ("", None, None)]


def test_decimal_text_rules(spark):
    good = ["12", " 12 ", "+7", "-7.25", ".5", "5.", "1e3", "1.5E-2"]
    bad = ["NaN", "Infinity", "1,358", "180cm", "", "n/a", "Unknown", "1e999"]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    flags = [r[0] for r in df.select(is_decimal_text(F.col("v"))).collect()]
    assert flags == [True] * len(good) + [False] * len(bad)


def test_parse_rules(spark):
    df = spark.createDataFrame([("180", "1,358"), ("unknown", "unknown"), (None, None), ("75.5", "un,known")],
                               "h string, m string")
    got = df.select(parse_height(F.col("h")), parse_mass(F.col("m"))).collect()
    assert [tuple(r) for r in got] == [(Decimal("180.000000"), Decimal("1358.000000")), (None, None),
                                       (None, None), (Decimal("75.500000"), None)]


@pytest.mark.parametrize("text", ["n/a", "", "Unknown", "180cm", "NaN", "1,80"])
def test_bad_height_fails(spark, text):
    df = spark.createDataFrame([(text,)], "h string")
    with pytest.raises(Exception, match="not a decimal number"):
        df.select(parse_height(F.col("h"))).collect()


def _quantize(q: Fraction) -> Decimal:
    """Round half away from zero to hundredths, exactly."""
    cents = (abs(q) * 100 * 2 + 1) // 2
    value = Decimal(int(cents)) / 100
    return -value if q < 0 else value


def test_mean_rounding_is_exact(spark):
    # 5,000 values of 0.01 and 5,001 zeros average just under 0.005
    rows = [(Decimal("0.01"),)] * 5000 + [(Decimal("0"),)] * 5001
    df = spark.createDataFrame(rows, "x decimal(24,6)")
    got = df.agg(exact_mean_2dp(F.sum("x"), F.count("x"))).first()[0]
    assert got == Decimal("0.00")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=30))
def test_mean_matches_fractions(spark, micros):
    values = [Decimal(m) / Decimal(10**6) for m in micros]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(24,6)")
    got = df.agg(exact_mean_2dp(F.sum("x"), F.count("x"), "decimal(20,2)")).first()[0]
    assert got == _quantize(Fraction(sum(micros), 10**6 * len(micros)))


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=0, max_value=10**6), st.integers(min_value=1, max_value=10**6))
def test_share_matches_fractions(spark, count, extra):
    total = count + extra
    df = spark.range(1).select(exact_share_2dp(F.lit(count), F.lit(total), "decimal(10,2)"))
    assert df.first()[0] == _quantize(Fraction(100 * count, total))
