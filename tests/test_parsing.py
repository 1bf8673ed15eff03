"""The text parsers against a plain statement of the same rules on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.functions.parsing import decimal_text, digits_text, split_csv_header

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

pieces = st.sampled_from(["1", "0", "9", ".", ",", "e", "E", "-", "+", " ", "\n", "\t", "NaN", "n/a", "inf", "d", "x", "1e999"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


def expected_decimal(t):
    if t is None:
        return None
    s = t.strip(" \t\n\r\f\v")
    if not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def expected_digits(t):
    if t is None:
        return None
    s = t.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[0-9]+", s):
        return None
    v = int(s)
    return v if v < 2**31 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_decimal_and_digit_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(decimal_text("t").alias("d"), digits_text("t").alias("i")).collect()
    for v, row in zip(values, got):
        assert row.d == expected_decimal(v), v
        assert row.i == expected_digits(v), v


def test_split_csv_header(spark):
    line = 'Entity,"GDP per capita, PPP ($)",Year,"A ""quoted"" name",'
    df = spark.createDataFrame([(line,)], "h string")
    assert df.select(split_csv_header("h").alias("a")).first().a == [
        "Entity", "GDP per capita, PPP ($)", "Year", "A quoted name", ""
    ]
