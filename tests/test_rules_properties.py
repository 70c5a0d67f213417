"""Parsing rules checked against plain-Python statements of the same rules on generated text."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lakebatch.functions import humidity_bucket, parse_compact_date, parse_us_date

US = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")


def py_us_date(text):
    if text is None or not US.match(text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def py_compact_date(text):
    if text is None or not re.match(r"^[0-9]{8}$", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def py_bucket(text):
    try:
        x = float(text)
    except (TypeError, ValueError):
        return None
    if math.isnan(x) or math.isinf(x):
        return None
    h = int(x)  # truncation toward zero
    q = abs(h + 5) // 10 * (1 if h + 5 >= 0 else -1)
    return q * 10


dates = st.one_of(
    st.builds(lambda m, d, y, pad: (f"{m:02d}/{d:02d}/{y}" if pad else f"{m}/{d}/{y}"),
              st.integers(0, 13), st.integers(0, 32), st.integers(1000, 9999), st.booleans()),
    st.text(alphabet="0123456789/ :-", max_size=12),
    st.none())
humidities = st.one_of(
    st.integers(-200, 200).map(str),
    st.floats(-200, 200, allow_nan=False).map(lambda f: f"{f:.1f}"),
    st.sampled_from(["T", "", " ", "NaN", "abc", "1e2"]),
    st.none())


@settings(max_examples=5, deadline=None)
@given(st.lists(dates, min_size=30, max_size=60))
def test_us_dates_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_us_date("v").alias("d")).collect()]
    assert got == [py_us_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(10000000, 99999999).map(str),
                          st.text(alphabet="0123456789", max_size=9), st.none()), min_size=30, max_size=60))
def test_compact_dates_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_compact_date("v").alias("d")).collect()]
    assert got == [py_compact_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(humidities, min_size=30, max_size=60))
def test_humidity_buckets_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.b for r in df.select(humidity_bucket("v").alias("b")).collect()]
    assert got == [py_bucket(v) for v in values]
