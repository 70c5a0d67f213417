"""Column functions: dates, buckets, distances, words and headers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakebatch.functions import (
    hour_of_12h_time,
    humidity_bucket,
    iso_to_snapshot,
    lenient_double,
    nearest_ten,
    parse_compact_date,
    parse_local_timestamp,
    parse_us_date,
    snapshot_of_today,
    temperature_band,
    weekday_name,
)
from lakebatch.functions.dates import snapshot_days, validate_snapshot
from lakebatch.operators.tables import clean_header, normalize_headers
from lakebatch.plans.bikes import COORDINATES, enrich_bike_trips
from lakebatch.plans.words import split_words, word_count


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_us_dates_and_weekdays(spark):
    df = one_col(spark, ["7/1/2017", "7/2/2017", "7/8/2017", "7/10/2017", "07/01/2017"])
    got = df.select(parse_us_date("v").alias("d"), weekday_name(parse_us_date("v")).alias("w")).collect()
    assert [(r.d, r.w) for r in got] == [
        (dt.date(2017, 7, 1), "Saturday"), (dt.date(2017, 7, 2), "Sunday"),
        (dt.date(2017, 7, 8), "Saturday"), (dt.date(2017, 7, 10), "Monday"),
        (dt.date(2017, 7, 1), "Saturday")]


def test_bad_us_dates_are_null(spark):
    bad = ["2/30/2017", "7/1/17", "7/1/2017 0:11", "", None, " 7/1/2017", "13/1/2017", "n/a", "7/1/02017"]
    got = one_col(spark, bad).select(parse_us_date("v").alias("d")).collect()
    assert all(r.d is None for r in got)


def test_compact_dates(spark):
    df = one_col(spark, ["20170701", "20170911", "20170926", "20250230", "", None, "2017071", "201707010"])
    got = [r.d for r in df.select(parse_compact_date("v").alias("d")).collect()]
    assert got == [dt.date(2017, 7, 1), dt.date(2017, 9, 11), dt.date(2017, 9, 26)] + [None] * 5


def test_compact_dates_from_numbers(spark):
    got = one_col(spark, [20170701], "int").select(parse_compact_date("v").alias("d")).first().d
    assert got == dt.date(2017, 7, 1)


def test_nearest_ten_goldens(spark):
    df = one_col(spark, [79, 58, 73, 4, 5, 65, 95, -14, -15, None], "int")
    got = [r.b for r in df.select(nearest_ten("v").alias("b")).collect()]
    assert got == [80, 60, 70, 0, 10, 70, 100, 0, -10, None]


def test_humidity_bucket_from_text(spark):
    df = one_col(spark, ["79", "74.6", "T", "", None, "NaN", "65.4", "-14.9"])
    got = [r.b for r in df.select(humidity_bucket("v").alias("b")).collect()]
    assert got == [80, 70, None, None, None, None, 70, 0]


def test_temperature_band(spark):
    df = one_col(spark, ["38", "-3", "40", "x", None])
    assert [r.b for r in df.select(temperature_band("v").alias("b")).collect()] == [30, -10, 40, None, None]


def test_text_coordinates_are_read_once(spark):
    df = enrich_bike_trips(one_col(spark, ["40.5"]).select(*[F.col("v").alias(c) for c in COORDINATES]))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(") == len(COORDINATES)


def test_numbers_that_are_not_finite_give_no_distance(spark):
    df = one_col(spark, ["1e999", "-1e999", "NaN", "Infinity", "1d", " 2.5 "])
    assert [r.x for r in df.select(lenient_double("v").alias("x")).collect()] == [None] * 5 + [2.5]
    df = one_col(spark, [float("inf"), float("-inf"), float("nan"), 2.5], "double")
    assert [r.x for r in df.select(lenient_double("v").alias("x")).collect()] == [None] * 3 + [2.5]


def test_hours_of_12h_clock(spark):
    df = one_col(spark, ["12:01:00 AM", "12:30:00 PM", "1:05:00 PM", "09:00:00 AM", "11:59:59 PM",
                         "13:00:00 PM", "0:10:00 AM", "2:56:00", None])
    assert [r.h for r in df.select(hour_of_12h_time("v").alias("h")).collect()] == [
        0, 12, 13, 9, 23, None, None, None, None]


def test_local_timestamps(spark):
    df = one_col(spark, ["2025-04-06 23:59:56", "2025-02-30 10:00:00", "2025-04-06T23:59:56", None])
    got = [r.t for r in df.select(parse_local_timestamp("v").alias("t")).collect()]
    assert got == [dt.datetime(2025, 4, 6, 23, 59, 56), None, None, None]


def test_snapshot_names():
    assert iso_to_snapshot("2018-03-26") == "20180326"
    assert snapshot_of_today(dt.date(2018, 3, 19)) == "20180319"
    for bad in ["2018-3-26", "2018/03/26", "2018-02-30", "", None]:
        with pytest.raises((ValueError, TypeError)):
            iso_to_snapshot(bad)
    with pytest.raises(ValueError):
        validate_snapshot("20250230")
    assert snapshot_days("20241230", "20250102") == ["20241230", "20241231", "20250101", "20250102"]


def test_header_cleaning(spark):
    assert clean_header(" fieldWithOuterSpaces ") == "_fieldWithOuterSpaces_"
    assert clean_header("field with space") == "field_with_space"
    assert clean_header("a  b") == "a__b"
    assert clean_header("a\tb") == "a_b"
    df = spark.createDataFrame([(1, 2, 3)], ["first_field", "field with space", " fieldWithOuterSpaces "])
    assert normalize_headers(df).columns == ["first_field", "field_with_space", "_fieldWithOuterSpaces_"]


def test_header_clash_names_both(spark):
    df = spark.createDataFrame([(1, 2)], ["a b", "A_b"])
    with pytest.raises(ValueError, match="'a b'.*'A_b'"):
        normalize_headers(df)


def test_word_rules(spark):
    # Made-up line exercising dashes, apostrophes, case, punctuation and accents.
    df = one_col(spark, ["We've two--TWO riders' maps; café.... we, well!"])
    got = {r.word: r["count"] for r in word_count(df, "v").collect()}
    assert got == {"café": 1, "maps": 1, "riders'": 1, "two": 2, "we": 1, "we've": 1, "well": 1}


def test_basic_word_count_golden(spark):
    lines = ["It was the best of times,", "it was the worst of times,",
             "it was the age of wisdom,", "it was the age of foolishness,"]
    got = {r.word: r["count"] for r in word_count(one_col(spark, lines), "v").collect()}
    assert got == {"it": 4, "was": 4, "the": 4, "of": 4, "times": 2, "age": 2,
                   "best": 1, "worst": 1, "wisdom": 1, "foolishness": 1}


def test_words_are_case_insensitive_and_skip_empty_lines(spark):
    lines = ["Ab ab", "", "   ", "--", "AB"]
    lower = sorted(r.word for r in split_words(one_col(spark, lines), "v").collect())
    upper = sorted(r.word for r in split_words(one_col(spark, [x.upper() for x in lines]), "v").collect())
    assert lower == upper == ["ab", "ab", "ab"]


def test_binary_word_order(spark):
    got = [r.word for r in word_count(one_col(spark, ["in i've i"]), "v").collect()]
    assert got == ["i", "i've", "in"]
