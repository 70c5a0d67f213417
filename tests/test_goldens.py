"""Small hand-built inputs with known answers for the jobs' DataFrame functions."""

import datetime as dt

from lakebatch.plans import mortality, rides, transit, weather
from lakebatch.plans.rides import enrich_rides

RIDE_SCHEMA = "DATE string, TIME string, PICK_UP_ADDRESS string, _4 string, _5 string, _6 string"
# Invented rides in the raw file's shape: the address has a leading space and a comma.
RIDES = [("7/1/2017", "6:40:00 PM", " 12 Lantern Row Fenwick, QN", "", "", ""),
         ("7/2/2017", "9:15:30 AM", " 4401 Quarry Walk Osterby, BK", "", "x", ""),
         ("7/8/2017", "11:59:59 PM", " 77 Millrace Ct Fenwick, QN", "", "", " "),
         ("7/10/2017", "1:02:03 AM", " 9 Harbour Stair Lowmoor, SI", "", "", "")]


def weather_rows(spark, numeric=False):
    cols = ["temp_high", "temp_avg", "temp_low", "dp_high", "dp_avg", "dp_low", "hum_high", "hum_avg",
            "hum_low", "vis_high", "vis_avg", "vis_low", "wind_low", "wind_avg", "wind_high"]
    vals = {"20170701": 79, "20170911": 58, "20170926": 73}
    rows = []
    for d, h in vals.items():
        nums = [80, 75, 70, 60, 55, 50, 90, h, 40, 10, 9, 8, 3, 6, 12]
        rows.append((d, *(nums if numeric else [str(x) for x in nums]), 0.0 if numeric else "0"))
    typ = "int" if numeric else "string"
    schema = ", ".join(["date string"] + [f"{c} {typ}" for c in cols]
                       + [f"precip_sum {'double' if numeric else 'string'}"])
    return spark.createDataFrame(rows, schema)


def test_enrich_rides_keeps_positions(spark):
    out = enrich_rides(spark.createDataFrame(RIDES, RIDE_SCHEMA))
    assert out.columns == ["DATE", "TIME", "PICK_UP_ADDRESS", "_4", "_5", "_6", "dayofweek"]
    assert dict(out.dtypes)["DATE"] == "date"
    assert [(r.DATE, r.dayofweek) for r in out.collect()] == [
        (dt.date(2017, 7, 1), "Saturday"), (dt.date(2017, 7, 2), "Sunday"),
        (dt.date(2017, 7, 8), "Saturday"), (dt.date(2017, 7, 10), "Monday")]
    three = enrich_rides(spark.createDataFrame([r[:3] for r in RIDES], "DATE string, TIME string, "
                                                                      "PICK_UP_ADDRESS string"))
    assert three.columns == ["DATE", "TIME", "PICK_UP_ADDRESS", "dayofweek"]


def test_enrich_weather_text_or_numbers(spark):
    for numeric in (False, True):
        out = weather.enrich_weather(weather_rows(spark, numeric))
        assert out.columns[-2:] == ["dayofweek", "humidity_range"]
        assert dict(out.dtypes)["date"] == "date" and dict(out.dtypes)["humidity_range"] == "int"
        got = [(r.date, r.dayofweek, r.humidity_range) for r in out.collect()]
        assert got == [(dt.date(2017, 7, 1), "Saturday", 80), (dt.date(2017, 9, 11), "Monday", 60),
                       (dt.date(2017, 9, 26), "Tuesday", 70)]


def test_flagship_on_tiny_inputs(spark):
    report = rides.rides_by_humidity(spark.createDataFrame(RIDES, RIDE_SCHEMA), weather_rows(spark))
    assert [tuple(r) for r in report.collect()] == [(80, 1)]


def test_yearly_totals_golden(spark):
    df = spark.createDataFrame([(1990, "M", 20), (1990, "F", 20), (1991, "F", 20), (1989, "F", 20)],
                               "year int, sex string, suicides_no int")
    got = sorted(tuple(r) for r in mortality.yearly_totals_by_sex(df, 1990).collect())
    assert got == [("F", 20), ("M", 20)]


def test_yearly_totals_sum_and_nulls(spark):
    df = spark.createDataFrame([(1991, "male", 20), (1991, "male", 5), (1991, "male", None),
                                (1991, "Male", None), (None, "male", 7), (1991, None, 3)],
                               "year int, sex string, suicides_no int")
    got = {r.sex: r.total for r in mortality.yearly_totals_by_sex(df).collect()}
    assert got == {"male": 25, "Male": None, None: 3}


def test_transit_promotion_keeps_rows(spark):
    # Invented schedule rows in the raw file's shape.
    rows = [("42", "K20260302WKD", "k-42-0615", "Fenwick Quay", "1", "", "42-a"),
            ("Q7", "K20260302SAT", "k-q7-2250", "osterby loop ", "0", "318", ""),
            ("8N", "K20260302SUN", "k-8n-0001", "Lowmoor", "", "", "8n-c")]
    df = spark.createDataFrame(rows, "route_id string, service_id string, trip_id string, "
                                     "trip_headsign string, direction_id string, block_id string, "
                                     "shape_id string")
    out = transit.promote(df)
    assert out.schema == df.schema and sorted(map(tuple, out.collect())) == sorted(rows)


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([("7/1/2017", "t", "a", "x"), ("", "t", "a", "x"), (None, "t", "a", "x"),
                                (" 7/1/2017", "t", "a", "x"), ("7/1/17", "t", "a", "x")],
                               "DATE string, TIME string, PICK_UP_ADDRESS string, processing_date string")
    clean, rejected = rides.quarantine_bad_ride_rows(df)
    assert clean.count() == 1
    assert sorted(("<null>" if r.DATE is None else r.DATE, r.reason) for r in rejected.collect()) == [
        ("", "missing"), (" 7/1/2017", "unparseable"), ("7/1/17", "unparseable"), ("<null>", "missing")]
    w = spark.createDataFrame([("20250230", "65", "x"), ("20250101", "T", "x"), (None, "", "x"),
                               ("20250102", "65.4", "x")], "date string, hum_avg string, processing_date string")
    got = sorted((r.date or "<null>", r.reason) for r in weather.weather_problems(w).collect())
    assert got == [("20250101", "bad_humidity"), ("20250230", "bad_date"), ("<null>", "bad_date,bad_humidity")]
