"""Hand-worked days: fleet levels, landings, gaps and rates that are easy to check on paper."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakebatch.plans.audit import lake_day_audit
from lakebatch.plans.bikes import bike_relocations
from lakebatch.plans.city import daily_city_mart, ride_report_history
from lakebatch.plans.fleet import peak_bikes_in_use, station_capacity_needs
from lakebatch.plans.mortality import age_standardised_rates, rate_change_by_country
from lakebatch.plans.transit import route_headways
from lakebatch.plans.weather import weather_gap_fill

TRIPS = "bikeid int, tripduration int, starttime string, stoptime string, start_station_id int, end_station_id int"
WEATHER = "date string, temp_avg string, hum_avg string, precip_sum string, processing_date string"


def trip(bike, start, stop, a=1, b=2, seconds=600):
    return bike, seconds, f"2025-07-{start}", f"2025-07-{stop}", a, b


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_bikes_in_use(spark):
    trips = [
        trip(1, "01 08:00:00", "01 09:00:00"), trip(1, "01 08:30:00", "01 09:30:00"),  # one bike, whatever overlaps
        trip(2, "01 09:00:00", "01 09:10:00"), trip(3, "01 09:10:00", "01 09:20:00"),  # 3 leaves as 2 returns
        trip(4, "01 23:50:00", "02 00:10:00"), trip(5, "02 00:10:00", "02 00:20:00"),  # over midnight
        trip(6, "01 09:05:00", "01 09:06:00", seconds=0), trip(6, "01 09:05:00", "01 09:05:00"), trip(6, "01 09:05:00", "bad"),
        trip(7, "03 23:00:00", "04 00:00:00"),  # back by midnight: not in use on the 4th
    ]
    want = [(dt.date(2025, 7, 1), 2, dt.datetime(2025, 7, 1, 9)), (dt.date(2025, 7, 2), 1, dt.datetime(2025, 7, 2)),
            (dt.date(2025, 7, 3), 1, dt.datetime(2025, 7, 3, 23))]
    assert rows(peak_bikes_in_use(spark.createDataFrame(trips, TRIPS))) == want
    assert rows(peak_bikes_in_use(spark.createDataFrame(trips * 3, TRIPS))) == want  # repeats change nothing
    assert rows(peak_bikes_in_use(spark.createDataFrame([], TRIPS))) == []


def test_station_needs(spark):
    trips = [
        trip(1, "01 08:00:00", "01 08:10:00", 1, 2), trip(2, "01 06:00:00", "01 09:00:00", None, 1), trip(3, "01 06:00:00", "01 09:00:01", None, 1),
        trip(4, "01 10:00:00", "01 12:00:00", 2, None), trip(5, "01 11:00:00", "01 10:00:00", None, 2),  # one in, one out in the same second
    ]
    day = dt.date(2025, 7, 1)
    assert rows(station_capacity_needs(spark.createDataFrame(trips, TRIPS))) == [(1, day, 1, 2), (2, day, 0, 1)]


def test_station_holds_within_its_needs(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/bike_trips.parquet")
    needs = {(r.station_id, r.day): (r.bikes_needed, r.docks_needed) for r in station_capacity_needs(trips).collect()}
    moves = {}
    for r in trips.select("start_station_id", "starttime", "end_station_id", "stoptime").collect():
        for station, at, change in ((r[0], r[1], -1), (r[2], r[3], 1)):
            if station is not None:
                day = moves.setdefault((station, dt.date.fromisoformat(at[:10])), {})
                day[at] = day.get(at, 0) + change
    assert set(moves) == set(needs)
    for key, day in moves.items():
        bikes, levels = needs[key][0], []
        for at in sorted(day):
            bikes += day[at]
            levels.append(bikes)
        assert (min([needs[key][0], *levels]), max([needs[key][0], *levels])) == (0, needs[key][1]), key


def test_a_trip_landed_twice_is_no_relocation(spark):
    trips = spark.createDataFrame([trip(1, "01 08:00:00", "01 08:10:00", 1, 2), trip(1, "01 09:00:00", "01 09:10:00", 2, 3),
                                   trip(1, "01 10:00:00", "01 10:10:00", 5, 6)], TRIPS)
    landed = trips.withColumn("processing_date", F.lit("20250702")).unionAll(trips.withColumn("processing_date", F.lit("20250801")))
    assert rows(bike_relocations(landed)) == [(1, 3, 5, dt.datetime(2025, 7, 1, 9, 10), dt.datetime(2025, 7, 1, 10))]


def test_history_of_a_ride_day(spark):
    rides = spark.createDataFrame([("7/4/2025", "20250705"), ("7/4/2025", "20250705"), ("7/4/2025", "20250720"), ("bad", "20250705")],
                                  "DATE string, processing_date string")
    weather = spark.createDataFrame([("20250704", None, "61", None, "20250706"), ("20250704", None, "79", None, "20250706"),
                                     ("20250704", None, "T", None, "20250801"), (None, None, "9", None, "20250705")], WEATHER)
    day = dt.date(2025, 7, 4)
    assert rows(ride_report_history(rides, weather)) == [
        (day, "20250705", 2, 2, None), (day, "20250706", 0, 2, 80), (day, "20250720", 1, 3, 80), (day, "20250801", 0, 3, None)]


def test_city_days_stand_side_by_side(spark):
    rides = spark.createDataFrame([("7/4/2025",), ("07/04/2025",), ("n/a",)], "DATE string")
    trips = spark.createDataFrame([trip(1, "04 08:00:00", "04 08:10:00"), trip(1, "04 09:00:00", "04 09:10:00"), trip(2, "05 09:00:00", "05 09:10:00")], TRIPS)
    weather = spark.createDataFrame([("20250705", "70", "65.4", "T", "20250706"), ("20250705", "71", "65.4", "0.2", "20250706"),
                                     ("20250706", "x", "", "1.5", "20250707")], WEATHER)
    assert rows(daily_city_mart(rides, trips, weather)) == [
        (dt.date(2025, 7, 4), "Friday", 2, 2, 1, None, None, None), (dt.date(2025, 7, 5), "Saturday", 0, 1, 1, 71.0, 0.2, 70),
        (dt.date(2025, 7, 6), "Sunday", 0, 0, 0, None, 1.5, None)]


def test_missing_weather_lies_between_its_neighbours(spark):
    weather = spark.createDataFrame([("20250701", "60", None, "0", "x"), ("20250703", "T", "61", "0", "x"), ("20250705", "72", "68", "0", "x"),
                                     ("20250706", None, "65.4", "0", "x")], WEATHER)
    got = rows(weather_gap_fill(weather))
    assert [(r[0].day, r[1], r[4]) for r in got] == [(1, True, None), (2, False, None), (3, True, 60), (4, False, 60), (5, True, 70), (6, True, 70)]
    assert [r[2] for r in got] == pytest.approx([60, 63, 66, 69, 72, None]) and [r[3] for r in got] == pytest.approx([None, None, 61, 64.5, 68, 65.4])
    assert rows(weather_gap_fill(weather.limit(0))) == []


def test_an_estimate_next_to_a_whole_number_is_that_number(spark):
    # 64.1 + (66.8 - 64.1) / 3 is 64.99999999999999 in floating point.
    weather = spark.createDataFrame([("20250701", None, "64.1", None, "x"), ("20250704", None, "66.8", None, "x")], WEATHER)
    assert [r.humidity_range for r in weather_gap_fill(weather).orderBy("day").collect()] == [60, 70, 70, 70]


def test_audit_lists_missing_days(spark):
    rides = spark.createDataFrame([("a", None, "20250630"), ("a", None, "20250630"), ("A", None, "20250630"), ("b", "x", "20250702")],
                                  "who string, what string, processing_date string")
    weather = spark.createDataFrame([("20250705", 1.5)], "processing_date string, `odd.name` double")
    assert rows(lake_day_audit({"rides": rides, "weather": weather})) == [
        ("rides", "20250630", 3, 1), ("rides", "20250701", 0, 0), ("rides", "20250702", 1, 0), ("weather", "20250705", 1, 0)]


def test_headways(spark):
    ids = ["S_060000_1", "S_060000_1", "S_060000_2", "S_061050_1", "S_079000_1", "S_9_1", "S_0600001_2", "S_070000"]
    df = spark.createDataFrame([(i, "S", "1", "") for i in ids] + [("T_000100_1", "T", "1", "0")], "trip_id string, service_id string, route_id string, direction_id string")
    assert rows(route_headways(df)) == [("S", "1", "", 4, 600.0, 790.0, pytest.approx(190 / 3), 179.5), ("T", "1", "0", 1, 1.0, 1.0, None, None)]


def test_standardised_rates(spark):
    data = [("A", 2000, "m", "young", 1, 1000), ("A", 2000, "f", "young", 1, 1000), ("A", 2000, "m", "old", 8, 1000),
            ("B", 2000, "m", "young", 4, 2000), ("B", 2000, "m", "old", 10, 5000),  # the same rate in both bands
            ("C", 2000, "m", "young", 5, 1000), ("D", 2000, "m", "young", 5, 1000), ("D", 2000, "m", "old", 5, 0), ("B", None, "m", "old", 5, 10)]
    df = spark.createDataFrame(data + data[:1], "country string, year int, sex string, age string, suicides_no int, population int")
    young, old = 6000 / 12000, 6000 / 12000
    assert rows(age_standardised_rates(df)) == [("A", 2000, pytest.approx(100 * young + 800 * old)), ("B", 2000, pytest.approx(200.0))]


def test_rate_change_skips_gaps(spark):
    df = spark.createDataFrame([("A", y, "m", "x", n, 100000) for y, n in ((2000, 5), (2001, 7), (2003, 9))],
                               "country string, year int, sex string, age string, suicides_no int, population int")
    assert rows(rate_change_by_country(df)) == [("A", 2001, 5.0, 7.0, 2.0)]
