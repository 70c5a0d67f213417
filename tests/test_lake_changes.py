"""Changes to stored days: landings taken in one by one, and rows erased on request."""

import datetime as dt

from pyspark.sql import functions as F

from lakebatch.plans.city import daily_city_mart, read_city_mart, update_city_mart
from lakebatch.plans.erasure import erase_rows
from lakebatch.plans.transit import scheduled_trips_per_day
from lakebatch.plans.trip_mart import publish_trip_counts
from lakebatch.sources import Lake


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_landings_add_up_to_the_whole_table(spark, scratch):
    lake = Lake(scratch)
    rides = spark.createDataFrame([("7/1/2025", "20250702"), ("7/1/2025", "20250703"), ("7/2/2025", "20250703"), ("bad", "20250704")],
                                  'DATE string, processing_date string')
    trips = spark.createDataFrame([("2025-07-01 08:00:00", 1, "20250702"), ("2025-07-01 09:00:00", 1, "20250704"), (None, 2, "20250704")],
                                  "starttime string, bikeid int, processing_date string")
    weather = spark.createDataFrame([("20250702", "70", "51", "T", "20250703"), ("20250702", "72", "58", "0.5", "20250705"),
                                     ("20250706", "60", None, None, "20250705")],
                                    "date string, temp_avg string, hum_avg string, precip_sum string, processing_date string")
    whole = daily_city_mart(rides, trips, weather)
    touched = {}
    for landed in ("20250702", "20250703", "20250704", "20250705", "20250706"):
        touched[landed] = [r.day.day for r in update_city_mart(lake, rides, trips, weather, landed).orderBy("day").collect()]
    assert touched == {"20250702": [1], "20250703": [1, 2], "20250704": [1], "20250705": [2, 6], "20250706": []}
    assert rows(read_city_mart(lake, whole)) == rows(whole)
    update_city_mart(lake, rides, trips, weather, "20250705")
    assert rows(read_city_mart(lake, whole)) == rows(whole)


def test_erased_rows_leave_all_zones(spark, scratch):
    lake = Lake(scratch)
    rides = spark.createDataFrame([("a", 1, "20250701"), ("b", 2, "20250701"), ("b", 2, "20250701"), (None, 3, "20250701"), ("b", 4, "20250702"),
                                   ("B", 5, "20250703"), ("b ", 6, "20250703")], "address string, n int, processing_date string")
    lake.replace_days(rides, "ingest", "rides")
    lake.replace_days(rides.withColumn("more", F.lit("x")), "transform", "rides")
    untouched = lake.read_day(spark, "ingest", "rides", "20250703").inputFiles()
    listed = spark.createDataFrame([("b",), ("b",), (None,), ("unknown",)], "address string")
    want = [(zone, day, removed, kept) for zone in ("ingest", "transform") for day, removed, kept in (("20250701", 2, 2), ("20250702", 1, 0))]
    assert rows(erase_rows(lake, "rides", listed)) == want
    for zone in ("ingest", "transform"):
        assert sorted(r.n for r in lake.read_dataset(spark, zone, "rides").collect()) == [1, 3, 5, 6]
        assert lake.read_day(spark, zone, "rides", "20250702").count() == 0
    assert lake.read_day(spark, "ingest", "rides", "20250703").inputFiles() == untouched
    assert rows(erase_rows(lake, "rides", listed)) == []


def test_later_services_replace_earlier_ones(spark):
    trips = [("A20250701WKD", "1", "t1"), ("A20250701WKD", "1", "t1"), ("A20250701WKD", "2", "t2"),  # a repeated row
             ("A20250703WKD", "1", "t3"), ("A20250703WKD", "1", "t4"),  # from the 3rd on, route 2 rests
             ("B20250702WKD", "1", "t5"), ("A20250705SAT", "1", "t6"),
             ("A20250230WKD", "1", "t7"), ("AA20250701WKD", "1", "t8"), ("A20250701wkd", "1", "t9"), ("", "1", "t0")]
    got = scheduled_trips_per_day(spark.createDataFrame(trips, "service_id string, route_id string, trip_id string"))
    assert [(d.day, r, n) for d, r, n in rows(got)] == [(1, "1", 1), (1, "2", 1), (2, "1", 2), (2, "2", 1), (3, "1", 3), (4, "1", 3), (5, "1", 1)]


def test_published_counts_stand_for_enough_trips(spark):
    def some(n, station, month, birth_year, gender):
        return [(station, f"2025-{month:02}-01 00:00:{i:02}", birth_year, gender, "20250801") for i in range(n)]

    trips = [*some(3, 1, 1, 1980, 1), *some(2, 1, 1, 1991, 1), *some(1, 1, 1, None, 1), *some(1, 2, 1, 1980, 1), *some(2, 3, 1, 1980, 1), *some(2, 4, 2, 1980, 1)]
    again = [(*t[:-1], "20250901") for t in trips]  # landed once more
    got = publish_trip_counts(spark.createDataFrame(trips + again, "start_station_id int, starttime string, birth_year int, gender int, processing_date string"), 3)
    january = dt.date(2025, 1, 1)
    assert rows(got) == [(1, 1, january, 1980, 1, 3), (2, 1, january, None, None, 3), (3, None, january, None, None, 3)]
