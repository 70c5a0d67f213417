"""Streams: exactly-once landing across restarts, and counts that miss no row."""

import datetime as dt
import os

from lakebatch.plans.rides import rides_by_humidity
from lakebatch.plans.words import count_words, split_words, word_count
from lakebatch.sources import Lake
from lakebatch.streaming.core import file_stream, read_counts, read_current, run_counts, run_table, table_stream
from lakebatch.streaming.jobs import bike_positions, hourly_departures, stream_ingest, stream_unique, stream_word_count_job

RIDES = "DATE string, TIME string, processing_date string"


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_ingest_survives_restarts_and_replaced_days(spark, scratch):
    rows = [(f"7/{i % 28 + 1}/2025", "1:00:00 PM", f"202507{i % 3 + 10}") for i in range(60)]
    rows += rows[:5]  # re-landed copies stay
    lake = Lake(f"{scratch}/lake")
    for i, part in enumerate((rows[:20], rows[20:45], rows[45:])):
        # New files arrive, then the query runs and stops; the next run resumes.
        land(spark, part, RIDES, f"{scratch}/src/f{i}")
        stream_ingest(file_stream(spark, f"{scratch}/src/*", RIDES), lake, "uberdata", f"{scratch}/checkpoint")
    read = lambda: sorted(tuple(r) for r in lake.read_dataset(spark, "ingest", "uberdata").select("DATE", "TIME", "processing_date").collect())
    assert read() == sorted(rows)
    lake.replace_day(spark.createDataFrame(rows[:1], RIDES), "ingest", "uberdata", "20250710")
    assert read() == sorted([r for r in rows if r[2] != "20250710"] + rows[:1])


def test_word_counts_do_not_depend_on_batching(spark, scratch, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/text_lines.parquet")
    stream = table_stream(spark, scratch, "text_lines", max_files_per_trigger=1)
    run_counts(stream, lambda batch: count_words(split_words(batch)), f"{scratch}/out", f"{scratch}/checkpoint")
    want = {r.word: r["count"] for r in word_count(lines).collect()}
    assert {r.word: r["count"] for r in read_counts(spark, f"{scratch}/out", ["word"], "count").collect()} == want
    assert spark.read.parquet(f"{scratch}/out").select("batch").distinct().count() == 3
    # A folder of part files and a single file give the same.
    assert {r.word: r["count"] for r in stream_word_count_job(spark, scratch).collect()} == want
    assert {r.word: r["count"] for r in stream_word_count_job(spark, sf001).collect()} == want


def test_running_counts_resume_after_restart(spark, scratch):
    rows = [("7/4/2025",), ("7/5/2025",), (None,), ("bad",), ("7/4/2025",), ("7/6/2025",)]
    weather = spark.createDataFrame([("20250704", "65"), ("20250704", "79"), ("20250705", "T"), (None, "50")],
                                    "date string, hum_avg string")
    for i, part in enumerate((rows[:3], rows[3:])):
        land(spark, part, "DATE string", f"{scratch}/src/f{i}")
        run_counts(file_stream(spark, f"{scratch}/src/*", "DATE string"), lambda rides: rides_by_humidity(rides, weather),
                   f"{scratch}/out", f"{scratch}/checkpoint")
    got = {r.humidity_range: r["count"] for r in read_counts(spark, f"{scratch}/out", ["humidity_range"], "count").collect()}
    assert got == {70: 2, 80: 2, 50: 2, None: 1}


def test_departures_follow_the_local_clock_and_count_however_late(spark, scratch):
    rows = [[(1, "2025-03-09 02:30:00"), (1, "2025-03-09 02:59:59"), (1, "2025-03-09 03:10:00")],
            [(2, "2025-11-02 01:30:00"), (None, "2025-11-02 01:45:00"), (2, "bad"), (2, "2031-01-01 00:00:00")],
            [(1, "2025-03-09 02:00:00"), (2, "2025-08-04 01:30:00")]]  # 90 days behind and more
    schema, key = "start_station_id int, starttime string", "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")  # a zone with daylight-saving gaps
    try:
        for i, part in enumerate(rows):
            land(spark, part, schema, f"{scratch}/trips/f{i}")
            run_counts(file_stream(spark, f"{scratch}/trips/*", schema), hourly_departures, f"{scratch}/out", f"{scratch}/checkpoint")
        got = {(r.start_station_id, r.window_start): r.departures for r in read_counts(
            spark, f"{scratch}/out", ["start_station_id", "window_start"], "departures").collect()}
    finally:
        spark.conf.set(key, old)
    assert got == {(1, dt.datetime(2025, 3, 9, 2)): 3, (1, dt.datetime(2025, 3, 9, 3)): 1, (2, dt.datetime(2025, 11, 2, 1)): 1,
                   (None, dt.datetime(2025, 11, 2, 1)): 1, (2, dt.datetime(2031, 1, 1)): 1, (2, dt.datetime(2025, 8, 4, 1)): 1}


def test_late_trips_never_move_a_bike_back(spark, scratch):
    schema = "bikeid int, starttime string, stoptime string, end_station_id int"
    at = lambda day, hour: f"2025-07-{day:02d} {hour:02d}:00:00"
    arrivals = [[(1, at(2, 8), at(2, 9), 10), (2, at(2, 8), at(2, 9), 20), (3, at(2, 8), "bad", 30)],
                [(1, at(1, 8), at(1, 9), 11), (2, at(2, 8), at(2, 9), 20), (2, at(2, 7), at(2, 9), 21)],  # late, repeated, tied
                [(1, at(3, 8), at(3, 9), None), (4, None, at(1, 1), 40)],
                [(1, at(2, 10), at(2, 11), 12)]]
    known = []
    for i, rows in enumerate(arrivals):
        land(spark, rows, schema, f"{scratch}/src/f{i}")
        run_table(bike_positions(file_stream(spark, f"{scratch}/src/*", schema)), f"{scratch}/out", f"{scratch}/checkpoint")
        known.append({r.bikeid: (r.station_id, r.since.day) for r in read_current(spark, f"{scratch}/out").collect()})
    assert known == [{1: (10, 2), 2: (20, 2)}, {1: (10, 2), 2: (20, 2)}] + [{1: (None, 3), 2: (20, 2), 4: (40, 1)}] * 2


def test_a_batch_reads_only_days_it_has_rows_for(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    def arrive(i, rows):
        land(spark, rows, RIDES, f"{scratch}/src/f{i}")
        stream_ingest(file_stream(spark, f"{scratch}/src/*", RIDES), lake, "uberdata", f"{scratch}/checkpoint")
    arrive(0, [("7/1/2025", "x", "20250701"), ("7/2/2025", "x", "20250702")])
    day = f"{scratch}/lake/arrivals/uberdata/batch=0/processing_date=20250701"
    for name in os.listdir(day):  # reading this day again would now fail
        with open(f"{day}/{name}", "w") as f:
            f.write("no longer readable")
    arrive(1, [("7/2/2025", "y", "20250702")])
    assert sorted((r.TIME, r.processing_date) for r in lake.read_dataset(spark, "ingest", "uberdata").collect()) == [
        ("x", "20250701"), ("x", "20250702"), ("y", "20250702")]


def test_each_trip_passes_once_across_restarts(spark, scratch):
    schema = "trip_id string, route_id string"
    # Invented schedule rows; t1 and t2 arrive again in later files.
    for i, rows in enumerate(([("t1", "1"), ("t2", "GS"), ("t1", "1")], [("t2", "GS"), ("t3", "6X")], [("t1", "1")])):
        land(spark, rows, schema, f"{scratch}/src/f{i}")
        stream_unique(file_stream(spark, f"{scratch}/src/*", schema), "trip_id", f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted((r.trip_id, r.route_id) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("t1", "1"), ("t2", "GS"), ("t3", "6X")]
