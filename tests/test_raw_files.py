"""Raw CSV as it arrives: headers, line breaks, reordered columns, junk numbers, reruns."""

import gzip
import os

import pytest

from lakebatch.functions import lenient_double, parse_us_date
from lakebatch.plans.refresh import backfill, daily_refresh
from lakebatch.plans.rides import quarantine_rides_job, rides_by_humidity_for_day_job
from lakebatch.sources import Lake, read_csv_text
from lakebatch.sources.lake import first_lines


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_headers_that_differ_in_case_only_clash(spark, scratch):
    with pytest.raises(ValueError, match="'DATE' and 'date'"):
        read_csv_text(spark, write(f"{scratch}/a.csv", "DATE,date\n1,2\n"))


def test_quoted_line_break_stays_in_its_row(spark, scratch):
    df = read_csv_text(spark, write(f"{scratch}/a.csv", 'PICK UP,,b\n"x\ny",2,3\n" p ",,""\n'))
    assert df.columns == ["PICK_UP", "_c1", "b"]
    assert [tuple(r) for r in df.collect()] == [("x\ny", "2", "3"), (" p ", None, None)]


def test_backfill_matches_columns_by_each_days_header(spark, scratch):
    landing = f"{scratch}/landing"
    write(f"{landing}/processing_date=20250701/a.csv", "DATE,TIME\n7/1/2025,1:00:00 AM\n")
    write(f"{landing}/processing_date=20250702/a.csv", "TIME,DATE\n2:00:00 AM,7/2/2025\n")
    got = backfill(spark, Lake(f"{scratch}/lake"), "uberdata", landing, "20250701", "20250702").collect()
    assert sorted((str(r.DATE), r.TIME, r.processing_date) for r in got) == [
        ("2025-07-01", "1:00:00 AM", "20250701"), ("2025-07-02", "2:00:00 AM", "20250702")]


def test_first_lines_of_landed_files(spark, scratch):
    plain = write(f"{scratch}/a b%20.csv", "\ufeffDATE,TIME\r\n1,2\r\n")
    packed, empty = f"{scratch}/b.csv.gz", write(f"{scratch}/c.csv", "")
    with gzip.open(packed, "wt") as f:
        f.write("TIME\n1\n")
    assert first_lines(spark, {path: os.path.getsize(path) for path in (plain, packed, empty)}) == {plain: "DATE,TIME", packed: "TIME"}
    assert first_lines(spark, {}) == {}


def test_failed_backfill_changes_nothing(spark, scratch):
    lake, days = Lake(f"{scratch}/lake"), ("20250701", "20250702")
    write(f"{scratch}/1/processing_date=20250701/a.csv", "DATE,TIME\n7/1/2025,x\n")
    backfill(spark, lake, "uberdata", f"{scratch}/1", *days)
    for day in days:
        write(f"{scratch}/2/processing_date={day}/a.csv", "DATE,TIME\n7/1/2025,y\n7/1/2025,z\n")
    with pytest.raises(Exception, match="divide|DIVIDE"):
        backfill(spark, lake, "uberdata", f"{scratch}/2", *days, lambda df: df.selectExpr("*", "1 / (length(TIME) - 1) AS n"))
    for zone in ("ingest", "transform"):
        assert [(r.TIME, r.processing_date) for r in lake.read_dataset(spark, zone, "uberdata").collect()] == [("x", "20250701")]


def test_failed_refresh_leaves_no_mixed_day(spark, scratch):
    lake, day = Lake(f"{scratch}/lake"), "20250701"
    daily_refresh(spark, lake, "uberdata", day, write(f"{scratch}/a.csv", "DATE,TIME\n7/1/2025,x\n"))
    with pytest.raises(Exception, match="DATE"):  # refused before anything is replaced
        daily_refresh(spark, lake, "uberdata", day, write(f"{scratch}/b.csv", "WHEN,TIME\n7/1/2025,y\n7/1/2025,z\n"))
    assert [lake.read_day(spark, zone, "uberdata", day).count() for zone in ("ingest", "transform")] == [1, 1]
    with pytest.raises(Exception, match="divide|DIVIDE"):  # fails while it runs
        daily_refresh(spark, lake, "uberdata", day, f"{scratch}/a.csv", lambda df: df.selectExpr("*", "1 / (length(TIME) - 1) AS n"))
    assert not any(lake.is_committed(spark, zone, "uberdata", day) for zone in ("ingest", "transform"))


def test_an_empty_folder_is_no_committed_day(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    os.makedirs(lake.day_path("ingest", "uberdata", "20250701"))
    assert not lake.is_committed(spark, "ingest", "uberdata", "20250701")


def test_corrected_rows_leave_quarantine(spark, scratch):
    schema, lake = "DATE string, TIME string, PICK_UP_ADDRESS string, processing_date string", Lake(f"{scratch}/lake")
    rows = [("bad", "t", "a", "20250701"), ("", "t", "a", "20250702")]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/1/ride_requests.parquet")
    assert quarantine_rides_job(spark, f"{scratch}/1", lake).count() == 2
    spark.createDataFrame([("7/1/2025", "t", "a", "20250701"), rows[1]], schema).write.parquet(f"{scratch}/2/ride_requests.parquet")
    assert quarantine_rides_job(spark, f"{scratch}/2", lake).count() == 1


def test_daily_report_runs_for_today(spark, sf001):
    assert rides_by_humidity_for_day_job(spark, sf001, None).count() == 0


def test_only_plain_decimals_are_numbers(spark):
    texts = ["65", " 65.4", "-3", ".5", "1e2", "65F", "65d", "0x1p3", "NaN", "Infinity", "", "T", None, "65\nx"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lenient_double("t")).collect()] == [65.0, 65.4, -3.0, 0.5, 100.0] + [None] * 9


def test_a_trailing_line_break_is_no_date(spark):
    df = spark.createDataFrame([("7/1/2025\n",), ("7/1/2025",)], "t string")
    assert [r[0] is None for r in df.select(parse_us_date("t")).collect()] == [True, False]
