"""Files, the zoned lake and the daily refresh: round trips, reruns and failures."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakebatch.plans.refresh import backfill, daily_refresh
from lakebatch.plans.words import word_count_job
from lakebatch.sources import Lake, read_csv_inferred, read_csv_text, write_csv_report, write_parquet
from lakebatch.sources.files import read_csv_report


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_text_read_keeps_text_and_fills_short_rows(spark, scratch):
    p = write_text(f"{scratch}/a.csv", "first_field,field with space, fieldWithOuterSpaces ,,\n"
                                       " 3,1,4,,\n1,5,2,x,y\n")
    df = read_csv_text(spark, p)
    assert df.columns == ["first_field", "field_with_space", "_fieldWithOuterSpaces_", "_c3", "_c4"]
    assert dict(df.dtypes)["first_field"] == "string"
    assert sorted(r.first_field for r in df.collect()) == [" 3", "1"]
    short = read_csv_text(spark, write_text(f"{scratch}/b.csv", "a,b\n1\n1,2,3\n"))
    assert sorted((r.a, r.b or "") for r in short.collect()) == [("1", ""), ("1", "2")]
    assert sum(1 for r in short.collect() if r.b is None) == 1


def test_csv_inference_finds_the_narrowest_type(spark, scratch):
    p = write_text(f"{scratch}/s.csv", "year,sex,precip,day,big,rate,none,huge,mixed\n"
                                       "1990, male,0.23,20170701,3000000000,1.5,,12345678901234567890,7\n"
                                       "1991,F,T,20170702,1,-2,,1,1e3\n,M,,,,.5,,0.5,\n")
    df = read_csv_inferred(spark, p)
    assert df.dtypes == [("year", "int"), ("sex", "string"), ("precip", "string"), ("day", "int"), ("big", "bigint"),
                         ("rate", "double"), ("none", "string"), ("huge", "string"), ("mixed", "string")]
    assert sorted((r.big or 0, r.rate) for r in df.collect()) == [(0, 0.5), (1, -2.0), (3000000000, 1.5)]
    assert sorted(r.sex for r in df.collect()) == [" male", "F", "M"]


def test_parquet_sink_refuses_existing_path(spark, scratch):
    df = spark.range(3)
    write_parquet(df, f"{scratch}/t")
    with pytest.raises(Exception):
        write_parquet(df, f"{scratch}/t")


def test_report_is_one_csv_file_with_header(spark, scratch):
    df = spark.range(100).select((F.col("id") % 7).alias("k")).groupBy("k").count()
    path = write_csv_report(df, f"{scratch}/report")
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    assert open(parts[0]).readline().strip() == "k,count"
    assert read_csv_report(spark, path, df.schema).count() == 7


def test_word_count_files_are_sorted_across_parts(spark, sf001, scratch):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # keep several range partitions, so several part files
    try:
        out = word_count_job(spark, sf001, Lake(scratch))
    finally:
        spark.conf.unset(key)
    path = out.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    parts = sorted(glob.glob(f"{path}/part-*"))
    assert len(parts) > 1
    words = [line.rsplit(",", 1)[0] for p in parts for line in open(p, encoding="utf-8").read().splitlines()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(words) == len(set(words))


def test_replace_day_leaves_other_days_and_clears_stale_rows(spark, scratch):
    lake = Lake(scratch)
    d1 = spark.createDataFrame([("a",), ("b",)], "x string")
    d2 = spark.createDataFrame([("c",)], "x string")
    lake.replace_day(d1, "ingest", "ds", "20240101")
    lake.replace_day(d2, "ingest", "ds", "20240102")
    lake.replace_day(d1.limit(0), "ingest", "ds", "20240101")
    lake.replace_day(d1.limit(0), "ingest", "ds", "20240101")
    assert lake.read_day(spark, "ingest", "ds", "20240101").count() == 0
    got = sorted(tuple(r) for r in lake.read_dataset(spark, "ingest", "ds").collect())
    assert got == [("c", "20240102")]


def test_bad_day_or_dataset_is_rejected_before_writing(spark, scratch):
    lake = Lake(scratch)
    df = spark.createDataFrame([("a",)], "x string")
    for day in ["20250230", "2025-01-01", "../x"]:
        with pytest.raises(ValueError):
            lake.replace_day(df, "ingest", "ds", day)
    with pytest.raises(ValueError):
        lake.replace_day(df, "ingest", "../ds", "20250101")
    assert not os.listdir(scratch)


def test_daily_refresh_rerun_and_restart(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    # Made-up ride rows in the raw file's shape.
    csv = write_text(f"{scratch}/in/rides.csv",
                     "DATE,TIME,PICK_UP_ADDRESS,_4,_5,_6\n7/1/2017,12:01:00 AM,\" 1 A St, QN\",,,\n"
                     "7/2/2017,1:00:00 PM,\" 2 B St, BK\",,,\n7/2/2017,1:00:00 PM,\" 2 B St, BK\",,,\n")
    first = sorted(tuple(r) for r in daily_refresh(spark, lake, "uberdata", "20170703", csv).collect())
    # A stopped attempt: staged task output under _temporary, some files moved, no marker.
    day_dir = lake.day_path("transform", "uberdata", "20170703")
    junk = spark.createDataFrame([("junk",)], "x string")
    junk.write.mode("append").parquet(day_dir)
    junk.write.parquet(f"{day_dir}/_temporary/0/task_0")
    os.remove(f"{day_dir}/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        lake.read_day(spark, "transform", "uberdata", "20170703")
    again = sorted(tuple(r) for r in daily_refresh(spark, lake, "uberdata", "20170703", csv).collect())
    assert first == again and len(again) == 3
    assert sorted(again)[0][-1] == "Saturday"


def test_backfill_replaces_range_only(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    schema = ("tripduration int, start_station_latitude string, start_station_longitude string, "
              "end_station_latitude string, end_station_longitude string, processing_date string")

    def land(folder, days):
        rows = [(600, "40.7", "-73.9", "40.71", "-73.91", d) for d in days]
        spark.createDataFrame(rows, schema).write.partitionBy("processing_date") \
            .option("header", "true").csv(folder)
        return folder

    first = land(f"{scratch}/landing1", ["20231231", "20240101", "20240102", "20240102"])
    backfill(spark, lake, "bikesharedata", first, "20231231", "20240102")
    # The day 20240102 was re-landed empty and 20240103 is new.
    second = land(f"{scratch}/landing2", ["20240101", "20240101", "20240103"])
    out = backfill(spark, lake, "bikesharedata", second, "20240101", "20240103")
    counts = {r.processing_date: r["count"] for r in out.groupBy("processing_date").count().collect()}
    assert counts == {"20240101": 2, "20240103": 1}
    assert out.where(F.col("distance").isNull()).count() == 0
    before = sorted(map(tuple, out.collect()))
    again = backfill(spark, lake, "bikesharedata", second, "20240101", "20240103")
    assert sorted(map(tuple, again.collect())) == before
    assert lake.read_day(spark, "transform", "bikesharedata", "20240102").count() == 0
    assert lake.read_day(spark, "ingest", "bikesharedata", "20240102").count() == 0
    assert lake.read_day(spark, "transform", "bikesharedata", "20231231").count() == 1


def test_daily_upsert_of_the_current_weather_table(spark, scratch, sf001):
    from lakebatch.plans.weather import upsert_current_day, upsert_weather_current

    lake = Lake(f"{scratch}/lake")
    weather = spark.read.parquet(f"{sf001}/weather_days.parquet")
    days = sorted(r[0] for r in weather.select("processing_date").distinct().collect())[:12]
    part = weather.where(F.col("processing_date").isin(days))
    lake.replace_days(part, "ingest", "weatherdata")
    for day in days:
        current = upsert_current_day(spark, lake, day)
    upsert_current_day(spark, lake, days[-1])  # a rerun of the last day changes nothing
    current = lake.read_day(spark, "transform", "weathercurrent", days[-1])
    got = sorted(tuple(r) for r in current.select(
        "date", "hum_avg", "temp_avg", "precip_sum", F.col("landed"), "versions").collect())
    want = sorted(tuple(r) for r in upsert_weather_current(part).collect())
    assert got == want


def test_refresh_all_keeps_going_when_one_dataset_fails(spark, scratch):
    from lakebatch.plans.refresh import daily_refresh_all

    lake = Lake(f"{scratch}/lake")
    # Made-up one-row inputs; the transit file is missing on purpose.
    rides = write_text(f"{scratch}/in/rides.csv", "DATE,TIME,PICK_UP_ADDRESS\n7/1/2017,1:00:00 PM,\" 1 A St\"\n")
    wx = write_text(f"{scratch}/in/weather.csv", "date,hum_avg\n20170701,79\n")
    paths = {"uberdata": rides, "transitData": f"{scratch}/in/missing.csv", "weatherdata": wx}
    with pytest.raises(RuntimeError, match="transitData"):
        daily_refresh_all(spark, lake, "20170702", paths)
    assert lake.read_day(spark, "transform", "weatherdata", "20170702").count() == 1
    assert lake.read_day(spark, "transform", "uberdata", "20170702").count() == 1


def test_day_filter_prunes_folders(spark, scratch):
    lake = Lake(scratch)
    df = spark.createDataFrame([("a", "20240101"), ("b", "20240102"), ("c", "20240103")],
                               "x string, processing_date string")
    lake.replace_days(df, "ingest", "ds")
    one = lake.read_dataset(spark, "ingest", "ds").where(F.col("processing_date") == "20240102")
    p = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in p and "processing_date" in p.split("PartitionFilters: [")[1].split("]")[0]
    assert [tuple(r) for r in one.collect()] == [("b", "20240102")]
