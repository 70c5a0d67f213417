"""The command-line launcher on small made-up files."""

import glob
import os

from lakebatch.cli import run


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_word_count_command(spark, scratch):
    text = write(f"{scratch}/in/lines.txt", "It was the best of times,\nit was the worst of times,\n")
    out = run(spark, ["word-count", "--input", text, "--output", f"{scratch}/out"])
    assert {r.word: r["count"] for r in out.collect()} == {
        "it": 2, "was": 2, "the": 2, "best": 1, "of": 2, "times": 2, "worst": 1}
    assert glob.glob(f"{scratch}/out/part-*")


def test_yearly_totals_command(spark, scratch):
    csv = write(f"{scratch}/in/stats.csv", "year,sex,suicides_no\n1990,M,20\n1990,F,20\n1991,F,20\n")
    out = run(spark, ["yearly-totals", "--input", csv, "--year", "1990", "--output", f"{scratch}/rep"])
    assert sorted(map(tuple, out.collect())) == [("F", 20), ("M", 20)]
    assert len(glob.glob(f"{scratch}/rep/part-*.csv")) == 1


def test_refresh_then_daily_report(spark, scratch):
    lake = f"{scratch}/lake"
    # Made-up rides and weather for one processing day.
    rides = write(f"{scratch}/in/rides.csv", "DATE,TIME,PICK_UP_ADDRESS\n7/1/2017,12:01:00 AM,\" 1 A St, QN\"\n"
                                             "7/1/2017,1:00:00 PM,\" 2 B St, BK\"\n")
    wx = write(f"{scratch}/in/weather.csv", "date,hum_avg\n20170701,79\n")
    run(spark, ["refresh", "--csv", rides, "--lake", lake, "--dataset", "uberdata", "--day", "20170702"])
    run(spark, ["ingest", "--csv", wx, "--lake", lake, "--dataset", "weatherdata", "--day", "20170702"])
    run(spark, ["transform", "--lake", lake, "--dataset", "weatherdata", "--day", "20170702"])
    report = run(spark, ["rides-by-humidity", "--lake", lake, "--date", "2017-07-02"])
    assert [tuple(r) for r in report.collect()] == [(80, 2)]
