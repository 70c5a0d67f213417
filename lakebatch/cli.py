"""Command-line launcher for the lake jobs (``python -m lakebatch`` or spark-submit).

Commands take file paths and a processing day, as the scheduled jobs do:

    ingest      --csv FILE --lake ROOT --dataset NAME --day yyyyMMdd
    transform   --lake ROOT --dataset NAME --day yyyyMMdd
    refresh     --csv FILE --lake ROOT --dataset NAME --day yyyyMMdd
    rides-by-humidity --lake ROOT [--date yyyy-MM-dd]
    word-count  --input TEXT --output DIR
    yearly-totals --input CSV [--year YEAR] [--output DIR]

Results that are not files already are shown (``--show`` rows) or written as a
single CSV report to ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from lakebatch.plans import mortality, refresh, rides, words
from lakebatch.sources import Lake, read_csv_inferred, read_text_lines, write_csv_lines, write_csv_report


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakebatch", description="Run a lake job.")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("ingest", "refresh"):
        c = sub.add_parser(name)
        c.add_argument("--csv", required=True)
        c.add_argument("--lake", required=True)
        c.add_argument("--dataset", required=True)
        c.add_argument("--day", required=True)
    c = sub.add_parser("transform")
    c.add_argument("--lake", required=True)
    c.add_argument("--dataset", required=True)
    c.add_argument("--day", required=True)
    c = sub.add_parser("rides-by-humidity")
    c.add_argument("--lake", required=True)
    c.add_argument("--date", default=None, help="ISO processing date; today when left out")
    c = sub.add_parser("word-count")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)
    c = sub.add_parser("yearly-totals")
    c.add_argument("--input", required=True)
    c.add_argument("--year", type=int, default=mortality.REFERENCE_YEAR)
    c.add_argument("--output", default=None)
    for c in sub.choices.values():
        c.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    return p


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run one command and return its result (what was written, or the report)."""
    a = _parser().parse_args(argv)
    if a.command == "ingest":
        lake = Lake(a.lake)
        refresh.ingest_csv(spark, lake, a.dataset, a.day, a.csv)
        return lake.read_day(spark, "ingest", a.dataset, a.day)
    if a.command == "transform":
        lake = Lake(a.lake)
        refresh.transform_day(spark, lake, a.dataset, a.day)
        return lake.read_day(spark, "transform", a.dataset, a.day)
    if a.command == "refresh":
        return refresh.daily_refresh(spark, Lake(a.lake), a.dataset, a.day, a.csv)
    if a.command == "rides-by-humidity":
        return rides.rides_by_humidity_for_day(spark, Lake(a.lake), a.date)
    if a.command == "word-count":
        write_csv_lines(words.word_count(read_text_lines(spark, a.input)), a.output)
        return spark.read.schema(words.WORD_COUNT_SCHEMA).csv(a.output)
    totals = mortality.yearly_totals_by_sex(read_csv_inferred(spark, a.input), a.year)
    if a.output:
        write_csv_report(totals, a.output)
    return totals


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    spark = SparkSession.builder.appName("lakebatch").getOrCreate()
    result = run(spark, argv)
    show = _parser().parse_args(argv).show
    if show:
        result.show(show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
