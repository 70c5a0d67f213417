"""Scheduled daily refresh: land a raw CSV in the ingest zone, then transform it.

Each step replaces exactly one day folder per dataset, so reruns (after a
success or a failure) leave the rows of one clean run.  Writes go through
Spark's commit protocol: a failed job leaves no committed files, and readers
of the ingest zone require the ``_SUCCESS`` marker, so leftovers of a failed
attempt are never transformed.

Four datasets are configured, each with its own transform job.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakebatch.functions.dates import snapshot_days, validate_snapshot
from lakebatch.plans.bikes import enrich_bike_trips, exact_distance_sum
from lakebatch.plans.rides import enrich_rides
from lakebatch.plans.transit import promote
from lakebatch.plans.weather import enrich_weather
from lakebatch.sources.files import CSV_OPTIONS, csv_columns, read_csv_text
from lakebatch.sources.lake import DAY_COLUMN, Lake, first_lines, stored, validate_dataset

Transform = Callable[[DataFrame], DataFrame]

TRANSFORMS: dict[str, Transform] = {
    "uberdata": enrich_rides,
    "weatherdata": enrich_weather,
    "transitData": promote,
    "bikesharedata": enrich_bike_trips,
}


def _transform_for(dataset: str, transform: Transform | None) -> Transform:
    if transform is not None:
        return transform
    if dataset not in TRANSFORMS:
        raise ValueError(f"no transform configured for dataset {dataset!r}")
    return TRANSFORMS[dataset]


def ingest_csv(spark: SparkSession, lake: Lake, dataset: str, day: str, csv_path: str) -> str:
    """Land one raw CSV (header, all text, cleaned names) as the ingest snapshot of ``day``."""
    validate_snapshot(day)
    validate_dataset(dataset)
    return lake.replace_day(read_csv_text(spark, csv_path), "ingest", dataset, day)


def transform_day(spark: SparkSession, lake: Lake, dataset: str, day: str,
                  transform: Transform | None = None) -> str:
    """Transform the committed ingest snapshot of ``day`` into the transform zone."""
    fn = _transform_for(dataset, transform)
    landed = lake.read_day(spark, "ingest", dataset, day)
    return lake.replace_day(fn(landed), "transform", dataset, day)


def daily_refresh(spark: SparkSession, lake: Lake, dataset: str, day: str, csv_path: str,
                  transform: Transform | None = None) -> DataFrame:
    """Ingest then transform one dataset for one processing day; return the transform snapshot.

    If the transform fails, neither zone has a committed snapshot of the day, so
    a reader never meets a new ingest beside an old transform.
    """
    validate_snapshot(day)
    validate_dataset(dataset)
    fn = _transform_for(dataset, transform)
    # A transform that does not fit the file's columns fails here, before anything is replaced.
    fn(read_csv_text(spark, csv_path))
    ingest_csv(spark, lake, dataset, day, csv_path)
    try:
        transform_day(spark, lake, dataset, day, fn)
    except Exception:
        lake.empty_day(spark, "ingest", dataset, day)
        lake.empty_day(spark, "transform", dataset, day)
        raise
    return lake.read_day(spark, "transform", dataset, day)


def daily_refresh_all(spark: SparkSession, lake: Lake, day: str,
                      csv_paths: Mapping[str, str]) -> DataFrame:
    """Refresh every configured dataset for ``day``; one row of row counts per dataset.

    ``csv_paths`` maps dataset names to that day's raw CSV.  The datasets are
    independent jobs: every dataset is attempted, one failing leaves the
    others' folders in place, and the failures are raised together at the end
    (a failed dataset has no committed transform snapshot for the day).
    """
    validate_snapshot(day)
    counts, failed = [], {}
    for dataset, path in csv_paths.items():
        try:
            daily_refresh(spark, lake, dataset, day, path)
        except Exception as err:  # keep refreshing the other datasets
            failed[dataset] = err
            continue
        counts.append((dataset,
                       lake.read_day(spark, "ingest", dataset, day).count(),
                       lake.read_day(spark, "transform", dataset, day).count()))
    if failed:
        names = ", ".join(f"{d}: {type(e).__name__}" for d, e in failed.items())
        raise RuntimeError(f"daily refresh of {day} failed for {names}") from next(iter(failed.values()))
    return spark.createDataFrame(counts, "dataset string, ingest_rows bigint, transform_rows bigint")


def _read_landed_days(spark: SparkSession, landing_root: str, in_range: Column) -> DataFrame:
    """Raw rows of many day folders; each file's columns are matched by its own header.

    The first line of each file names its columns, and files of equal headers are
    read together.
    """
    # Listed without their content.
    landed = (spark.read.format("binaryFile").option("basePath", landing_root).load(landing_root)
              .withColumn(DAY_COLUMN, F.col(DAY_COLUMN).cast("string")).where(in_range).select("path", "length"))
    files = defaultdict(list)
    for path, header in first_lines(spark, {r.path: r.length for r in landed.collect()}).items():
        files[header].append(path)
    frames = []
    for header, paths in files.items():
        names = csv_columns(next(csv.reader([header])))
        schema = StructType([*(StructField(n, StringType()) for n in names), StructField(DAY_COLUMN, StringType())])
        frames.append(spark.read.schema(schema).options(header="true", multiLine="true", basePath=landing_root, **CSV_OPTIONS)
                      .csv(paths))
    if not frames:
        raise FileNotFoundError(f"no landed days of the range under {landing_root}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def backfill(spark: SparkSession, lake: Lake, dataset: str, landing_root: str, first: str,
             last: str, transform: Transform | None = None) -> DataFrame:
    """Rebuild the ingest and transform snapshots of every day in ``[first, last]``.

    ``landing_root`` holds one folder ``processing_date=<yyyyMMdd>`` of raw CSV
    per landed day.  All days are read and transformed in one distributed job
    each, before anything in the lake is replaced: a transform that fails leaves
    both zones as they were.  Then exactly the days that have rows are replaced
    (dynamic partition overwrite).  A day of the range that has no rows
    but still has a folder from an earlier run gets an empty snapshot, so no
    stale rows survive.  Days outside the range are never touched.  Returns
    the transform zone of the range.
    """
    validate_snapshot(first)
    validate_snapshot(last)
    validate_dataset(dataset)
    fn = _transform_for(dataset, transform)
    in_range = (F.col(DAY_COLUMN) >= F.lit(first)) & (F.col(DAY_COLUMN) <= F.lit(last))
    # Rows are gathered by day once, for both zones.
    raw = stored(_read_landed_days(spark, landing_root, in_range).hint("rebalance", DAY_COLUMN), "backfill-raw")
    frames = {"ingest": raw, "transform": stored(fn(raw), "backfill-out")}
    present = {r[0] for r in raw.select(DAY_COLUMN).distinct().collect()}
    stale = set(snapshot_days(first, last)) - present
    try:
        for zone, frame in frames.items():
            lake.replace_days(frame, zone, dataset, gathered=True)
            for day in sorted(stale & set(lake.existing_days(spark, zone, dataset))):
                lake.replace_day(frame.limit(0), zone, dataset, day)
    except Exception:
        # Some days may hold a new ingest beside an old transform.
        for zone in frames:
            for day in sorted(present & set(lake.existing_days(spark, zone, dataset))):
                lake.empty_day(spark, zone, dataset, day)
        raise
    return lake.read_dataset(spark, "transform", dataset).where(in_range)


def backfill_summary(snapshots: DataFrame) -> DataFrame:
    """Trips and total distance per processing day of a bike-trip transform zone."""
    return (snapshots.groupBy(DAY_COLUMN)
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_distance_sum(F.col("distance")).alias("distance_total")))
