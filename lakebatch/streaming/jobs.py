"""Streaming jobs over rides, trips, transit schedules and text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.functions import (
    local_hour_start,
    parse_compact_date,
    parse_local_timestamp,
    parse_us_date,
)
from lakebatch.plans import duckdb_rules as _r
from lakebatch.plans.rides import rides_by_humidity
from lakebatch.plans.words import count_words, split_words
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.lake import DAY_COLUMN, Lake
from lakebatch.streaming.core import (
    BATCH,
    read_counts,
    read_current,
    run_batches,
    run_counts,
    run_table,
    table_stream,
)


# -- what is counted in each micro-batch ---------------------------------------------

def hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and local clock hour; trips without a start time drop out."""
    local = parse_local_timestamp("starttime")
    return (trips.where(local.isNotNull())
            .groupBy("start_station_id", local_hour_start(local).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("departures")))


def late_rides(rides: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Rides landing ``min_lag_days`` or more after their pick-up day, per day and lag."""
    lag = F.datediff(parse_compact_date(DAY_COLUMN), parse_us_date("DATE"))
    return (rides.select(DAY_COLUMN, lag.alias("lag_days"))
            .where(F.col("lag_days") >= F.lit(min_lag_days))
            .groupBy(DAY_COLUMN, "lag_days").agg(F.count(F.lit(1)).alias("rides")))


def bike_positions(trips: DataFrame) -> DataFrame:
    """Where each bike was last returned, and when: the end of its latest trip.

    The latest trip has the greatest stop time, then start time, then end station
    (NULL least).  Trips without a stop time say nothing.  As a maximum, it
    doesn't depend on the order in which trips arrive.
    """
    latest = F.max(F.struct(parse_local_timestamp("stoptime").alias("since"), parse_local_timestamp("starttime").alias("start"),
                            F.col("end_station_id").alias("station_id")))
    return (trips.where(parse_local_timestamp("stoptime").isNotNull()).groupBy("bikeid").agg(latest.alias("trip"))
            .select("bikeid", "trip.station_id", "trip.since"))


# -- jobs: run a stream to completion over a landed table -----------------------------

def stream_ingest(source: DataFrame, lake: Lake, dataset: str, checkpoint: str) -> None:
    """Land arriving rows in the ingest zone by processing day, exactly once.

    Each batch is kept by day under ``arrivals/<dataset>/batch=<id>``; the days it
    has rows for are then rebuilt from their arrivals alone.  A batch that is repeated
    after a failure replaces its own folder, so no row is lost or doubled, and
    day folders look like those of any other job.  A day that was replaced by
    hand stays so until more rows for it arrive.
    """
    arrivals = f"{lake.root}/arrivals/{dataset}"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(DAY_COLUMN).parquet(f"{arrivals}/{BATCH}={batch_id}")
        kept = batch.sparkSession.read.schema(batch.schema).option("basePath", arrivals)
        days = [r[0] for r in kept.parquet(f"{arrivals}/{BATCH}={batch_id}").select(DAY_COLUMN).distinct().collect()]
        rows = kept.parquet(arrivals).where(F.col(DAY_COLUMN).isin(days)).select(*batch.columns)
        lake.replace_days(rows, "ingest", dataset)

    run_batches(source, land, checkpoint)


def stream_ingest_rides_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or scratch_lake(spark, "stream-ingest-rides")
    source = table_stream(spark, tables_dir, "ride_requests")
    stream_ingest(source, lake, "uberdata", f"{lake.root}/_checkpoints/ingest-uberdata")
    return lake.read_dataset(spark, "ingest", "uberdata").select(*source.columns)


def _count_job(spark, tables_dir, table, count, keys, value):
    lake = scratch_lake(spark, f"stream-{value}")
    out = f"{lake.root}/mart/{value}"
    run_counts(table_stream(spark, tables_dir, table), count, out, f"{lake.root}/_checkpoints/{value}")
    return read_counts(spark, out, keys, value)


def stream_rides_by_humidity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    weather = read_table(spark, tables_dir, "weather_days")
    return _count_job(spark, tables_dir, "ride_requests", lambda rides: rides_by_humidity(rides, weather),
                      ["humidity_range"], "count")


def stream_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _count_job(spark, tables_dir, "text_lines", lambda lines: count_words(split_words(lines)), ["word"], "count")


def stream_station_hourly_departures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _count_job(spark, tables_dir, "bike_trips", hourly_departures,
                      ["start_station_id", "window_start"], "departures")


def stream_bike_positions_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Keep the table of bike positions current as trips stream in."""
    lake = lake or scratch_lake(spark, "stream-bike-positions")
    out = f"{lake.root}/mart/bikepositions"
    run_table(bike_positions(table_stream(spark, tables_dir, "bike_trips")), out, f"{lake.root}/_checkpoints/bikepositions")
    return read_current(spark, out)


def stream_late_ride_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _count_job(spark, tables_dir, "ride_requests", late_rides, [DAY_COLUMN, "lag_days"], "rides")


def stream_unique(source: DataFrame, key: str, out_dir: str, checkpoint: str) -> None:
    """Pass on the first row of each ``key``, however far apart its copies arrive.

    The keys met so far are the stream's state, so earlier output is never read again.
    """
    run_batches(source.dropDuplicates([key]),
                lambda batch, i: batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={i}"), checkpoint)


def stream_dedupe_transit_trips_job(spark: SparkSession, tables_dir: str,
                                    lake: Lake | None = None) -> DataFrame:
    """Emit each transit trip once, by ``trip_id``, from a stream of schedule rows."""
    lake = lake or scratch_lake(spark, "stream-dedupe-transit")
    source = table_stream(spark, tables_dir, "transit_trips")
    out = f"{lake.root}/transform/transitData-unique"
    stream_unique(source, "trip_id", out, f"{lake.root}/_checkpoints/dedupe-transit")
    return spark.read.option("basePath", out).parquet(out).select(*source.columns)


# -- reference SQL (DuckDB) for the drained streams ------------------------------------

STATION_HOURLY_DEPARTURES_SQL = f"""
SELECT start_station_id, date_trunc('hour', {_r.local_ts('starttime')}) AS window_start,
       COUNT(*)::BIGINT AS departures
FROM bike_trips WHERE {_r.local_ts('starttime')} IS NOT NULL GROUP BY ALL"""

LATE_RIDE_MONITOR_SQL = f"""
WITH l AS (SELECT processing_date,
                  CAST({_r.compact_date('processing_date')} - {_r.us_date('"DATE"')} AS INTEGER) AS lag_days
           FROM ride_requests)
SELECT processing_date, lag_days, COUNT(*)::BIGINT AS rides FROM l WHERE lag_days >= 2 GROUP BY ALL"""

BIKE_POSITIONS_SQL = f"""
SELECT bikeid, end_station_id AS station_id, {_r.local_ts('stoptime')} AS since
FROM bike_trips WHERE {_r.local_ts('stoptime')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY {_r.local_ts('stoptime')} DESC, {_r.local_ts('starttime')} DESC NULLS LAST,
                                                        end_station_id DESC NULLS LAST) = 1"""

INGEST_RIDES_SQL = "SELECT * FROM ride_requests"
