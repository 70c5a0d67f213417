"""Bike trips in the mart: a clean trip table, and counts that are safe to publish.

A trip that landed again is the same trip: rows that agree in all columns but the
processing date count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.functions import haversine_miles, humidity_bucket, parse_local_timestamp, snapshot_of_today
from lakebatch.plans import duckdb_rules as _r
from lakebatch.plans.bikes import MAX_RIDE_SECONDS, STATION_DIRECTORY_SQL, station_directory
from lakebatch.plans.weather import UPSERT_WEATHER_CURRENT_SQL, upsert_weather_current
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.lake import DAY_COLUMN, Lake

TRIPS = "biketrips"
COUNTS = "tripcounts"
#: Trips that a published figure stands for at least.
SMALLEST_GROUP = 10
#: What groups are told apart by, from the finest level to the coarsest.
LEVELS = (("start_station_id", "month", "decade", "gender"), ("start_station_id", "month"), ("month",))


def bike_trip_mart(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Each plausible trip once, with its stations' usual names, a distance and the day's weather.

    A trip is plausible if both its times can be read and it took at most a day.
    Names and coordinates are those the stations have in :func:`station_directory`,
    so a misspelt name or a missing coordinate in one row does no harm.  Trips
    without a station or without weather stay, with NULL in its place.
    """
    once = (trips.drop(DAY_COLUMN).distinct()
            .withColumn("started_at", parse_local_timestamp("starttime")).withColumn("stopped_at", parse_local_timestamp("stoptime"))
            .where(F.col("started_at").isNotNull() & F.col("stopped_at").isNotNull()
                   & (F.col("tripduration") > 0) & (F.col("tripduration") <= MAX_RIDE_SECONDS)))
    stations = station_directory(trips)

    def end(side: str) -> DataFrame:
        return stations.select(F.col("station_id").alias(f"{side}_station_id"), F.col("name").alias(f"{side}_name"),
                               F.col("latitude").alias(f"{side}_lat"), F.col("longitude").alias(f"{side}_lon"))

    days = upsert_weather_current(weather).select(F.col("date").alias("day"), humidity_bucket("hum_avg").alias("humidity_range"))
    return (once.withColumn("day", F.to_date("started_at"))
            .join(end("start"), "start_station_id", "left").join(end("end"), "end_station_id", "left").join(days, "day", "left")
            .select("bikeid", "started_at", "stopped_at", "tripduration", "start_station_id", "start_name", "end_station_id", "end_name",
                    "usertype", haversine_miles("start_lat", "start_lon", "end_lat", "end_lon").alias("distance"), "humidity_range"))


def publish_trip_counts(trips: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Trips per station, month and rider group, where no figure stands for fewer than ``smallest``.

    Trips of groups that are too small are counted again at the next coarser of
    ``LEVELS``; what is too small there as well is withheld.  No trip counts
    twice.  Columns that a level lacks are NULL; within a level NULL is a value of
    its own.  Trips without a readable start are left out.
    """
    month = F.trunc(parse_local_timestamp("starttime").cast("date"), "month")
    left = (trips.drop(DAY_COLUMN).distinct()
            .select("start_station_id", month.alias("month"), (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("decade"),
                    "gender", F.lit(1).alias("trips"))
            .where(F.col("month").isNotNull()))
    published = []
    for level, columns in enumerate(LEVELS, 1):
        groups = left.groupBy(*columns).agg(F.sum("trips").alias("trips"))
        published.append(groups.where(F.col("trips") >= smallest).select(F.lit(level).alias("level"), "*"))
        left = groups.where(F.col("trips") < smallest)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), published)


def _to_mart(spark: SparkSession, df: DataFrame, lake: Lake | None, name: str, day: str | None) -> DataFrame:
    lake, day = lake or scratch_lake(spark, name), day or snapshot_of_today()
    lake.replace_day(df, "mart", name, day)
    return lake.read_day(spark, "mart", name, day, schema=df.schema)


def bike_trip_mart_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None, day: str | None = None) -> DataFrame:
    """Write the trip table to the mart."""
    return _to_mart(spark, bike_trip_mart(*[read_table(spark, tables_dir, t) for t in ("bike_trips", "weather_days")]), lake, TRIPS, day)


def publish_trip_counts_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None, day: str | None = None) -> DataFrame:
    """Write the counts that may be published to the mart."""
    return _to_mart(spark, publish_trip_counts(read_table(spark, tables_dir, "bike_trips")), lake, COUNTS, day)


# -- reference SQL (DuckDB) ------------------------------------------------------------

BIKE_TRIP_MART_SQL = f"""
WITH s AS ({STATION_DIRECTORY_SQL}),
     w AS ({UPSERT_WEATHER_CURRENT_SQL}),
     t AS (SELECT DISTINCT * EXCLUDE (processing_date) FROM bike_trips)
SELECT bikeid, {_r.local_ts('starttime')} AS started_at, {_r.local_ts('stoptime')} AS stopped_at, tripduration,
       start_station_id, a.name AS start_name, end_station_id, b.name AS end_name, usertype,
       {_r.miles('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance, {_r.hum_bucket('w.hum_avg')} AS humidity_range
FROM t LEFT JOIN s a ON a.station_id = start_station_id LEFT JOIN s b ON b.station_id = end_station_id
LEFT JOIN w ON w.date = CAST({_r.local_ts('starttime')} AS DATE)
WHERE {_r.local_ts('starttime')} IS NOT NULL AND {_r.local_ts('stoptime')} IS NOT NULL AND tripduration BETWEEN 1 AND 86400"""

#: Marks each trip with the size of its group at every level.
PUBLISH_TRIP_COUNTS_SQL = f"""
WITH t AS (SELECT start_station_id, date_trunc('month', {_r.local_ts('starttime')})::DATE AS month,
                  CAST(floor(birth_year / 10.0) * 10 AS INTEGER) AS decade, gender
           FROM (SELECT DISTINCT * EXCLUDE (processing_date) FROM bike_trips) WHERE {_r.local_ts('starttime')} IS NOT NULL),
     a AS (SELECT *, COUNT(*) OVER (PARTITION BY start_station_id, month, decade, gender) AS n1 FROM t),
     b AS (SELECT *, COUNT(*) FILTER (n1 < 10) OVER (PARTITION BY start_station_id, month) AS n2 FROM a),
     c AS (SELECT *, COUNT(*) FILTER (n1 < 10 AND n2 < 10) OVER (PARTITION BY month) AS n3 FROM b),
     l AS (SELECT *, CASE WHEN n1 >= 10 THEN 1 WHEN n2 >= 10 THEN 2 WHEN n3 >= 10 THEN 3 END AS level FROM c)
SELECT level, CASE WHEN level < 3 THEN start_station_id END AS start_station_id, month, CASE WHEN level = 1 THEN decade END AS decade,
       CASE WHEN level = 1 THEN gender END AS gender, COUNT(*)::BIGINT AS trips
FROM l WHERE level IS NOT NULL GROUP BY ALL"""
