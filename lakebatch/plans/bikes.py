"""Bike-share trips: distance enrichment, station and bike reports.

Station and bike keys are skewed (one station holds a tenth of trip starts,
some bikes ride far more than others).  Every report here aggregates with
map-side partial aggregation, so a hot key costs one row per task before the
shuffle.  The only per-key ordering (bike relocations) is split by bike *and*
day, with a small second pass that links consecutive days.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebatch.functions import (
    haversine_miles,
    lenient_double,
    humidity_bucket,
    local_hour_start,
    parse_compact_date,
    parse_local_timestamp,
    weekday_name,
)
from lakebatch.operators.quantiles import exact_quantiles
from lakebatch.operators.tables import top_k
from lakebatch.plans import duckdb_rules as _r
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.files import table_job
from lakebatch.sources.lake import Lake

DATASET = "bikesharedata"
COORDINATES = ["start_station_latitude", "start_station_longitude",
               "end_station_latitude", "end_station_longitude"]
MAX_RIDE_SECONDS = 86400


def trip_distance() -> Column:
    """Great-circle miles between start and end station, rounded to 2 decimals."""
    return haversine_miles(*COORDINATES)


def enrich_bike_trips(df: DataFrame) -> DataFrame:
    """Keep every column and append ``distance`` (double, NULL if a coordinate is NULL)."""
    # The distance refers to each coordinate several times: text is read as a number once, in a step before.
    read = {f"_{c}": lenient_double(c) for c in COORDINATES}
    return df.withColumns(read).withColumn("distance", haversine_miles(*read)).drop(*read)


def _station_observations(df: DataFrame, *extra: str) -> DataFrame:
    """Two observations per trip, start and end, as ``(station_id, name, lat, lon, ...)``.

    Built with one ``explode`` over a two-element array, so the trips are read
    once rather than twice through a union.
    """
    def side(prefix: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_station_name").alias("name"),
            F.col(f"{prefix}_station_latitude").cast("double").alias("latitude"),
            F.col(f"{prefix}_station_longitude").cast("double").alias("longitude"),
            *[F.col(e) for e in extra],
        )
    obs = df.select(F.explode(F.array(side("start"), side("end"))).alias("o"))
    return obs.select("o.*").where(F.col("station_id").isNotNull())


def station_directory(df: DataFrame) -> DataFrame:
    """One row per station: most used name, usual coordinates and counts.

    Ties go to the smallest name, then the smallest latitude and longitude.
    Observations are first counted per (station, name, lat, lon); every later
    step works on those counts.
    """
    obs = _station_observations(df)
    base = (obs.groupBy("station_id", "name", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("n")))
    names = (base.where(F.col("name").isNotNull()).groupBy("station_id", "name")
             .agg(F.sum("n").alias("n"))
             .groupBy("station_id")
             .agg(F.min_by("name", F.struct((-F.col("n")).alias("k"), F.col("name"))).alias("name"),
                  F.count(F.lit(1)).alias("names")))
    valid = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
             & (F.col("latitude") != F.lit(0.0)) & (F.col("longitude") != F.lit(0.0)))
    coords = (base.where(valid).groupBy("station_id", "latitude", "longitude")
              .agg(F.sum("n").alias("n"))
              .groupBy("station_id")
              .agg(F.min_by(F.struct("latitude", "longitude"),
                            F.struct((-F.col("n")).alias("k"), "latitude", "longitude")).alias("c")))
    totals = base.groupBy("station_id").agg(F.sum("n").cast("bigint").alias("observations"))
    return (totals.join(names, "station_id", "left").join(coords, "station_id", "left")
            .select("station_id", "name", F.col("c.latitude").alias("latitude"),
                    F.col("c.longitude").alias("longitude"), "observations",
                    F.coalesce("names", F.lit(0)).cast("bigint").alias("names")))


def station_name_changes(df: DataFrame) -> DataFrame:
    """Names of stations that were renamed, with first and last use of each name."""
    obs = (_station_observations(df.withColumn("_start", parse_local_timestamp("starttime")), "_start")
           .where(F.col("_start").isNotNull() & F.col("name").isNotNull()))
    per_name = (obs.groupBy("station_id", "name")
                .agg(F.min("_start").alias("first_seen"), F.max("_start").alias("last_seen"),
                     F.count(F.lit(1)).alias("trips")))
    many = Window.partitionBy("station_id")
    return (per_name.withColumn("_names", F.count(F.lit(1)).over(many))
            .where(F.col("_names") >= F.lit(2)).drop("_names"))


def station_daily_flow(df: DataFrame) -> DataFrame:
    """Departures, arrivals and net bike change per station and calendar day."""
    start = parse_local_timestamp("starttime")
    stop = parse_local_timestamp("stoptime")
    dep = F.struct(F.col("start_station_id").alias("station_id"), F.to_date(start).alias("day"),
                   F.lit(1).alias("dep"), F.lit(0).alias("arr"))
    arr = F.struct(F.col("end_station_id").alias("station_id"), F.to_date(stop).alias("day"),
                   F.lit(0).alias("dep"), F.lit(1).alias("arr"))
    moves = (df.select(F.explode(F.array(dep, arr)).alias("m")).select("m.*")
             .where(F.col("station_id").isNotNull() & F.col("day").isNotNull()))
    return (moves.groupBy("station_id", "day")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def station_hourly_departures(df: DataFrame) -> DataFrame:
    """Departures per start station and clock hour of the start (NULL station kept).

    The batch twin of the streaming departures job, for backfills and checks.
    """
    start = parse_local_timestamp("starttime")
    return (df.where(start.isNotNull())
            .groupBy("start_station_id", local_hour_start(start).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("departures")))


def top_station_pairs(df: DataFrame, k: int = 50) -> DataFrame:
    pairs = (df.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .groupBy("start_station_id", "end_station_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.avg("tripduration").alias("mean_duration")))
    ranked = top_k(pairs, k, [F.col("trips").desc(), F.col("start_station_id").asc(),
                              F.col("end_station_id").asc()])
    return ranked.select("rank", "start_station_id", "end_station_id", "trips", "mean_duration")


def exact_distance_sum(d: Column) -> Column:
    """Sum of 2-decimal distances as an exact decimal, so the total does not
    depend on how rows are split over tasks; converted to double once."""
    return F.sum(d.cast("decimal(20,2)")).cast("double")


def trip_stats_by_usertype(df: DataFrame) -> DataFrame:
    """Trips, mean and total distance, mean duration per user type.

    Distance totals are exact decimal sums, so reruns on any partitioning
    agree to the last digit.
    """
    d = trip_distance()
    total = exact_distance_sum(d)
    return (df.groupBy("usertype")
            .agg(F.count(F.lit(1)).alias("trips"), (total / F.count(d)).alias("mean_distance"),
                 F.avg("tripduration").alias("mean_duration"), total.alias("total_distance")))


def trips_by_hour_and_weekday(df: DataFrame) -> DataFrame:
    start = parse_local_timestamp("starttime")
    return (df.groupBy(weekday_name(start).alias("dayofweek"), F.hour(start).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def bike_usage(df: DataFrame) -> DataFrame:
    start = parse_local_timestamp("starttime")
    d = F.col("tripduration")
    ride = F.when((d > F.lit(0)) & (d <= F.lit(MAX_RIDE_SECONDS)), d)
    return (df.groupBy("bikeid")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum(ride), F.lit(0)).cast("bigint").alias("ride_seconds"),
                 F.min(start).alias("first_start"), F.max(start).alias("last_start")))


def bike_relocations(df: DataFrame) -> DataFrame:
    """Trips that start away from where the same bike's previous trip ended.

    Rows that agree in bike, times and stations are one trip, however often and
    whenever it landed.  Trips are ordered per bike by start time, stop time,
    start and end station (NULLs last).  Consecutive trips on the same start day are
    compared with a window partitioned by ``(bikeid, day)``; the first trip of
    each day is compared with the last trip of the bike's previous active day
    through a second window over one summary row per bike and day.  No task
    ever holds more than one bike-day of trips.
    """
    trips = (df.select("bikeid", "start_station_id", "end_station_id",
                       parse_local_timestamp("starttime").alias("s"),
                       parse_local_timestamp("stoptime").alias("e"))
             .where(F.col("s").isNotNull()).distinct()
             .withColumn("day", F.to_date("s")))
    order = [F.col("s").asc_nulls_last(), F.col("e").asc_nulls_last(),
             F.col("start_station_id").asc_nulls_last(), F.col("end_station_id").asc_nulls_last()]
    in_day = Window.partitionBy("bikeid", "day").orderBy(*order)
    prev = F.lag(F.struct("end_station_id", "e"), 1).over(in_day)
    within = (trips.select("bikeid", "start_station_id", "s", prev.alias("p"))
              .where(F.col("p").isNotNull())
              .select("bikeid", F.col("p.end_station_id").alias("from_station"),
                      F.col("start_station_id").alias("to_station"),
                      F.col("p.e").alias("left_at"), F.col("s").alias("picked_at")))
    key = F.struct(F.col("s").isNull(), "s", F.col("e").isNull(), "e",
                   F.col("start_station_id").isNull(), "start_station_id",
                   F.col("end_station_id").isNull(), "end_station_id")
    days = (trips.groupBy("bikeid", "day")
            .agg(F.min_by(F.struct("start_station_id", "s"), key).alias("first"),
                 F.max_by(F.struct("end_station_id", "e"), key).alias("last")))
    across = (days.withColumn("p", F.lag("last", 1).over(Window.partitionBy("bikeid").orderBy("day")))
              .where(F.col("p").isNotNull())
              .select("bikeid", F.col("p.end_station_id").alias("from_station"),
                      F.col("first.start_station_id").alias("to_station"),
                      F.col("p.e").alias("left_at"), F.col("first.s").alias("picked_at")))
    moved = F.col("from_station").isNotNull() & F.col("to_station").isNotNull() & (
        F.col("from_station") != F.col("to_station"))
    return within.unionByName(across).where(moved)


AGE_BANDS = [(0, 17, "<18"), (18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"),
             (45, 54, "45-54"), (55, 64, "55-64"), (65, 99, "65+")]


def age_band(age: Column) -> Column:
    band = F.lit("unknown")
    for lo, hi, label in reversed(AGE_BANDS):
        band = F.when(age.between(lo, hi), F.lit(label)).otherwise(band)
    return F.when(age.isNull(), F.lit("unknown")).otherwise(band)


def rider_age_bands(df: DataFrame) -> DataFrame:
    age = F.year(parse_local_timestamp("starttime")) - F.col("birth_year")
    return df.groupBy(age_band(age).alias("band"), "gender").agg(F.count(F.lit(1)).alias("trips"))


def round_trip_share(df: DataFrame) -> DataFrame:
    same = F.col("end_station_id") == F.col("start_station_id")
    return (df.where(F.col("start_station_id").isNotNull()).groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(F.when(same, F.lit(1))).alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("trips")))


def bike_trips_by_humidity(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips per humidity bucket of the trip's start day (NULL-safe day pairing).

    Trips are counted per start day before the join, as for rides.
    """
    counts = (trips.groupBy(F.to_date(parse_local_timestamp("starttime")).alias("_d"))
              .agg(F.count(F.lit(1)).alias("_n")))
    w = (weather.select(parse_compact_date("date").alias("_wd"),
                                          humidity_bucket("hum_avg").alias("humidity_range")))
    return (counts.join(w, counts["_d"].eqNullSafe(w["_wd"])).groupBy("humidity_range")
            .agg(F.sum("_n").cast("bigint").alias("trips")))


def implausible_trips(df: DataFrame, max_mph: float = 30.0) -> DataFrame:
    """Trips failing a plausibility rule, with the first failing rule as ``reason``."""
    d = F.col("tripduration")
    dist = trip_distance()
    bad_coord = F.lit(False)
    for c in COORDINATES:
        bad_coord = bad_coord | F.col(c).isNull() | (F.col(c).cast("double") == F.lit(0.0))
    reason = (F.when((d <= F.lit(0)) | (d > F.lit(MAX_RIDE_SECONDS)), F.lit("bad_duration"))
              .when(bad_coord, F.lit("bad_coordinates"))
              .when(dist / (d / F.lit(3600.0)) > F.lit(max_mph), F.lit("too_fast")))
    return (df.select("starttime", "bikeid", "start_station_id", "end_station_id",
                      "tripduration", dist.alias("distance"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _plausible_durations(df: DataFrame) -> DataFrame:
    d = F.col("tripduration")
    return df.where((d > F.lit(0)) & (d <= F.lit(MAX_RIDE_SECONDS)))


def duration_percentiles_by_usertype(df: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 of plausible durations per user type."""
    q = exact_quantiles(_plausible_durations(df), ["usertype"], "tripduration",
                        {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "p99": Fraction(99, 100)},
                        count_name="trips")
    return q.select("usertype", "trips", "p50", "p90", "p99")


def approx_duration_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quantile sketches (Greenwald-Khanna) per user type; rank error about 1/accuracy."""
    q = F.percentile_approx("tripduration", [0.5, 0.9, 0.99], accuracy)
    return (_plausible_durations(df).groupBy("usertype").agg(q.alias("q"))
            .select("usertype", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_bikes_per_station(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct bikes per start station.

    DataSketches HLL sketches are exact while a station's set is small and
    keep about 0.8% standard error (``lg_k`` 14) beyond; memory per station is
    bounded whatever the number of trips.
    """
    sketch = F.hll_sketch_agg("bikeid", lg_k)
    return (df.where(F.col("start_station_id").isNotNull()).groupBy("start_station_id")
            .agg(F.hll_sketch_estimate(sketch).alias("bikes")))


# -- jobs over the landed tables ---------------------------------------------------

def enrich_bike_trips_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append distances to every landed trip into the transform zone, one folder per day."""
    lake = lake or scratch_lake(spark, "enrich-bike-trips")
    out = enrich_bike_trips(read_table(spark, tables_dir, "bike_trips"))
    lake.replace_days(out, "transform", DATASET)
    return lake.read_dataset(spark, "transform", DATASET).select(*out.columns)




station_directory_job = table_job(station_directory, "bike_trips")
station_name_changes_job = table_job(station_name_changes, "bike_trips")
station_daily_flow_job = table_job(station_daily_flow, "bike_trips")
top_station_pairs_job = table_job(top_station_pairs, "bike_trips")
station_hourly_departures_job = table_job(station_hourly_departures, "bike_trips")
trip_stats_by_usertype_job = table_job(trip_stats_by_usertype, "bike_trips")
trips_by_hour_and_weekday_job = table_job(trips_by_hour_and_weekday, "bike_trips")
bike_usage_job = table_job(bike_usage, "bike_trips")
bike_relocations_job = table_job(bike_relocations, "bike_trips")
rider_age_bands_job = table_job(rider_age_bands, "bike_trips")
round_trip_share_job = table_job(round_trip_share, "bike_trips")
bike_trips_by_humidity_job = table_job(bike_trips_by_humidity, "bike_trips", "weather_days")
implausible_trips_job = table_job(implausible_trips, "bike_trips")
duration_percentiles_by_usertype_job = table_job(duration_percentiles_by_usertype, "bike_trips")
approx_duration_quantiles_job = table_job(approx_duration_quantiles, "bike_trips")
approx_distinct_bikes_per_station_job = table_job(approx_distinct_bikes_per_station, "bike_trips")


# -- reference SQL (DuckDB) over the landed tables -----------------------------------

_START = _r.local_ts("starttime")
_STOP = _r.local_ts("stoptime")
_MILES = _r.trip_miles()
_BIKE_COLUMNS = ("tripduration, starttime, stoptime, start_station_id, start_station_name, "
                 "start_station_latitude, start_station_longitude, end_station_id, end_station_name, "
                 "end_station_latitude, end_station_longitude, bikeid, usertype, birth_year, gender, "
                 "processing_date")
_OBS = f"""
WITH o AS (
  SELECT start_station_id AS station_id, start_station_name AS name,
         start_station_latitude AS lat, start_station_longitude AS lon, {_START} AS t
  FROM bike_trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, {_START}
  FROM bike_trips WHERE end_station_id IS NOT NULL)"""

ENRICH_BIKE_TRIPS_SQL = f"SELECT {_BIKE_COLUMNS}, {_MILES} AS distance FROM bike_trips"

STATION_DIRECTORY_SQL = _OBS + """,
n AS (SELECT station_id, name, COUNT(*) AS c FROM o WHERE name IS NOT NULL GROUP BY ALL),
nb AS (SELECT station_id, name, COUNT(*) OVER (PARTITION BY station_id) AS names,
              row_number() OVER (PARTITION BY station_id ORDER BY c DESC, name) AS rn FROM n),
p AS (SELECT station_id, lat, lon, COUNT(*) AS c FROM o
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY ALL),
pb AS (SELECT station_id, lat, lon,
              row_number() OVER (PARTITION BY station_id ORDER BY c DESC, lat, lon) AS rn FROM p),
t AS (SELECT station_id, COUNT(*)::BIGINT AS observations FROM o GROUP BY 1)
SELECT t.station_id, nb.name, pb.lat AS latitude, pb.lon AS longitude, t.observations,
       COALESCE(nb.names, 0)::BIGINT AS names
FROM t LEFT JOIN nb ON nb.station_id = t.station_id AND nb.rn = 1
       LEFT JOIN pb ON pb.station_id = t.station_id AND pb.rn = 1"""

STATION_NAME_CHANGES_SQL = _OBS + """,
g AS (SELECT station_id, name, MIN(t) AS first_seen, MAX(t) AS last_seen, COUNT(*)::BIGINT AS trips
      FROM o WHERE t IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT * FROM g WHERE station_id IN (SELECT station_id FROM g GROUP BY 1 HAVING COUNT(*) >= 2)"""

STATION_DAILY_FLOW_SQL = f"""
WITH m AS (
  SELECT start_station_id AS station_id, CAST({_START} AS DATE) AS day, 1 AS dep, 0 AS arr FROM bike_trips
  UNION ALL
  SELECT end_station_id, CAST({_STOP} AS DATE), 0, 1 FROM bike_trips)
SELECT station_id, day, SUM(dep)::BIGINT AS departures, SUM(arr)::BIGINT AS arrivals,
       (SUM(arr) - SUM(dep))::BIGINT AS net
FROM m WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

TOP_STATION_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, trips, mean_duration
FROM (SELECT start_station_id, end_station_id, COUNT(*)::BIGINT AS trips,
             AVG(tripduration) AS mean_duration
      FROM bike_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL)
ORDER BY trips DESC, start_station_id, end_station_id LIMIT 50"""

TRIP_STATS_BY_USERTYPE_SQL = f"""
SELECT usertype, COUNT(*)::BIGINT AS trips,
       SUM(CAST({_MILES} AS DECIMAL(20, 2)))::DOUBLE / COUNT({_MILES}) AS mean_distance,
       AVG(tripduration) AS mean_duration,
       SUM(CAST({_MILES} AS DECIMAL(20, 2)))::DOUBLE AS total_distance
FROM bike_trips GROUP BY 1"""

TRIPS_BY_HOUR_AND_WEEKDAY_SQL = f"""
SELECT dayname({_START}) AS dayofweek, CAST(hour({_START}) AS INTEGER) AS hour, COUNT(*)::BIGINT AS trips
FROM bike_trips GROUP BY ALL"""

BIKE_USAGE_SQL = f"""
SELECT bikeid, COUNT(*)::BIGINT AS trips,
       COALESCE(SUM(tripduration) FILTER (WHERE tripduration > 0 AND tripduration <= 86400), 0)::BIGINT
         AS ride_seconds,
       MIN({_START}) AS first_start, MAX({_START}) AS last_start
FROM bike_trips GROUP BY 1"""

BIKE_RELOCATIONS_SQL = f"""
WITH t AS (SELECT DISTINCT bikeid, start_station_id, end_station_id, {_START} AS s, {_STOP} AS e
           FROM bike_trips WHERE {_START} IS NOT NULL),
     l AS (SELECT bikeid, start_station_id AS to_station, s AS picked_at,
                  lag(end_station_id) OVER w AS from_station, lag(e) OVER w AS left_at,
                  row_number() OVER w AS rn
           FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY s NULLS LAST, e NULLS LAST,
                               start_station_id NULLS LAST, end_station_id NULLS LAST))
SELECT bikeid, from_station, to_station, left_at, picked_at FROM l
WHERE rn > 1 AND from_station IS NOT NULL AND to_station IS NOT NULL AND from_station <> to_station"""

RIDER_AGE_BANDS_SQL = f"""
WITH a AS (SELECT year({_START}) - birth_year AS age, gender FROM bike_trips)
SELECT CASE WHEN age IS NULL OR age < 0 OR age > 99 THEN 'unknown'
            WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64'
            ELSE '65+' END AS band, gender, COUNT(*)::BIGINT AS trips
FROM a GROUP BY ALL"""

ROUND_TRIP_SHARE_SQL = """
SELECT start_station_id, COUNT(*)::BIGINT AS trips,
       COUNT(*) FILTER (WHERE end_station_id = start_station_id)::BIGINT AS round_trips,
       COUNT(*) FILTER (WHERE end_station_id = start_station_id) / COUNT(*) AS share
FROM bike_trips WHERE start_station_id IS NOT NULL GROUP BY 1"""

BIKE_TRIPS_BY_HUMIDITY_SQL = f"""
WITH t AS (SELECT CAST({_START} AS DATE) AS d FROM bike_trips),
     w AS (SELECT {_r.compact_date('"date"')} AS d, {_r.hum_bucket('hum_avg')} AS humidity_range
           FROM weather_days)
SELECT humidity_range, COUNT(*)::BIGINT AS trips FROM t JOIN w ON t.d IS NOT DISTINCT FROM w.d
GROUP BY 1"""

IMPLAUSIBLE_TRIPS_SQL = f"""
WITH t AS (SELECT *, {_MILES} AS distance FROM bike_trips),
     f AS (SELECT starttime, bikeid, start_station_id, end_station_id, tripduration, distance,
            CASE WHEN tripduration <= 0 OR tripduration > 86400 THEN 'bad_duration'
                 WHEN start_station_latitude IS NULL OR start_station_longitude IS NULL
                   OR end_station_latitude IS NULL OR end_station_longitude IS NULL
                   OR start_station_latitude = 0 OR start_station_longitude = 0
                   OR end_station_latitude = 0 OR end_station_longitude = 0 THEN 'bad_coordinates'
                 WHEN distance / (tripduration / 3600.0) > 30 THEN 'too_fast' END AS reason
           FROM t)
SELECT * FROM f WHERE reason IS NOT NULL"""

DURATION_PERCENTILES_BY_USERTYPE_SQL = """
WITH t AS (SELECT usertype, tripduration AS d FROM bike_trips WHERE tripduration > 0 AND tripduration <= 86400),
     r AS (SELECT usertype, d, row_number() OVER (PARTITION BY usertype ORDER BY d) AS rn,
                  COUNT(*) OVER (PARTITION BY usertype) AS n FROM t)
SELECT usertype, MAX(n)::BIGINT AS trips,
       MIN(d) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       MIN(d) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       MIN(d) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99
FROM r GROUP BY 1"""
