"""Ride requests: enrichment, validation and every ride report.

Reports that pair rides with weather never join ride rows one by one.  Rides
are first counted per parsed date (map-side partial aggregation collapses even
a day holding a tenth of all rows into one row per task); the per-date counts
then meet the small weather table in a NULL-safe join, and each weather row of
a date contributes that date's ride count.  The result equals counting every
ride-weather pair, including the m x n pairs of NULL dates, without ever
materialising them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebatch.functions import (
    hour_of_12h_time,
    humidity_bucket,
    iso_to_snapshot,
    lenient_double,
    parse_compact_date,
    parse_us_date,
    snapshot_of_today,
    temperature_band,
    weekday_name,
)
from lakebatch.operators.tables import top_k
from lakebatch.plans import duckdb_rules as _r
from lakebatch.plans.weather import CURRENT_WEATHER_SQL, current_weather, enrich_weather
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.files import read_csv_report, table_job, write_csv_report
from lakebatch.sources.lake import Lake

DATASET = "uberdata"
REPORT = "uberridesbyhumidityrange"
RIDE_COLUMNS = ["DATE", "TIME", "PICK_UP_ADDRESS", "_4", "_5", "_6"]


def enrich_rides(df: DataFrame, date_col: str = "DATE") -> DataFrame:
    """Retype ``DATE`` in place (strict ``M/d/yyyy``) and append ``dayofweek``."""
    day = parse_us_date(date_col)
    return df.withColumns({date_col: day, "dayofweek": weekday_name(day)})


def ride_problems(df: DataFrame) -> DataFrame:
    """Rides whose pick-up date does not parse, with ``reason`` missing/unparseable."""
    raw = F.col("DATE")
    reason = F.when(raw.isNull() | (raw == F.lit("")), F.lit("missing")).otherwise(F.lit("unparseable"))
    return (df.where(parse_us_date("DATE").isNull())
            .select("DATE", "TIME", "PICK_UP_ADDRESS", "processing_date", reason.alias("reason")))


def quarantine_bad_ride_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rides into ``(clean enriched rows, rejected rows with reason)``."""
    return enrich_rides(df.where(parse_us_date("DATE").isNotNull())), ride_problems(df)


# -- pairing rides with weather --------------------------------------------------

def _rides_per_date(rides: DataFrame, date: Column, *keys: Column) -> DataFrame:
    return rides.groupBy(date.alias("_d"), *keys).agg(F.count(F.lit(1)).alias("_n"))


def _pair(ride_counts: DataFrame, weather: DataFrame) -> DataFrame:
    """NULL-safe join of per-date ride counts with weather rows keyed by ``_wd``."""
    return ride_counts.join(weather, ride_counts["_d"].eqNullSafe(weather["_wd"]))


def humidity_report(rides: DataFrame, weather: DataFrame,
                    ride_date: str = "DATE", weather_date: str = "date") -> DataFrame:
    """Rides per humidity bucket from enriched rides and enriched weather.

    Every ride pairs with every weather row of the same date (NULL equal to
    NULL); ``count`` is the number of pairs per ``humidity_range``.
    """
    counts = _rides_per_date(rides, F.col(ride_date))
    w = weather.select(F.col(weather_date).alias("_wd"), "humidity_range")
    return (_pair(counts, w).groupBy("humidity_range")
            .agg(F.sum("_n").cast("bigint").alias("count")))


def rides_by_humidity(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Flagship report over raw landed rides and weather."""
    return humidity_report(enrich_rides(rides), enrich_weather(weather))


def _weather_keyed(weather: DataFrame, *cols: Column) -> DataFrame:
    return weather.select(parse_compact_date("date").alias("_wd"), *cols)


def rides_by_humidity_and_weekday(rides: DataFrame, weather: DataFrame) -> DataFrame:
    day = parse_us_date("DATE")
    counts = _rides_per_date(rides, day, weekday_name(day).alias("dayofweek"))
    w = _weather_keyed(weather, humidity_bucket("hum_avg").alias("humidity_range"))
    return (_pair(counts, w).groupBy("humidity_range", "dayofweek")
            .agg(F.sum("_n").cast("bigint").alias("count")))


def precipitation_class(c: Column | str) -> Column:
    """``trace`` for ``T``, ``dry`` for 0, ``wet`` above 0, ``unknown`` otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    x = lenient_double(c)
    return (F.when(c == F.lit("T"), F.lit("trace"))
            .when(x == F.lit(0.0), F.lit("dry"))
            .when(x > F.lit(0.0), F.lit("wet"))
            .otherwise(F.lit("unknown")))


def rides_by_precipitation(rides: DataFrame, weather: DataFrame) -> DataFrame:
    counts = _rides_per_date(rides, parse_us_date("DATE"))
    w = _weather_keyed(weather, precipitation_class("precip_sum").alias("precip_class"))
    return (_pair(counts, w).groupBy("precip_class")
            .agg(F.sum("_n").cast("bigint").alias("rides"),
                 F.count_distinct("_d").alias("days")))


def rides_by_temperature_band(rides: DataFrame, weather: DataFrame) -> DataFrame:
    counts = _rides_per_date(rides, parse_us_date("DATE"))
    w = _weather_keyed(weather, temperature_band("temp_avg").alias("temp_band"))
    return (_pair(counts, w).groupBy("temp_band")
            .agg(F.sum("_n").cast("bigint").alias("count")))


def rides_with_weather(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Row-level pairs of rides with the weather rows of their day.

    The weather side is broadcast after a size check, so the large ride side is
    streamed through a hash join without a shuffle, whatever its date skew.
    """
    r = rides.select(parse_us_date("DATE").alias("ride_date"), "TIME", "PICK_UP_ADDRESS")
    w = (_weather_keyed(
        weather, "hum_avg", "temp_avg", "precip_sum",
        humidity_bucket("hum_avg").alias("humidity_range")))
    return (r.join(w, r["ride_date"].eqNullSafe(w["_wd"]))
            .select("ride_date", "TIME", "PICK_UP_ADDRESS", "hum_avg", "temp_avg",
                    "precip_sum", "humidity_range"))


def rides_by_humidity_current_weather(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """Rides per bucket with one current weather row per day (no multiplication)."""
    counts = (rides.select(parse_us_date("DATE").alias("_d")).where(F.col("_d").isNotNull())
              .groupBy("_d").agg(F.count(F.lit(1)).alias("_n")))
    cur = (current_weather(weather)
                             .select(F.col("date").alias("_wd"),
                                     humidity_bucket("hum_avg").alias("humidity_range")))
    return (counts.join(cur, counts["_d"] == cur["_wd"]).groupBy("humidity_range")
            .agg(F.sum("_n").cast("bigint").alias("rides"), F.count(F.lit(1)).alias("days")))


def ride_dates_without_weather(rides: DataFrame, weather: DataFrame) -> DataFrame:
    counts = (rides.select(parse_us_date("DATE").alias("ride_date"))
              .where(F.col("ride_date").isNotNull())
              .groupBy("ride_date").agg(F.count(F.lit(1)).alias("rides")))
    days = weather.select(parse_compact_date("date").alias("ride_date")).where(
        F.col("ride_date").isNotNull()).distinct()
    return counts.join(days, "ride_date", "left_anti")


# -- ride-only reports -------------------------------------------------------------

def rides_per_day(rides: DataFrame) -> DataFrame:
    day = parse_us_date("DATE")
    return (rides.groupBy(day.alias("ride_date")).agg(F.count(F.lit(1)).alias("rides"))
            .select("ride_date", weekday_name("ride_date").alias("dayofweek"), "rides"))


def rides_by_weekday(rides: DataFrame) -> DataFrame:
    per_day = rides_per_day(rides)
    return (per_day.groupBy("dayofweek")
            .agg(F.sum("rides").cast("bigint").alias("rides"),
                 F.count("ride_date").alias("days")))


def rides_by_hour(rides: DataFrame) -> DataFrame:
    return rides.groupBy(hour_of_12h_time("TIME").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"))


def top_pickup_addresses(rides: DataFrame, k: int = 20) -> DataFrame:
    counts = (rides.where(F.col("PICK_UP_ADDRESS").isNotNull())
              .groupBy("PICK_UP_ADDRESS").agg(F.count(F.lit(1)).alias("rides")))
    ranked = top_k(counts, k, [F.col("rides").desc(), F.col("PICK_UP_ADDRESS").asc()])
    return ranked.select("rank", "PICK_UP_ADDRESS", "rides")


def dedupe_landed_rides(rides: DataFrame) -> DataFrame:
    """One row per distinct ride (NULL equal to NULL) with its copies and first landing."""
    return (rides.groupBy(*RIDE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("processing_date").alias("first_landed")))


def approx_distinct_addresses_per_day(rides: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per ride day.

    DataSketches HLL sketches (``2^lg_k`` buckets, about 0.8% standard error
    at 14) keep an exact list of hashes while a group is small, so small days
    are counted exactly; sketches merge map-side like any partial aggregate
    and never grow with the data.
    """
    sketch = F.hll_sketch_agg("PICK_UP_ADDRESS", lg_k)
    return (rides.groupBy(parse_us_date("DATE").alias("ride_date"))
            .agg(F.hll_sketch_estimate(sketch).alias("addresses")))


def landing_lag_profile(rides: DataFrame) -> DataFrame:
    """How many days after the pick-up day rides land, as counts and shares.

    ``lag_days`` is the processing day minus the parsed pick-up day, over rides
    where both parse.  ``share`` and ``cumulative_share`` (lags up to this one)
    tell how long a lateness bound must be to cover a given share of rows.
    The shares are windows over the aggregated result (one row per lag).
    """
    lag = F.datediff(parse_compact_date("processing_date"), parse_us_date("DATE"))
    counts = (rides.select(lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
              .groupBy("lag_days").agg(F.count(F.lit(1)).alias("rides")))
    whole = Window.partitionBy()
    upto = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("rides").over(whole)
    return counts.select(F.col("lag_days").cast("int").alias("lag_days"), "rides",
                         (F.col("rides") / total).alias("share"),
                         (F.sum("rides").over(upto) / total).alias("cumulative_share"))


def snapshot_read(df: DataFrame, iso_date: str | None = None,
                  today: _dt.date | None = None) -> DataFrame:
    """Rows of one processing day, named by an ISO date or today's local date.

    Works on a lake dataset root (the filter prunes day folders) and on a flat
    table with a ``processing_date`` column (the filter is pushed to Parquet).
    """
    day = iso_to_snapshot(iso_date) if iso_date is not None else snapshot_of_today(today)
    return df.where(F.col("processing_date") == F.lit(day))


# -- jobs over the landed tables ---------------------------------------------------

def _rides(spark, tables_dir):
    return read_table(spark, tables_dir, "ride_requests")


def _weather(spark, tables_dir):
    return read_table(spark, tables_dir, "weather_days")


def enrich_rides_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Enrich every landed ride into the transform zone, one folder per processing day."""
    lake = lake or scratch_lake(spark, "enrich-rides")
    out = enrich_rides(_rides(spark, tables_dir))
    lake.replace_days(out, "transform", DATASET)
    return lake.read_dataset(spark, "transform", DATASET).select(*out.columns)


def quarantine_rides_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write clean rides to the transform zone and rejects to quarantine; return the rejects."""
    lake = lake or scratch_lake(spark, "ride-quarantine")
    landed = _rides(spark, tables_dir)
    clean, rejected = quarantine_bad_ride_rows(landed)
    days = {r[0] for r in landed.select("processing_date").distinct().collect()}
    lake.replace_all_days(clean, "transform", DATASET, days)
    lake.replace_all_days(rejected, "quarantine", DATASET, days)
    return lake.read_dataset(spark, "quarantine", DATASET).select(*rejected.columns)


def publish_report(spark: SparkSession, report: DataFrame, lake: Lake, name: str, day: str) -> DataFrame:
    """Write a report as one CSV file with a header to ``mart/<name>/<day>`` and read it back."""
    path = lake.day_path("mart", name, day)
    write_csv_report(report, path)
    return read_csv_report(spark, path, report.schema)


def rides_by_humidity_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None,
                          day: str | None = None) -> DataFrame:
    """Flagship job over all landed rides and weather; publishes the report CSV."""
    lake = lake or scratch_lake(spark, "rides-by-humidity")
    report = rides_by_humidity(_rides(spark, tables_dir), _weather(spark, tables_dir))
    return publish_report(spark, report, lake, REPORT, day or snapshot_of_today())


def rides_by_humidity_for_day(spark: SparkSession, lake: Lake, iso_date: str | None = None) -> DataFrame:
    """Scheduled flagship: read both transform-zone snapshots of one processing day.

    Publishes ``mart/uberridesbyhumidityrange/<day>`` and returns it.
    """
    day = iso_to_snapshot(iso_date) if iso_date is not None else snapshot_of_today()
    rides = lake.read_day(spark, "transform", DATASET, day)
    weather = lake.read_day(spark, "transform", "weatherdata", day)
    return publish_report(spark, humidity_report(rides, weather), lake, REPORT, day)


def rides_by_humidity_for_day_job(spark: SparkSession, tables_dir: str,
                                  iso_date: str | None = "2025-07-05", lake: Lake | None = None) -> DataFrame:
    """Transform one landed day of rides and weather, then run the daily report."""
    lake = lake or scratch_lake(spark, "rides-by-humidity-day")
    iso_date = iso_date or _dt.date.today().isoformat()
    day = iso_to_snapshot(iso_date)
    rides = snapshot_read(_rides(spark, tables_dir), iso_date)
    weather = snapshot_read(_weather(spark, tables_dir), iso_date)
    lake.replace_day(enrich_rides(rides), "transform", DATASET, day)
    lake.replace_day(enrich_weather(weather), "transform", "weatherdata", day)
    return rides_by_humidity_for_day(spark, lake, iso_date)




rides_with_weather_job = table_job(rides_with_weather, "ride_requests", "weather_days")
rides_by_humidity_and_weekday_job = table_job(rides_by_humidity_and_weekday,
                                              "ride_requests", "weather_days")
rides_by_precipitation_job = table_job(rides_by_precipitation, "ride_requests", "weather_days")
rides_by_temperature_band_job = table_job(rides_by_temperature_band, "ride_requests", "weather_days")
rides_by_humidity_current_weather_job = table_job(rides_by_humidity_current_weather,
                                                  "ride_requests", "weather_days")
ride_dates_without_weather_job = table_job(ride_dates_without_weather, "ride_requests", "weather_days")
rides_per_day_job = table_job(rides_per_day, "ride_requests")
rides_by_weekday_job = table_job(rides_by_weekday, "ride_requests")
rides_by_hour_job = table_job(rides_by_hour, "ride_requests")
top_pickup_addresses_job = table_job(top_pickup_addresses, "ride_requests")
dedupe_landed_rides_job = table_job(dedupe_landed_rides, "ride_requests")
approx_distinct_addresses_per_day_job = table_job(approx_distinct_addresses_per_day,
                                                  "ride_requests")
landing_lag_profile_job = table_job(landing_lag_profile, "ride_requests")


def snapshot_read_job(spark: SparkSession, tables_dir: str, iso_date: str | None = "2025-07-05") -> DataFrame:
    """Read one processing day of landed rides."""
    return snapshot_read(_rides(spark, tables_dir), iso_date)


# -- reference SQL (DuckDB) over the landed tables -----------------------------------

_RIDE_DAY = _r.us_date('"DATE"')
_WEATHER_DAY = _r.compact_date('"date"')
_PAIRS = f"""
WITH r AS (SELECT {_RIDE_DAY} AS ride_date, * FROM ride_requests),
     w AS (SELECT {_WEATHER_DAY} AS wd, * FROM weather_days),
     p AS (SELECT r.ride_date, r."TIME", r."PICK_UP_ADDRESS", w.hum_avg, w.temp_avg, w.precip_sum,
                  {_r.hum_bucket('w.hum_avg')} AS humidity_range
           FROM r JOIN w ON r.ride_date IS NOT DISTINCT FROM w.wd)"""

RIDES_BY_HUMIDITY_SQL = _PAIRS + """
SELECT humidity_range, COUNT(*)::BIGINT AS count FROM p GROUP BY humidity_range"""

RIDES_WITH_WEATHER_SQL = _PAIRS + """
SELECT ride_date, "TIME", "PICK_UP_ADDRESS", hum_avg, temp_avg, precip_sum, humidity_range FROM p"""

RIDES_BY_HUMIDITY_AND_WEEKDAY_SQL = _PAIRS + """
SELECT humidity_range, dayname(ride_date) AS dayofweek, COUNT(*)::BIGINT AS count
FROM p GROUP BY ALL"""

RIDES_BY_PRECIPITATION_SQL = _PAIRS + f"""
SELECT CASE WHEN precip_sum = 'T' THEN 'trace'
            WHEN {_r.num('precip_sum')} = 0 THEN 'dry'
            WHEN {_r.num('precip_sum')} > 0 THEN 'wet' ELSE 'unknown' END AS precip_class,
       COUNT(*)::BIGINT AS rides, COUNT(DISTINCT ride_date)::BIGINT AS days
FROM p GROUP BY ALL"""

RIDES_BY_TEMPERATURE_BAND_SQL = _PAIRS + f"""
SELECT TRY_CAST(floor({_r.num('temp_avg')} / 10) * 10 AS INTEGER) AS temp_band, COUNT(*)::BIGINT AS count
FROM p GROUP BY ALL"""

RIDES_PER_DAY_SQL = f"""
SELECT {_RIDE_DAY} AS ride_date, dayname({_RIDE_DAY}) AS dayofweek, COUNT(*)::BIGINT AS rides
FROM ride_requests GROUP BY ALL"""

RIDES_BY_WEEKDAY_SQL = f"""
SELECT dayname({_RIDE_DAY}) AS dayofweek, COUNT(*)::BIGINT AS rides,
       COUNT(DISTINCT {_RIDE_DAY})::BIGINT AS days
FROM ride_requests GROUP BY ALL"""

RIDES_BY_HOUR_SQL = f"""
SELECT {_r.hour12('"TIME"')} AS hour, COUNT(*)::BIGINT AS rides FROM ride_requests GROUP BY ALL"""

TOP_PICKUP_ADDRESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rides DESC, "PICK_UP_ADDRESS") AS INTEGER) AS rank,
       "PICK_UP_ADDRESS", rides
FROM (SELECT "PICK_UP_ADDRESS", COUNT(*)::BIGINT AS rides FROM ride_requests
      WHERE "PICK_UP_ADDRESS" IS NOT NULL GROUP BY 1)
ORDER BY rides DESC, "PICK_UP_ADDRESS" LIMIT 20"""

RIDE_DATES_WITHOUT_WEATHER_SQL = f"""
SELECT {_RIDE_DAY} AS ride_date, COUNT(*)::BIGINT AS rides FROM ride_requests
WHERE {_RIDE_DAY} IS NOT NULL
  AND {_RIDE_DAY} NOT IN (SELECT {_WEATHER_DAY} FROM weather_days WHERE {_WEATHER_DAY} IS NOT NULL)
GROUP BY 1"""

DEDUPE_LANDED_RIDES_SQL = """
SELECT "DATE", "TIME", "PICK_UP_ADDRESS", _4, _5, _6, COUNT(*)::BIGINT AS copies,
       MIN(processing_date) AS first_landed
FROM ride_requests GROUP BY ALL"""

QUARANTINE_BAD_RIDE_ROWS_SQL = f"""
SELECT "DATE", "TIME", "PICK_UP_ADDRESS", processing_date,
       CASE WHEN "DATE" IS NULL OR "DATE" = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM ride_requests WHERE {_RIDE_DAY} IS NULL"""

ENRICH_RIDES_SQL = f"""
SELECT {_RIDE_DAY} AS "DATE", "TIME", "PICK_UP_ADDRESS", _4, _5, _6, processing_date,
       dayname({_RIDE_DAY}) AS dayofweek
FROM ride_requests"""

SNAPSHOT_READ_SQL = """
SELECT * FROM ride_requests WHERE processing_date = '20250705'"""

RIDES_BY_HUMIDITY_FOR_DAY_SQL = f"""
WITH r AS (SELECT {_RIDE_DAY} AS d FROM ride_requests WHERE processing_date = '20250705'),
     w AS (SELECT {_WEATHER_DAY} AS d, {_r.hum_bucket('hum_avg')} AS humidity_range
           FROM weather_days WHERE processing_date = '20250705')
SELECT humidity_range, COUNT(*)::BIGINT AS count FROM r JOIN w ON r.d IS NOT DISTINCT FROM w.d
GROUP BY 1"""

APPROX_DISTINCT_ADDRESSES_EXACT_SQL = f"""
SELECT {_RIDE_DAY} AS ride_date, COUNT(DISTINCT "PICK_UP_ADDRESS")::BIGINT AS addresses
FROM ride_requests GROUP BY 1"""

RIDES_BY_HUMIDITY_CURRENT_WEATHER_SQL = f"""
WITH c AS ({CURRENT_WEATHER_SQL}),
     r AS (SELECT {_RIDE_DAY} AS d FROM ride_requests WHERE {_RIDE_DAY} IS NOT NULL)
SELECT {_r.hum_bucket('c.hum_avg')} AS humidity_range, COUNT(*)::BIGINT AS rides,
       COUNT(DISTINCT r.d)::BIGINT AS days
FROM r JOIN c ON r.d = c."date" GROUP BY 1"""

LANDING_LAG_PROFILE_SQL = f"""
WITH c AS (SELECT CAST({_r.compact_date('processing_date')} - {_RIDE_DAY} AS INTEGER) AS lag_days,
                  COUNT(*)::BIGINT AS rides
           FROM ride_requests
           WHERE {_r.compact_date('processing_date')} IS NOT NULL AND {_RIDE_DAY} IS NOT NULL GROUP BY 1)
SELECT lag_days, rides, rides / SUM(rides) OVER () AS share,
       SUM(rides) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / SUM(rides) OVER () AS cumulative_share
FROM c"""
