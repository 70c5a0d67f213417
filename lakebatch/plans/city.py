"""Reports that set rides, bike trips and weather side by side, day by day.

Rides and trips are counted per day first; what is joined are days, so neither a
busy day nor the size of the lake reaches the joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebatch.functions import (
    humidity_bucket,
    lenient_double,
    parse_compact_date,
    parse_local_timestamp,
    parse_us_date,
    snapshot_of_today,
    weekday_name,
)
from lakebatch.plans import duckdb_rules as _r
from lakebatch.plans.rides import publish_report
from lakebatch.plans.weather import current_weather
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.files import table_job
from lakebatch.sources.lake import DAY_COLUMN, Lake

MART = "dailycity"
#: The same report as a stored table with a folder per day, kept up to date by landings.
TABLE = "dailycity-days"


def daily_city_mart(rides: DataFrame, trips: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per day with any ride, bike trip or weather, counts beside readings.

    ``rides`` and ``bike_trips`` count rows, 0 when none; ``bikes`` counts
    different bikes.  Weather is the day's current row; its readings are NULL on
    days without one or where they are no numbers.  Trace rain counts as 0.
    """
    ride_days = (rides.groupBy(parse_us_date("DATE").alias("day")).agg(F.count(F.lit(1)).alias("rides")))
    trip_days = (trips.groupBy(F.to_date(parse_local_timestamp("starttime")).alias("day"), "bikeid").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("day").agg(F.sum("n").alias("bike_trips"), F.count("bikeid").alias("bikes")))
    rain = F.when(F.col("precip_sum") == F.lit("T"), F.lit(0.0)).otherwise(lenient_double("precip_sum"))
    weather_days = (current_weather(weather, ties=("temp_avg", "precip_sum"))
                    .select(F.col("date").alias("day"), lenient_double("temp_avg").alias("temp_avg"), rain.alias("precip"),
                            humidity_bucket("hum_avg").alias("humidity_range")))
    days = (ride_days.where(F.col("day").isNotNull())
            .join(trip_days.where(F.col("day").isNotNull()), "day", "full").join(weather_days, "day", "full"))
    return days.select("day", weekday_name("day").alias("dayofweek"),
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rides", "bike_trips", "bikes")],
                       "temp_avg", "precip", "humidity_range")


def store_city_mart(lake: Lake, mart: DataFrame) -> None:
    """Write days of :func:`daily_city_mart` to the stored table; other days stay."""
    lake.replace_days(mart, "mart", TABLE, by="day")


def update_city_mart(lake: Lake, rides: DataFrame, trips: DataFrame, weather: DataFrame, landed: str) -> DataFrame:
    """Bring the stored table up to date with the rows that landed on one processing date.

    Returns the touched days as they stand afterwards: those of which a ride, trip
    or weather row landed then.  They are built anew from all rows landed so far,
    as late trips may repeat bikes and weather may be revised; other days are
    neither computed nor written.  Running a landing again changes nothing.
    """
    sources = ((rides, parse_us_date("DATE")), (trips, F.to_date(parse_local_timestamp("starttime"))),
               (weather, parse_compact_date("date")))
    new = [df.where(F.col(DAY_COLUMN) == landed).select(day.alias("_touched")) for df, day in sources]
    touched = reduce(DataFrame.union, new).where(F.col("_touched").isNotNull()).distinct().checkpoint()
    mart = daily_city_mart(*[df.where(F.col(DAY_COLUMN) <= landed).join(touched, day == F.col("_touched"), "left_semi")
                             for df, day in sources])
    store_city_mart(lake, mart)
    return read_city_mart(lake, mart).join(touched, F.col("day") == F.col("_touched"), "left_semi")


def read_city_mart(lake: Lake, like: DataFrame) -> DataFrame:
    """The stored table, with the columns of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(lake.dataset_path("mart", TABLE)).select(*like.columns)


def ride_report_history(rides: DataFrame, weather: DataFrame) -> DataFrame:
    """What was known of each ride day after every landing that touched it.

    One row per day and processing date on which a ride or weather row of that
    day landed: the rides that were new, all rides so far, and the humidity
    bucket of the weather row that was current then.  Rows without a date are
    left out.
    """
    landing = ["day", "processing_date"]
    new_rides = (rides.groupBy(parse_us_date("DATE").alias("day"), "processing_date").agg(F.count(F.lit(1)).alias("new_rides")))
    # The current row is the one that landed last; of several, the one with the greatest text.
    new_weather = (weather.groupBy(parse_compact_date("date").alias("day"), "processing_date")
                   .agg(F.max(F.struct("processing_date", "hum_avg")).alias("w")))
    so_far = Window.partitionBy("day").orderBy("processing_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = F.coalesce("new_rides", F.lit(0)).cast("long")
    return (new_rides.join(new_weather, landing, "full").where(F.col("day").isNotNull())
            .select(*landing, new.alias("new_rides"), F.sum(new).over(so_far).alias("rides"), F.max("w").over(so_far).alias("w"))
            .select(*landing, "new_rides", "rides", humidity_bucket("w.hum_avg").alias("humidity_range")))


def daily_city_mart_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None, day: str | None = None) -> DataFrame:
    """Build the daily table from everything landed and publish it as one CSV in the mart."""
    lake = lake or scratch_lake(spark, "daily-city")
    mart = daily_city_mart(*[read_table(spark, tables_dir, t) for t in ("ride_requests", "bike_trips", "weather_days")])
    return publish_report(spark, mart, lake, MART, day or snapshot_of_today())


ride_report_history_job = table_job(ride_report_history, "ride_requests", "weather_days")


# -- reference SQL (DuckDB) ------------------------------------------------------------

DAILY_CITY_MART_SQL = f"""
WITH r AS (SELECT {_r.us_date('"DATE"')} AS day, COUNT(*) AS rides FROM ride_requests GROUP BY 1),
     b AS (SELECT CAST({_r.local_ts('starttime')} AS DATE) AS day, COUNT(*) AS bike_trips, COUNT(DISTINCT bikeid) AS bikes
           FROM bike_trips GROUP BY 1),
     w AS (SELECT {_r.compact_date('"date"')} AS day, * FROM weather_days WHERE {_r.compact_date('"date"')} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {_r.compact_date('"date"')}
                                      ORDER BY processing_date DESC, hum_avg DESC NULLS LAST, temp_avg DESC NULLS LAST,
                                               precip_sum DESC NULLS LAST) = 1),
     d AS (SELECT day FROM r UNION SELECT day FROM b UNION SELECT day FROM w)
SELECT day, dayname(day) AS dayofweek, COALESCE(rides, 0)::BIGINT AS rides, COALESCE(bike_trips, 0)::BIGINT AS bike_trips,
       COALESCE(bikes, 0)::BIGINT AS bikes, {_r.num('temp_avg')} AS temp_avg,
       CASE WHEN precip_sum = 'T' THEN 0.0 ELSE {_r.num('precip_sum')} END AS precip, {_r.hum_bucket('hum_avg')} AS humidity_range
FROM d LEFT JOIN r USING (day) LEFT JOIN b USING (day) LEFT JOIN w USING (day) WHERE day IS NOT NULL"""

#: Looks back over all landings for every row, without running totals.
RIDE_REPORT_HISTORY_SQL = f"""
WITH r AS (SELECT {_r.us_date('"DATE"')} AS day, processing_date FROM ride_requests),
     w AS (SELECT {_r.compact_date('"date"')} AS day, processing_date, hum_avg FROM weather_days),
     k AS (SELECT * FROM r UNION SELECT day, processing_date FROM w),
     n AS (SELECT day, processing_date, COUNT(*) AS n FROM r GROUP BY ALL)
SELECT k.day, k.processing_date,
       (SELECT COALESCE(SUM(n.n), 0) FROM n WHERE n.day = k.day AND n.processing_date = k.processing_date)::BIGINT AS new_rides,
       (SELECT COALESCE(SUM(n.n), 0) FROM n WHERE n.day = k.day AND n.processing_date <= k.processing_date)::BIGINT AS rides,
       (SELECT first({_r.hum_bucket('w.hum_avg')} ORDER BY w.processing_date DESC, w.hum_avg DESC NULLS LAST)
        FROM w WHERE w.day = k.day AND w.processing_date <= k.processing_date) AS humidity_range
FROM k WHERE k.day IS NOT NULL"""
