"""Fleet sizing: bikes in use at once, and the bikes and docks each station needs.

Both reports follow a level through the day: it changes where trips start and
stop.  Changes are first summed per second, so however many trips share a bike, a
station or a moment, one key of one day never has more than 86,400 rows to order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.functions import parse_local_timestamp
from lakebatch.plans import duckdb_rules as _r
from lakebatch.plans.bikes import MAX_RIDE_SECONDS
from lakebatch.sources.files import table_job

DAY_SECONDS = 86400


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _so_far(keys: list[str], order: str):
    """Rows of the keys up to the current one."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def peak_bikes_in_use(df: DataFrame) -> DataFrame:
    """Per day, the most bikes in use at the same moment and the first second of that.

    A bike is in use from a trip's start up to its stop; overlapping and repeated
    trips of a bike count once.  A trip past midnight counts on each of its days,
    from 00:00:00.  Trips without both times, or with a duration that is not
    within a day, are left out.

    Starts and stops are summed per bike and second.  Where a bike's sum leaves or
    returns to zero, the fleet's level changes by one; those changes are summed
    over all bikes and followed through the day.
    """
    start, stop = parse_local_timestamp("starttime"), parse_local_timestamp("stoptime")
    ride = F.col("tripduration")
    trips = (df.where((ride > 0) & (ride <= MAX_RIDE_SECONDS))
             .select("bikeid", start.alias("s"), stop.alias("e")).where(F.col("e") > F.col("s")))
    last_day = F.to_date(F.col("e") - F.expr("INTERVAL 1 SECOND"))
    parts = trips.select("bikeid", "s", "e", F.explode(F.sequence(F.to_date("s"), last_day)).alias("day"))
    begins = F.when(F.to_date("s") == F.col("day"), _second_of_day(F.col("s"))).otherwise(0)
    ends = F.when(F.to_date("e") == F.col("day"), _second_of_day(F.col("e"))).otherwise(DAY_SECONDS)
    moves = (parts.select("bikeid", "day", F.explode(F.array(
                 F.struct(begins.alias("second"), F.lit(1).alias("change")),
                 F.struct(ends.alias("second"), F.lit(-1).alias("change")))).alias("m"))
             .groupBy("bikeid", "day", F.col("m.second").alias("second")).agg(F.sum("m.change").alias("change")))
    trips_now = F.sum("change").over(_so_far(["bikeid", "day"], "second"))
    turns = (moves.withColumn("now", trips_now)
             .withColumn("before", F.col("now") - F.col("change"))
             .select("day", "second", ((F.col("now") > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("turn")))
    level = F.sum("turn").over(_so_far(["day"], "second"))
    return (turns.where((F.col("turn") != 0) & (F.col("second") < DAY_SECONDS))
            .groupBy("day", "second").agg(F.sum("turn").alias("turn"))
            .select("day", "second", level.alias("level"))
            .groupBy("day").agg(F.max("level").alias("peak"),
                                F.min_by("second", F.struct(-F.col("level"), "second")).alias("second"))
            .select("day", "peak", (F.col("day").cast("timestamp_ntz")
                                    + F.make_dt_interval(secs=F.col("second"))).alias("peak_at")))


def station_capacity_needs(df: DataFrame) -> DataFrame:
    """Per station and day, the bikes needed at midnight and the docks needed.

    A station's balance is its arrivals minus departures since midnight, taken
    after each second.  ``bikes_needed`` is how far it falls below zero;
    ``docks_needed`` adds how far it rises above.  A station that starts the day
    with ``bikes_needed`` bikes holds between 0 and ``docks_needed`` all day.

    Each hour is followed on its own: its total, lowest and highest balance then
    combine with the hours before, so a busy station's day is shared by many tasks.
    """
    def move(station: str, time: str, change: int) -> Column:
        return F.struct(F.col(station).alias("station_id"), parse_local_timestamp(time).alias("at"), F.lit(change).alias("change"))

    hour, station_day = F.hour("at"), ["station_id", "day"]
    moves = (df.select(F.explode(F.array(move("start_station_id", "starttime", -1), move("end_station_id", "stoptime", 1))).alias("m"))
             .select("m.*").where(F.col("station_id").isNotNull() & F.col("at").isNotNull())
             .groupBy("station_id", F.to_date("at").alias("day"), hour.alias("hour"), _second_of_day(F.col("at")).alias("second"))
             .agg(F.sum("change").alias("change")))
    hours = (moves.withColumn("balance", F.sum("change").over(_so_far([*station_day, "hour"], "second")))
             .groupBy(*station_day, "hour")
             .agg(F.sum("change").alias("total"), F.min("balance").alias("low"), F.max("balance").alias("high")))
    before = F.sum("total").over(_so_far(station_day, "hour")) - F.col("total")
    return (hours.select(*station_day, (before + F.col("low")).alias("low"), (before + F.col("high")).alias("high"))
            .groupBy(*station_day).agg(F.greatest(-F.min("low"), F.lit(0)).cast("long").alias("bikes_needed"),
                                       F.greatest(F.max("high"), F.lit(0)).cast("long").alias("_above"))
            .select(*station_day, "bikes_needed", (F.col("bikes_needed") + F.col("_above")).alias("docks_needed")))


peak_bikes_in_use_job = table_job(peak_bikes_in_use, "bike_trips")
station_capacity_needs_job = table_job(station_capacity_needs, "bike_trips")


# -- reference SQL (DuckDB) ------------------------------------------------------------

#: Counts the bikes on the road at every moment a trip starts, and at midnight.
PEAK_BIKES_IN_USE_SQL = f"""
WITH t AS (SELECT DISTINCT bikeid, {_r.local_ts('starttime')} AS s, {_r.local_ts('stoptime')} AS e
           FROM bike_trips WHERE tripduration > 0 AND tripduration <= 86400),
     d AS (SELECT bikeid, s, e,
                  unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 SECOND),
                                         INTERVAL 1 DAY)) AS day
           FROM t WHERE e > s),
     m AS (SELECT DISTINCT day, greatest(s, day) AS moment FROM d),
     c AS (SELECT m.day, m.moment, COUNT(DISTINCT d.bikeid) AS n
           FROM m JOIN d ON d.day = m.day AND d.s <= m.moment AND d.e > m.moment GROUP BY ALL)
SELECT day::DATE AS day, n::BIGINT AS peak, moment AS peak_at FROM c
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, moment) = 1"""

STATION_CAPACITY_NEEDS_SQL = f"""
WITH m AS (SELECT start_station_id AS station_id, {_r.local_ts('starttime')} AS moment, -1 AS change FROM bike_trips
           UNION ALL SELECT end_station_id, {_r.local_ts('stoptime')}, 1 FROM bike_trips),
     s AS (SELECT station_id, moment::DATE AS day, moment, SUM(change) AS change FROM m
           WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
     b AS (SELECT station_id, day, SUM(change) OVER (PARTITION BY station_id, day ORDER BY moment) AS balance FROM s)
SELECT station_id, day, greatest(-MIN(balance), 0)::BIGINT AS bikes_needed,
       (greatest(-MIN(balance), 0) + greatest(MAX(balance), 0))::BIGINT AS docks_needed
FROM b GROUP BY ALL"""
