"""Transit schedules: promotion to the transform zone, snapshot diffs and route reports.

Rows that share a ``trip_id`` are copies of one trip, so distinct counts are
taken over ``trip_id``.  Aggregations are keyed by route; partial aggregation
absorbs the busiest route before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebatch.functions import parse_compact_date
from lakebatch.operators.tables import table_diff
from lakebatch.plans import duckdb_rules as _r
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.lake import Lake

DATASET = "transitData"
TRIP_COLUMNS = ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id",
                "block_id", "shape_id"]


def promote(df: DataFrame) -> DataFrame:
    """Transit trips move to the transform zone unchanged (no trim, no dedupe)."""
    return df


def schedule_snapshot_diff(df: DataFrame, day_a: str, day_b: str) -> DataFrame:
    """Distinct trips present in only one of two processing days, tagged by side."""
    a = df.where(F.col("processing_date") == F.lit(day_a)).select(*TRIP_COLUMNS)
    b = df.where(F.col("processing_date") == F.lit(day_b)).select(*TRIP_COLUMNS)
    return table_diff(a, b)


def trips_per_route(df: DataFrame) -> DataFrame:
    return (df.groupBy("route_id", "direction_id")
            .agg(F.count_distinct("trip_id").alias("trips"),
                 F.count_distinct("service_id").alias("services")))


def day_type(service_id) -> F.Column:
    """Service day type from the calendar id suffix: WKD, SAT, SUN or ``other``."""
    tail = F.substring(service_id, -3, 3)
    return F.when(tail.isin("WKD", "SAT", "SUN"), tail).otherwise(F.lit("other"))


def trips_by_day_type(df: DataFrame) -> DataFrame:
    return (df.groupBy("route_id", day_type(F.col("service_id")).alias("day_type"))
            .agg(F.count_distinct("trip_id").alias("trips")))


def transit_data_gaps(df: DataFrame) -> DataFrame:
    """Per route, distinct trips lacking a shape, block or direction."""
    trips = df.select("route_id", "trip_id", "shape_id", "block_id", "direction_id").distinct()

    def blank(c: str):
        return F.count(F.when(F.trim(F.col(c)) == F.lit(""), F.lit(1)))

    return (trips.groupBy("route_id")
            .agg(F.count_distinct("trip_id").alias("trips"), blank("shape_id").alias("no_shape"),
                 blank("block_id").alias("no_block"), blank("direction_id").alias("no_direction")))


def headsign_variants(df: DataFrame) -> DataFrame:
    """Destinations spelled more than one way (case or surrounding spaces) per route."""
    norm = F.upper(F.trim(F.col("trip_headsign")))
    return (df.groupBy("route_id", norm.alias("norm"))
            .agg(F.count_distinct("trip_headsign").alias("variants"),
                 F.count_distinct("trip_id").alias("trips"))
            .where(F.col("variants") >= F.lit(2)))


#: The departure in a trip id, hundredths of a minute after midnight: ``..._055800_...`` is minute 558.
DEPARTURE = r"^[^_]*_([0-9]{6})_"
HOUR = 6000


def route_headways(df: DataFrame) -> DataFrame:
    """First and last departure of each route and the gaps between departures.

    One row per service, route and direction.  Times and gaps are in minutes;
    trips that leave together have a gap of 0, and a single trip has none.  Trips
    whose id names no departure are left out.

    The gaps of an hour are taken on their own and then joined up over the hours,
    so a route that holds most trips is shared by many tasks.
    """
    route = ["service_id", "route_id", "direction_id"]
    departure = F.regexp_extract("trip_id", DEPARTURE, 1)
    departures = (df.select("trip_id", *route).distinct().where(departure != F.lit(""))
                  .groupBy(*route, departure.cast("int").alias("at")).agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("hour", F.floor(F.col("at") / HOUR)))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy(*route, "hour").orderBy("at"))
    hours = (departures.withColumn("gap", gap).groupBy(*route, "hour")
             .agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")))
    pause = F.col("first") - F.lag("last").over(Window.partitionBy(*route).orderBy("hour"))
    whole = (hours.withColumn("pause", pause).groupBy(*route)
             .agg(F.sum("n").alias("trips"), F.min("first").alias("first"), F.max("last").alias("last"),
                  F.greatest(F.max("gap"), F.max("pause"), F.lit(0)).alias("longest")))
    several = F.col("trips") > 1
    return whole.select(*route, "trips", (F.col("first") / 100).alias("first_departure"), (F.col("last") / 100).alias("last_departure"),
                        F.when(several, (F.col("last") - F.col("first")) / (F.col("trips") - 1) / 100).alias("mean_gap"),
                        F.when(several, F.col("longest") / 100).alias("longest_gap"))


#: A service: one character for its division, the date from which it runs, and its type of day.
SERVICE = r"(?s)^.([0-9]{8})(WKD|SAT|SUN)\z"


def scheduled_trips_per_day(df: DataFrame) -> DataFrame:
    """The schedule as a calendar: trips that each route runs on each day.

    On a day each division runs one service: of those for that type of day, the
    one that started last.  It replaces earlier ones wholly, also for routes it
    lacks.  Days go from the first to the last start of any service.  Trips whose
    service names no date and type of day are left out; holidays play no part.

    Trips are counted per service and route first; only services are spread over days.
    """
    trips = (df.select("service_id", "route_id", "trip_id").distinct()
             .groupBy("service_id", "route_id").agg(F.count(F.lit(1)).alias("n")))
    services = (df.select("service_id").distinct()
                .select("service_id", F.substring("service_id", 1, 1).alias("division"),
                        parse_compact_date(F.regexp_extract("service_id", SERVICE, 1)).alias("starts"),
                        F.regexp_extract("service_id", SERVICE, 2).alias("type"))
                .where(F.col("starts").isNotNull()))
    following = F.lead("starts").over(Window.partitionBy("division", "type").orderBy("starts"))
    until = F.coalesce(F.date_sub(following, 1), services.agg(F.max("starts")).scalar())
    weekday = F.dayofweek("day")
    runs = (services.withColumn("until", until).select("service_id", "type", F.explode(F.sequence("starts", "until")).alias("day"))
            .where(F.col("type") == F.when(weekday == 1, "SUN").when(weekday == 7, "SAT").otherwise("WKD")))
    return runs.join(trips, "service_id").groupBy("day", "route_id").agg(F.sum("n").alias("trips"))


def latest_days(df: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` most recent processing days present (one small aggregation)."""
    rows = (df.select("processing_date").distinct()
            .orderBy(F.col("processing_date").desc()).limit(n).collect())
    return sorted(r[0] for r in rows)


# -- jobs over the landed table ------------------------------------------------------

def _trips(spark, tables_dir):
    return read_table(spark, tables_dir, "transit_trips")


def promote_transit_trips_job(spark: SparkSession, tables_dir: str, day: str | None = None,
                              lake: Lake | None = None) -> DataFrame:
    """Copy one landed day of transit trips to the transform zone.

    With no ``day`` the most recent landed day is promoted.
    """
    lake = lake or scratch_lake(spark, "promote-transit")
    trips = _trips(spark, tables_dir)
    day = day or latest_days(trips, 1)[0]
    rows = trips.where(F.col("processing_date") == F.lit(day))
    lake.replace_day(promote(rows), "transform", DATASET, day)
    return lake.read_day(spark, "transform", DATASET, day, with_day=True).select(*trips.columns)


def schedule_snapshot_diff_job(spark: SparkSession, tables_dir: str, day_a: str | None = None,
                               day_b: str | None = None) -> DataFrame:
    """Diff two landed schedule days; by default the two most recent ones."""
    trips = _trips(spark, tables_dir)
    if day_a is None or day_b is None:
        day_a, day_b = latest_days(trips, 2)
    return schedule_snapshot_diff(trips, day_a, day_b)


def trips_per_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_per_route(_trips(spark, tables_dir))


def trips_by_day_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_by_day_type(_trips(spark, tables_dir))


def transit_data_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transit_data_gaps(_trips(spark, tables_dir))


def route_headways_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_headways(_trips(spark, tables_dir))


def scheduled_trips_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scheduled_trips_per_day(_trips(spark, tables_dir))


def headsign_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headsign_variants(_trips(spark, tables_dir))


# -- reference SQL (DuckDB) over the landed table ----------------------------------------

TRIPS_PER_ROUTE_SQL = """
SELECT route_id, direction_id, COUNT(DISTINCT trip_id)::BIGINT AS trips,
       COUNT(DISTINCT service_id)::BIGINT AS services
FROM transit_trips GROUP BY ALL"""

TRIPS_BY_DAY_TYPE_SQL = """
SELECT route_id, CASE WHEN right(service_id, 3) IN ('WKD', 'SAT', 'SUN') THEN right(service_id, 3)
                      ELSE 'other' END AS day_type,
       COUNT(DISTINCT trip_id)::BIGINT AS trips
FROM transit_trips GROUP BY ALL"""

TRANSIT_DATA_GAPS_SQL = """
WITH t AS (SELECT DISTINCT route_id, trip_id, shape_id, block_id, direction_id FROM transit_trips)
SELECT route_id, COUNT(DISTINCT trip_id)::BIGINT AS trips,
       COUNT(*) FILTER (WHERE trim(shape_id) = '')::BIGINT AS no_shape,
       COUNT(*) FILTER (WHERE trim(block_id) = '')::BIGINT AS no_block,
       COUNT(*) FILTER (WHERE trim(direction_id) = '')::BIGINT AS no_direction
FROM t GROUP BY 1"""

HEADSIGN_VARIANTS_SQL = """
SELECT route_id, upper(trim(trip_headsign)) AS norm, COUNT(DISTINCT trip_headsign)::BIGINT AS variants,
       COUNT(DISTINCT trip_id)::BIGINT AS trips
FROM transit_trips GROUP BY ALL HAVING COUNT(DISTINCT trip_headsign) >= 2"""

ROUTE_HEADWAYS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, service_id, route_id, direction_id,
                  CAST(NULLIF(regexp_extract(trip_id, '^[^_]*_([0-9]{6})_', 1), '') AS INTEGER) AS moment FROM transit_trips),
     g AS (SELECT *, moment - lag(moment) OVER (PARTITION BY service_id, route_id, direction_id ORDER BY moment) AS gap
           FROM t WHERE moment IS NOT NULL)
SELECT service_id, route_id, direction_id, COUNT(*)::BIGINT AS trips, MIN(moment) / 100.0::DOUBLE AS first_departure,
       MAX(moment) / 100.0::DOUBLE AS last_departure, AVG(gap) / 100.0::DOUBLE AS mean_gap, MAX(gap) / 100.0::DOUBLE AS longest_gap
FROM g GROUP BY ALL"""

#: Looks for the service of every day and division among all that started before.
SCHEDULED_TRIPS_PER_DAY_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, route_id, service_id FROM transit_trips),
     s AS (SELECT DISTINCT service_id, left(service_id, 1) AS division, right(service_id, 3) AS kind,
                  {_r.compact_date('substr(service_id, 2, 8)')} AS starts
           FROM t WHERE length(service_id) = 12 AND right(service_id, 3) IN ('WKD', 'SAT', 'SUN')),
     d AS (SELECT CAST(unnest(generate_series(MIN(starts), MAX(starts), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
     r AS (SELECT day, arg_max(service_id, starts) AS service_id
           FROM d JOIN s ON starts <= day AND kind = CASE dayofweek(day) WHEN 0 THEN 'SUN' WHEN 6 THEN 'SAT' ELSE 'WKD' END
           GROUP BY day, division)
SELECT day, route_id, COUNT(*)::BIGINT AS trips FROM r JOIN t USING (service_id) GROUP BY ALL"""

_LATEST_TWO = """
WITH days AS (SELECT DISTINCT processing_date AS d FROM transit_trips ORDER BY d DESC LIMIT 2),
     ab AS (SELECT MIN(d) AS a, MAX(d) AS b FROM days)"""

SCHEDULE_SNAPSHOT_DIFF_SQL = _LATEST_TWO + """,
     sa AS (SELECT DISTINCT route_id, service_id, trip_id, trip_headsign, direction_id, block_id, shape_id
            FROM transit_trips WHERE processing_date = (SELECT a FROM ab)),
     sb AS (SELECT DISTINCT route_id, service_id, trip_id, trip_headsign, direction_id, block_id, shape_id
            FROM transit_trips WHERE processing_date = (SELECT b FROM ab))
SELECT 'left_only' AS side, * FROM (SELECT * FROM sa EXCEPT SELECT * FROM sb)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM sb EXCEPT SELECT * FROM sa)"""

PROMOTE_TRANSIT_TRIPS_SQL = """
SELECT * FROM transit_trips
WHERE processing_date = (SELECT MAX(processing_date) FROM transit_trips)"""

STREAM_DEDUPE_TRANSIT_TRIPS_SQL = """
SELECT DISTINCT ON (trip_id) * FROM transit_trips"""
