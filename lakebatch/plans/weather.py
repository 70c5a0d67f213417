"""Daily weather: enrichment, validation, the current table and weather reports.

Weather is small: one row per observed day, plus revisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebatch.functions import (
    humidity_bucket,
    lenient_double,
    parse_compact_date,
    weekday_name,
)
from lakebatch.plans import duckdb_rules as _r
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.lake import Lake

DATASET = "weatherdata"


def enrich_weather(df: DataFrame, date_col: str = "date", hum_col: str = "hum_avg") -> DataFrame:
    """Retype ``date`` in place and append ``dayofweek`` and ``humidity_range``.

    ``date`` must be an exact ``yyyyMMdd`` calendar date, else NULL.  The bucket
    comes from ``hum_avg`` read as a number (text or numeric input alike).  One
    projection, no shuffle.
    """
    day = parse_compact_date(date_col)
    return df.withColumns({
        date_col: day,
        "dayofweek": weekday_name(day),
        "humidity_range": humidity_bucket(hum_col),
    })


def weather_problems(df: DataFrame) -> DataFrame:
    """Rows with an unreadable date or average humidity, with a ``reason``.

    ``bad_date``: not an exact yyyyMMdd calendar date (NULL included).
    ``bad_humidity``: ``hum_avg`` NULL, empty or not a number (a decimal is fine).
    """
    bad_date = parse_compact_date("date").isNull()
    bad_hum = lenient_double("hum_avg").isNull()
    reason = F.concat_ws(",", F.when(bad_date, F.lit("bad_date")),
                         F.when(bad_hum, F.lit("bad_humidity")))
    return (df.where(bad_date | bad_hum)
            .select("date", "hum_avg", "processing_date", reason.alias("reason")))


def quarantine_bad_weather_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed weather into ``(clean enriched rows, rejected rows with reason)``."""
    good = parse_compact_date("date").isNotNull() & lenient_double("hum_avg").isNotNull()
    return enrich_weather(df.where(good)), weather_problems(df)


def current_weather(df: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """One row per parsed date: the latest landed version wins.

    The winner has the greatest ``processing_date``; among distinct rows that
    still tie, the greatest ``hum_avg`` text (NULL least), then ``ties``, then the
    other columns, so the choice is deterministic.  ``versions`` counts distinct rows
    seen for the date.  Rows without a real date are left out.  Two
    aggregations on a table bounded by the calendar: the distinct rows, then one
    ``max_by`` per date.
    """
    cols = df.columns
    rows = df.where(parse_compact_date("date").isNotNull()).distinct()
    first = ["processing_date", "hum_avg", *ties]
    order = F.struct(*first, *[c for c in cols if c not in first])
    best = (rows.groupBy(parse_compact_date("date").alias("_day"))
            .agg(F.max_by(F.struct(*cols), order).alias("_row"),
                 F.count(F.lit(1)).alias("versions")))
    return best.select(F.col("_day").alias("date"), *[F.col(f"_row.{c}").alias(c)
                                                      for c in cols if c != "date"],
                       "versions")


def upsert_weather_current(df: DataFrame) -> DataFrame:
    """The current weather table: ``(date, hum_avg, temp_avg, precip_sum, processing_date, versions)``."""
    return current_weather(df).select("date", "hum_avg", "temp_avg", "precip_sum",
                                      "processing_date", "versions")


def merge_current(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one landed snapshot into a current table built by :func:`current_weather`.

    Days the snapshot lacks keep their row; a day in the snapshot takes the
    winner among its current row and the snapshot's rows.  ``versions`` adds the
    snapshot's distinct rows for the day, which is exact when snapshots are
    merged in ``processing_date`` order and each landed day is merged once.
    """
    cols = snapshot.columns
    incoming = current_weather(snapshot)
    old = current.select(*[F.col(c) for c in incoming.columns])
    both = old.unionByName(incoming)
    order = F.struct("processing_date", "hum_avg", *[c for c in cols if c not in
                                                     ("processing_date", "hum_avg", "date")])
    merged = (both.groupBy("date")
              .agg(F.max_by(F.struct(*[c for c in incoming.columns if c not in ("date", "versions")]),
                            order).alias("_row"),
                   F.sum("versions").alias("versions")))
    return merged.select("date", *[F.col(f"_row.{c}").alias(c) for c in incoming.columns
                                   if c not in ("date", "versions")], "versions")


def weather_revisions(df: DataFrame) -> DataFrame:
    """Days whose weather landed in more than one distinct version.

    Each such day multiplies its rides in the pair-counting reports, so this
    audit shows how often it happens and whether it matters: ``versions``
    (distinct rows), first and last landing day, and how many distinct
    humidity buckets the versions give (``buckets`` > 1 means a revision moved
    rides to another bucket).  Rows without a real date are left out.
    """
    rows = df.where(parse_compact_date("date").isNotNull()).distinct()
    return (rows.groupBy(parse_compact_date("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("processing_date").alias("first_landed"),
                 F.max("processing_date").alias("last_landed"),
                 F.count_distinct(F.coalesce(humidity_bucket("hum_avg").cast("string"),
                                             F.lit("null"))).alias("buckets"))
            .where(F.col("versions") >= F.lit(2)))


CURRENT_DATASET = "weathercurrent"


def upsert_current_day(spark: SparkSession, lake: Lake, day: str) -> DataFrame:
    """Merge the landed weather snapshot of ``day`` into the lake's current table.

    The current table is kept as one snapshot per processing day in
    ``transform/weathercurrent``: the newest committed snapshot before ``day``
    is merged with the ingest snapshot of ``day`` (:func:`merge_current`) and
    written as the snapshot of ``day``.  Rerunning a day rewrites the same
    snapshot; earlier snapshots stay as they were.  The chosen row's landing
    day is stored as ``landed`` (the folder name is the as-of day).
    """
    landed = lake.read_day(spark, "ingest", DATASET, day).withColumn("processing_date", F.lit(day))
    earlier = [d for d in lake.existing_days(spark, "transform", CURRENT_DATASET)
               if d < day and lake.is_committed(spark, "transform", CURRENT_DATASET, d)]
    if earlier:
        before = (lake.read_day(spark, "transform", CURRENT_DATASET, earlier[-1])
                  .withColumnRenamed("landed", "processing_date"))
    else:
        before = current_weather(landed.limit(0))
    merged = merge_current(before, landed).withColumnRenamed("processing_date", "landed")
    lake.replace_day(merged, "transform", CURRENT_DATASET, day)
    return lake.read_day(spark, "transform", CURRENT_DATASET, day)


def weather_gap_fill(df: DataFrame) -> DataFrame:
    """Daily weather without gaps: missing days and readings are estimated.

    One row per calendar day from the first observed day to the last.  A missing
    ``temp_avg`` or ``hum_avg`` lies on the straight line, by days, between the
    nearest earlier and the nearest later day that has it; without both it stays
    NULL.  ``observed`` marks days with a weather row.

    The windows run over the calendar, one row per day, whatever landed.
    """
    seen = (current_weather(df, ties=("temp_avg",))
            .select(F.col("date").alias("day"), F.lit(True).alias("observed"),
                    *[lenient_double(c).alias(c) for c in ("temp_avg", "hum_avg")]))
    calendar = seen.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))

    def filled(c: str) -> Column:
        point = F.when(F.col(c).isNotNull(), F.struct("day", c))
        a, b = (F.last(point, ignorenulls=True).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
                for order in (F.col("day").asc(), F.col("day").desc()))
        share = F.datediff("day", a["day"]) / F.datediff(b["day"], a["day"])
        return F.when(F.col(c).isNotNull(), F.col(c)).otherwise(a[c] + (b[c] - a[c]) * share)

    days = calendar.join(seen, "day", "left").select(
        "day", F.coalesce("observed", F.lit(False)).alias("observed"), filled("temp_avg").alias("temp_avg"),
        filled("hum_avg").alias("hum_avg"), F.col("hum_avg").isNull().alias("_estimated"))
    # An estimate such as 64.99999999999999 is meant to be 65.
    whole = F.col("_estimated") & (F.abs(F.col("hum_avg") - F.round("hum_avg")) <= F.lit(1e-6))
    return days.select("day", "observed", "temp_avg", "hum_avg",
                       humidity_bucket(F.when(whole, F.round("hum_avg")).otherwise(F.col("hum_avg"))).alias("humidity_range"))


def humidity_bucket_days(df: DataFrame) -> DataFrame:
    """Observed days and rows per humidity bucket (NULL bucket included)."""
    day = parse_compact_date("date")
    return (df.groupBy(humidity_bucket("hum_avg").alias("humidity_range"))
            .agg(F.count_distinct(day).alias("days"), F.count(F.lit(1)).alias("weather_rows")))


def weather_monthly_summary(df: DataFrame) -> DataFrame:
    """Per calendar month of the current table: days, mean temperature, rain.

    ``precip_total`` sums measurable rain (trace ``T`` and junk count as 0);
    ``wet_days`` counts days with rain above 0.
    """
    cur = current_weather(df)
    precip = lenient_double("precip_sum")
    return (cur.groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg(lenient_double("temp_avg")).alias("temp_avg_mean"),
                 F.coalesce(F.sum(precip), F.lit(0.0)).alias("precip_total"),
                 F.count(F.when(precip > F.lit(0.0), F.lit(1))).alias("wet_days")))


# -- jobs over the landed table ------------------------------------------------

def enrich_weather_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Enrich every landed weather row into the transform zone, one folder per day."""
    lake = lake or scratch_lake(spark, "enrich-weather")
    raw = read_table(spark, tables_dir, "weather_days")
    out = enrich_weather(raw)
    lake.replace_days(out, "transform", DATASET)
    return lake.read_dataset(spark, "transform", DATASET).select(*out.columns)


def quarantine_weather_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write clean weather onward and rejected rows to the quarantine zone; return the rejects."""
    lake = lake or scratch_lake(spark, "weather-quarantine")
    landed = read_table(spark, tables_dir, "weather_days")
    clean, rejected = quarantine_bad_weather_rows(landed)
    days = {r[0] for r in landed.select("processing_date").distinct().collect()}
    lake.replace_all_days(clean, "transform", DATASET, days)
    lake.replace_all_days(rejected, "quarantine", DATASET, days)
    return lake.read_dataset(spark, "quarantine", DATASET).select(*rejected.columns)


def upsert_weather_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily upsert: the current table as of the previous landing day, merged with the latest snapshot.

    Days the latest snapshot lacks keep their row; days it carries take the
    newest version.  Equal to building the table from every snapshot at once.
    """
    landed = read_table(spark, tables_dir, "weather_days")
    latest = landed.agg(F.max("processing_date")).first()[0]
    before = current_weather(landed.where(F.col("processing_date") < F.lit(latest)))
    snapshot = landed.where(F.col("processing_date") == F.lit(latest))
    return merge_current(before, snapshot).select(
        "date", "hum_avg", "temp_avg", "precip_sum", "processing_date", "versions")


def weather_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_revisions(read_table(spark, tables_dir, "weather_days"))


def weather_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_gap_fill(read_table(spark, tables_dir, "weather_days"))


def humidity_bucket_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return humidity_bucket_days(read_table(spark, tables_dir, "weather_days"))


def weather_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_monthly_summary(read_table(spark, tables_dir, "weather_days"))


# -- reference SQL (DuckDB) over the landed table ------------------------------------

_DAY = _r.compact_date('"date"')
_WEATHER_COLUMNS = ("temp_high, temp_avg, temp_low, dp_high, dp_avg, dp_low, hum_high, hum_avg, "
                    "hum_low, vis_high, vis_avg, vis_low, wind_low, wind_avg, wind_high, precip_sum")

ENRICH_WEATHER_SQL = f"""
SELECT {_DAY} AS "date", {_WEATHER_COLUMNS}, processing_date, dayname({_DAY}) AS dayofweek,
       {_r.hum_bucket('hum_avg')} AS humidity_range
FROM weather_days"""

QUARANTINE_BAD_WEATHER_ROWS_SQL = f"""
SELECT "date", hum_avg, processing_date,
       concat_ws(',', CASE WHEN {_DAY} IS NULL THEN 'bad_date' END,
                      CASE WHEN {_r.num('hum_avg')} IS NULL THEN 'bad_humidity' END) AS reason
FROM weather_days WHERE {_DAY} IS NULL OR {_r.num('hum_avg')} IS NULL"""

CURRENT_WEATHER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM weather_days WHERE {_DAY} IS NOT NULL),
     k AS (SELECT {_DAY} AS day, *, COUNT(*) OVER (PARTITION BY {_DAY}) AS versions,
                  row_number() OVER (PARTITION BY {_DAY}
                                     ORDER BY processing_date DESC, hum_avg DESC NULLS LAST) AS rn
           FROM d)
SELECT day AS "date", hum_avg, temp_avg, precip_sum, processing_date, versions::BIGINT AS versions
FROM k WHERE rn = 1"""

UPSERT_WEATHER_CURRENT_SQL = CURRENT_WEATHER_SQL

def _gap_filled(c: str) -> str:
    """Joins each day with the nearest day on either side that has the reading."""
    before = f"(SELECT max(day) FROM o WHERE o.day <= g.day AND o.{c} IS NOT NULL)"
    after = f"(SELECT min(day) FROM o WHERE o.day >= g.day AND o.{c} IS NOT NULL)"
    return f"""
SELECT g.day, CASE WHEN a.day = b.day THEN a.{c}
                   ELSE a.{c} + (b.{c} - a.{c}) * ((g.day - a.day) / (b.day - a.day)) END AS {c}
FROM g LEFT JOIN o a ON a.day = {before} LEFT JOIN o b ON b.day = {after}"""


WEATHER_GAP_FILL_SQL = f"""
WITH o AS (SELECT {_DAY} AS day, {_r.num('temp_avg')} AS temp_avg, {_r.num('hum_avg')} AS hum_avg
           FROM weather_days WHERE {_DAY} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {_DAY} ORDER BY processing_date DESC, weather_days.hum_avg DESC NULLS LAST,
                                                           weather_days.temp_avg DESC NULLS LAST) = 1),
     g AS (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day FROM o),
     t AS ({_gap_filled('temp_avg')}), h AS ({_gap_filled('hum_avg')})
SELECT day, o.day IS NOT NULL AS observed, t.temp_avg, h.hum_avg,
       {_r.hum_bucket('CASE WHEN o.hum_avg IS NULL AND abs(h.hum_avg - round(h.hum_avg)) <= 1e-6 THEN round(h.hum_avg) ELSE h.hum_avg END')}
         AS humidity_range
FROM t JOIN h USING (day) LEFT JOIN o USING (day)"""

HUMIDITY_BUCKET_DAYS_SQL = f"""
SELECT {_r.hum_bucket('hum_avg')} AS humidity_range, COUNT(DISTINCT {_DAY})::BIGINT AS days,
       COUNT(*)::BIGINT AS weather_rows
FROM weather_days GROUP BY 1"""

WEATHER_MONTHLY_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_WEATHER_SQL})
SELECT date_trunc('month', "date")::DATE AS month, COUNT(*)::BIGINT AS days,
       AVG({_r.num('temp_avg')}) AS temp_avg_mean,
       COALESCE(SUM({_r.num('precip_sum')}), 0.0) AS precip_total,
       COUNT(*) FILTER (WHERE {_r.num('precip_sum')} > 0)::BIGINT AS wet_days
FROM c GROUP BY 1"""

WEATHER_REVISIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM weather_days WHERE {_DAY} IS NOT NULL)
SELECT {_DAY} AS "date", COUNT(*)::BIGINT AS versions, MIN(processing_date) AS first_landed,
       MAX(processing_date) AS last_landed,
       COUNT(DISTINCT COALESCE(CAST({_r.hum_bucket('hum_avg')} AS VARCHAR), 'null'))::BIGINT AS buckets
FROM d GROUP BY 1 HAVING COUNT(*) >= 2"""
