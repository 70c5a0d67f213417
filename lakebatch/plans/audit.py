"""Audit of the lake: what landed per dataset and processing day, what is missing, and what its columns hold."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakebatch.functions import parse_compact_date
from lakebatch.sources import read_table
from lakebatch.sources.lake import DAY_COLUMN

#: Dataset names and the tables their rows land in.
LANDED = {"uberdata": "ride_requests", "weatherdata": "weather_days",
          "transitData": "transit_trips", "bikesharedata": "bike_trips"}


def landed_days(df: DataFrame) -> DataFrame:
    """Rows and exact repeats per processing day of one dataset.

    Equal rows are counted before the shuffle, so a row that landed very often
    costs one row per task.
    """
    return (df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(DAY_COLUMN).agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeats")))


def lake_day_audit(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """One row per dataset and processing day, missing days included.

    The datasets may differ in columns; each needs ``processing_date``.  A day
    between a dataset's first and last one that has no rows gets a row of
    zeros: it is a day to backfill.  A ``processing_date`` that names no
    calendar day is listed as it is and opens no gap.
    """
    days = reduce(DataFrame.unionByName, [landed_days(df).select(F.lit(name).alias("dataset"), "*")
                                          for name, df in datasets.items()])
    day = F.col("_day")
    following = F.lead("_day").over(Window.partitionBy("dataset", day.isNull()).orderBy(DAY_COLUMN))
    # Each day stands for itself and for the missing days up to the next one.
    spans = F.when(following.isNotNull(), F.sequence(day, F.date_sub(following, 1))).otherwise(F.array(day))
    listed = (days.withColumn("_day", parse_compact_date(DAY_COLUMN)).withColumn("_span", spans)
              .select("*", F.posexplode("_span").alias("_at", "_each")))
    present = F.col("_at") == 0
    return listed.select("dataset", F.when(present, F.col(DAY_COLUMN)).otherwise(F.date_format("_each", "yyyyMMdd")).alias(DAY_COLUMN),
                         *[F.when(present, F.col(c)).otherwise(0).cast("long").alias(c) for c in ("rows", "repeats")])


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: missing, blank and different values, and the most frequent one.

    Values are compared as text.  Blank means empty or only white space.  On a tie
    the greatest text is the top value.  Equal values are counted before the
    shuffle.  A table without rows has no profile.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                                for c in df.columns]))
    value, n = F.col("value"), F.col("n")
    top = F.max(F.when(value.isNotNull(), F.struct("n", "value")))
    counts = df.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    def rows(where: Column) -> Column:
        return F.sum(F.when(where, n).otherwise(0))

    return (counts.groupBy("column_name")
            .agg(F.sum("n").alias("rows"), rows(value.isNull()).alias("nulls"), rows(value.rlike(r"^[ \t\r\n]*\z")).alias("blanks"),
                 F.count("value").alias("distinct_values"), top["value"].alias("top_value"),
                 F.coalesce(top["n"], F.lit(0)).cast("long").alias("top_count")))


def lake_column_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """The :func:`column_profile` of each dataset."""
    return reduce(DataFrame.unionByName, [column_profile(df).select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()])


def lake_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every dataset of the lake."""
    return lake_column_profile({name: read_table(spark, tables_dir, table) for name, table in LANDED.items()})


def lake_day_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every dataset of the lake."""
    return lake_day_audit({name: read_table(spark, tables_dir, table) for name, table in LANDED.items()})


# -- reference SQL (DuckDB) ------------------------------------------------------------

def _audit(dataset: str, table: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, strftime(g.day, '%Y%m%d') AS processing_date,
       COALESCE(r.n, 0)::BIGINT AS "rows", COALESCE(r.n - u.n, 0)::BIGINT AS repeats
FROM (SELECT unnest(generate_series(MIN(strptime(processing_date, '%Y%m%d')), MAX(strptime(processing_date, '%Y%m%d')),
                                    INTERVAL 1 DAY)) AS day FROM {table}) g
LEFT JOIN (SELECT processing_date, COUNT(*) AS n FROM {table} GROUP BY 1) r ON r.processing_date = strftime(g.day, '%Y%m%d')
LEFT JOIN (SELECT processing_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) u
       ON u.processing_date = r.processing_date"""


LAKE_DAY_AUDIT_SQL = "\nUNION ALL".join(_audit(*pair) for pair in LANDED.items())


def _profile(dataset: str, table: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, column_name, SUM(n)::BIGINT AS "rows", COALESCE(SUM(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
       COALESCE(SUM(n) FILTER (trim(value, E' \\t\\r\\n') = ''), 0)::BIGINT AS blanks, COUNT(value)::BIGINT AS distinct_values,
       first(value ORDER BY n DESC, value DESC) FILTER (value IS NOT NULL) AS top_value,
       COALESCE(MAX(n) FILTER (value IS NOT NULL), 0)::BIGINT AS top_count
FROM (SELECT column_name, value, COUNT(*) AS n
      FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL)
GROUP BY column_name"""


LAKE_COLUMN_PROFILE_SQL = "\nUNION ALL".join(_profile(*pair) for pair in LANDED.items())
