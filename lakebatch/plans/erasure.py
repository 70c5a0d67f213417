"""Erasure requests: take listed values out of every day and zone of the lake."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.sources import scratch_lake
from lakebatch.sources.lake import DAY_COLUMN, Lake, remove_folder


def erase_rows(lake: Lake, dataset: str, listed: DataFrame, zones: Sequence[str] = ("ingest", "transform")) -> DataFrame:
    """Remove all rows of a dataset that hold a listed value, and report what went.

    ``listed`` has one column, named as in the dataset; values compare exactly and
    NULL is never listed.  Returns one row per zone and processing day that lost
    rows: how many were ``removed`` and how many were ``kept``.

    Only those days are rewritten; a day that loses all its rows stays as an empty
    one.  What a day keeps is written aside first and then replaces the day.  If a
    run stops midway, the next one finds the rows that are still there.
    """
    spark, column = listed.sparkSession, listed.columns[0]
    listed = listed.where(F.col(column).isNotNull()).distinct()
    reports = []
    for zone in zones:
        rows = lake.read_dataset(spark, zone, dataset)
        found = rows.join(listed.withColumn("_listed", F.lit(1)), column, "left")
        report = (found.groupBy(DAY_COLUMN).agg(F.count("_listed").alias("removed"), (F.count(F.lit(1)) - F.count("_listed")).alias("kept"))
                  .where(F.col("removed") > 0).select(F.lit(zone).alias("zone"), "*").checkpoint())
        reports.append(report)
        days = {r[0] for r in report.select(DAY_COLUMN).collect()}
        if days:
            aside = f"{scratch_lake(spark, 'erasure').root}/{zone}"
            rows.where(F.col(DAY_COLUMN).isin(sorted(days))).join(listed, column, "left_anti").select(*rows.columns).write.parquet(aside)
            lake.replace_all_days(spark.read.schema(rows.schema).parquet(aside), zone, dataset, days)
            remove_folder(spark, aside)
    return reduce(DataFrame.unionByName, reports)
