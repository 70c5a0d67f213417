"""Exact nearest-rank quantiles that never collect a group into one task.

For a group of ``n`` values, the p-quantile is the smallest value ``v`` with at
least ``ceil(p * n)`` values ``<= v``.  Instead of sorting each group, values
are first counted per ``(group, value)`` with map-side partial aggregation; a
running sum over those counts then finds each rank.  The window therefore runs
over distinct values, not rows: a group holding a third of all rows costs no
more than its number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ceil_rank(n, p: Fraction):
    # ceil(p * n) in exact integer arithmetic: (n * num + den - 1) div den.
    num, den = p.numerator, p.denominator
    x = n * F.lit(num) + F.lit(den - 1)
    return ((x - (x % F.lit(den))) / F.lit(den)).cast("bigint")


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probs: dict[str, Fraction | float | str],
                    count_name: str | None = None) -> DataFrame:
    """Nearest-rank quantiles of ``value`` per ``group``.

    ``probs`` maps output column names to probabilities; they are converted to
    exact fractions so ``ceil(p * n)`` has no floating-point error.  Output has
    one row per group with those columns typed as ``value``, plus the group
    size in ``count_name`` when given.
    """
    fracs = {name: Fraction(str(p)) for name, p in probs.items()}
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    ranked = counts.select(
        *group, value,
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    aggs = [
        F.min(F.when(F.col("_cum") >= _ceil_rank(F.col("_total"), p), F.col(value))).alias(name)
        for name, p in fracs.items()
    ]
    if count_name:
        aggs.insert(0, F.max("_total").alias(count_name))
    return ranked.groupBy(*group).agg(*aggs)
