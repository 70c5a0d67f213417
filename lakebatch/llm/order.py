"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is cut into this power of two of chunks by the leading bits of its order.
CHUNK_BITS = 11


def running_total(df: DataFrame, groups: list[str], order: Column, ties: list[str],
                  value: Column, name: str, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all earlier rows of the group.

    ``order`` is a hash: a bigint spread evenly over its range.  Its leading
    bits cut each group into chunks that are summed apart; a chunk's rows add
    the total of the chunks before it.  A group that holds most rows is thus
    worked on by many tasks.  ``ties`` orders rows of equal hash.  With
    ``value`` 1 the result is a gapless position from 0.  ``df`` is read twice
    and should be checkpointed if it is costly.
    """
    df = df.withColumn("_at", order).withColumn("_chunk", F.shiftright("_at", 64 - chunk_bits))
    keys = [*groups, "_chunk"]
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*keys).agg(F.sum(value).cast("long").alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy(*keys).orderBy("_at", *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(before, keys)
            .withColumn(name, (F.col("_before") + F.col("_inside")).cast("long"))
            .drop("_at", "_chunk", "_inside", "_before"))
