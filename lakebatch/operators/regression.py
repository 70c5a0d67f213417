"""Ordinary least squares from distributed sufficient statistics.

The normal equations ``X'X b = X'y`` need only ``k*(k+1)/2 + k`` sums, which
Spark computes in one aggregation with map-side partial sums; the small
``k x k`` system is then solved on the driver.  No row leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ols(df: DataFrame, target: str, features: Sequence[str],
        intercept: str = "intercept") -> list[tuple[str, float]]:
    """Least-squares coefficients of ``target`` on ``features`` plus an intercept.

    Rows with a NULL in any used column are left out.  Returns
    ``[(term, coefficient), ...]`` with the intercept first.
    """
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    names = [intercept, *features]
    data = df.select(*[c.alias(f"x{i}") for i, c in enumerate(cols)],
                     F.col(target).cast("double").alias("y")).dropna()
    k = len(cols)
    sums = []
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy_{i}"))
    row = data.agg(*sums).first().asDict()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return [(name, float(b)) for name, b in zip(names, beta)]
