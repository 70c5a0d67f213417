"""What a Python worker remembers between tasks: one operator's words at a time.

Spark hands the same worker to one operator after another.  What the last one
remembered would stay for good, and several such stores outgrow an executor.
So would batches of large rows, which Spark counts by rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_LAST: list[dict] = []


@contextmanager
def option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session option that holds for the queries run inside."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def batches_of(spark: SparkSession, rows: int):
    """Queries run inside hand Python at most ``rows`` rows at a time: both sides hold a whole batch in memory."""
    return option(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def give_back() -> None:
    """Return freed memory, which Arrow and the C library keep until they are told to."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def remember_in(*stores: dict) -> None:
    """Say that ``stores`` are in use now; those used before them are emptied and their memory is given back."""
    if _LAST and _LAST[0] is stores[0]:
        return
    for other in _LAST:
        other.clear()
    _LAST[:] = stores
    give_back()
