"""Table-level operators: header cleaning, filters, joins, grouping, top-k."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Java's ``\s`` in the original job is ASCII-only: space, \t, \n, \x0B, \f, \r.
_ASCII_SPACE = re.compile(r"\s", re.ASCII)


def clean_header(name: str) -> str:
    """Replace each ASCII whitespace character with ``_``; no trim, no case change."""
    return _ASCII_SPACE.sub("_", name)


def cleaned_headers(names: Sequence[str]) -> list[str]:
    """Every name through :func:`clean_header`.

    Raises ``ValueError`` naming both columns when two names collide after
    cleaning (compared case-insensitively, as Spark resolves names).
    """
    seen: dict[str, str] = {}
    for raw in names:
        new = clean_header(raw)
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {raw!r} both become {new!r} after cleaning")
        seen[new.lower()] = raw
    return [clean_header(raw) for raw in names]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`cleaned_headers` in one projection."""
    return df.toDF(*cleaned_headers(df.columns))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; NULLs drop out.

    The bare column is compared with a literal so the predicate reaches the
    Parquet scan as a pushed filter.
    """
    return df.where(F.col(column) == F.lit(value))


def null_safe_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   how: str = "inner") -> DataFrame:
    """Equi-join in which NULL equals NULL (``<=>``); repeated keys multiply.

    Spark plans ``<=>`` as a hash join on ``(coalesce(k, default), isnull(k))``,
    never as a nested loop.
    """
    return left.join(right, left[left_key].eqNullSafe(right[right_key]), how)


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key into ``name``; a NULL key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str | Column], measure: str | Column,
           name: str = "total") -> DataFrame:
    """Sum of ``measure`` per key as bigint; NULLs skipped, an all-NULL group is NULL."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return df.groupBy(*keys).agg(F.sum(m).cast("bigint").alias(name))


def table_diff(a: DataFrame, b: DataFrame, side: str = "side") -> DataFrame:
    """Distinct rows found in only one of two tables, tagged ``left_only``/``right_only``.

    This is ``EXCEPT DISTINCT`` both ways (Spark plans it as a left-anti join on
    all columns, NULL-safe), not ``EXCEPT ALL``.
    """
    left_only = a.subtract(b).select(F.lit("left_only").alias(side), *a.columns)
    right_only = b.subtract(a).select(F.lit("right_only").alias(side), *a.columns)
    return left_only.unionByName(right_only)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows, as ``show()`` would print them."""
    return df.limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``order`` with a gap-free ``rank`` 1..k.

    ``orderBy(...).limit(k)`` is planned as TakeOrderedAndProject: each task
    keeps its own top ``k`` and only ``k x tasks`` rows reach the final merge.
    The rank window then runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column],
                    rank: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group by ``order``, ranked 1..k within the group.

    Meant for grouped results whose groups are bounded (one row per entity);
    Spark's window group-limit pushes ``rank <= k`` below the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))
