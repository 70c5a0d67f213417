"""Numbers that arrive as text.

Raw weather files write numbers as text, with junk such as ``T`` (trace) or
empty fields.  ``lenient_*`` read a number when the text is one and give NULL
otherwise, under ANSI mode as well (``try_cast``).  Columns that already hold
numbers are used as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakebatch.functions._util import as_column


# Digits with an optional sign, point and exponent; spaces around them are allowed.
DECIMAL_SHAPE = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def lenient_double(c: Column | str) -> Column:
    """Plain decimal text or a number to a finite double; junk, NaN and infinities give NULL."""
    c = as_column(c)
    text = c.cast("string")

    def finite(d: Column) -> Column:
        return F.when(F.abs(d) < F.lit(float("inf")), d)  # NaN counts as larger than infinity

    # The type is known when the plan is made, so only one of the branches is left in it.
    return (F.when(F.typeof(c).isin("double", "float", "int", "bigint"), finite(c.try_cast("double")))
            .when(text.rlike(DECIMAL_SHAPE), finite(text.try_cast("double"))))


def lenient_int(c: Column | str) -> Column:
    """Number read as in :func:`lenient_double`, truncated toward zero (bigint)."""
    return lenient_double(c).try_cast("bigint")


def int_div(x: Column, n: int) -> Column:
    """Integral division by a positive constant, truncating toward zero (SQL ``div``).

    Spark's ``%`` keeps the sign of the dividend, so ``x - x % n`` is an exact
    multiple of ``n`` on the zero side of ``x``.
    """
    return ((x - (x % F.lit(n))) / F.lit(n)).cast("bigint")


def nearest_ten(h: Column | str) -> Column:
    """Bucket label ``(h + 5) div 10 * 10``: 65..74 give 70, 79 gives 80, -14 gives 0.

    Division truncates toward zero, as integer division does in the original
    job.  Arithmetic runs in bigint so ``h + 5`` cannot overflow; a label that
    does not fit an int becomes NULL.
    """
    h = as_column(h).cast("bigint")
    return (int_div(h + F.lit(5), 10) * F.lit(10)).try_cast("int")


def humidity_bucket(hum_avg: Column | str) -> Column:
    """Humidity bucket of a raw ``hum_avg`` value (text or number)."""
    return nearest_ten(lenient_int(hum_avg))


def temperature_band(temp: Column | str) -> Column:
    """Ten-degree band ``floor(t / 10) * 10``: 38 gives 30, -3 gives -10."""
    t = lenient_double(temp)
    return (F.floor(t / F.lit(10.0)) * F.lit(10)).try_cast("int")
