"""Word tokenisation of free text.

A word is a maximal run of letters, combining marks, decimal digits and
apostrophes in the lower-cased line; every other character separates words.
So ``We've two--TWO riders' maps; café`` gives ``we've two two riders' maps
café``.  The split runs in the JVM (Java regex), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakebatch.functions._util import as_column

# Any run of characters that is not a letter, mark, digit or apostrophe.
WORD_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}']+"


def words_of(line: Column | str, separator: str = WORD_SEPARATOR) -> Column:
    """Array of the line's lower-cased words, empty tokens removed."""
    parts = F.split(F.lower(as_column(line)), separator)
    return F.filter(parts, lambda w: w != F.lit(""))


def bigrams(words: Column) -> Column:
    """Array of ``struct(first, second)`` for consecutive words of one array."""
    n = F.greatest(F.size(words) - F.lit(1), F.lit(0))
    return F.zip_with(
        F.slice(words, 1, n),
        F.slice(words, 2, n),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")),
    )
