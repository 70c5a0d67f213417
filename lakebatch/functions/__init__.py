"""Column expressions: date, time, number, distance and word parsing.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from lakebatch.functions.dates import (
    hour_of_12h_time,
    iso_to_snapshot,
    local_hour_start,
    parse_compact_date,
    parse_local_timestamp,
    parse_us_date,
    snapshot_of_today,
    weekday_name,
)
from lakebatch.functions.numbers import (
    humidity_bucket,
    lenient_double,
    lenient_int,
    nearest_ten,
    temperature_band,
)
from lakebatch.functions.words import WORD_SEPARATOR, bigrams, words_of

__all__ = [
    "WORD_SEPARATOR",
    "bigrams",
    "hour_of_12h_time",
    "humidity_bucket",
    "iso_to_snapshot",
    "lenient_double",
    "lenient_int",
    "local_hour_start",
    "nearest_ten",
    "parse_compact_date",
    "parse_local_timestamp",
    "parse_us_date",
    "snapshot_of_today",
    "temperature_band",
    "weekday_name",
    "words_of",
]
