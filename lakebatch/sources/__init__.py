"""Sources and sinks: CSV, text and Parquet files, and the zoned lake."""

from lakebatch.sources.files import (
    read_csv_inferred,
    read_csv_text,
    read_table,
    read_text_lines,
    write_csv_lines,
    write_csv_report,
    write_parquet,
)
from lakebatch.sources.lake import Lake, scratch_lake, stored

__all__ = [
    "Lake",
    "read_csv_inferred",
    "read_csv_text",
    "read_table",
    "read_text_lines",
    "scratch_lake",
    "stored",
    "write_csv_lines",
    "write_csv_report",
    "write_parquet",
]
