"""File sources and sinks.

CSV options are pinned so text survives a round trip: no trimming of leading
or trailing spaces on either side, RFC 4180 quoting (a quote inside a value is
doubled, not backslash-escaped).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakebatch.operators.tables import cleaned_headers

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def table_job(fn, *tables: str):
    """A job ``(spark, tables_dir) -> DataFrame`` applying ``fn`` to the named tables.

    ``fn`` takes one DataFrame per table name, in order; the job reads each as
    ``<tables_dir>/<name>.parquet`` and returns ``fn``'s (lazy) result.
    """
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(*[read_table(spark, tables_dir, t) for t in tables])
    job.__doc__ = fn.__doc__
    job.__name__ = f"{fn.__name__}_job"
    return job


def csv_columns(header: Sequence[str | None], clean: bool = True) -> list[str]:
    """Column names for the cells of a header; a blank cell becomes ``_c<N>``.

    With ``clean``, names that clash after cleaning are an error, whatever their case.
    """
    names = [cell or f"_c{i}" for i, cell in enumerate(header)]
    return cleaned_headers(names) if clean else names


def read_csv_text(spark: SparkSession, path: str | Sequence[str], clean_headers: bool = True,
                  multi_line: bool = True) -> DataFrame:
    """Read CSV with a header; every column is a string, values untrimmed.

    The names are those of the first header row, as :func:`csv_columns` makes
    them.  Quoted values may hold line breaks; a file is then read by one task.
    ``multi_line=False`` lets Spark split large files that have no such values.
    """
    options = {"multiLine": str(multi_line).lower(), "enforceSchema": "false", **CSV_OPTIONS}
    header = spark.read.options(header="false", **options).csv(path).first() or []
    raw = [cell or f"_c{i}" for i, cell in enumerate(header)]
    names = csv_columns(header, clean_headers)
    schema = StructType([StructField(name, StringType()) for name in names])
    # A blank or cleaned name differs from its header cell, which Spark would refuse.
    options["enforceSchema"] = str(names != raw or None in header).lower()
    return spark.read.schema(schema).options(header="true", **options).csv(path)


def inferred_types(df: DataFrame) -> dict[str, str]:
    """The narrowest of ``int``, ``bigint``, ``double`` and ``string`` that holds each text column.

    Empty fields fit every type; a column with nothing else is text.  Whole
    numbers beyond 64 bits stay text too, as a double would lose digits.  One
    aggregation over the whole input decides every column at once.
    """
    checks = []
    for i, c in enumerate(df.columns):
        v = F.when(F.col(f"`{c}`") != F.lit(""), F.col(f"`{c}`"))
        whole = v.rlike(_WHOLE_NUMBER)
        fits = {"int": whole & v.try_cast("int").isNotNull(), "bigint": whole & v.try_cast("bigint").isNotNull(),
                "double": v.rlike(_PLAIN_DECIMAL) & (~whole | v.try_cast("bigint").isNotNull())}
        checks += [F.bool_and(F.when(v.isNotNull(), ok)).alias(f"{i} {kind}") for kind, ok in fits.items()]
    row = df.agg(*checks).first()
    return {c: next((kind for kind in ("int", "bigint", "double") if row[f"{i} {kind}"]), "string")
            for i, c in enumerate(df.columns)}


def read_csv_inferred(spark: SparkSession, path: str, clean_headers: bool = True) -> DataFrame:
    """Read CSV with a header and infer types from the whole file, see :func:`inferred_types`.

    Text is kept as it is; empty fields are NULL.  The file is never parsed on the
    driver.
    """
    df = read_csv_text(spark, path, clean_headers)
    return df.select(*[
        (F.col(f"`{c}`") if kind == "string" else F.when(F.col(f"`{c}`") != F.lit(""), F.col(f"`{c}`")).try_cast(kind)).alias(c)
        for c, kind in inferred_types(df).items()
    ])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in a single ``value`` string column."""
    return spark.read.text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Iterable[str] = ()) -> str:
    """Write Parquet; by default fail if ``path`` exists."""
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def write_csv_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write headerless CSV part files.

    When ``df`` is globally sorted, Spark's range partitioning keeps the order
    across part files: read in file-name order, the lines stay sorted.
    """
    df.write.mode(mode).options(header="false", **CSV_OPTIONS).csv(path)
    return path


def write_csv_report(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a small result as a single CSV part file with a header.

    ``repartition(1)`` adds one exchange after the result is computed, so the
    computation itself keeps its parallelism (``coalesce(1)`` would not).
    """
    df.repartition(1).write.mode(mode).options(header="true", **CSV_OPTIONS).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a report written by :func:`write_csv_report` with its schema."""
    return spark.read.schema(schema).options(header="true", **CSV_OPTIONS).csv(path)
