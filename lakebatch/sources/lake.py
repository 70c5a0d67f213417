"""The zoned lake: ``<root>/<zone>/<dataset>/processing_date=<yyyyMMdd>``.

A dataset keeps one folder per processing day (the day a batch landed, not a
date inside the rows).  Folders are Hive-style, so reading a dataset root gives
a ``processing_date`` column and a filter on it prunes whole folders.

Replacing a day overwrites exactly that day's folder, even with zero rows, so
a rerun is idempotent and other days are never touched.  Every write goes
through Spark's commit protocol: files appear in the day folder only when the
job commits, and a ``_SUCCESS`` marker records the commit.  Readers can insist
on the marker and so never see the leftovers of a failed run.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.functions.dates import validate_snapshot

ZONES = ("ingest", "transform", "mart", "quarantine")
DAY_COLUMN = "processing_date"
_DATASET = re.compile(r"^[A-Za-z][A-Za-z0-9_-]*$")


def validate_dataset(name: str) -> str:
    """Dataset names are plain identifiers, so they can never escape the lake root."""
    if not isinstance(name, str) or not _DATASET.match(name):
        raise ValueError(f"bad dataset name: {name!r}")
    return name


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_file(spark: SparkSession, path: str) -> bool:
    """True for an existing file."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside a folder."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def first_lines(spark: SparkSession, sizes: dict[str, int]) -> dict[str, str]:
    """First line of each text file, given with its size, without reading on; empty files are left out."""
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jvm.org.apache.hadoop
    path_of, split, reader = hadoop.fs.Path, hadoop.mapreduce.lib.input.FileSplit, hadoop.mapreduce.lib.input.LineRecordReader
    task = hadoop.mapreduce.task.TaskAttemptContextImpl(spark.sparkContext._jsc.hadoopConfiguration(), hadoop.mapreduce.TaskAttemptID())
    no_hosts = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0)

    def first_line(path: str) -> str | None:
        lines = reader()
        lines.initialize(split(path_of(path), 0, sizes[path], no_hosts), task)
        try:
            return lines.getCurrentValue().toString() if lines.nextKeyValue() else None
        finally:
            lines.close()

    with ThreadPoolExecutor(16) as pool:  # mostly waits for the store
        found = dict(zip(sizes, pool.map(first_line, sizes), strict=True))
    return {path: line for path, line in found.items() if line is not None}


class Lake:
    """A lake rooted at ``root`` on any Hadoop-compatible file system."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------
    def dataset_path(self, zone: str, dataset: str) -> str:
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
        return f"{self.root}/{zone}/{validate_dataset(dataset)}"

    def day_path(self, zone: str, dataset: str, day: str) -> str:
        return f"{self.dataset_path(zone, dataset)}/{DAY_COLUMN}={validate_snapshot(day)}"

    # -- writes --------------------------------------------------------------
    def replace_day(self, df: DataFrame, zone: str, dataset: str, day: str,
                    fmt: str = "parquet", **options) -> str:
        """Overwrite the folder of ``day`` with ``df`` (which may be empty).

        ``day`` and ``dataset`` are validated before anything is written or
        removed.  A ``processing_date`` column, if present, is dropped: the
        folder name carries it.
        """
        path = self.day_path(zone, dataset, day)
        if DAY_COLUMN in df.columns:
            df = df.drop(DAY_COLUMN)
        df.write.mode("overwrite").format(fmt).options(**options).save(path)
        return path

    def replace_days(self, df: DataFrame, zone: str, dataset: str, by: str = DAY_COLUMN, gathered: bool = False) -> str:
        """Write ``df`` split by its ``processing_date`` column, or by another day, one folder per day.

        Only the days present in ``df`` are replaced (dynamic partition
        overwrite); other days stay as they are.  The ``rebalance`` hint
        shuffles rows by day and lets adaptive execution size the write tasks:
        a day holding a large share of the rows is split over several tasks,
        small days are packed together, so each day gets few, well-sized files
        and no task writes a hot day alone.  Rows read from files that were made
        in this way are ``gathered`` already and are not shuffled again.
        """
        path = self.dataset_path(zone, dataset)
        df = df if gathered else df.hint("rebalance", by)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(by).parquet(path))
        return path

    def empty_day(self, spark: SparkSession, zone: str, dataset: str, day: str) -> None:
        """Leave the day without a committed snapshot: no rows and no ``_SUCCESS``."""
        path = self.replace_day(spark.createDataFrame([], "_none string"), zone, dataset, day)
        fs, marker = _fs(spark, f"{path}/_SUCCESS")
        for file in fs.listStatus(marker.getParent()):
            fs.delete(file.getPath(), False)

    def replace_all_days(self, df: DataFrame, zone: str, dataset: str, days: set[str]) -> str:
        """:meth:`replace_days`, where each of ``days`` without rows that has a folder becomes empty."""
        spark = df.sparkSession
        old = days & set(self.existing_days(spark, zone, dataset))
        if old:
            old -= {r[0] for r in df.select(DAY_COLUMN).distinct().collect()}
        path = self.replace_days(df, zone, dataset)
        for day in sorted(old):
            self.replace_day(df.limit(0), zone, dataset, day)
        return path

    # -- reads ---------------------------------------------------------------
    def is_committed(self, spark: SparkSession, zone: str, dataset: str, day: str) -> bool:
        """True when the day folder holds a committed write.

        Spark's file committer stages task output under ``_temporary`` and only
        moves it into the folder when the job commits; a run that stops midway
        leaves ``_temporary`` behind.  A single-day write also leaves a
        ``_SUCCESS`` marker; a multi-day write (:meth:`replace_days`) moves whole
        day folders into place at commit and leaves none.  So a day counts as
        committed when it has ``_SUCCESS``, or holds files but no ``_temporary``.
        """
        day_dir = self.day_path(zone, dataset, day)
        fs, marker = _fs(spark, day_dir + "/_SUCCESS")
        if fs.exists(marker):
            return True
        _, day_p = _fs(spark, day_dir)
        _, tmp = _fs(spark, day_dir + "/_temporary")
        return bool(fs.exists(day_p) and not fs.exists(tmp) and len(fs.listStatus(day_p)))

    def existing_days(self, spark: SparkSession, zone: str, dataset: str) -> list[str]:
        """Days that have a folder in the dataset (one directory listing)."""
        fs, root = _fs(spark, self.dataset_path(zone, dataset))
        if not fs.exists(root):
            return []
        prefix = f"{DAY_COLUMN}="
        names = folder_names(spark, self.dataset_path(zone, dataset))
        return sorted(n[len(prefix):] for n in names if n.startswith(prefix))

    def read_day(self, spark: SparkSession, zone: str, dataset: str, day: str,
                 fmt: str = "parquet", with_day: bool = False, schema=None,
                 require_committed: bool = True, **options) -> DataFrame:
        """Read one day's snapshot with its stored columns.

        With ``require_committed`` a folder without a ``_SUCCESS`` marker (a
        run that stopped midway) raises instead of returning partial rows.
        """
        path = self.day_path(zone, dataset, day)
        if require_committed and not self.is_committed(spark, zone, dataset, day):
            raise FileNotFoundError(f"no committed snapshot at {path}")
        reader = spark.read.format(fmt).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(path)
        return df.withColumn(DAY_COLUMN, F.lit(day)) if with_day else df

    def read_dataset(self, spark: SparkSession, zone: str, dataset: str,
                     fmt: str = "parquet") -> DataFrame:
        """Read every day of a dataset; ``processing_date`` comes from the folders.

        Partition values are discovered as numbers, so the column is cast back
        to its ``yyyyMMdd`` text; filters on it still prune folders.
        """
        path = self.dataset_path(zone, dataset)
        df = spark.read.format(fmt).option("basePath", path).load(path)
        return df.withColumn(DAY_COLUMN, F.col(DAY_COLUMN).cast("string"))


def scratch_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh lake under the session's shared checkpoint folder.

    Jobs that must leave files behind (reports, snapshots) but were given no
    lake use this.  The folder comes from ``spark.checkpoint.dir``, which a
    cluster points at shared storage; every call gets a new sub-folder, so
    concurrent or repeated runs never collide.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return Lake(f"{root.rstrip('/')}/lakebatch/{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` written once under the session's checkpoint folder and read back.

    For the state of loops: the next round reads a plain table and carries over
    nothing of the plan that made it.  The files stay until the folder is cleaned.
    """
    path = f"{scratch_lake(df.sparkSession, name).root}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
