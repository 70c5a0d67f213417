"""Shared plumbing: file-stream sources, run-to-completion, counts and rows per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.sources.lake import folder_names, is_file, is_folder, remove_folder

BATCH = "batch"


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, **kw) -> DataFrame:
    """Stream the Parquet table ``<tables_dir>/<name>.parquet``, a single file or a folder of part files."""
    path = f"{tables_dir}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return file_stream(spark, path, schema, **kw)
    return file_stream(spark, tables_dir, schema, glob=f"{name}.parquet", **kw)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand everything that has arrived to ``handle``, batch by batch, and raise any failure.

    A batch that failed midway is handed over again under the same id.  State that
    the stream keeps between batches lies on the executors' disks and under
    ``checkpoint``, not in memory; a batch reads only the keys it meets.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (stream.writeStream.foreachBatch(handle).outputMode(mode).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_counts(stream: DataFrame, count: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str) -> None:
    """Write what ``count`` makes of each micro-batch to its own ``batch=<id>`` folder.

    Nothing is held between batches, so rows count however late they arrive, and
    a repeated batch replaces its own counts.
    """
    run_batches(stream, lambda batch, i: count(batch).write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={i}"), checkpoint)


def run_table(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the result of an aggregated stream as a table that is always whole.

    Each batch writes the table anew as ``batch=<id>``; :func:`read_current` reads
    the newest finished one.  The one before it stays, for readers that have it
    open; older ones written in the same run are removed.
    """
    spark, written = stream.sparkSession, []

    def write(table: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/{BATCH}={batch_id}"
        table.write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > 2:
            remove_folder(spark, written.pop(0))

    run_batches(stream, write, checkpoint, mode="complete")


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table of :func:`run_table` as the last finished batch left it."""
    done = [name for name in folder_names(spark, out_dir) if is_file(spark, f"{out_dir}/{name}/_SUCCESS")]
    return spark.read.parquet(f"{out_dir}/{max(done, key=lambda name: int(name.split('=')[1]))}")


def read_counts(spark: SparkSession, out_dir: str, keys: Sequence[str], value: str) -> DataFrame:
    """The batches' counts summed per key (NULL keys included)."""
    return (spark.read.option("basePath", out_dir).parquet(out_dir)
            .groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value)))
