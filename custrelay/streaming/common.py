"""Shared pieces of the streaming jobs: sources, idempotent sinks, draining.

Sinks are written per micro-batch into ``<folder>/batch_id=<n>``.  A
micro-batch that Spark replays after a failure (same batch id, same input)
replaces exactly its own folder, so a restart from the checkpoint neither
loses nor repeats rows.  A *changelog* sink holds the rows a stateful
aggregation updated in each batch; reading it keeps, per key, the row of the
latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custrelay.session import apply_job_conf
from custrelay.session import folder_exists as path_exists

# Large keyed state (seen request ids, per-item winners) lives in RocksDB on
# local disk with its changes checkpointed, instead of executor memory.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_stream_conf(spark: SparkSession) -> None:
    """Set the job options and the RocksDB state store for the streaming jobs."""
    apply_job_conf(spark)
    for key, value in STREAM_CONF.items():
        spark.conf.set(key, value)


def stream_parquet(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of ``folder`` as a stream (schema taken from the files)."""
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table: either ``<tables_dir>/<name>.parquet`` as a file, or a folder of parts."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return stream_parquet(spark, tables_dir, file_glob=f"{name}.parquet",
                          max_files_per_trigger=max_files_per_trigger) \
        if not _is_dir(spark, path) else stream_parquet(spark, path, None, max_files_per_trigger)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def batch_folder(folder: str, batch_id: int) -> str:
    """The folder of one micro-batch's rows under a sink folder."""
    return os.path.join(folder, f"batch_id={batch_id}")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch`` with their ``batch_id``."""
    if not path_exists(spark, folder):
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
    return spark.read.option("basePath", folder).parquet(folder)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max(F.struct(F.col("batch_id").alias("_b"), *[F.col(c).alias(c) for c in others]))
    return rows.groupBy(*keys).agg(latest.alias("_l")).select(
        *keys, F.col("_l._b").alias("batch_id"), *[F.col(f"_l.{c}").alias(c) for c in others])


def read_changelog(spark: SparkSession, folder: str, keys: list[str], snapshot_dir: str | None = None) -> DataFrame:
    """Latest row per key of a changelog sink (row of the greatest batch id).

    With ``snapshot_dir`` (written by ``compact_changelog``) only the batch
    folders after the snapshot are read; partition pruning on ``batch_id``
    skips the older ones.
    """
    rows = read_batches(spark, folder)
    if snapshot_dir is not None:
        snapshot = spark.read.parquet(snapshot_dir)
        upto = snapshot.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            rows = snapshot.unionByName(rows.filter(F.col("batch_id") > F.lit(upto)))
    return _latest(rows, keys).drop("batch_id")


def compact_changelog(spark: SparkSession, folder: str, keys: list[str], snapshot_dir: str) -> None:
    """Write the latest row per key of every batch so far to a new snapshot folder.

    The batch folders stay as they are; readers that pass the snapshot read
    only the batches written after it.
    """
    rows = read_batches(spark, folder)
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    latest = _latest(rows.filter(F.col("batch_id") <= F.lit(upto)), keys)
    latest.write.mode("errorifexists").parquet(snapshot_dir)


def changelog_sink(folder: str):
    """foreachBatch function writing each batch's updated rows to ``folder``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, folder, batch_id)
    return sink


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
