"""Intermediate tables of corpus jobs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that the whole cluster shares, and read it back.

    It is computed once and survives lost executors, and Spark knows its size,
    so that it broadcasts the table in a join exactly if it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of at most 4 MB.

    Spark's own limit is 64 MB, of which JVM and worker hold several copies.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``, which gives unused memory back to the machine at the end of each task.

    Python workers outlive their tasks. What idle ones still hold is missing for
    the tasks of later jobs on the same executor.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return task


class WorkTables:
    """Intermediate tables of one run, removed together as soon as the run's result is written."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, scratch_path(spark, "work")

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and read it back; ``name`` must be new."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder that this object made, with all its tables."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Bits of a membership filter, in rows of 2**15 bits; 4 MB in all.
FILTER_BITS = 1 << 25


def maybe_in(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among those of ``members``; drops most others before a join.

    Each member sets one bit of a bitmap of fixed size, which is broadcast. The
    more members there are, the more other rows pass, so a join must follow.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bitmaps = members.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_row", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmaps), "_row") \
        .filter(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)
