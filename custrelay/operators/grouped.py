"""Ordering operators that stay balanced when one key holds a large share of rows.

Spark's plain ``Window.orderBy`` without a partition key sends every row to one
task, and ``Window.partitionBy(key)`` sends a whole key group to one task.  The
helpers here avoid both:

* ``dense_rank_distinct`` ranks the distinct values of a column by
  range-partitioning them and adding per-partition offsets.
* ``top_k_per_group`` keeps the first k rows of every group; Spark applies the
  row limit inside each map task before the shuffle, so a hot group sends at
  most k rows per task.
* ``sequence_within_key`` numbers the rows of each key in order and finds
  each row's successor; a key with very many rows is cut into contiguous
  slices that are numbered in parallel and stitched together with a small
  per-slice table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from custrelay.session import cut_lineage

# Most rows and bytes a small side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20

_LOCAL_INDEX_MASK = (1 << 33) - 1


def _n_partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def local_row_index() -> Column:
    """0-based index of a row inside its partition, in the partition's order."""
    return F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK))


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 small_rows: int | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join, broadcasting ``small`` only when its size is known to be under both limits.

    ``small_rows`` is the caller's proven bound for a table of short values;
    without one the rows and the bytes of their text are added up.  Above a
    limit the planner's shuffle join is used, with adaptive skew handling
    splitting hot keys.
    """
    rows, text = (small_rows, 0) if small_rows is not None else _size(small)
    fits = rows <= max_broadcast_rows and text <= max_broadcast_bytes
    return big.join(F.broadcast(small) if fits else small, on, how)


def _size(df: DataFrame) -> tuple[int, int]:
    """Number of rows, and of bytes in all their text columns."""
    text = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)).cast("long") for f in df.schema if isinstance(f.dataType, StringType)]
    rows, size = df.agg(F.count(F.lit(1)), F.sum(sum(text, F.lit(0).cast("long")))).first()
    return rows, size or 0


def dense_rank_distinct(keys: DataFrame, key: str, rank_col: str,
                        n_partitions: int | None = None) -> DataFrame:
    """Dense rank of the distinct values of ``key`` (ascending, NULL first).

    ``keys`` must hold each value once.  Values are range-partitioned and
    sorted; a value's rank is the number of values in earlier partitions plus
    its position in its own partition.  The per-partition count table has one
    row per partition and is broadcast.
    """
    order = F.col(key).asc_nulls_first()
    ranged = (keys.repartitionByRange(_n_partitions(keys, n_partitions), order)
              .sortWithinPartitions(order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", local_row_index()))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast("int")) \
              .drop("_pid", "_idx", "_offset")


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of every group by ``order_cols``, numbered 1..k.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most k rows per group.
    ``order_cols`` should make the order total so the result is repeatable.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_BUCKETS = 1024


def sequence_within_key(df: DataFrame, key: str, order_cols: list[str], next_of: str,
                        seq_col: str = "seq", next_col: str = "next_value",
                        hot_rows: int = DEFAULT_HOT_ROWS, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number rows 1.. within ``key`` by ``order_cols`` and attach the next row's ``next_of``.

    ``order_cols`` must make the order within a key total, and its first
    column must be numeric, a date or a timestamp.  Keys with at most
    ``hot_rows`` rows are numbered by a window over the key.  A key with more
    rows is cut into about one contiguous slice per ``hot_rows`` rows (at most
    ``buckets``) at approximate quantiles of the first order column (equal
    values never straddle two slices); slices are numbered in parallel and
    shifted by the row counts of the slices before them, and a slice's last
    row takes its successor from the next slice.  There are at most
    ``rows / hot_rows`` hot keys and about as many slices in total, so the
    per-slice table is small and broadcast when its counted bound allows.
    """
    split_col = order_cols[0]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = cut_lineage(counts.filter(F.col("_n") > hot_rows))
    n_hot = hot.count()
    if n_hot == 0:
        w = Window.partitionBy(key).orderBy(*order)
        return df.withColumn(seq_col, F.row_number().over(w)).withColumn(next_col, F.lead(next_of).over(w))

    grid = [i / buckets for i in range(1, buckets)]
    points = join_checked(df, hot.select(key), key, small_rows=n_hot).groupBy(key).agg(
        F.percentile_approx(split_col, grid, 10 * buckets).alias("_grid"))
    # a key of n rows keeps every stride-th grid point: about n / hot_rows slices
    slices = F.least(F.lit(buckets), F.ceil(F.col("_n") / F.lit(hot_rows))).cast("int")
    stride = F.greatest(F.lit(1), (F.lit(buckets) / slices).cast("int"))
    splits = points.join(hot, key).select(
        key, F.array_distinct(F.filter("_grid", lambda x, i: (i + 1) % stride == 0)).alias("_splits"))
    # fixed once: both uses below must cut every hot key at the same points
    splits = cut_lineage(splits)
    sliced = join_checked(df, splits, key, "left", small_rows=n_hot,
                          max_broadcast_rows=DEFAULT_BROADCAST_ROWS // 64).withColumn(
        "_b", F.coalesce(F.size(F.filter("_splits", lambda x: x < F.col(split_col))), F.lit(0)))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    local = (sliced.withColumn("_lseq", F.row_number().over(w))
             .withColumn("_lnext", F.lead(next_of).over(w))
             .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))

    first_next = F.min(F.struct(*[F.col(c) for c in order_cols], F.col(next_of).alias("_v")))
    stats = sliced.filter(F.col("_splits").isNotNull()).groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_c"), first_next.getField("_v").alias("_first_v"))
    wk = Window.partitionBy(key).orderBy("_b")
    fix = (stats.withColumn("_offset", F.coalesce(
               F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .withColumn("_carry_next", F.lead("_first_v").over(wk))
           .select(key, "_b", "_offset", "_carry_next"))
    total_rows = hot.agg(F.sum("_n")).first()[0]
    fix_bound = min(n_hot * buckets, n_hot + total_rows // hot_rows + 1)
    out = join_checked(local, fix, [key, "_b"], "left", small_rows=fix_bound)
    out = out.withColumn(seq_col, (F.col("_lseq") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int"))
    out = out.withColumn(next_col, F.when(F.col("_is_last"), F.col("_carry_next")).otherwise(F.col("_lnext")))
    return out.drop("_splits", "_b", "_lseq", "_lnext", "_is_last", "_offset", "_carry_next")
