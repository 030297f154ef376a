"""Dense alphabetical ids for a text column (the country rank of profiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from custrelay.operators.grouped import dense_rank_distinct, join_checked
from custrelay.session import folder_exists


def value_dimension(df: DataFrame, column: str = "country", id_col: str = "country_id",
                    count_col: str = "rows") -> DataFrame:
    """Distinct values of ``column`` with their dense rank and row count.

    Rank is ascending code-point order with NULL first, 1 for the smallest
    value and no gaps.  Counting happens with a map-side partial aggregate,
    so a value held by a large share of rows costs one row per task.
    """
    keys = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    return dense_rank_distinct(keys, column, id_col).select(column, id_col, count_col)


def dense_rank_id(df: DataFrame, column: str = "country", id_col: str = "country_id") -> DataFrame:
    """Add ``id_col``: the dense rank of ``column`` over the whole table.

    Same result as ``dense_rank() OVER (ORDER BY column)`` but without sending
    every row to one task: the distinct values are ranked on their own and
    joined back (null-safe).  The value table is broadcast only when its
    counted size is under the broadcast limit.
    """
    dim = value_dimension(df, column, id_col, "_rows").drop("_rows")
    dim = dim.withColumnRenamed(column, "_rank_key")
    joined = join_checked(df, dim, F.col(column).eqNullSafe(F.col("_rank_key")), "left")
    return joined.drop("_rank_key")


def number_new_values(df: DataFrame, dictionary_dir: str, column: str = "country", batch: str = "export_file",
                      id_col: str = "country_id") -> DataFrame:
    """Add ``id_col``: a number for each value of ``column`` that never changes once it is given.

    Given ids are kept in the folder ``dictionary_dir``, which only grows. Values
    that it lacks get the next free numbers, from 1 and without gaps: those of the
    first ``batch`` first, and those of one batch in code-point order. Numbering
    batches run by run therefore gives the same ids as numbering all at once.
    Values count exactly as they stand; NULL gets no id. Runs that write to one
    dictionary must follow each other.
    """
    spark = df.sparkSession
    schema = StructType([df.schema[column], StructField(id_col, IntegerType())])
    known = spark.read.schema(schema).parquet(dictionary_dir) if folder_exists(spark, dictionary_dir) else spark.createDataFrame([], schema)
    values = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.min(batch).alias("_batch"))
    new = values.join(known, column, "left_anti").select(F.struct("_batch", column).alias("_value"))
    last = known.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    new = dense_rank_distinct(new, "_value", "_rank").select(F.col(f"_value.{column}").alias(column), (F.col("_rank") + last).cast("int").alias(id_col))
    new.write.mode("append").parquet(dictionary_dir)
    return join_checked(df.drop(id_col), spark.read.schema(schema).parquet(dictionary_dir), column, "left")
