"""Column quality profiles of text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrelay.functions.text import code_point_length, has_non_ascii, is_blank, is_padded


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def field_quality(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per text column with completeness and cleanliness counts.

    The columns are unpivoted to ``(field, value)`` and aggregated once; the
    distinct count is planned by Spark as a two-step aggregate keyed on
    ``(field, value)``, so one frequent value does not land on one task.
    """
    long = df.select(*[F.col(f).cast("string").alias(f) for f in fields]).unpivot(
        ids=[], values=list(fields), variableColumnName="field", valueColumnName="value")
    v = F.col("value")
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(v.isNull()).alias("null_count"),
        _count_if(v == F.lit("")).alias("empty_count"),
        _count_if(is_blank(v)).alias("blank_count"),
        _count_if(is_padded(v)).alias("padded_count"),
        _count_if(has_non_ascii(v)).alias("non_ascii_count"),
        F.countDistinct(v).alias("distinct_count"),
        F.max(code_point_length(v)).cast("int").alias("max_length"),
    )
