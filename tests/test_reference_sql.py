"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from custrelay.plans import  store
from oracle import assert_same


def test_version_history_hot_path(spark, sf001, odd):
    """Ids with more than five puts take the sliced path; the result must not change."""
    from pyspark.sql import functions as F
    from custrelay.operators.store import version_history
    for tables in (sf001, odd):
        puts = spark.read.parquet(f"{tables}/item_puts.parquet")
        assert puts.groupBy("id").count().filter(F.col("count") > 5).count() > 0
        assert_same(version_history(puts, hot_rows=5), store.ITEM_VERSION_HISTORY_SQL, tables)
