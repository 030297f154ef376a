"""Keyed store laws: whole-item replace, idempotent replay, inserts for new ids."""

from pyspark.sql import functions as F

from custrelay.operators.store import apply_puts
from custrelay.schemas import STORE_COLUMNS


def test_apply_puts_laws(spark, sf001):
    store = spark.read.parquet(f"{sf001}/stored_customers.parquet")
    puts = spark.read.parquet(f"{sf001}/item_puts.parquet")
    once = apply_puts(store, puts).checkpoint()
    assert once.count() == once.select("id").distinct().count()
    twice = apply_puts(once, puts)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*STORE_COLUMNS).collect()))
    new_ids = puts.select("id").subtract(store.select("id"))
    assert once.join(new_ids, "id").count() == new_ids.count()
    replaced = once.join(puts.select("id").distinct(), "id")
    assert replaced.filter(F.col("country_id").isNotNull() | F.col("request_id").isNotNull()).count() == 0
