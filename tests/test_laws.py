"""Laws of the store, warehouse, schema and sampling jobs, including hot keys."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from custrelay.plans import pipelines, store
from custrelay.sources import warehouse
from custrelay.sources.keyed import put_items


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_incremental_rerun_loads_nothing(spark, sf001, tmp_path, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    items = spark.read.parquet(f"{sf001}/stored_customers.parquet")
    table, mark = str(tmp_path / "customers"), str(tmp_path / "mark")
    first = store.incremental_load(spark, items, table, mark).count()
    again = store.incremental_load(spark, items, table, mark).count()
    pdf = items.toPandas()
    assert first == int((pdf.written_at > pd.Timestamp("2026-06-01")).sum()) > 0
    assert again == 0
    assert store.loaded_rows(spark, table, mark).count() == first
    monkeypatch.undo()
    time.tzset()


def test_stopped_incremental_load_is_repeated_without_copies(spark, sf001, tmp_path):
    items = spark.read.parquet(f"{sf001}/stored_customers.parquet")
    table = str(tmp_path / "customers")
    # a load whose mark was lost, as if it had stopped before writing it
    store.incremental_load(spark, items, table, str(tmp_path / "lost"))
    n = store.incremental_load(spark, items, table, str(tmp_path / "mark")).count()
    assert store.loaded_rows(spark, table, str(tmp_path / "mark")).count() == n


def test_warehouse_append_and_overwrite(spark, sf001, tmp_path):
    items = spark.read.parquet(f"{sf001}/stored_customers.parquet")
    n = items.count()
    table = str(tmp_path / "wh" / "customers")
    warehouse.load(items, str(tmp_path / "staging"), "customers", table_dir=table)
    warehouse.load(items, str(tmp_path / "staging"), "customers", table_dir=table)
    assert spark.read.parquet(table).count() == 2 * n
    warehouse.load(items, str(tmp_path / "staging"), "customers", mode="overwrite", table_dir=table)
    assert spark.read.parquet(table).count() == n


def test_required_schema_written(spark, sf001, tmp_path):
    work = str(tmp_path / "schema")
    checked = pipelines.enforce_profile_schema_job(spark, sf001, work).toPandas()
    valid = spark.read.parquet(os.path.join(work, "valid"))
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    # Spark reads every Parquet column back as nullable; the files themselves must say required
    import pyarrow.parquet as pq
    part = next(f for f in os.listdir(os.path.join(work, "valid")) if f.endswith(".parquet"))
    schema = pq.read_schema(os.path.join(work, "valid", part))
    assert not any(schema.field(f).nullable for f in ("firstname", "lastname", "email", "phone", "city",
                                                      "state", "country", "zipcode"))
    assert schema.field("country_id").nullable
    assert valid.count() == int(checked.valid.sum())
    assert quarantine.count() == int((~checked.valid).sum())
    assert quarantine.filter(F.size("null_fields") == 0).count() == 0


def test_put_items_last_wins(spark, tmp_path):
    # made-up puts: id a is put twice, the later put must win
    items = spark.createDataFrame([("a", "old", 1), ("a", "new", 2), ("b", "x", 1)], "id string, firstname string, seq int")
    out = put_items(spark, items, str(tmp_path / "store"), order_cols=["seq"])
    got = {r.id: r.firstname for r in spark.read.parquet(out).collect()}
    assert got == {"a": "new", "b": "x"}
