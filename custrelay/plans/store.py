"""Jobs over the keyed store snapshot, its put log and the warehouse table."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from custrelay.operators import store as S
from custrelay.schemas import STORE_COLUMNS
from custrelay.session import apply_job_conf, read_table, scratch_path, table_path
from custrelay.sources import warehouse
from custrelay.sources.keyed import scan_items


def _puts(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "item_puts")


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "stored_customers")


def latest_item_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every item the put log touched, with its number of puts."""
    return S.winning_puts(_puts(spark, tables_dir))


# Winning put per id and number of puts.
LATEST_ITEM_STATE_SQL = """
SELECT id,
       arg_max_null(firstname, (put_at, put_seq)) AS firstname, arg_max_null(lastname, (put_at, put_seq)) AS lastname,
       arg_max_null(email, (put_at, put_seq)) AS email, arg_max_null(phone, (put_at, put_seq)) AS phone,
       arg_max_null(city, (put_at, put_seq)) AS city, arg_max_null(state, (put_at, put_seq)) AS state,
       arg_max_null(country, (put_at, put_seq)) AS country, arg_max_null(zipcode, (put_at, put_seq)) AS zipcode,
       max(put_at) AS put_at, arg_max_null(put_seq, (put_at, put_seq)) AS put_seq, count(*) AS puts
FROM item_puts GROUP BY id
"""


def item_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every put as a version of its item with a validity interval."""
    return S.version_history(_puts(spark, tables_dir))


# Versions of every item with validity intervals.
ITEM_VERSION_HISTORY_SQL = """
SELECT put_seq, id, CAST(row_number() OVER w AS INTEGER) AS version,
       firstname, lastname, email, phone, city, state, country, zipcode,
       put_at AS valid_from, lead(put_at) OVER w AS valid_to, lead(put_at) OVER w IS NULL AS is_current
FROM item_puts WINDOW w AS (PARTITION BY id ORDER BY put_at, put_seq)
"""


def upsert_item_puts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the put log to the snapshot and write the new store to a new folder."""
    new_store = S.apply_puts(_store(spark, tables_dir), _puts(spark, tables_dir))
    out = out_dir or scratch_path(spark, "store")
    new_store.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _apply_puts_sql(where: str = "") -> str:
    return f"""
WITH p AS (SELECT * FROM item_puts {where}),
w AS (
  SELECT id,
         arg_max_null(firstname, (put_at, put_seq)) AS firstname, arg_max_null(lastname, (put_at, put_seq)) AS lastname,
         arg_max_null(email, (put_at, put_seq)) AS email, arg_max_null(phone, (put_at, put_seq)) AS phone,
         arg_max_null(city, (put_at, put_seq)) AS city, arg_max_null(state, (put_at, put_seq)) AS state,
         arg_max_null(country, (put_at, put_seq)) AS country, arg_max_null(zipcode, (put_at, put_seq)) AS zipcode,
         max(put_at) AS written_at
  FROM p GROUP BY id)
SELECT id, firstname, lastname, email, phone, city, state, country, zipcode,
       CAST(NULL AS VARCHAR) AS country_id, CAST(NULL AS BIGINT) AS request_id, written_at FROM w
UNION ALL
SELECT s.* FROM stored_customers s WHERE s.id NOT IN (SELECT id FROM w)
"""


# The store after all puts.
UPSERT_ITEM_PUTS_SQL = _apply_puts_sql()

DEFAULT_AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0)


def store_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The store as it stood at ``as_of`` (UTC) from the snapshot and the put log."""
    cutoff = F.timestamp_micros(F.lit(_micros(as_of)))
    return S.apply_puts(_store(spark, tables_dir), _puts(spark, tables_dir), cutoff)


# The store with only the puts up to 2026-05-01 00:00 UTC.
STORE_AS_OF_SQL = _apply_puts_sql("WHERE put_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'")


def store_change_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """insert / update / same for every id of the put log against the snapshot."""
    return S.change_diff(_store(spark, tables_dir), _puts(spark, tables_dir))


# insert / update / same per put-log id against the snapshot.
STORE_CHANGE_DIFF_SQL = """
WITH w AS (
  SELECT id,
         arg_max_null(firstname, (put_at, put_seq)) AS firstname,
         arg_max_null(lastname, (put_at, put_seq)) AS lastname,
         arg_max_null(email, (put_at, put_seq)) AS email,
         arg_max_null(phone, (put_at, put_seq)) AS phone,
         arg_max_null(city, (put_at, put_seq)) AS city,
         arg_max_null(state, (put_at, put_seq)) AS state,
         arg_max_null(country, (put_at, put_seq)) AS country,
         arg_max_null(zipcode, (put_at, put_seq)) AS zipcode
  FROM item_puts GROUP BY id),
d AS (
  SELECT w.id, s.id IS NOT NULL AS in_store,
         list_filter([CASE WHEN w.firstname IS DISTINCT FROM s.firstname THEN 'firstname' END, CASE WHEN w.lastname IS DISTINCT FROM s.lastname THEN 'lastname' END, CASE WHEN w.email IS DISTINCT FROM s.email THEN 'email' END, CASE WHEN w.phone IS DISTINCT FROM s.phone THEN 'phone' END, CASE WHEN w.city IS DISTINCT FROM s.city THEN 'city' END, CASE WHEN w.state IS DISTINCT FROM s.state THEN 'state' END, CASE WHEN w.country IS DISTINCT FROM s.country THEN 'country' END, CASE WHEN w.zipcode IS DISTINCT FROM s.zipcode THEN 'zipcode' END], lambda x: x IS NOT NULL) AS diffs
  FROM w LEFT JOIN stored_customers s USING (id))
SELECT id, CASE WHEN NOT in_store THEN 'insert' WHEN len(diffs) > 0 THEN 'update' ELSE 'same' END AS change_type,
       CASE WHEN in_store THEN diffs END AS changed_fields
FROM d
"""


def most_updated_items(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k ids the put log changes most often."""
    g = _puts(spark, tables_dir).groupBy("id").agg(F.count(F.lit(1)).alias("puts"),
                                                 F.max("put_at").alias("last_put_at"))
    order = [F.col("puts").desc(), F.col("id").asc()]
    top = g.orderBy(*order).limit(k)
    # at most k rows reach this window
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "puts", "last_put_at")


# Ten most often put ids.
MOST_UPDATED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY puts DESC, id) AS INTEGER) AS rank, id, puts, last_put_at
FROM (SELECT id, count(*) AS puts, max(put_at) AS last_put_at FROM item_puts GROUP BY id)
ORDER BY puts DESC, id LIMIT 10
"""


def load_store_to_warehouse(spark: SparkSession, store_dirs: list[str], work_dir: str,
                            mode: str = "append", table_dir: str | None = None, jdbc_url: str | None = None,
                            jdbc_properties: dict | None = None, table: str = "customers") -> str:
    """Copy every store item unchanged into the warehouse table ``table``.

    The items are read with no declared schema, staged, then loaded over JDBC
    if there is a ``jdbc_url``, else into a table folder. Returns the place
    that was loaded: the table's name or its folder.
    """
    items = scan_items(spark, *store_dirs)
    if jdbc_url is not None:
        warehouse.load(items, os.path.join(work_dir, "staging"), table, mode=mode, jdbc_url=jdbc_url, jdbc_properties=jdbc_properties)
        return table
    target = table_dir or os.path.join(work_dir, "warehouse", table)
    warehouse.load(items, os.path.join(work_dir, "staging"), table, mode=mode, table_dir=target)
    return target


def load_warehouse(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """The warehouse customers table after one load of the store into an empty table."""
    apply_job_conf(spark)
    work = scratch_path(spark, "load")
    target = load_store_to_warehouse(spark, [table_path(tables_dir, "stored_customers")], work, mode)
    return spark.read.parquet(target).select(*STORE_COLUMNS)


DEFAULT_MARK = dt.datetime(2026, 6, 1, 0, 0, 0)


def _micros(utc: dt.datetime) -> int:
    return (utc - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _loads(spark: SparkSession, mark_dir: str) -> DataFrame | None:
    """``mark, part`` of every finished load, or None before the first."""
    try:
        return spark.read.schema("mark long, part string").parquet(mark_dir)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def loaded_rows(spark: SparkSession, table_dir: str, mark_dir: str) -> DataFrame:
    """The warehouse table: the rows of all finished loads."""
    loads = _loads(spark, mark_dir)
    parts = [r.part for r in loads.select("part").collect()] if loads is not None else []
    if not parts:
        raise ValueError(f"no finished load in {mark_dir}")
    return spark.read.parquet(*(os.path.join(table_dir, p) for p in parts))


def incremental_load(spark: SparkSession, store: DataFrame, table_dir: str, mark_dir: str,
                     default_mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Append items written after the last load's mark, then record the new mark.

    Each load writes a folder of its own below ``table_dir``.  Only an entry
    in ``mark_dir``, written afterwards, makes the folder part of the table
    (``loaded_rows``), so a load that stopped in between is simply repeated
    and leaves no row twice.  Marks are microseconds since 1970 in UTC,
    whatever the time zone of the machine; ``default_mark`` is UTC too.
    Returns the appended rows.
    """
    loads = _loads(spark, mark_dir)
    last = loads.agg(F.max("mark")).first()[0] if loads is not None else None
    mark = _micros(default_mark) if last is None else last
    rows = S.written_since(store.select(*STORE_COLUMNS), F.timestamp_micros(F.lit(mark)))
    part = f"after-{mark}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(os.path.join(table_dir, part))
    appended = spark.read.schema(rows.schema).parquet(os.path.join(table_dir, part))
    newest = appended.agg(F.max(F.unix_micros("written_at"))).first()[0]
    if newest is not None:
        spark.createDataFrame([(newest, part)], "mark long, part string").coalesce(1).write.mode("append").parquet(mark_dir)
    return appended


def incremental_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by one incremental load from the default mark."""
    work = scratch_path(spark, "incremental")
    return incremental_load(spark, _store(spark, tables_dir), os.path.join(work, "customers"), os.path.join(work, "mark"))


# Items written after 2026-06-01 00:00 UTC.
INCREMENTAL_WAREHOUSE_LOAD_SQL = """
SELECT * FROM stored_customers WHERE written_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""


def dedupe_warehouse_table(spark: SparkSession, table: str, new_dir: str) -> DataFrame:
    """Replace the contents of catalog table ``table`` by its distinct rows, written to ``new_dir``."""
    return warehouse.replace_contents(S.exact_distinct_rows(spark.table(table)), table, new_dir)


# The store's own rows: what deduplicating repeated full loads must give back.
WAREHOUSE_RELOAD_DEDUP_SQL = "SELECT * FROM stored_customers"

LOAD_WAREHOUSE_SQL = "SELECT * FROM stored_customers"

