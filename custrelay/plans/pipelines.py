"""The end-to-end jobs: generate, export, deliver, ingest and load.

* ``generate_profiles_job``: synthetic profiles with a country rank, one CSV file.
* ``csv_roundtrip``: write rows as one header CSV file and read them back losslessly.
* ``enforce_profile_schema_job``: valid rows under the required schema, the rest quarantined.
* ``deliver_csv``: POST every row of a CSV folder once, write the ledger and summary.
* ``post_csv``: POST every row partition by partition, keep no outcome table.
* ``chain``: generate, deliver to an intake endpoint, ingest, load the warehouse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custrelay.functions.json import record_json
from custrelay.operators import delivery as D
from custrelay.operators import intake
from custrelay.operators.synth import generate_profiles
from custrelay.schemas import PAYLOAD_FIELDS, PROFILE_FIELDS, RANKED_PROFILE_SCHEMA, enforce_schema, split_by_required
from custrelay.session import apply_job_conf, read_table, scratch_path
from custrelay.sources import http
from custrelay.sources.csv import read_csv, text_columns, write_csv
from custrelay.sources.http_format import SUMMARY_SCHEMA
from custrelay.sources.keyed import put_items
from custrelay.plans.store import load_store_to_warehouse

DEFAULT_PROFILES = 50_000


def generate_profiles_job(spark: SparkSession, tables_dir: str, out_dir: str, n: int = DEFAULT_PROFILES,
                          seed: int = 0, single_file: bool = True) -> DataFrame:
    """Generate ``n`` profiles, write them as one header CSV file in ``out_dir`` (replaced).

    The rows are computed once, as Parquet.  The CSV file is made from those,
    and the rows returned never pass through the one task that writes it.
    Without ``single_file`` many tasks write a file each.
    """
    apply_job_conf(spark)
    terms = read_table(spark, tables_dir, "name_terms")
    places = read_table(spark, tables_dir, "geo_areas")
    profiles = enforce_schema(generate_profiles(spark, terms, places, n, seed), RANKED_PROFILE_SCHEMA)
    rows_dir = scratch_path(spark, "profile-rows")
    profiles.write.parquet(rows_dir)
    rows = spark.read.parquet(rows_dir)
    write_csv(rows, out_dir, single_file=single_file, mode="overwrite")
    return rows


def generate_profiles_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50,000 profiles with seed 0, in a fresh folder."""
    apply_job_conf(spark)
    return generate_profiles_job(spark, tables_dir, scratch_path(spark, "profiles"))


def csv_roundtrip(df: DataFrame, out_dir: str) -> DataFrame:
    """Write every column as text to one header CSV file and read the folder back as text.

    The task that writes the file reads ``df`` itself, without a shuffle. It
    also counts line breaks inside values; if there are none, many tasks read
    the file back.
    """
    text, breaks = text_columns(df), Observation("line breaks")
    broken = F.greatest(F.lit(False), *(F.col(c).rlike("[\r\n]") for c in text.columns))
    write_csv(text.observe(breaks, F.count_if(broken).alias("rows")).coalesce(1), out_dir, single_file=False, mode="overwrite")
    # a line of one column may be blank, which a reader of single lines skips
    return read_csv(df.sparkSession, out_dir, columns=text.columns,
                    line_breaks=breaks.get["rows"] > 0 or len(text.columns) == 1)


def csv_roundtrip_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export rows after a lossless CSV round trip."""
    apply_job_conf(spark)
    return csv_roundtrip(read_table(spark, tables_dir, "profile_exports"), scratch_path(spark, "roundtrip"))


# Every export column as text, export_row as decimal text.
CSV_ROUNDTRIP_PROFILES_SQL = """
SELECT CAST(export_row AS VARCHAR) AS export_row, export_file, firstname, lastname, email, phone,
       city, state, country, zipcode, country_id
FROM profile_exports
"""


def enforce_profile_schema_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write valid export rows under the required schema and quarantine the others.

    Returns ``(export_row, valid, null_fields)`` for every row.
    """
    apply_job_conf(spark)
    work = work_dir or scratch_path(spark, "schema")
    checked = split_by_required(read_table(spark, tables_dir, "profile_exports"), PROFILE_FIELDS)
    valid = checked.filter("valid")
    typed = valid.select("export_row", *[F.col(f) for f in PROFILE_FIELDS], "country_id")
    required = enforce_schema(typed, _required_export_schema())
    required.write.mode("errorifexists").parquet(os.path.join(work, "valid"))
    checked.filter(~F.col("valid")).write.mode("errorifexists").parquet(os.path.join(work, "quarantine"))
    return checked.select("export_row", "valid", "null_fields")


# Rows with no NULL among the eight profile fields are valid; the NULL ones listed in field order.
ENFORCE_PROFILE_SCHEMA_SQL = """
SELECT export_row, len(nulls) = 0 AS valid, nulls AS null_fields FROM (
  SELECT export_row, list_filter([CASE WHEN firstname IS NULL THEN 'firstname' END,
      CASE WHEN lastname IS NULL THEN 'lastname' END, CASE WHEN email IS NULL THEN 'email' END,
      CASE WHEN phone IS NULL THEN 'phone' END, CASE WHEN city IS NULL THEN 'city' END,
      CASE WHEN state IS NULL THEN 'state' END, CASE WHEN country IS NULL THEN 'country' END,
      CASE WHEN zipcode IS NULL THEN 'zipcode' END], lambda x: x IS NOT NULL) AS nulls
  FROM profile_exports)
"""


def _required_export_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("export_row", T.LongType(), False)]
                        + [T.StructField(f, T.StringType(), False) for f in PROFILE_FIELDS]
                        + [T.StructField("country_id", T.StringType(), True)])


def repartition_by_row_count(spark: SparkSession, tables_dir: str, rows_per_partition: int = 800) -> DataFrame:
    """Rebalance the export rows to about 800 per partition; report rows and partitions."""
    apply_job_conf(spark)
    df = read_table(spark, tables_dir, "profile_exports")
    rebalanced = D.rebalance_by_rows(df, rows_per_partition)
    profile = D.partition_profile(rebalanced)
    return profile.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
                       F.greatest(F.count(F.lit(1)), F.lit(1)).cast("int").alias("partitions"))


def partition_profile(spark: SparkSession, tables_dir: str, rows_per_partition: int = 800) -> DataFrame:
    """Rows in each partition of the export rows after rebalancing (empty partitions absent)."""
    apply_job_conf(spark)
    df = read_table(spark, tables_dir, "profile_exports")
    return D.partition_profile(D.rebalance_by_rows(df, rows_per_partition))


def post_counted(exports: DataFrame, sink: str, summary_dir: str, **options: str) -> DataFrame:
    """Send every export row once through the registered delivery format ``sink``; the counts it reports.

    ``options`` go to the format, for example ``endpoint``.
    """
    exports.select(record_json(list(PAYLOAD_FIELDS)).alias("payload")).write.format(sink).mode("append") \
        .options(summary=summary_dir, **options).save()
    return exports.sparkSession.read.schema(SUMMARY_SCHEMA).json(summary_dir)


def deliver_csv(spark: SparkSession, csv_dir: str, transport: http.TransportFactory, work_dir: str,
                rows_per_partition: int = 800, concurrency: int = 1) -> dict:
    """Send every row of a header CSV folder once and record the outcomes.

    Steps: read by header with every column as text; count; rebalance to
    ``max(1, round_half_even(rows / 800))`` partitions; POST each row's JSON
    (NULL as null) once, ``concurrency`` requests in flight per task; write
    the outcomes to Parquet exactly once (the only action that sends), counting them on the way; write
    the ledger and the summary as one CSV file each in sibling folders.
    Returns the folders written.
    """
    apply_job_conf(spark)
    rows = read_csv(spark, csv_dir)
    n = rows.count()
    parts = rows.repartition(D.partitions_for_rows(n, rows_per_partition))
    payloads = parts.select(record_json(rows.columns).alias("payload"))
    sent = http.send_rows(payloads, transport, concurrency=concurrency)
    ok = sent["status_code"].between(200, 399) & sent["error"].isNull()
    outcomes = sent.select(
        F.when(F.coalesce(ok, F.lit(False)), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "payload", "status_code",
        F.when(~F.coalesce(ok, F.lit(False)), F.coalesce("error", F.lit("request failed"))).alias("error"))
    outcomes_dir = os.path.join(work_dir, "outcomes")
    counts = Observation("delivery")
    outcomes.observe(counts, *D.status_counts()).write.mode("errorifexists").parquet(outcomes_dir)
    ledger = spark.read.parquet(outcomes_dir)
    ledger_dir = os.path.join(work_dir, "ledger")
    summary_dir = os.path.join(work_dir, "summary")
    write_csv(ledger, ledger_dir, single_file=True)
    write_csv(spark.range(1).select(*(F.lit(n).alias(c) for c, n in counts.get.items())), summary_dir, single_file=True)
    return {"outcomes": outcomes_dir, "ledger": ledger_dir, "summary": summary_dir}


def post_csv(spark: SparkSession, csv_dir: str, transport: http.TransportFactory) -> None:
    """POST every row of a header CSV folder partition by partition; keep no outcome table."""
    apply_job_conf(spark)
    rows = read_csv(spark, csv_dir)
    http.post_partitions(rows.select(record_json(rows.columns).alias("payload")), transport)


def ingest_received(spark: SparkSession, received: DataFrame, work_dir: str,
                    store_dir: str | None = None) -> dict:
    """Run the intake over bodies an endpoint received (``request_id, body``)."""
    outcomes_dir = os.path.join(work_dir, "outcomes")
    intake.ingest_outcomes(received).write.mode("errorifexists").parquet(outcomes_dir)
    outcomes = spark.read.parquet(outcomes_dir)
    store = put_items(spark, intake.stored_items(outcomes), os.path.join(work_dir, "store"), base_dir=store_dir,
                      unique_ids=True)
    intake.acknowledgements(outcomes).write.mode("errorifexists").parquet(os.path.join(work_dir, "replies"))
    return {"outcomes": outcomes_dir, "store": store}


def chain(spark: SparkSession, tables_dir: str, transport: http.TransportFactory, work_dir: str,
          n: int = DEFAULT_PROFILES, seed: int = 0) -> DataFrame:
    """Generate, deliver, ingest what the endpoint received, and load the warehouse.

    ``transport`` stands for the intake endpoint; the payloads it accepted
    (the successful ledger rows) are the request bodies the intake stores.
    Returns the warehouse table.
    """
    profiles_dir = os.path.join(work_dir, "profiles")
    generate_profiles_job(spark, tables_dir, profiles_dir, n, seed, single_file=False)
    sent = deliver_csv(spark, profiles_dir, transport, os.path.join(work_dir, "delivery"))
    ledger = spark.read.parquet(sent["outcomes"]).filter(F.col("status") == "success")
    received = ledger.select(F.monotonically_increasing_id().alias("request_id"), F.col("payload").alias("body"))
    stored = ingest_received(spark, received, os.path.join(work_dir, "intake"))
    table = load_store_to_warehouse(spark, [stored["store"]], os.path.join(work_dir, "load"))
    return spark.read.parquet(table).select("id", *PROFILE_FIELDS)
