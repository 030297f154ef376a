"""Jobs over the intake request log (``ingest_requests``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.functions.ids import repeatable_uuid
from custrelay.functions.json import object_entries
from custrelay.functions.text import normalized_email, trim_ws
from custrelay.operators import intake
from custrelay.operators.recovery import recovered_customers
from custrelay.operators.sketches import heavy_hitters
from custrelay.schemas import PROFILE_FIELDS
from custrelay.session import apply_job_conf, read_table, scratch_path
from custrelay.sources.keyed import put_items


def requests_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intake request log (``ingest_requests``), with the session options the jobs need."""
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "ingest_requests")


def validate_request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's acceptance and, for rejects, the reason class."""
    return intake.request_reasons(requests_log(spark, tables_dir)).select("request_id", "accepted", "reason")


def body_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected requests per UTC day and source, by rejection reason."""
    log = requests_log(spark, tables_dir).select(
        "request_id", F.to_date("received_at").alias("day"), "source", "body")
    per_request = intake.request_reasons(log, ["day", "source"])

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    r = F.col("reason")
    return per_request.groupBy("day", "source").agg(
        F.count(F.lit(1)).alias("requests"),
        n(r.isNull()).alias("accepted"),
        n(r == "null_body").alias("null_body"),
        n(r == "not_json").alias("not_json"),
        n(r == "not_object").alias("not_object"))


def normalize_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight profile fields of each accepted request, absent kept apart from null."""
    return intake.normalize_bodies(requests_log(spark, tables_dir))


def parse_body_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of every accepted body with JSON type and value text."""
    return intake.body_entries(intake.accepted_requests(requests_log(spark, tables_dir)))


def unknown_body_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body keys that ingest drops, with near misses of profile field names flagged."""
    accepted = intake.classify_bodies(requests_log(spark, tables_dir).select("request_id", "body")).filter("accepted")
    # copies of a request are removed by their keys, so that no body is shuffled
    keys = accepted.select("request_id", F.explode(object_entries("_value")).alias("key", "_v")).select("request_id", "key")
    unknown = keys.filter(~F.col("key").isin(*PROFILE_FIELDS)).distinct()
    folded = F.lower(trim_ws("key"))
    return unknown.groupBy("key").agg(F.count(F.lit(1)).alias("requests")).select(
        "key", F.when(folded.isin(*PROFILE_FIELDS), folded).alias("near_field"), "requests")


def nonstring_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests whose profile fields hold numbers, booleans, objects or arrays."""
    accepted = intake.classify_bodies(requests_log(spark, tables_dir).select("request_id", "body")).filter("accepted")
    types = intake.field_value_types(accepted)
    return types.filter(F.col("value_type").isin("number", "boolean", "object", "array")).distinct() \
        .groupBy("field", "value_type").agg(F.count(F.lit(1)).alias("requests"))


def duplicate_request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids the log holds more than once, with their number of rows."""
    log = requests_log(spark, tables_dir).select("request_id")
    return log.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies")).filter("copies >= 2")


# Request ids logged two or more times.
DUPLICATE_REQUEST_ROWS_SQL = """
SELECT request_id, count(*) AS copies FROM ingest_requests GROUP BY request_id HAVING count(*) >= 2
"""


def same_body_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact body texts submitted under two or more accepted request ids.

    Bodies are grouped by their MD5 and SHA-256 digests instead of the text
    itself, so long bodies never cross the shuffle.
    """
    classified = intake.classify_bodies(requests_log(spark, tables_dir)
                                        .select("request_id", "source", "body"))
    acc = classified.filter("accepted").select(
        "request_id", "source", F.md5(F.encode("body", "UTF-8")).alias("body_md5"),
        F.sha2(F.encode("body", "UTF-8"), 256).alias("_sha"))
    grouped = acc.groupBy("body_md5", "_sha").agg(
        F.countDistinct("request_id").alias("requests"),
        F.min("request_id").alias("first_request_id"),
        F.array_sort(F.collect_set("source")).alias("sources"))
    return grouped.filter("requests >= 2").select("body_md5", "requests", "first_request_id", "sources")


def late_requests(spark: SparkSession, tables_dir: str, threshold_minutes: float = 10.0) -> DataFrame:
    """Requests that reached the endpoint more than the threshold after the client sent them."""
    log = requests_log(spark, tables_dir).select("request_id", "source", "sent_at", "received_at")
    lag_us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    late = log.filter(F.col("sent_at").isNotNull() & (lag_us > F.lit(int(threshold_minutes * 60_000_000))))
    return intake.one_per_request(late.withColumn("lag_seconds", lag_us / F.lit(1e6)))


# Requests received more than ten minutes after they were sent.
LATE_REQUESTS_SQL = """
SELECT DISTINCT request_id, source, sent_at, received_at,
       (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag_seconds
FROM ingest_requests
WHERE sent_at IS NOT NULL AND epoch_us(received_at) - epoch_us(sent_at) > 600000000
"""


def assign_repeatable_ids(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """A repeatable UUID for every accepted request from the seed and its request id."""
    acc = intake.request_reasons(requests_log(spark, tables_dir)).filter("accepted")
    return acc.select("request_id", repeatable_uuid(seed, F.col("request_id")).alias("id"))


def heavy_hitter_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses behind a large share of accepted requests, in one bounded pass."""
    classified = intake.classify_bodies(requests_log(spark, tables_dir).select("request_id", "body"))
    raw = F.try_variant_get("_value", "$.email", "variant")
    email = F.when(F.schema_of_variant(raw) == F.lit("STRING"),
                   normalized_email(F.try_variant_get(raw, "$", "string")))
    emails = intake.one_per_request(classified.filter("accepted").select("request_id", email.alias("email")))
    hh = heavy_hitters(emails.filter(F.col("email").isNotNull()), "email")
    return hh.select(F.col("item").alias("email"), F.col("est_count").alias("est_requests"))


def ingest_outcomes_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> str:
    """Run the intake over the whole log once and write its outcome table.

    Ids are random, so the outcome is written before anything reads it; the
    store, the quarantine and the replies all read that one written table.
    Returns the folder of the outcome table.
    """
    log = requests_log(spark, tables_dir)
    work = work_dir or scratch_path(spark, "ingest")
    out = os.path.join(work, "outcomes")
    intake.ingest_outcomes(log, with_rejects=True).write.mode("errorifexists").parquet(out)
    return out


def ingest_bodies_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                      work_dir: str | None = None) -> dict:
    """Validate, store accepted items under new ids, quarantine rejects, and reply.

    Returns the folders written: ``outcomes``, ``store``, ``quarantine``,
    ``replies``.  When ``store_dir`` names an existing store, the new store is
    that store with the new items put into it, written to a new folder.
    """
    work = work_dir or scratch_path(spark, "ingest")
    outcomes_dir = ingest_outcomes_table(spark, tables_dir, work)
    outcomes = spark.read.parquet(outcomes_dir)
    written_at = F.current_timestamp()
    items = intake.stored_items(outcomes, written_at)
    new_store = os.path.join(work, "store")
    put_items(spark, items, new_store, base_dir=store_dir, unique_ids=True)
    quarantine = os.path.join(work, "quarantine")
    intake.quarantine_rows(outcomes).write.mode("errorifexists").parquet(quarantine)
    replies = os.path.join(work, "replies")
    intake.acknowledgements(outcomes).write.mode("errorifexists").parquet(replies)
    return {"outcomes": outcomes_dir, "store": new_store, "quarantine": quarantine, "replies": replies}


def ingest_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: accepted, status code, reason, stored id and fields."""
    paths = ingest_bodies_job(spark, tables_dir)
    return spark.read.parquet(paths["outcomes"]).select(*intake.OUTCOME_COLUMNS)


def reprocess_quarantine_job(spark: SparkSession, quarantine_dir: str, store_dir: str, work_dir: str) -> dict:
    """Store the customers that quarantined bodies still hold; all other bodies stay in quarantine.

    Returns the folders written under ``work_dir``: ``recovered`` (see
    ``operators.recovery``, with the new ``id`` of each customer), the next
    version of the ``store`` and that of the ``quarantine``.
    """
    apply_job_conf(spark)
    paths = {name: os.path.join(work_dir, name) for name in ("recovered", "store", "quarantine")}
    quarantined = spark.read.parquet(quarantine_dir)
    # ids are random: they are written before store and quarantine read them
    intake.assign_ids(recovered_customers(quarantined)).write.mode("errorifexists").parquet(paths["recovered"])
    recovered = spark.read.parquet(paths["recovered"])
    items = intake.stored_items(recovered.withColumn("accepted", F.lit(True)))
    put_items(spark, items, paths["store"], base_dir=store_dir, unique_ids=True)
    quarantined.join(recovered.select("request_id").distinct(), "request_id", "left_anti") \
        .write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def reprocess_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers recovered from the bodies that the intake of the whole request log rejected."""
    taken = ingest_bodies_job(spark, tables_dir)
    paths = reprocess_quarantine_job(spark, taken["quarantine"], taken["store"], scratch_path(spark, "reprocess"))
    return spark.read.parquet(paths["recovered"]).select("request_id", "part", "form", *PROFILE_FIELDS)


def build_acknowledgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endpoint's reply for every logged request.

    The outcomes (with their new ids) are written once and the replies are
    built from that table, so every read of the replies shows the same ids.
    """
    outcomes_dir = ingest_outcomes_table(spark, tables_dir)
    return intake.acknowledgements(spark.read.parquet(outcomes_dir))


def request_item_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the log against the store items that carry their request id."""
    reasons = intake.request_reasons(requests_log(spark, tables_dir)).select(
        "request_id", F.lit(True).alias("in_log"), "accepted")
    items = read_table(spark, tables_dir, "stored_customers").filter(F.col("request_id").isNotNull()) \
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("items"))
    joined = reasons.join(items, "request_id", "full_outer")
    return joined.select("request_id", F.coalesce("in_log", F.lit(False)).alias("in_log"), "accepted",
                         F.coalesce("items", F.lit(0)).cast("long").alias("items"))


def intake_store_lag(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Seconds from a request's receipt to the write of its store item, per UTC day of receipt.

    Items are matched to their request by ``request_id`` (copies of a
    request count once; items of unlogged requests and items without a
    write time are left out).  Per day: the number of items, approximate
    median and 95th percentile of the lag (rank error at most 1/accuracy of
    the day's items), and the exact maximum.
    """
    requests = intake.one_per_request(requests_log(spark, tables_dir), ["request_id", "received_at"])
    items = read_table(spark, tables_dir, "stored_customers").filter(
        F.col("request_id").isNotNull() & F.col("written_at").isNotNull()).select("request_id", "written_at")
    joined = items.join(requests, "request_id")
    lag = (F.unix_micros("written_at") - F.unix_micros("received_at")) / F.lit(1e6)
    per_day = joined.select(F.to_date("received_at").alias("day"), lag.alias("lag_seconds")) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("items"),
                            F.percentile_approx("lag_seconds", [0.5, 0.95], accuracy).alias("_p"),
                            F.max("lag_seconds").alias("max_seconds"))
    return per_day.select("day", "items", F.col("_p")[0].alias("p50_seconds"),
                          F.col("_p")[1].alias("p95_seconds"), "max_seconds")
