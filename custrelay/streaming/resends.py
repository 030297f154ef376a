"""Streaming intake that stores a customer once, however often the same body is sent again.

A client that gets no answer sends its request again, and the endpoint would
make another customer of it. Here an accepted request whose body was last seen
at most a day earlier is a resend of the customer stored then.

Requests of one UTC day are never further apart than a day. Of each body and
day only the first request can therefore start a new customer, so that a body
sent very often is one row a day where its history is looked at.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custrelay.functions.ids import random_uuid
from custrelay.operators import intake
from custrelay.schemas import PROFILE_FIELDS
from custrelay.streaming.common import apply_stream_conf, batch_folder, drain, path_exists, read_batches, write_batch

# Longest time between a request and its resend; not below a day, see above.
RESEND_WINDOW = "INTERVAL 24 HOURS"
_SEEN = "key binary, last_at timestamp, stored_request_id long"


def _days(accepted: DataFrame) -> DataFrame:
    """First request and last time of each body and day."""
    return accepted.groupBy("key", "day").agg(F.min(F.struct("received_at", "request_id")).alias("first"), F.max("received_at").alias("last_at")) \
        .select("key", "day", F.col("first.received_at").alias("first_at"), F.col("first.request_id").alias("first_id"), "last_at")


def _decided(days: DataFrame, seen: DataFrame) -> DataFrame:
    """``days`` with the request that stored the body's customer; ``seen`` tells what earlier batches know of bodies."""
    known = seen.select("key", F.lit(None).cast("date").alias("day"), F.col("last_at").alias("first_at"), F.lit(None).cast("long").alias("first_id"),
                        "last_at", F.col("stored_request_id").alias("known_id"))
    order = Window.partitionBy("key").orderBy(F.col("day").asc_nulls_first())
    before = F.lag("last_at").over(order)
    fresh = before.isNull() | (F.col("first_at") > before + F.expr(RESEND_WINDOW))
    rows = days.withColumn("known_id", F.lit(None).cast("long")).unionByName(known).withColumn("starts", F.when(fresh, F.col("first_id")))
    return rows.withColumn("stored_request_id", F.last(F.coalesce("known_id", "starts"), ignorenulls=True).over(order)) \
        .select("key", "day", "last_at", "stored_request_id")


def run_ingest_resends(requests: DataFrame, work_dir: str) -> dict:
    """Ingest a request stream whose files hold whole UTC days and arrive in the order of days.

    Returns the folders written, each in folders by batch: ``outcomes`` of all
    accepted requests, ``store`` with a new item for each stored one, and
    ``resends``. ``seen`` holds, for each body that can still be sent again,
    when it was last received; older ones are forgotten. A batch that is
    repeated after a stop keeps what it has already written.
    """
    spark = requests.sparkSession
    paths = {name: os.path.join(work_dir, name) for name in ("outcomes", "store", "resends", "seen")}

    def once(df_of, name: str, batch_id: int) -> DataFrame:
        folder = batch_folder(paths[name], batch_id)
        if not path_exists(spark, os.path.join(folder, "_SUCCESS")):
            write_batch(df_of(), paths[name], batch_id)
        return spark.read.parquet(folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        copies = intake.one_per_request(batch, ["request_id", "received_at", "body"])
        accepted = intake.classify_bodies(copies).filter("accepted").select(
            "request_id", "received_at", F.to_date("received_at").alias("day"), F.unhex(F.sha2(F.encode("body", "UTF-8"), 256)).alias("key"),
            *intake.normalized_columns())
        earlier = read_batches(spark, paths["seen"], _SEEN).filter(F.col("batch_id") < batch_id)
        seen = earlier.filter(F.col("batch_id") == F.lit(earlier.agg(F.max("batch_id")).first()[0])).drop("batch_id")

        def outcomes() -> DataFrame:
            decided = _decided(_days(accepted), seen).filter("day IS NOT NULL")
            stored = F.col("request_id") == F.col("stored_request_id")
            return accepted.join(decided, ["key", "day"]).select(
                "request_id", F.when(stored, F.lit("stored")).otherwise(F.lit("resend")).alias("outcome"), "stored_request_id",
                F.when(stored, random_uuid()).alias("id"), "key", "day", "received_at", *PROFILE_FIELDS)

        done = once(outcomes, "outcomes", batch_id)
        once(lambda: intake.stored_items(done.withColumn("accepted", F.col("outcome") == "stored")), "store", batch_id)
        once(lambda: done.filter("outcome = 'resend'").select("request_id", "received_at", "stored_request_id"), "resends", batch_id)

        def still_possible() -> DataFrame:
            newest = done.groupBy("key").agg(F.max(F.struct(F.col("received_at").alias("last_at"), "stored_request_id")).alias("l")).select("key", "l.*")
            every = newest.unionByName(seen.join(newest, "key", "left_anti"))
            return every.filter(F.col("last_at") + F.expr(RESEND_WINDOW) >= F.lit(every.agg(F.max("last_at")).first()[0]))
        once(still_possible, "seen", batch_id)

    drain(requests.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
          .trigger(availableNow=True).start())
    return paths


def resend_outcomes(spark: SparkSession, paths: dict) -> DataFrame:
    """Outcome of every accepted request so far, and the request that stored its customer."""
    apply_stream_conf(spark)
    return read_batches(spark, paths["outcomes"]).select("request_id", "outcome", "stored_request_id")
