"""Resuming a delivery: send the export rows that no earlier run has delivered.

What earlier runs did is known from a table of attempts and from the delivery
log, a folder to which every resumed run adds its outcomes. A row is due when
its last attempt failed or when it has none, so each run sends exactly what is
still open, and a run that stopped half-way is taken up by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.functions.json import record_json
from custrelay.functions.outcome import outcome_label, succeeded
from custrelay.operators import delivery as D
from custrelay.schemas import PAYLOAD_FIELDS
from custrelay.session import apply_job_conf, folder_exists
from custrelay.sources import http
from custrelay.sources.csv import write_csv

LOG_SCHEMA = ("attempt_id long, run_id int, export_row long, attempted_at timestamp, http_status int, error string, "
              "payload string")
_HISTORY = ["attempt_id", "run_id", "export_row", "attempted_at", "http_status", "error"]
# Rows sent before their outcomes are recorded; a run that stops repeats at most so many.
ROWS_PER_COMMIT = 1_000_000


def delivery_history(spark: SparkSession, attempts: DataFrame | None, log_dir: str) -> DataFrame:
    """All attempts known so far: those of the table ``attempts`` and those of the delivery log."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_dir) if folder_exists(spark, log_dir) else spark.createDataFrame([], LOG_SCHEMA)
    log = log.select(*_HISTORY)
    return log if attempts is None else attempts.select(*_HISTORY).unionByName(log)


def resume_delivery(spark: SparkSession, exports: DataFrame, attempts: DataFrame | None, transport: http.TransportFactory,
                    log_dir: str, work_dir: str, rows_per_partition: int = 800, concurrency: int = 1,
                    rows_per_commit: int = ROWS_PER_COMMIT) -> dict:
    """Send every export row that is due once, and add the outcomes to the log.

    ``exports`` has ``export_row`` and the nine payload columns. Each row is one
    request without a retry; a failed one is an outcome, not an error of the
    job. The run takes a new ``run_id``, and its attempts count as later than
    all known ones even if clocks differ. Returns the folders written under
    ``work_dir``: ``due`` (the rows sent, with their last attempt before), and the
    run's ``ledger`` and ``summary`` as CSV; and ``run_id``.
    """
    apply_job_conf(spark)
    history = delivery_history(spark, attempts, log_dir)
    due_dir = os.path.join(work_dir, "due")
    D.rows_to_redeliver(exports, history).write.mode("errorifexists").parquet(due_dir)
    due = spark.read.parquet(due_dir)
    last = history.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("run"), F.coalesce(F.max("attempt_id"), F.lit(0)).alias("attempt"),
                       F.greatest(F.current_timestamp(), F.max("attempted_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("now")).first()
    run_id, n = last["run"] + 1, due.count()
    payloads = exports.select("export_row", record_json(list(PAYLOAD_FIELDS)).alias("payload")).join(due.select("export_row"), "export_row")
    commits = max(1, -(-n // rows_per_commit))
    first_id = last["attempt"] + 1
    for commit in range(commits):
        part = payloads.filter(F.pmod(F.xxhash64("export_row"), F.lit(commits)) == commit)
        part = part.repartition(D.partitions_for_rows(n // commits, rows_per_partition))
        sent = http.send_rows(part, transport, concurrency=concurrency, keep=("export_row",))
        unsuccessful = ~succeeded("status_code")
        sent.select(
            (F.monotonically_increasing_id() + first_id + (commit << 50)).alias("attempt_id"), F.lit(run_id).cast("int").alias("run_id"),
            "export_row", F.lit(last["now"]).alias("attempted_at"), F.col("status_code").alias("http_status"),
            F.when(unsuccessful, F.coalesce("error", F.lit("request failed"))).alias("error"), "payload").write.mode("append").parquet(log_dir)
    ledger = run_outcomes(spark, log_dir, run_id)
    ledger_dir, summary_dir = (os.path.join(work_dir, name) for name in ("ledger", "summary"))
    write_csv(ledger, ledger_dir, single_file=False)
    write_csv(D.overall_summary(ledger), summary_dir, single_file=True)
    return {"due": due_dir, "ledger": ledger_dir, "summary": summary_dir, "run_id": run_id}


def run_outcomes(spark: SparkSession, log_dir: str, run_id: int) -> DataFrame:
    """Outcome of every row that one resumed run sent, with its payload."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_dir).filter(F.col("run_id") == run_id)
    return log.select("export_row", outcome_label("http_status").alias("status"), F.col("http_status").alias("status_code"), "error", "payload")


def resumed_rows(spark: SparkSession, log_dir: str, run: dict) -> DataFrame:
    """One row for each row that a run sent: all its attempts so far, this one included, and the outcome."""
    before = spark.read.parquet(run["due"]).select("export_row", (F.col("attempts") + 1).alias("attempts"))
    return before.join(run_outcomes(spark, log_dir, run["run_id"]), "export_row").select(
        "export_row", "attempts", "status", "status_code", "error")
