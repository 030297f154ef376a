"""Jobs over the delivery attempts the HTTP transport reported (``delivery_attempts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.functions.json import record_json
from custrelay.functions.outcome import outcome_label, succeeded
from custrelay.operators import delivery as D
from custrelay.operators.legacy import LEGACY_COLUMNS, typed_ledger
from custrelay.schemas import PAYLOAD_FIELDS, PROFILE_FIELDS
from custrelay.session import apply_job_conf, read_table, scratch_path
from custrelay.sources.csv import read_csv, write_csv


def attempts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery attempts (``delivery_attempts``), with the session options the jobs need."""
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "delivery_attempts")


def latest_outcome_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attempted export row's history summary and current outcome."""
    return D.latest_outcome_per_row(attempts_table(spark, tables_dir))


# Attempts, runs, last outcome and first success per export row.
LATEST_OUTCOME_PER_ROW_SQL = """
SELECT export_row, count(*) AS attempts, count(DISTINCT run_id) AS runs,
       CASE WHEN coalesce(arg_max_null(http_status, (attempted_at, attempt_id)) BETWEEN 100 AND 399, false)
            THEN 'success' ELSE 'failed' END AS last_status,
       arg_max_null(http_status, (attempted_at, attempt_id)) AS last_http_status,
       min(attempted_at) FILTER (WHERE http_status BETWEEN 100 AND 399) AS first_success_at
FROM delivery_attempts GROUP BY export_row
"""


def failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per run and failure class, with their share of the run."""
    return D.failure_breakdown(attempts_table(spark, tables_dir))


# Failure classes per run and their share of all the run's attempts.
FAILURE_BREAKDOWN_SQL = """
WITH c AS (
  SELECT run_id,
         CASE WHEN http_status BETWEEN 100 AND 399 THEN NULL
              WHEN http_status BETWEEN 400 AND 499 THEN 'http_4xx'
              WHEN http_status BETWEEN 500 AND 599 THEN 'http_5xx'
              WHEN http_status IS NULL AND lower(error) LIKE '%timed out%' THEN 'timeout'
              WHEN http_status IS NULL THEN 'connection'
              ELSE 'other' END AS error_class
  FROM delivery_attempts)
SELECT run_id, error_class, count(*) AS attempts,
       count(*) / (SELECT count(*) FROM delivery_attempts d WHERE d.run_id = c.run_id) AS share
FROM c WHERE error_class IS NOT NULL GROUP BY run_id, error_class
"""


def hourly_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes and success rate per UTC hour; repeated sends all count."""
    return D.hourly_success_rate(attempts_table(spark, tables_dir))


# Attempts, successes and success rate per UTC hour.
HOURLY_SUCCESS_RATE_SQL = """
SELECT date_trunc('hour', attempted_at AT TIME ZONE 'UTC') AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE http_status BETWEEN 100 AND 399) AS successes,
       count(*) FILTER (WHERE http_status BETWEEN 100 AND 399) / count(*) AS success_rate
FROM delivery_attempts GROUP BY 1
"""


def latency_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p95/p99 of elapsed_ms per run."""
    return D.exact_percentiles(attempts_table(spark, tables_dir))


# Nearest-rank percentiles of elapsed_ms per run.
LATENCY_PERCENTILES_EXACT_SQL = """
WITH v AS (SELECT run_id, elapsed_ms,
                  row_number() OVER (PARTITION BY run_id ORDER BY elapsed_ms) AS r,
                  count(*) OVER (PARTITION BY run_id) AS n
           FROM delivery_attempts WHERE elapsed_ms IS NOT NULL)
SELECT run_id, max(n) AS n,
       CAST(min(elapsed_ms) FILTER (WHERE r >= ceil(0.50 * n)) AS INTEGER) AS p50,
       CAST(min(elapsed_ms) FILTER (WHERE r >= ceil(0.95 * n)) AS INTEGER) AS p95,
       CAST(min(elapsed_ms) FILTER (WHERE r >= ceil(0.99 * n)) AS INTEGER) AS p99
FROM v GROUP BY run_id
"""


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 of elapsed_ms per run, one bounded-memory pass."""
    return D.approx_percentiles(attempts_table(spark, tables_dir))


def duplicate_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows sent more than once within one run."""
    return D.duplicate_sends(attempts_table(spark, tables_dir))


# Rows sent two or more times in one run, with their distinct statuses.
DUPLICATE_SENDS_SQL = """
SELECT run_id, export_row, count(*) AS sends,
       coalesce(list_sort(list(DISTINCT http_status) FILTER (WHERE http_status IS NOT NULL)), []) AS statuses
FROM delivery_attempts GROUP BY run_id, export_row HAVING count(*) >= 2
"""

_RUN_OUTCOMES_SQL = """
  SELECT export_row, run_id,
         coalesce(arg_max_null(http_status, (attempted_at, attempt_id)) BETWEEN 100 AND 399, false) AS ok
  FROM delivery_attempts GROUP BY export_row, run_id
"""


def run_outcome_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose outcome changed from one attempted run to the next."""
    return D.run_outcome_changes(attempts_table(spark, tables_dir))


# Outcome changes between consecutive attempted runs of each row.
RUN_OUTCOME_CHANGES_SQL = f"""
WITH o AS ({_RUN_OUTCOMES_SQL}),
w AS (SELECT export_row, run_id, ok,
             lag(run_id) OVER (PARTITION BY export_row ORDER BY run_id) AS from_run,
             lag(ok) OVER (PARTITION BY export_row ORDER BY run_id) AS prev_ok
      FROM o)
SELECT export_row, from_run, run_id AS to_run,
       CASE WHEN prev_ok THEN 'success' ELSE 'failed' END AS from_status,
       CASE WHEN ok THEN 'success' ELSE 'failed' END AS to_status
FROM w WHERE from_run IS NOT NULL AND prev_ok <> ok
"""


def retry_recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: failed rows retried later, how many succeeded in their next run, and the rate."""
    return D.retry_recovery(attempts_table(spark, tables_dir))


# Failed rows retried in a later run and how many succeeded in their next run.
RETRY_RECOVERY_RATE_SQL = f"""
WITH o AS ({_RUN_OUTCOMES_SQL}),
w AS (SELECT run_id, ok, lead(ok) OVER (PARTITION BY export_row ORDER BY run_id) AS next_ok FROM o),
c AS (SELECT run_id, count(*) FILTER (WHERE NOT ok AND next_ok IS NOT NULL) AS retried,
             count(*) FILTER (WHERE NOT ok AND next_ok) AS recovered
      FROM w GROUP BY run_id)
SELECT run_id, retried, recovered, CASE WHEN retried > 0 THEN recovered / retried END AS rate FROM c
"""


def attempts_per_row_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many export rows have each number of attempts, never-attempted rows included."""
    exports = read_table(spark, tables_dir, "profile_exports")
    return D.attempts_histogram(exports, attempts_table(spark, tables_dir))


# Export rows by number of attempts, rows never attempted included.
ATTEMPTS_PER_ROW_HISTOGRAM_SQL = """
SELECT coalesce(k, 0) AS attempts, count(*) AS rows
FROM profile_exports p LEFT JOIN (SELECT export_row, count(*) AS k FROM delivery_attempts GROUP BY export_row) a
  USING (export_row)
GROUP BY 1
"""


def slowest_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty slowest attempts, ranked by elapsed time (then attempt id)."""
    return D.slowest(attempts_table(spark, tables_dir), 20)


# The twenty slowest attempts.
SLOWEST_ATTEMPTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY elapsed_ms DESC, attempt_id) AS INTEGER) AS rank,
       attempt_id, run_id, export_row, http_status, elapsed_ms
FROM delivery_attempts WHERE elapsed_ms IS NOT NULL
ORDER BY elapsed_ms DESC, attempt_id LIMIT 20
"""


def redeliver_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows to send again: last attempt failed, or never attempted."""
    exports = read_table(spark, tables_dir, "profile_exports")
    return D.rows_to_redeliver(exports, attempts_table(spark, tables_dir))


# Export rows whose last attempt failed or that have none.
REDELIVER_FAILED_SQL = """
WITH l AS (
  SELECT export_row, count(*) AS attempts,
         arg_max_null(run_id, (attempted_at, attempt_id)) AS last_run_id,
         arg_max_null(http_status, (attempted_at, attempt_id)) AS last_http_status,
         arg_max_null(error, (attempted_at, attempt_id)) AS last_error
  FROM delivery_attempts GROUP BY export_row)
SELECT p.export_row, coalesce(l.attempts, 0) AS attempts, l.last_run_id, l.last_http_status, l.last_error
FROM profile_exports p LEFT JOIN l USING (export_row)
WHERE l.attempts IS NULL OR NOT coalesce(l.last_http_status BETWEEN 100 AND 399, false)
"""


def delivery_run_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successful, failed and all attempts per run; also written as one CSV file."""
    summary = D.run_summary(attempts_table(spark, tables_dir))
    write_csv(summary, out_dir or scratch_path(spark, "run-summary"), single_file=True)
    return summary


# Success, failure and total counts per run.
DELIVERY_RUN_SUMMARY_SQL = """
SELECT run_id, count(*) FILTER (WHERE http_status BETWEEN 100 AND 399) AS success_count,
       count(*) FILTER (WHERE NOT coalesce(http_status BETWEEN 100 AND 399, false)) AS failure_count,
       count(*) AS TotalCount
FROM delivery_attempts GROUP BY run_id
"""


def delivery_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One labelled outcome per attempt with its payload; also written as one CSV file."""
    exports = read_table(spark, tables_dir, "profile_exports")
    payloads = exports.select("export_row", record_json(list(PAYLOAD_FIELDS)).alias("payload"))
    ledger = D.ledger_from_attempts(attempts_table(spark, tables_dir), payloads)
    write_csv(ledger, out_dir or scratch_path(spark, "ledger"), single_file=True)
    return ledger


def profile_digest(cols=PROFILE_FIELDS) -> F.Column:
    """SHA-256 of the JSON object of the profile fields (NULL kept as null, so '' differs from NULL)."""
    return F.sha2(record_json(list(cols)), 256)


def delivered_not_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For rows whose last attempt succeeded: does an item with the same eight fields exist?

    Profiles are compared by a SHA-256 digest of their eight fields, so only
    the digest of each stored item (de-duplicated in every task first)
    crosses the shuffle, not the field texts.
    """
    exports = read_table(spark, tables_dir, "profile_exports")
    last = D.last_attempts(attempts_table(spark, tables_dir), ["export_row"], ["http_status"])
    ok_rows = last.filter(succeeded("http_status")).select("export_row") \
        .join(exports.select("export_row", profile_digest().alias("_d")), "export_row")
    stored = read_table(spark, tables_dir, "stored_customers") \
        .select(profile_digest().alias("_d")).distinct().withColumn("_hit", F.lit(True))
    joined = ok_rows.join(stored, "_d", "left")
    return joined.select("export_row", F.coalesce("_hit", F.lit(False)).alias("stored"))


# Successfully delivered rows and whether an identical profile is stored.
DELIVERED_NOT_STORED_SQL = """
WITH l AS (SELECT export_row, arg_max_null(http_status, (attempted_at, attempt_id)) AS s
           FROM delivery_attempts GROUP BY export_row)
SELECT p.export_row,
       EXISTS (SELECT 1 FROM stored_customers c
               WHERE c.firstname IS NOT DISTINCT FROM p.firstname AND c.lastname IS NOT DISTINCT FROM p.lastname
                 AND c.email IS NOT DISTINCT FROM p.email AND c.phone IS NOT DISTINCT FROM p.phone
                 AND c.city IS NOT DISTINCT FROM p.city AND c.state IS NOT DISTINCT FROM p.state
                 AND c.country IS NOT DISTINCT FROM p.country AND c.zipcode IS NOT DISTINCT FROM p.zipcode) AS stored
FROM profile_exports p JOIN l USING (export_row)
WHERE l.s BETWEEN 100 AND 399
"""


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: successful, failed and all delivery attempts; (0, 0, 0) over no attempts."""
    attempts = attempts_table(spark, tables_dir)
    return D.overall_summary(attempts.select(outcome_label("http_status").alias("status")))


# Overall success, failure and total counts of all attempts.
OUTCOME_SUMMARY_SQL = """
SELECT count(*) FILTER (WHERE http_status BETWEEN 100 AND 399) AS success_count,
       count(*) FILTER (WHERE NOT coalesce(http_status BETWEEN 100 AND 399, false)) AS failure_count,
       count(*) AS TotalCount
FROM delivery_attempts
"""


def import_legacy_ledger(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read ledgers of the old format (CSV files with a header) into typed columns, one row per ledger row."""
    return typed_ledger(read_csv(spark, csv_dir, columns=list(LEGACY_COLUMNS)))
