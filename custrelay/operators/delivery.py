"""Delivery outcomes: ledgers, summaries, retry analysis and latency statistics.

Input rows are delivery attempts: ``attempt_id, run_id, export_row,
attempted_at, http_status, error, elapsed_ms``.  Per-row and per-run
questions are answered with map-side partial aggregates keyed on the row or
run; ordered questions ("last attempt", "next run") are answered with
``max(struct(...))`` aggregates or windows over at most one row per run.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrelay.functions.outcome import FAILED, SUCCESS, error_class, label, outcome_label, succeeded


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def summary_counts(df: DataFrame, ok_col: str = "ok") -> list:
    """Aggregates success_count, failure_count, TotalCount; 0 (not NULL) over no rows."""
    ok = F.col(ok_col)
    return [_count_if(ok).alias("success_count"), _count_if(~ok).alias("failure_count"),
            F.count(F.lit(1)).alias("TotalCount")]


def with_outcome(attempts: DataFrame) -> DataFrame:
    """Add ``ok``: whether the attempt succeeded (HTTP 100-399)."""
    return attempts.withColumn("ok", succeeded("http_status"))


def run_summary(attempts: DataFrame) -> DataFrame:
    """success_count, failure_count and TotalCount per run."""
    return with_outcome(attempts).groupBy("run_id").agg(*summary_counts(attempts))


def status_counts(status_col: str = "status") -> list:
    """Aggregates success_count, failure_count, TotalCount over the labels of a ledger."""
    ok = F.col(status_col) == F.lit(SUCCESS)
    fail = F.col(status_col) == F.lit(FAILED)
    return [_count_if(ok).alias("success_count"), _count_if(fail).alias("failure_count"),
            F.count(F.lit(1)).alias("TotalCount")]


def overall_summary(outcomes: DataFrame, status_col: str = "status") -> DataFrame:
    """One row of counts over a ledger; (0, 0, 0) for an empty ledger."""
    return outcomes.agg(*status_counts(status_col))


def last_attempts(attempts: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """The last attempt per ``keys`` (greatest attempted_at, then attempt_id).

    Returns ``keys`` + ``carry`` columns of that attempt plus ``attempts``,
    the number of attempts of the group.
    """
    last = F.max(F.struct(F.col("attempted_at").alias("_t"), F.col("attempt_id").alias("_id"),
                          *[F.col(c).alias(c) for c in carry])).alias("_last")
    grouped = attempts.groupBy(*keys).agg(last, F.count(F.lit(1)).alias("attempts"))
    return grouped.select(*keys, "attempts", *[F.col(f"_last.{c}").alias(c) for c in carry])


def latest_outcome_per_row(attempts: DataFrame) -> DataFrame:
    """Per export row: attempts, runs, last outcome and first success time."""
    a = with_outcome(attempts)
    last = F.max(F.struct("attempted_at", "attempt_id", "http_status")).alias("_last")
    g = a.groupBy("export_row").agg(
        F.count(F.lit(1)).alias("attempts"),
        # the runs of one row are few: a set avoids a second shuffle keyed on (row, run)
        F.size(F.collect_set("run_id")).cast("long").alias("runs"),
        last,
        F.min(F.when(F.col("ok"), F.col("attempted_at"))).alias("first_success_at"))
    return g.select("export_row", "attempts", "runs",
                    outcome_label(F.col("_last.http_status")).alias("last_status"),
                    F.col("_last.http_status").alias("last_http_status"), "first_success_at")


def failure_breakdown(attempts: DataFrame) -> DataFrame:
    """Failed attempts per run and failure class, with their share of the run's attempts."""
    a = attempts.select("run_id", error_class("http_status", "error").alias("error_class"))
    per_class = a.groupBy("run_id", "error_class").agg(F.count(F.lit(1)).alias("attempts"))
    # one row per (run, class): the per-run total is a window over a handful of rows
    total = F.sum("attempts").over(Window.partitionBy("run_id"))
    return per_class.withColumn("share", F.col("attempts") / total) \
        .filter(F.col("error_class").isNotNull())


def hourly_success_rate(attempts: DataFrame) -> DataFrame:
    """Attempts, successes and success rate per UTC hour."""
    a = with_outcome(attempts)
    g = a.groupBy(F.date_trunc("hour", "attempted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), _count_if(F.col("ok")).alias("successes"))
    return g.withColumn("success_rate", F.col("successes") / F.col("attempts"))


def exact_percentiles(attempts: DataFrame, qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """Nearest-rank percentiles of elapsed_ms per run, exactly.

    Attempts are first reduced to counts per (run, value) with a partial
    aggregate, so the ordered scan only sees distinct latency values.
    """
    v = attempts.filter(F.col("elapsed_ms").isNotNull()) \
        .groupBy("run_id", "elapsed_ms").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("run_id").orderBy("elapsed_ms")
    cum = v.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy("run_id")))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.max("_n").alias("n")]
    for q in qs:
        # ceil(q * n) in exact integer arithmetic: q = num / den
        frac = Fraction(str(q))
        need = F.expr(f"({frac.numerator} * _n + {frac.denominator - 1}) div {frac.denominator}")
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("elapsed_ms"))).cast("int")
                    .alias(f"p{int(round(q * 100))}"))
    return cum.groupBy("run_id").agg(*aggs).drop("_rows")


def approx_percentiles(attempts: DataFrame, qs=(0.5, 0.95, 0.99), accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles of elapsed_ms per run in one bounded-memory pass.

    ``percentile_approx`` keeps a mergeable summary per run and task; its rank
    error is at most ``n / accuracy`` (0.1% by default).
    """
    a = attempts.filter(F.col("elapsed_ms").isNotNull())
    g = a.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx("elapsed_ms", list(qs), accuracy).alias("_p"))
    return g.select("run_id", "n", *[F.col("_p")[i].cast("int").alias(f"p{int(round(q * 100))}")
                                     for i, q in enumerate(qs)])


def duplicate_sends(attempts: DataFrame) -> DataFrame:
    """Rows sent two or more times in one run, with their distinct statuses."""
    g = attempts.groupBy("run_id", "export_row").agg(
        F.count(F.lit(1)).alias("sends"),
        F.array_sort(F.collect_set("http_status")).alias("statuses"))
    return g.filter("sends >= 2")


def run_outcomes(attempts: DataFrame) -> DataFrame:
    """Outcome of each export row in each run it was attempted in: its last attempt's."""
    last = last_attempts(attempts, ["export_row", "run_id"], ["http_status"])
    return last.select("export_row", "run_id", succeeded("http_status").alias("ok"))


def run_outcome_changes(attempts: DataFrame) -> DataFrame:
    """Rows whose outcome differs from their previous attempted run's outcome."""
    ro = run_outcomes(attempts)
    w = Window.partitionBy("export_row").orderBy("run_id")
    prev = ro.withColumn("from_run", F.lag("run_id").over(w)).withColumn("_prev_ok", F.lag("ok").over(w))
    changed = prev.filter(F.col("from_run").isNotNull() & (F.col("_prev_ok") != F.col("ok")))
    return changed.select("export_row", "from_run", F.col("run_id").alias("to_run"),
                          label("_prev_ok").alias("from_status"),
                          label("ok").alias("to_status"))


def retry_recovery(attempts: DataFrame) -> DataFrame:
    """Per run: failed rows retried later, how many succeeded in their next run, and the rate."""
    ro = run_outcomes(attempts)
    w = Window.partitionBy("export_row").orderBy("run_id")
    nxt = ro.withColumn("_next_ok", F.lead("ok").over(w))
    retried = ~F.col("ok") & F.col("_next_ok").isNotNull()
    g = nxt.groupBy("run_id").agg(_count_if(retried).alias("retried"),
                                  _count_if(retried & F.col("_next_ok")).alias("recovered"))
    return g.withColumn("rate", F.when(F.col("retried") > 0, F.col("recovered") / F.col("retried")))


def attempts_histogram(exports: DataFrame, attempts: DataFrame) -> DataFrame:
    """How many export rows have k attempts, for every k that occurs (0 included)."""
    per_row = attempts.groupBy("export_row").agg(F.count(F.lit(1)).alias("_k"))
    joined = exports.select("export_row").join(per_row, "export_row", "left")
    return joined.groupBy(F.coalesce("_k", F.lit(0)).cast("long").alias("attempts")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def slowest(attempts: DataFrame, k: int = 20) -> DataFrame:
    """The k slowest attempts, ranked 1..k (elapsed descending, attempt id ascending)."""
    order = [F.col("elapsed_ms").desc(), F.col("attempt_id").asc()]
    top = attempts.filter(F.col("elapsed_ms").isNotNull()).orderBy(*order).limit(k)
    # at most k rows reach this window
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "attempt_id", "run_id", "export_row", "http_status", "elapsed_ms")


def rows_to_redeliver(exports: DataFrame, attempts: DataFrame) -> DataFrame:
    """Export rows whose last attempt failed or that were never attempted."""
    last = last_attempts(attempts, ["export_row"], ["run_id", "http_status", "error"])
    joined = exports.select("export_row").join(last, "export_row", "left")
    need = F.col("attempts").isNull() | ~succeeded("http_status")
    return joined.filter(need).select(
        "export_row", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("run_id").alias("last_run_id"), F.col("http_status").alias("last_http_status"),
        F.col("error").alias("last_error"))


def ledger_from_attempts(attempts: DataFrame, payloads: DataFrame) -> DataFrame:
    """One labelled outcome per attempt with the JSON payload of its export row."""
    a = attempts.select("attempt_id", "run_id", "export_row", "http_status", "error")
    j = a.join(payloads, "export_row", "left")
    ok = succeeded("http_status")
    return j.select(
        "attempt_id", "run_id", "export_row", outcome_label("http_status").alias("status"),
        F.col("http_status").alias("status_code"),
        F.when(~ok, F.col("error")).alias("error"), "payload",
        F.coalesce(F.col("error"), F.col("http_status").cast("string")).alias("legacy_status_code"))


def partitions_for_rows(n: int, rows_per_partition: int = 800) -> int:
    """max(1, n / rows_per_partition rounded half to even), in exact integer arithmetic."""
    q, r = divmod(n, rows_per_partition)
    if 2 * r > rows_per_partition or (2 * r == rows_per_partition and q % 2 == 1):
        q += 1
    return max(1, q)


def rebalance_by_rows(df: DataFrame, rows_per_partition: int = 800, n: int | None = None) -> DataFrame:
    """Round-robin ``df`` into about ``rows_per_partition`` rows per partition."""
    rows = df.count() if n is None else n
    return df.repartition(partitions_for_rows(rows, rows_per_partition))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition (partitions holding no row do not appear)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
