"""Delivering rows to an HTTP endpoint, one POST per row.

The transport is a picklable factory: called once per partition on the
executor, it returns a ``send(payload_text) -> (status, error)`` function, so
HTTP sessions are reused across a whole partition.  ``status`` is the HTTP code or
None when no answer came; ``error`` is None on 2xx/3xx and a short text
otherwise.  Payloads are never logged: the ledger is the record.

Sending is a side effect inside a lazy plan.  ``send_rows`` must therefore be
materialized exactly once (written out) before anything else reads it; a task
that Spark retries after an executor loss sends its rows again, which the
ledger then shows as one outcome per final attempt.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SendFn = Callable[[str], tuple]
TransportFactory = Callable[[], SendFn]

OUTCOME_SCHEMA = T.StructType([
    T.StructField("payload", T.StringType(), True),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
])


class RequestsTransport:
    """POST JSON text with the ``requests`` library; one session per partition and sending thread."""

    def __init__(self, endpoint: str, timeout: float | None = 10.0,
                 headers: dict | None = None):
        self.endpoint = endpoint
        self.timeout = timeout
        self.headers = headers or {"Content-Type": "application/json"}

    def __call__(self) -> SendFn:
        import threading

        import requests

        local = threading.local()

        def session() -> "requests.Session":
            # one HTTP session per sending thread
            if not hasattr(local, "session"):
                local.session = requests.Session()
            return local.session

        def send(payload: str) -> tuple:
            try:
                resp = session().post(self.endpoint, data=payload.encode("utf-8"),
                                      headers=self.headers, timeout=self.timeout)
            except requests.exceptions.RequestException as exc:
                return None, f"{type(exc).__name__}: {exc}"
            if resp.status_code >= 400:
                return resp.status_code, f"{resp.status_code} {resp.reason} for url: {self.endpoint}"
            return resp.status_code, None

        return send


def safe(send: SendFn) -> SendFn:
    """``send`` with every exception turned into an outcome."""
    def call(payload: str) -> tuple:
        try:
            return send(payload)
        except Exception as exc:  # a transport bug must not fail the job
            return None, f"{type(exc).__name__}: {exc}"
    return call


def _send_batches(factory: TransportFactory, payload_col: str, concurrency: int, keep: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        send = safe(factory())
        pool = ThreadPoolExecutor(max_workers=concurrency) if concurrency > 1 else None
        try:
            for pdf in batches:
                payloads = list(pdf[payload_col])
                results = list(pool.map(send, payloads)) if pool else [send(p) for p in payloads]
                yield pd.DataFrame({**{c: pdf[c] for c in keep}, "payload": pdf[payload_col],
                                    "status_code": pd.array([r[0] for r in results], dtype="Int32"),
                                    "error": [r[1] for r in results]})
        finally:
            if pool:
                pool.shutdown(wait=True)
    return run


def send_rows(df: DataFrame, factory: TransportFactory, payload_col: str = "payload",
              concurrency: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """POST every row's ``payload_col`` once; one outcome row per input row.

    Only the payload and the columns to ``keep`` cross into Python (Arrow batches).  Failed
    requests become outcome rows, never job failures.  With ``concurrency``
    above 1 each task keeps that many requests in flight (threads sharing the
    transport, which must then be thread-safe); every row is still sent once.
    """
    kept = T.StructType([df.schema[c] for c in keep])
    return df.select(*keep, payload_col).mapInPandas(_send_batches(factory, payload_col, concurrency, keep),
                                                     T.StructType(kept.fields + OUTCOME_SCHEMA.fields))


def post_partitions(df: DataFrame, factory: TransportFactory, payload_col: str = "payload") -> None:
    """POST every row partition by partition and keep no outcome table.

    Failures are logged with their status and error only, never the payload.
    """
    def run(rows):
        send = factory()
        for row in rows:
            try:
                code, err = send(row[payload_col])
            except Exception as exc:
                code, err = None, f"{type(exc).__name__}: {exc}"
            if err is not None:
                logging.getLogger("custrelay.delivery").warning("delivery failed: status=%s error=%s",
                                                                code, err)

    df.select(payload_col).foreachPartition(run)
