"""Delivery ledgers in the old format: three text columns, payloads printed as Python dictionaries."""

from __future__ import annotations

import ast
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrelay.functions.outcome import SUCCESS
from custrelay.schemas import PAYLOAD_FIELDS

LEGACY_COLUMNS = ("status", "payload", "status_code")
# Payloads that are read as one list.
_TOGETHER = 256


def read_printed(texts: list[str | None]) -> list[dict]:
    """The dictionaries that ``texts`` print; an unreadable or missing one is empty."""
    try:
        # one call for many texts costs much less than one for each
        found = ast.literal_eval("[" + ",".join(texts) + "]")
        if len(found) == len(texts) and all(isinstance(f, dict) for f in found):
            return found
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        pass
    if len(texts) > 1:
        half = len(texts) // 2
        return read_printed(texts[:half]) + read_printed(texts[half:])
    return [{}]


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _TOGETHER):
            part = batch.slice(at, _TOGETHER)
            payloads = read_printed(part.column(2).to_pylist())
            columns = [pa.array([None if p.get(f) is None else str(p[f]) for p in payloads], pa.string()) for f in PAYLOAD_FIELDS]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], ["status", "status_code", *PAYLOAD_FIELDS])


def typed_ledger(ledger: DataFrame) -> DataFrame:
    """Old ledger rows with typed columns: ``status``, ``status_code``, ``error`` and the nine payload values.

    The old ``status_code`` holds a code or an error text. It is a number when it
    is three digits, or begins with them as errors of the client or the server do.
    ``error`` is the old text of a failed row. All values of an unreadable payload
    are null.
    """
    text = F.col("status_code")
    code = F.regexp_extract(text, r"\A([0-9]{3})(?:\z| (?:Client|Server) Error)", 1)
    rows = ledger.select("status", "status_code", "payload").mapInArrow(
        _fields, ", ".join(f"{c} string" for c in ("status", "status_code", *PAYLOAD_FIELDS)))
    return rows.select("status", F.when(code != "", code).cast("int").alias("status_code"),
                       F.when(F.col("status") != SUCCESS, text).alias("error"), *PAYLOAD_FIELDS)
