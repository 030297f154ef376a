"""Delivery outcome expressions.

An attempt succeeds when the endpoint answered with a status from 100 to 399
(so a 304 passes); it fails on any other status and when there was no answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custrelay.functions.text import col_

SUCCESS = "success"
FAILED = "failed"


def succeeded(status) -> Column:
    """Boolean, never NULL: true for HTTP 100-399."""
    s = col_(status)
    return F.coalesce(s.between(100, 399), F.lit(False))


def outcome_label(status) -> Column:
    """'success' for HTTP 100-399, 'failed' otherwise (no answer included)."""
    return label(succeeded(status))


def label(ok) -> Column:
    """'success' for a true flag, 'failed' otherwise."""
    return F.when(col_(ok), F.lit(SUCCESS)).otherwise(F.lit(FAILED))


def error_class(status, error) -> Column:
    """Failure class of a failed attempt; NULL for a success.

    http_4xx for 400-499, http_5xx for 500-599, timeout when there was no
    answer and the error mentions 'timed out', connection for other missing
    answers, other for any other failing status.
    """
    s, e = col_(status), col_(error)
    return (F.when(succeeded(s), F.lit(None).cast("string"))
            .when(s.between(400, 499), F.lit("http_4xx"))
            .when(s.between(500, 599), F.lit("http_5xx"))
            .when(s.isNull() & F.coalesce(F.lower(e).contains("timed out"), F.lit(False)), F.lit("timeout"))
            .when(s.isNull(), F.lit("connection"))
            .otherwise(F.lit("other")))


def last_attempt_struct(*fields: str) -> Column:
    """Struct ordered by (attempted_at, attempt_id) whose max is the last attempt."""
    return F.struct(F.col("attempted_at").alias("attempted_at"),
                    F.col("attempt_id").alias("attempt_id"),
                    *[F.col(f).alias(f) for f in fields])
