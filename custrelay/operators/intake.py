"""Intake of JSON request bodies: validation, normalization and replies.

The intake endpoint accepts one JSON object per request and stores the eight
profile fields under a new id.  These operators do the same for a whole
request log at once.  A request may be logged more than once (the copies
share ``request_id``); every operator here reduces them to one request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.functions.ids import random_uuid
from custrelay.functions.json import (field_present, field_text, field_variant, object_entries,
                                      reason_from_parses, value_text, variant_type, wrapped_parses)
from custrelay.schemas import PROFILE_FIELDS

ACK_MESSAGE = "Customer created"
REJECT_MESSAGE = "Invalid request body"


def one_per_request(log: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``request_id`` of a request log whose repeats are copies.

    Project first so only the needed columns cross the shuffle; the partial
    aggregate of ``dropDuplicates`` already removes copies inside each task.
    """
    if cols is not None:
        keep = ["request_id"] + [c for c in cols if c != "request_id"]
        log = log.select(*keep)
    return log.dropDuplicates(["request_id"])


def classify_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason`` (NULL when accepted), ``accepted`` and the parsed ``_value``.

    The two parses of the body are produced by a one-row ``inline`` generator.
    Filters and projections above it refer to its output columns, so the
    optimizer cannot copy the parse expressions into a pushed-down filter or
    into every field extraction: each body is parsed exactly twice.
    """
    head, tail = wrapped_parses(body)
    parsed = df.select("*", F.inline(F.array(F.struct(head.alias("_head"), tail.alias("_tail")))))
    reason, value = reason_from_parses(F.col(body), F.col("_head"), F.col("_tail"))
    return (parsed.withColumn("_value", value)
                  .withColumn("reason", reason)
                  .withColumn("accepted", F.col("reason").isNull())
                  .drop("_head", "_tail"))


_REASON_CODES = ("null_body", "not_json", "not_object")


def _reason_code(reason):
    """0 for accepted, else the 1-based position of the reason in ``_REASON_CODES``."""
    return F.coalesce(F.array_position(F.array(*[F.lit(r) for r in _REASON_CODES]), reason), F.lit(0)).cast("int")


def _reason_of(code):
    return F.when(code > 0, F.element_at(F.array(*[F.lit(r) for r in _REASON_CODES]), code))


def request_reasons(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(request_id, *keep, accepted, reason)`` for each request.

    Bodies are classified where they are read; only the request id, the
    ``keep`` columns (equal on all copies of a request) and a small integer
    code cross the shuffle that removes copies, so the de-duplication is a
    hash aggregate.
    """
    keep = list(keep or [])
    classified = classify_bodies(log.select("request_id", *keep, "body"))
    per_request = classified.select("request_id", *keep, _reason_code(F.col("reason")).alias("_code")) \
        .groupBy("request_id", *keep).agg(F.max("_code").alias("_code"))
    return per_request.select("request_id", *keep, (F.col("_code") == 0).alias("accepted"),
                              _reason_of(F.col("_code")).alias("reason"))


def normalized_columns(value: str = "_value", fields=PROFILE_FIELDS) -> list[Column]:
    """The profile fields of a parsed object: '' if absent, NULL if null, text otherwise."""
    return [field_text(value, f).alias(f) for f in fields]


def absent_fields(value: str = "_value", fields=PROFILE_FIELDS) -> Column:
    """The profile fields missing from a parsed object, in field order."""
    return F.filter(F.array(*[F.when(~field_present(value, f), F.lit(f)) for f in fields]),
                    lambda x: x.isNotNull())


def accepted_requests(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted requests, one per ``request_id``, with the parsed body in ``_value``."""
    cols = ["request_id", "body"] + list(extra or [])
    return classify_bodies(one_per_request(log, cols)).filter("accepted")


def normalize_bodies(log: DataFrame) -> DataFrame:
    """The eight profile fields of every accepted request, keeping absent apart from null."""
    acc = accepted_requests(log)
    return acc.select("request_id", *normalized_columns(), absent_fields().alias("absent_fields"))


def body_entries(accepted: DataFrame) -> DataFrame:
    """One row per accepted request and top-level key: ``key, value_type, value_text``."""
    exploded = accepted.select("request_id", F.explode(object_entries("_value")).alias("key", "_v"))
    return exploded.select("request_id", "key", variant_type("_v").alias("value_type"),
                           value_text("_v").alias("value_text"))


def field_value_types(accepted: DataFrame, fields=PROFILE_FIELDS) -> DataFrame:
    """``(request_id, field, value_type)`` for each profile field present by exact key."""
    long = accepted.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), variant_type(field_variant("_value", f)).alias("value_type"))
        for f in fields])).alias("_fv"))
    return long.select("request_id", "_fv.field", "_fv.value_type").filter(F.col("value_type").isNotNull())


def assign_ids(df: DataFrame, id_col: str = "id", when: Column | None = None) -> DataFrame:
    """Give every (accepted) row a random version-4 UUID.

    The id is nondeterministic; write or checkpoint the result before more
    than one reader uses it, so the store and the reply see the same id.
    """
    uid = random_uuid()
    return df.withColumn(id_col, uid if when is None else F.when(when, uid))


OUTCOME_COLUMNS = ("request_id", "accepted", "status_code", "reason", "id") + PROFILE_FIELDS
REJECT_COLUMNS = ("received_at", "source", "rejected_body")


def ingest_outcomes(log: DataFrame, one_row_per_request: bool = False, with_rejects: bool = False) -> DataFrame:
    """Per request: acceptance, status code, reason, new id and normalized fields.

    Rejected requests get status 400, a reason and NULL id and fields.  Pass
    ``one_row_per_request`` when copies are already removed (as in the
    streaming intake) to skip that shuffle.  ``with_rejects`` also keeps
    ``received_at``, ``source`` and, for rejected requests only, the body as
    ``rejected_body``, so the quarantine needs no second pass over the log.
    """
    extra = ["received_at", "source"] if with_rejects else []
    requests = log.select("request_id", "body", *extra)
    reqs = classify_bodies(requests if one_row_per_request else one_per_request(requests))
    fields = [F.when(F.col("accepted"), c).alias(c_name)
              for c, c_name in zip(normalized_columns(), PROFILE_FIELDS)]
    rejects = [F.col("received_at"), F.col("source"),
               F.when(~F.col("accepted"), F.col("body")).alias("rejected_body")] if with_rejects else []
    out = reqs.select(
        "request_id", "accepted",
        F.when(F.col("accepted"), F.lit(200)).otherwise(F.lit(400)).alias("status_code"),
        "reason", *fields, *rejects)
    out = assign_ids(out, "id", F.col("accepted"))
    return out.select(*OUTCOME_COLUMNS, *(REJECT_COLUMNS if with_rejects else ()))


def acknowledgements(outcomes: DataFrame) -> DataFrame:
    """The endpoint's reply for every request of a materialized outcome table.

    200 with ``{"message": "Customer created", "item": {...}}`` for accepted
    requests, 400 with a message naming the reason otherwise.
    """
    item = F.struct(F.col("id").alias("id"), *[F.col(f).alias(f) for f in PROFILE_FIELDS])
    ok = F.to_json(F.struct(F.lit(ACK_MESSAGE).alias("message"), item.alias("item")),
                   {"ignoreNullFields": "false"})
    bad = F.to_json(F.struct(F.concat(F.lit(REJECT_MESSAGE + ": "), F.col("reason")).alias("message")))
    return outcomes.select(
        "request_id",
        F.col("status_code").cast("int").alias("statusCode"),
        F.when(F.col("accepted"), ok).otherwise(bad).alias("body"))


def stored_items(outcomes: DataFrame, written_at: Column | None = None) -> DataFrame:
    """Accepted outcomes as items of the keyed store."""
    ts = written_at if written_at is not None else F.current_timestamp()
    return outcomes.filter("accepted").select(
        "id", *PROFILE_FIELDS, F.lit(None).cast("string").alias("country_id"),
        "request_id", ts.alias("written_at"))


def quarantine_rows(outcomes: DataFrame) -> DataFrame:
    """Rejected requests with their reason, receipt time, source and original body.

    ``outcomes`` must come from ``ingest_outcomes(..., with_rejects=True)``.
    """
    return outcomes.filter(~F.col("accepted")).select(
        "request_id", "reason", "received_at", "source", F.col("rejected_body").alias("body"))
