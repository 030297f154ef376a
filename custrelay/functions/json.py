"""JSON parsing and serialization as Spark expressions.

Request bodies are parsed into Spark's ``VARIANT`` type.  Spark's JSON parser
stops after the first complete value and ignores anything after it, so a
strict "one complete JSON text" test is built from two parses of the body
wrapped in sentinel arrays:

* ``[<body>,0]`` must be an array of exactly two elements, and
* ``[0,<body>]`` must be an array of exactly two elements.

Text after the first value either breaks a parse, closes the first wrapper
early (one element) or adds elements to the second wrapper (three or more),
so both hold exactly when the body is one value with optional surrounding
white space.  The first element of the first wrapper is the parsed value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from custrelay.functions.text import col_

# JSON value types reported for body keys.
JSON_TYPES = ("string", "number", "boolean", "null", "object", "array")

# Rejection reasons of request bodies, in the order they are tested.
REASON_NULL_BODY = "null_body"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"


def _require_last_key_wins() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def wrapped_parses(body) -> tuple[Column, Column]:
    """The two sentinel-wrapped parses ``[<body>,0]`` and ``[0,<body>]`` as variants."""
    _require_last_key_wins()
    body = col_(body)
    head = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    tail = F.try_parse_json(F.concat(F.lit("[0,"), body, F.lit("]")))
    return head, tail


def validity_from_parses(body: Column, head: Column, tail: Column) -> tuple[Column, Column]:
    """``(is_valid, value)`` from the two wrapped parses of ``body``."""
    valid = (
        body.isNotNull()
        & F.try_variant_get(head, "$[1]", "variant").isNotNull()
        & F.try_variant_get(head, "$[2]", "variant").isNull()
        & tail.isNotNull()
        & F.try_variant_get(tail, "$[2]", "variant").isNull()
    )
    value = F.when(valid, F.try_variant_get(head, "$[0]", "variant"))
    return valid, value


def variant_type(v) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object, array."""
    s = F.schema_of_variant(col_(v))
    return (F.when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == F.lit("STRING"), F.lit("string"))
            .when(s == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(s == F.lit("VOID"), F.lit("null"))
            .when(s.isNotNull(), F.lit("number")))


def reason_from_parses(body: Column, head: Column, tail: Column) -> tuple[Column, Column]:
    """``(reason, value)`` from the two wrapped parses of ``body``.

    ``reason`` is ``null_body`` for NULL, ``not_json`` for anything that is not
    one complete JSON text, ``not_object`` for other JSON than an object, and
    NULL for an accepted object.
    """
    valid, value = validity_from_parses(body, head, tail)
    is_object = F.schema_of_variant(value).startswith("OBJECT")
    reason = (F.when(body.isNull(), F.lit(REASON_NULL_BODY))
              .when(~valid, F.lit(REASON_NOT_JSON))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit(REASON_NOT_OBJECT)))
    return reason, value


def value_text(v) -> Column:
    """Text of a variant value: the string itself, NULL for null, else compact JSON."""
    return F.try_variant_get(col_(v), "$", "string")


def field_text(obj, key: str) -> Column:
    """Text of ``obj[key]`` by exact key: '' when absent, NULL when null.

    Strings come back as they are; numbers, booleans, objects and arrays as
    compact JSON text (501 gives '501').
    """
    path = "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"
    raw = F.try_variant_get(col_(obj), path, "variant")
    return F.when(raw.isNull(), F.lit("")).otherwise(F.try_variant_get(raw, "$", "string"))


def field_present(obj, key: str) -> Column:
    """Whether ``obj`` has ``key`` (exact key; a JSON null counts as present)."""
    path = "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(col_(obj), path, "variant").isNotNull()


def field_variant(obj, key: str) -> Column:
    """The value of ``obj[key]`` as a variant (SQL NULL when absent)."""
    path = "$." + key if key.isidentifier() else "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(col_(obj), path, "variant")


def object_entries(obj) -> Column:
    """The top-level entries of a variant object as ``MAP<STRING, VARIANT>``."""
    return F.try_variant_get(col_(obj), "$", "map<string,variant>")


def record_json(cols: list[str]) -> Column:
    """JSON object text of the named columns, NULL cells written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
