"""Customers that rejected request bodies still hold.

A body is rejected unless it is one JSON object, but many of the others only
came in another form: several customers in an array, an object with text behind
it, single quotes, or the fields of a web form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.functions.json import variant_type
from custrelay.operators.intake import classify_bodies, normalized_columns
from custrelay.schemas import PROFILE_FIELDS


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind a one-row generator, so that a later filter cannot repeat its work."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _form_values(pieces: str, field: str) -> Column:
    """What each piece ``field=value`` gives for a field, in order."""
    return F.transform(F.filter(pieces, lambda p: F.startswith(p, F.lit(field + "="))), lambda p: F.substring(p, len(field) + 2, 1 << 30))


def recovered_customers(rejected: DataFrame) -> DataFrame:
    """One row per customer found: ``request_id``, ``part``, ``form`` and the eight profile fields.

    ``rejected`` has ``request_id`` and ``body``. The first form that fits counts:

    * ``array``: a JSON array; each element that is an object is a customer, and
      ``part`` its position from 1 (1 in all other forms).
    * ``trailing``: a JSON object with more text behind it, which is dropped.
    * ``quotes``: a JSON object once every ``'`` is a ``"``.
    * ``form``: ``name=value`` pieces joined by ``&``, at least one of them a
      profile field. Values stay as they stand.

    Fields follow the intake: '' if absent, null if null, the last of a repeated
    name. Bodies of no form give no row.
    """
    rows = classify_bodies(rejected.select("request_id", "body")).withColumnsRenamed({"_value": "_whole", "reason": "_why"}).drop("accepted")
    # the parser stops after the first complete value, whatever follows
    rows = _once(rows, "_first", F.when(F.col("_why") == "not_json", F.try_parse_json("body")))
    rows = classify_bodies(rows.withColumn("_quoted", F.translate("body", "'", '"')), "_quoted")
    rows = rows.withColumn("_pieces", F.split("body", "&", -1))
    fields = F.exists("_pieces", lambda p: F.substring_index(p, "=", 1).isin(*PROFILE_FIELDS))
    is_form = F.forall("_pieces", lambda p: F.contains(p, F.lit("="))) & fields
    form = (F.when(variant_type("_whole") == "array", F.lit("array")).when(variant_type("_first") == "object", F.lit("trailing"))
            .when(F.col("accepted"), F.lit("quotes")).when(is_form, F.lit("form")))
    objects = F.when(F.col("form") == "array", F.try_variant_get("_whole", "$", "array<variant>")).otherwise(
        F.array(F.when(F.col("form") == "trailing", F.col("_first")).otherwise(F.col("_value"))))
    found = rows.withColumn("form", form).filter(F.col("_why").isNotNull() & F.col("form").isNotNull()) \
        .select("request_id", "form", "_pieces", F.posexplode(objects).alias("_at", "_object"))
    found = found.filter((F.col("form") == "form") | (variant_type("_object") == "object"))
    values = [F.when(F.col("form") == "form", F.coalesce(F.try_element_at(_form_values("_pieces", f), F.lit(-1)), F.lit(""))).otherwise(c).alias(f)
              for f, c in zip(PROFILE_FIELDS, normalized_columns("_object"))]
    return found.select("request_id", (F.col("_at") + 1).cast("int").alias("part"), "form", *values)
