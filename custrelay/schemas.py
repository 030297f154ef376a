"""Record shapes and schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight profile fields, in the order every job writes them.
PROFILE_FIELDS = ("firstname", "lastname", "email", "phone", "city", "state", "country", "zipcode")

# Profile as generated: every field required text.
PROFILE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), False) for f in PROFILE_FIELDS])

# Profile with its dense country rank.
RANKED_PROFILE_SCHEMA = T.StructType(PROFILE_SCHEMA.fields + [T.StructField("country_id", T.IntegerType(), False)])

# The nine columns a delivery CSV holds and a payload carries.
PAYLOAD_FIELDS = PROFILE_FIELDS + ("country_id",)

# Item of the keyed store and row of the warehouse customers table.
STORE_COLUMNS = ("id",) + PROFILE_FIELDS + ("country_id", "request_id", "written_at")
def null_required_fields(required=PROFILE_FIELDS):
    """Array of the names of required fields that are NULL, in field order."""
    return F.filter(
        F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in required]),
        lambda x: x.isNotNull())


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` the names, types and nullability of ``schema``.

    Columns are cast with ``try_cast``.  A NULL in a required field (also one
    left by a failed cast) raises an error naming the field, so bad data stops
    the job instead of being written under a wrong schema.  The outer
    ``coalesce`` with a non-null default only serves to declare the column
    non-nullable; it is never reached because the check raises first.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).try_cast(field.dataType)
        if not field.nullable:
            checked = F.when(c.isNull(), F.raise_error(F.lit(f"required field {field.name} is NULL"))
                             .cast(field.dataType)).otherwise(c)
            c = F.coalesce(checked, _non_null_default(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _non_null_default(data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.lit(0.0).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(data_type)


def split_by_required(df: DataFrame, required=PROFILE_FIELDS):
    """Tag rows with ``valid`` and ``null_fields`` (required fields that are NULL)."""
    nulls = null_required_fields(required)
    return df.withColumn("null_fields", nulls).withColumn("valid", F.size("null_fields") == 0)
