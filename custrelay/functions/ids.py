"""Customer id expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custrelay.functions.text import col_

CANONICAL_UUID_V4 = "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\\z"


def random_uuid() -> Column:
    """A random version-4 UUID per row (nondeterministic: materialize it once)."""
    return F.expr("uuid()")


def repeatable_uuid(seed, key) -> Column:
    """A version-4 formatted UUID from the MD5 of ``'<seed>:<key>'``.

    The 13th hex digit becomes ``4`` and the 17th becomes ``8 + (digit mod 4)``
    so the text has the form of a random version-4 UUID.  The same seed and key
    always give the same id; different keys give different ids.
    """
    h = F.md5(F.concat(F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string"),
                       F.lit(":"), col_(key).cast("string")))
    d17 = F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
    variant = F.lower(F.conv((F.lit(8) + d17 % 4).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
