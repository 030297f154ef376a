"""Header CSV folders.

Spark's CSV defaults lose data: ``''`` reads back as NULL, outer white space
is trimmed on write and a line break inside a value splits the row.  The
lossless options below quote by doubling, reserve the two-character text
``\\N`` for NULL, keep white space and read multi-line records.  Columns are
always read as text; types are never inferred (``00501`` must stay text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

LOSSLESS_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LOSSLESS_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DEFAULT_READ_OPTIONS = {"header": "true", "inferSchema": "false"}


def write_csv(df: DataFrame, path: str, single_file: bool = True, lossless: bool = True,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as a header CSV folder.

    ``mode="overwrite"`` replaces the folder ``path`` (and nothing beside
    it); the default refuses to write into an existing folder.

    With ``single_file`` the rows are shuffled into one partition at the end
    (``repartition(1)``), so the upstream stages stay parallel and only the
    write itself is a single task.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode)
    options = LOSSLESS_WRITE_OPTIONS if lossless else {"header": "true"}
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
             lossless: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read a header CSV folder with every column as text.

    A file whose values may hold ``line_breaks`` is read by one task; without
    them many tasks share it.

    ``columns`` gives the expected header names; without it the names come
    from the header.  Either way no type is inferred.
    """
    reader = spark.read
    options = dict(LOSSLESS_READ_OPTIONS if lossless else DEFAULT_READ_OPTIONS)
    if not line_breaks:
        options["multiLine"] = "false"
    for key, value in options.items():
        reader = reader.option(key, value)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
    return reader.csv(path)


def text_columns(df: DataFrame) -> DataFrame:
    """Cast every column to text, as a CSV scan would return it."""
    return df.select(*[df[c].cast("string").alias(c) for c in df.columns])
