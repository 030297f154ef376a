"""The keyed item store: Parquet folders of items unique on ``id``.

A put replaces a whole item (nothing of an older version is kept).  A new
store version is always written to a new folder; the input store is never
overwritten, so a failed job leaves the previous version intact and a replay
of the same puts gives the same store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custrelay.schemas import STORE_COLUMNS


def scan_items(spark: SparkSession, *folders: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read every item of one or more store folders as one table, no schema declared.

    Folders whose items carry different attribute sets are merged by name
    (``mergeSchema``); an attribute an item lacks reads as NULL.
    """
    reader = spark.read.format(fmt).option("mergeSchema", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(list(folders))


def _as_text(column: Column, kind: T.DataType) -> Column:
    """A value of any type as text: numbers in plain digits, nested values as JSON."""
    if isinstance(kind, (T.StructType, T.ArrayType, T.MapType, T.VariantType)):
        return F.to_json(column, {"ignoreNullFields": "false"})
    text = column.cast("string")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", "")
        return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(F.regexp_replace(text, r"\.0\z", ""))
    return text


def scan_varied_items(spark: SparkSession, *folders: str) -> DataFrame:
    """Read store folders as one table although they disagree on the types of attributes.

    The folders' own schemas say what there is. An attribute with one type keeps
    it, and one with several becomes text: numbers in plain digits, objects and
    arrays as JSON, text as it stands. Whole numbers of different width take the
    wider type. An attribute that a folder lacks is NULL there.
    """
    tables = [scan_items(spark, folder) for folder in folders]
    kinds: dict[str, list[T.DataType]] = {}
    for table in tables:
        for field in table.schema:
            known = kinds.setdefault(field.name, [])
            if field.dataType not in known:
                known.append(field.dataType)

    def common(name: str) -> T.DataType:
        found = kinds[name]
        widths = [w for w in (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()) if w in found]
        return found[0] if len(found) == 1 else widths[-1] if len(widths) == len(found) else T.StringType()

    def aligned(table: DataFrame) -> DataFrame:
        own = {f.name: f.dataType for f in table.schema}
        columns = []
        for name in kinds:
            wanted = common(name)
            value = F.lit(None) if name not in own else F.col(f"`{name}`")
            if own.get(name, wanted) != wanted and wanted == T.StringType():
                value = _as_text(value, own[name])
            columns.append(value.cast(wanted).alias(name))
        return table.select(*columns)

    return reduce(DataFrame.unionByName, map(aligned, tables))


def latest_per_id(items: DataFrame, order_cols: list[str]) -> DataFrame:
    """One item per id: the one with the greatest ``order_cols``."""
    others = [c for c in items.columns if c != "id"]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                          *[F.col(c).alias(c) for c in others])).alias("_best")
    return items.groupBy("id").agg(best).select("id", *[F.col(f"_best.{c}").alias(c) for c in others])


def upsert(base: DataFrame, items: DataFrame) -> DataFrame:
    """Store ``base`` with whole-item puts of ``items`` (ids in ``items`` unique).

    Items of ``base`` whose id is put are dropped (anti join) and the put items
    added; the join is a shuffle on ``id`` with no key repeated on either side.
    """
    kept = base.join(items.select("id"), "id", "left_anti")
    return kept.unionByName(items, allowMissingColumns=True)


def put_items(spark: SparkSession, items: DataFrame, out_dir: str, base_dir: str | None = None,
              order_cols: list[str] | None = None, unique_ids: bool = False) -> str:
    """Write a new store version: ``base_dir``'s items with ``items`` put into it.

    Repeated ids in ``items`` keep the last by ``order_cols``; with
    ``unique_ids`` (for example freshly generated UUIDs) that step and its
    shuffle are skipped.  One of the two must be given.  Returns ``out_dir``.
    """
    if not (order_cols or unique_ids):
        raise ValueError("order_cols must say which of several items with one id is the last")
    new = items if unique_ids else latest_per_id(items, order_cols)
    if base_dir is None:
        result = new
    else:
        result = upsert(spark.read.parquet(base_dir), new)
    cols = [c for c in STORE_COLUMNS if c in result.columns] + \
           [c for c in result.columns if c not in STORE_COLUMNS]
    result.select(*cols).write.mode("errorifexists").parquet(out_dir)
    return out_dir
