"""The keyed store and its put log: current state, history, replay and diffs.

Puts are whole-item replaces.  For every id the winning put has the greatest
``put_at``, ties broken by the greatest ``put_seq``; it is found with a
``max(struct(put_at, put_seq, ...))`` aggregate, which Spark computes
partially in every task, so an id that is put very often costs one row per
task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.operators.grouped import sequence_within_key
from custrelay.schemas import PROFILE_FIELDS, STORE_COLUMNS
from custrelay.sources.keyed import upsert


def winning_puts(puts: DataFrame) -> DataFrame:
    """The winning put of every id with its eight fields, ``put_at``, ``put_seq`` and ``puts``."""
    best = F.max(F.struct(F.col("put_at").alias("put_at"), F.col("put_seq").alias("put_seq"),
                          *[F.col(f).alias(f) for f in PROFILE_FIELDS])).alias("_w")
    g = puts.groupBy("id").agg(best, F.count(F.lit(1)).alias("puts"))
    return g.select("id", *[F.col(f"_w.{f}").alias(f) for f in PROFILE_FIELDS],
                    F.col("_w.put_at").alias("put_at"), F.col("_w.put_seq").alias("put_seq"), "puts")


def puts_as_items(winners: DataFrame) -> DataFrame:
    """Winning puts in the store's shape: no country_id or request_id, written at put time."""
    return winners.select("id", *PROFILE_FIELDS, F.lit(None).cast("string").alias("country_id"),
                          F.lit(None).cast("long").alias("request_id"),
                          F.col("put_at").alias("written_at"))


def apply_puts(store: DataFrame, puts: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The store after the puts (only those at or before ``as_of`` when given)."""
    if as_of is not None:
        puts = puts.filter(F.col("put_at") <= as_of)
    items = puts_as_items(winning_puts(puts))
    return upsert(store.select(*STORE_COLUMNS), items).select(*STORE_COLUMNS)


def version_history(puts: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """One row per put with its version number and validity interval.

    Versions are numbered per id by (put_at, put_seq).  An id with more than
    ``hot_rows`` puts is numbered in parallel slices, so an id with a very
    large share of the puts is spread over many tasks instead of one.
    """
    extra = {} if hot_rows is None else {"hot_rows": hot_rows}
    seq = sequence_within_key(puts, "id", ["put_at", "put_seq"], "put_at",
                              seq_col="version", next_col="valid_to", **extra)
    return seq.select("put_seq", "id", "version", *PROFILE_FIELDS,
                      F.col("put_at").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def change_diff(store: DataFrame, puts: DataFrame) -> DataFrame:
    """insert / update / same for every id of the put log against the snapshot."""
    w = winning_puts(puts).select("id", *[F.col(f).alias(f"_p_{f}") for f in PROFILE_FIELDS])
    s = store.select("id", *[F.col(f).alias(f"_s_{f}") for f in PROFILE_FIELDS],
                     F.lit(True).alias("_in_store"))
    j = w.join(s, "id", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_p_{f}").eqNullSafe(F.col(f"_s_{f}")), F.lit(f))
                               for f in PROFILE_FIELDS]), lambda x: x.isNotNull())
    changed = F.when(F.col("_in_store").isNotNull(), diffs)
    return j.select("id",
                    F.when(F.col("_in_store").isNull(), F.lit("insert"))
                     .when(F.size(diffs) > 0, F.lit("update")).otherwise(F.lit("same")).alias("change_type"),
                    changed.alias("changed_fields"))


def written_since(store: DataFrame, mark: Column) -> DataFrame:
    """Items written strictly after ``mark``; items with no write time are never included."""
    return store.filter(F.col("written_at").isNotNull() & (F.col("written_at") > mark))


def exact_distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (all columns compared, NULL equal to NULL)."""
    return df.distinct()
