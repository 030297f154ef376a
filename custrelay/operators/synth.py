"""Repeatable synthetic customer profiles.

Every field of row ``i`` is drawn from a 64-bit hash of ``(seed, i, field)``,
so the rows depend only on ``n`` and ``seed``, never on partitioning, and
fields are drawn independently of each other.  Names and e-mail domains come
from the weighted ``name_terms`` vocabulary; cities, states and countries
from the ``geo_areas`` places.

A weighted draw maps the hash to one of ``SLOTS`` slots; each term owns a run
of slots proportional to its weight, so a draw is an equi-join of
``(field, slot)`` against a small slot table (at most ``SLOTS`` rows per
field, broadcast after its size is checked).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custrelay.operators.grouped import join_checked
from custrelay.operators.ranking import dense_rank_id
from custrelay.schemas import PROFILE_FIELDS

SLOTS = 8192
_UNIT = float(1 << 53)


def seed_rows(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Seed numbers ``0..n-1`` in ``partitions`` partitions."""
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    return spark.range(0, n, 1, parts).withColumnRenamed("id", "seed_no")


def uniform(seed: int, tag: str) -> Column:
    """A uniform number in [0, 1) from the hash of (seed, row number, tag)."""
    h = F.xxhash64(F.lit(int(seed)), F.col("seed_no"), F.lit(tag))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT))


def draw_index(seed: int, tag: str, size: int) -> Column:
    """A uniform integer in [0, size) from the hash of (seed, row number, tag)."""
    return F.floor(uniform(seed, tag) * F.lit(size)).cast("long")


def weighted_slots(terms: DataFrame, field: str, slots: int = SLOTS) -> DataFrame:
    """``(slot, term)`` for one vocabulary field.

    About ``slots`` slots are shared out by weight, and every term has at least one.
    """
    vocab = terms.filter(F.col("field") == F.lit(field)).select("term_id", "term", "weight")
    # the vocabulary is a fixed, small table: one window over it is cheap
    w = Window.orderBy("term_id").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("weight").over(Window.partitionBy(F.lit(1)))
    shared = vocab.withColumn("_n", F.greatest(F.lit(1), F.round(F.col("weight") / total * slots)).cast("int"))
    cum = shared.withColumn("_end", F.sum("_n").over(w).cast("int"))
    return cum.select(F.explode(F.sequence(F.col("_end") - F.col("_n"), F.col("_end") - 1)).alias("slot"), "term")


def _indexed(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn("_ix", (F.row_number().over(Window.orderBy(order)) - 1).cast("long"))


def generate_profiles(spark: SparkSession, terms: DataFrame, places: DataFrame, n: int,
                      seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic profiles (eight text fields) plus their dense ``country_id``."""
    rows = seed_rows(spark, n, partitions)
    draws = rows.select(
        "seed_no",
        uniform(seed, "firstname").alias("_fn"),
        uniform(seed, "lastname").alias("_ln"),
        uniform(seed, "local_first").alias("_lf"),
        uniform(seed, "email_domain").alias("_dom"),
        uniform(seed, "email_style").alias("_style"),
        draw_index(seed, "email_digits", 1000).alias("_num"),
        uniform(seed, "phone_place").alias("_u_phone"),
        uniform(seed, "city").alias("_u_city"),
        uniform(seed, "state").alias("_u_state"),
        uniform(seed, "country").alias("_u_country"),
        draw_index(seed, "phone_digits", 10_000_000_000).alias("_digits"),
        draw_index(seed, "zipcode", 100_000).alias("_zip"),
    )
    geo = _indexed(places.select("area_id", "country", "state", "city", "calling_code"), "area_id")
    n_places = geo.count()
    for tag in ("phone", "city", "state", "country"):
        draws = draws.withColumn(f"_g_{tag}", F.floor(F.col(f"_u_{tag}") * n_places).cast("long"))

    def attach(df, slot_col, field, out):
        table = weighted_slots(terms, field)
        size = table.agg(F.count(F.lit(1))).first()[0]
        table = table.select(F.col("slot").alias(f"_s_{out}"), F.col("term").alias(out))
        return join_checked(df, table, F.floor(F.col(slot_col) * size).cast("int") == F.col(f"_s_{out}"), "left",
                            small_rows=size).drop(f"_s_{out}")

    df = attach(draws, "_fn", "firstname", "firstname")
    df = attach(df, "_ln", "lastname", "lastname")
    df = attach(df, "_lf", "firstname", "_local_first")
    df = attach(df, "_dom", "email_domain", "_domain")

    def attach_geo(df, tag, column, out):
        g = geo.select(F.col("_ix").alias(f"_gx_{tag}"), F.col(column).alias(out))
        return join_checked(df, g, F.col(f"_g_{tag}") == F.col(f"_gx_{tag}"), "left",
                            small_rows=n_places).drop(f"_gx_{tag}")

    df = attach_geo(df, "phone", "calling_code", "_calling")
    df = attach_geo(df, "city", "city", "city")
    df = attach_geo(df, "state", "state", "state")
    df = attach_geo(df, "country", "country", "country")

    local = F.when(F.col("_style") < 0.5,
                   F.concat(F.lower("_local_first"), F.lit("."), F.lower("lastname")))
    local = local.otherwise(F.concat(F.lower("lastname"), F.col("_num").cast("string")))
    d = F.lpad(F.col("_digits").cast("string"), 10, "0")
    phone = F.concat(F.col("_calling"), F.lit(" "), F.substring(d, 1, 3), F.lit(" "),
                     F.substring(d, 4, 3), F.lit(" "), F.substring(d, 7, 4))
    out = df.select(
        "seed_no", "firstname", "lastname",
        F.concat(local, F.lit("@"), F.col("_domain")).alias("email"),
        phone.alias("phone"), "city", "state", "country",
        F.lpad(F.col("_zip").cast("string"), 5, "0").alias("zipcode"))
    ranked = dense_rank_id(out, "country", "country_id")
    return ranked.select("seed_no", *PROFILE_FIELDS, "country_id")
