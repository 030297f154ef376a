"""Mixing sources to target weights by repeating or thinning out their documents.

Only DataFrame expressions run here. The words of each source are added up, and
a source's target follows from the weights. The ratio of the two is its
repetition rate. Every document is taken as many times as the whole part of its
source's rate says, and once more with a probability equal to the fraction. A
hash of the document and a seed throws that coin, so reruns agree and no two
documents need to meet. For each source several seeds are tried at once, and
the one whose coins come nearest to the target decides.
In a source of only a few documents, the chance of a further copy may therefore
differ from the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.llm.tables import written
from custrelay.operators.grouped import dense_rank_distinct

WEIGHTS = (5, 2, 1)
# Words of the mix as a share of all words, and the most that a source may be repeated.
SHARE = 1.5
MOST = 2.0
# Seeds tried for each source.
DRAWS = 64


def word_count(text: str | Column) -> Column:
    """Number of runs without spaces, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _ticket(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _one_more(draw: Column) -> Column:
    """Whether a document is taken once more: true with a probability of the rate's fraction."""
    uniform = F.shiftrightunsigned(F.xxhash64("ticket", draw), 11).cast("double") / float(1 << 53)
    return uniform < F.col("rate") - F.floor("rate")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with a ``weight`` each: the given ones in turn, by code point, the null source last.

    ``sources`` holds each source once.
    """
    named = dense_rank_distinct(sources.filter("source IS NOT NULL"), "source", "place")
    unnamed = sources.filter("source IS NULL").withColumn("place", F.lit(named.count() + 1))
    table = F.array(*(F.lit(float(w)) for w in weights))
    return named.unionByName(unnamed).withColumn(
        "weight", F.get(table, ((F.col("place") - 1) % len(weights)).cast("int"))).drop("place")


def with_targets(sources: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with the ``target`` words of each.

    All targets add up to ``share`` times all words and follow the weights. A
    target stops at ``most`` times its source's words; what it leaves goes to
    the others by weight, until none is above. Sources without weight get none.
    """
    limit = F.col("source_size") * F.lit(float(most))
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, F.lit(False)
    while True:
        # the level is what one unit of weight gets; it only rises, and full sources stay full
        filled, open_weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        rising = (wanted - (filled or 0)) / open_weight
        if rising <= level:
            break
        level = rising
        full = F.col("weight") * F.lit(level) >= limit
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def with_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and how many ``copies`` the mix takes.

    One row for each row of ``docs``; repeated rows are taken alike. A null
    text has size 0, and a null source is a source of its own.
    """
    sizes = _sizes(docs, seed)
    return _copies(sizes, _rates(sizes, weights, share, most)).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return written(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               word_count("text").alias("size"), _ticket(seed).alias("ticket")), "document-sizes")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    rates = rates.withColumnRenamed("source", "_source")
    return rows.join(rates, F.col("source").cast("string").eqNullSafe(F.col("_source"))).drop("_source")


def _rates(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target, rate`` and the ``draw`` whose coins come nearest to the target."""
    totals = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = with_targets(written(cyclic_weights(totals, weights), "source-weights"), share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = written(targets.select("source", "source_size", "target", rate.alias("rate")), "source-rates")
    taken = _with_rates(sizes, rates.select("source", "rate")).groupBy("source").agg(
        F.first("rate").alias("_rate"), F.sum("size").alias("_size"),
        *(F.sum(F.when(_one_more(F.lit(k)), F.col("size")).otherwise(0)).alias(f"_{k}") for k in range(DRAWS)))
    wanted = F.col("_size") * (F.col("_rate") - F.floor("_rate"))
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"_{k}") - wanted), F.lit(k).alias("draw")) for k in range(DRAWS))))
    return written(_with_rates(taken.select("source", best["draw"].alias("draw")), rates)
                   .select("source", "source_size", "target", "rate", "draw"), "source-draws")


def _copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    return _with_rates(rows, rates).withColumn(
        "copies", (F.floor("rate") + _one_more(F.col("draw")).cast("int")).cast("int"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  most: float = MOST, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, each as often as it is taken."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "source", _ticket(seed).alias("ticket"))
    return _copies(rows, _rates(_sizes(docs, seed), weights, share, most)) \
        .select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("doc.*")
