"""Importance resampling: choose the documents that resemble labelled good text.

Two generative models over hashed n-grams are compared: one of the target text
(documents labelled good) and one of the raw text (all documents). A
document's log importance weight is the log ratio of the two for its n-grams.
Adding independent Gumbel noise to the log weights and taking the k largest
sums draws k documents without replacement, in proportion to their weights.

N-grams are single tokens and pairs of neighbours, where a token is a run of
letters and digits or a run of punctuation. A token that follows itself counts
as one and the same pair whatever the token is, so that stuttering text is
recognised although its words are new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.llm import textarrays as ta
from custrelay.llm.tables import returning_memory
from custrelay.session import cut_lineage

BUCKETS = 10_000
# Most labelled rows that the target model and the sample size are fitted on.
MAX_LABELLED = 20_000
# Pseudo-counts that pull the target model towards the raw one, per bucket.
PRIOR = 20
# A good text that is lost counts as much as this many bad ones let in.
LOSS = 5.0
# Factor on log weights: a larger one makes the draw less random.
SHARPNESS = 4.0

_KIND = np.full(256, 2, np.uint8)
_KIND[ta.SPACE] = 0
_KIND[[*range(0x80, 0x100), ord("_"), *range(ord("0"), ord("9") + 1),
       *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1


def hashed_ngrams(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token and pair of tokens, and the text that each lies in."""
    kind = _KIND[texts.data]
    found = [ta.spans(kind == k, texts.offsets)[:2] for k in (1, 2)]
    starts, ends = (np.concatenate([f[i] for f in found]) for i in range(2))
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    hashes = ta.span_hashes(texts.data, starts, ends)
    firsts = np.searchsorted(starts, texts.offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    inside = owner[1:] == owner[:-1]
    pairs = np.where(hashes[1:] == hashes[:-1], np.uint64(1), ta.mix(hashes[:-1] * np.uint64(3) + hashes[1:]))[inside]
    return ((np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([owner, owner[1:][inside]]))


def labelled_sample(labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """At most ``most`` labelled ids and whether each is good; an id labelled both ways is not.

    ``target`` is true for half of the good ones, from which the target model
    is made. The others show how good text weighs that the model has not seen.
    """
    return labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg((F.min("quality") == 1).alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) \
        .withColumn("target", F.col("good") & (F.xxhash64("doc_id", F.lit("half")) % 2 == 0))


def fit_log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Log ratio of target and raw probability for each bucket; all documents count as raw text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for texts in ta.slices(batches):
            buckets, owner = hashed_ngrams(texts)
            chosen = texts.rows.column(0).fill_null(False).to_numpy(zero_copy_only=False)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[chosen[owner]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)],
                                         ["bucket", "raw", "target"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id", "left")
    counts = rows.select("target", "text").mapInArrow(returning_memory(run), "bucket long, raw long, target long") \
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    raw[counts.bucket] += counts.raw
    target[counts.bucket] = counts.target
    raw /= raw.sum()
    prior = PRIOR * BUCKETS
    return np.log((target + prior * raw) / (target.sum() + prior)) - np.log(raw)


def log_weight(text: str | Column, ratios: np.ndarray) -> Column:
    """Log importance weight of a text: the sum over its n-grams over the root of their number.

    Plain sums would let a long text's small deviations outweigh a short text's
    large ones. A null text or one without tokens has weight 0.
    """
    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for texts in ta.of_column(column):
            buckets, owner = hashed_ngrams(texts)
            n = np.bincount(owner, minlength=len(texts))
            out.append(np.bincount(owner, ratios[buckets], len(texts)) / np.sqrt(np.maximum(n, 1)))
        return pa.array(np.concatenate(out))

    return weigh(text)


def gumbel_key(weight: str | Column, seed: int = 0) -> Column:
    """``SHARPNESS * weight`` plus Gumbel noise that only the id and the seed decide."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    return F.lit(SHARPNESS) * F.col(weight) - F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """Exact k-th largest value of a column of numbers, from counts in ever narrower intervals."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        inside = rows.filter(F.col(column).between(low, high))
        width = (high - low) / 1000
        if low + width <= low or inside.limit(few + 1).count() <= few:
            values = [r[0] for r in inside.select(column).orderBy(F.desc(column)).limit(few).collect()]
            return values[min(k, len(values)) - 1]
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        counts = inside.groupBy(step.alias("step")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for r in sorted(counts, key=lambda r: -r["step"]):
            if r["n"] >= k:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]


def _good_from(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on labelled rows are mostly good: least loss by the shares of both kinds."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = LOSS * np.concatenate([[0], np.cumsum(good)]) / good.sum()
    let_in = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    best = np.flatnonzero(lost + let_in == (lost + let_in).min())
    cut = best[len(best) // 2]
    return -np.inf if cut == 0 else np.inf if cut == len(weights) else (weights[cut - 1] + weights[cut]) / 2


def fit_selection(docs: DataFrame, labels: DataFrame, sample_size: int | None = None,
                  seed: int = 0) -> tuple[np.ndarray, float]:
    """The log ratios, and the least key among the documents drawn.

    ``sample_size`` is the number of documents to draw. By default it is the
    number of documents that weigh as much as labelled good ones do. Documents
    that tie with the last one drawn (repeated rows) are drawn too. Without
    labelled rows of both kinds every document is drawn.
    """
    sample = cut_lineage(labelled_sample(labels))
    ratios = fit_log_ratios(docs, sample)
    weights = cut_lineage(docs.select("doc_id", log_weight("text", ratios).alias("weight")))
    if sample_size is None:
        # one row for each id of the sample, also where documents repeat ids
        known = weights.join(F.broadcast(sample.filter("NOT target")), "doc_id").groupBy("doc_id", "good").agg(
            F.min("weight").alias("weight")).toPandas()
        start = _good_from(known.weight.to_numpy(), known.good.to_numpy(bool))
        sample_size = weights.filter(F.col("weight") >= float(start)).count()
    if sample_size >= weights.count():
        return ratios, -np.inf
    return ratios, kth_largest(weights.select(gumbel_key("weight", seed).alias("key")), "key", sample_size) \
        if sample_size else np.inf


def resample_documents(docs: DataFrame, labels: DataFrame, sample_size: int | None = None,
                       seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with ``log_weight``, ``sample_key`` and ``kept``, whether the draw takes them.

    A column of ``docs`` with one of these names is replaced. Rows with equal
    id and text share one outcome; a null id is an id like any other.
    """
    ratios, least = fit_selection(docs, labels, sample_size, seed)
    return docs.withColumn("log_weight", log_weight("text", ratios)) \
        .withColumn("sample_key", gumbel_key("log_weight", seed)) \
        .withColumn("kept", F.col("sample_key") >= F.lit(float(least)))


def drawn_documents(docs: DataFrame, labels: DataFrame, sample_size: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that ``resample_documents`` keeps, with their own columns."""
    ratios, least = fit_selection(docs, labels, sample_size, seed)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", log_weight("text", ratios).alias("weight"))
    return rows.filter(gumbel_key("weight", seed) >= F.lit(float(least))).select("doc.*")
