"""Exact search for the vectors with the largest inner product, by the MaxScore method.

Vectors are rounded to integers. Each dimension is a term, and its postings are
the values of all vectors there. In each shard of vectors a term has a score
bound for a given query. The terms with the smallest bounds are non-essential:
taken together they cannot lift a vector over the k-th best score known so far.
Only the essential postings are traversed for all vectors. The other terms are
probed, largest bound first, for the vectors that can still compete.

Queries go in blocks and vectors in shards of bounded size. Each block meets
each shard in a task of its own, which returns the shard's best for each query,
and the shards' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrelay.llm.tables import written
from custrelay.operators.grouped import top_k_per_group

SCALE = 64
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
# Terms are non-essential while their bounds add up to less than this share of
# the k-th best score. Where every vector has a value in every dimension, more
# of them would leave most vectors to probe.
SMALL = 0.25
# Terms probed before vectors that can no longer compete are dropped.
PROBED = 4


# Queries whose essential postings are traversed together.
TOGETHER = 32


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, scores.shape[-1] - k)[..., scores.shape[-1] - k]


def best_in_shard(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of its k best vectors, ties to the smaller id.

    ``queries`` and ``vectors`` have a row each and hold whole numbers; ``own``
    is the id that a query leaves out.
    """
    terms = np.ascontiguousarray(vectors.T)
    ends = np.stack([terms.min(axis=1), terms.max(axis=1)])
    for at in range(0, len(queries), TOGETHER):
        block = queries[at:at + TOGETHER]
        least, most = np.sort(block * ends[:, None], axis=0)  # of each term's part in a score
        order = np.argsort(least - most, axis=1, kind="stable")
        known = np.full(len(block), -np.inf)
        if len(ids) > k:
            some = slice(max(k + 1, len(ids) // 8))
            is_own = ids[some] == own[at:at + TOGETHER, None]
            known = _kth_largest(np.where(is_own, -np.inf, block @ terms[:, some]), k)
        bounds = np.take_along_axis(most - least, order, axis=1)
        tails = np.cumsum(bounds[:, ::-1], axis=1)[:, ::-1]
        spare = np.minimum(known - least.sum(axis=1), SMALL * known)
        n_essential = (tails >= spare[:, None]).sum(axis=1)
        essential = np.zeros(block.shape, bool)
        np.put_along_axis(essential, order, np.arange(block.shape[1]) < n_essential[:, None], axis=1)
        traversed = (block * essential) @ terms
        for i, query in enumerate(block):
            left = order[i, n_essential[i]:]
            rest = np.append(np.cumsum(most[i, left][::-1])[::-1], 0)
            alive = np.flatnonzero((traversed[i] + rest[0] >= known[i]) & (ids != own[at + i]))
            scores = traversed[i, alive]
            for j in range(0, len(left), PROBED):
                part = left[j:j + PROBED]
                scores = scores + query[part] @ terms[part[:, None], alive]
                competing = scores + rest[min(j + PROBED, len(left))] >= known[i]
                alive, scores = alive[competing], scores[competing]
            best = np.lexsort((ids[alive], -scores))[:k]
            yield alive[best], scores[best]


def rounded_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``terms``, ``floor(scale * x)`` of each component.

    Rows without id, and vectors that are null or hold a null or a number that
    is not finite, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("terms"))


def search_largest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_vectors: int = SHARD_VECTORS,
                   block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` largest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and ``terms`` (whole numbers). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    id, and fewer rows where there are fewer vectors. Vectors of another length
    than the query's do not meet it. Of queries with one id the least counts;
    repeated vectors are all found.
    """
    vectors = written(vectors, "vectors")
    queries = written(queries.groupBy("vec_id").agg(F.min("terms").alias("terms")), "queries")
    shards, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, shard_vectors), (queries, block_queries)))

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int, asks: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id", "terms"), F.lit(n)).cast("int")
        return table.select(place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
                            F.size("terms").alias("width"), F.lit(asks).alias("asks"), "vec_id", "terms")

    def search(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        ids = rows["vec_id"].to_numpy()
        terms = rows["terms"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
        found = [(np.zeros(0, np.int64),) * 3]
        if asks.any() and not asks.all():
            for query, (at, scores) in zip(ids[asks], best_in_shard(terms[asks], ids[asks], terms[~asks], ids[~asks], k)):
                found.append((np.full(len(at), query), ids[~asks][at], scores.astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    both = dealt(vectors, "shard", shards, "block", blocks, False).unionByName(
        dealt(queries, "block", blocks, "shard", shards, True))
    best = both.groupBy("shard", "block", "width").applyInArrow(search, "query_id long, vec_id long, score long")
    return top_k_per_group(best, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")
