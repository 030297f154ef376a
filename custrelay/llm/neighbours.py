"""Nearest vectors by inner product, found through multiprobe p-stable hashing.

A hash table has a few random projections, each cut into three cells, so that a
vector's cells name one of a fixed number of buckets. A query looks into its
own bucket and into perturbed ones. How likely a bucket holds a near vector
follows from the normal law that p-stable projections obey, and buckets are
visited in the order of that estimate for each vector to expect there, until the
estimates add up to the recall that is asked for.

Buckets that stand next to each other form parts of bounded size, and a bucket
larger than a part is spread over several. A task loads a part once and lets
the queries that visit it stream by. Scores are exact: they are computed from
the original vectors, and the tables' candidates are merged by them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrelay.llm.tables import written
from custrelay.operators.grouped import top_k_per_group

TABLES = 4
FUNCTIONS = 8
CELLS = 3
# Width of the middle cell, as a share of the projections' standard deviation.
WIDTH = 1.2
# Expected share of the nearest vectors that probing must reach.
RECALL = 0.97
PART_VECTORS = 16_384
# Queries whose k-th neighbour is measured to learn how near neighbours are.
MEASURED = 64
_TOGETHER = 128


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` of all rows with an id and a vector of finite numbers that are not all zero."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0)) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


@lru_cache(maxsize=64)
def _projections(width: int, table: int, functions: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of ``width`` numbers plus one, and the borders of each one's cells."""
    random = np.random.default_rng([width, table])
    directions = random.normal(size=(functions, width + 1))
    shift = (random.random(functions) - 0.5) * WIDTH
    return directions, (np.arange(1, CELLS) - CELLS / 2) * WIDTH - shift[:, None]


def buckets_of(x: np.ndarray, longest: float, table: int, functions: int = FUNCTIONS) -> np.ndarray:
    """Bucket of each row of ``x``.

    Vectors are scaled by the ``longest`` one and get one more number that
    makes all of them equally long, so that the largest inner product belongs
    to the nearest vector.
    """
    directions, borders = _projections(x.shape[1], table, functions)
    x = x / longest
    missing = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
    values = x @ directions[:, :-1].T + missing[:, None] * directions[:, -1]
    cells = (values[:, :, None] >= borders).sum(axis=2)
    return cells @ CELLS ** np.arange(functions)[::-1]


_erf = np.vectorize(math.erf, otypes=[float])


def success_estimates(queries: np.ndarray, near: float, table: int, functions: int = FUNCTIONS) -> np.ndarray:
    """For each query (of length 1) and bucket: the chance that a vector at cosine ``near`` lies there.

    With ``near`` 0 it is the chance of a vector in any direction.
    """
    directions, borders = _projections(queries.shape[1], table, functions)
    mean = near * (queries @ directions[:, :-1].T)
    below = 0.5 + 0.5 * _erf((borders - mean[:, :, None]) / math.sqrt(2 * (1 - near * near)))
    ends = np.zeros((*mean.shape, 1))
    chances = np.diff(np.concatenate([ends, below, ends + 1], axis=2), axis=2)
    out = np.ones((len(queries), 1))
    for j in range(functions):
        out = (out[:, :, None] * chances[:, j, None, :]).reshape(len(queries), -1)
    return out


def probed_buckets(estimates: np.ndarray, shares: np.ndarray, enough: float) -> np.ndarray:
    """Which buckets each query visits until their estimates reach ``enough``.

    ``shares`` has the part of all vectors to expect in each bucket. Both come
    from the projections alone: actual sizes would favour buckets that happen
    to be empty, which have no near vector either.
    """
    order = np.argsort(-estimates / shares, axis=1)
    chances = np.take_along_axis(estimates, order, axis=1)
    probed = np.zeros(estimates.shape, bool)
    np.put_along_axis(probed, order, np.cumsum(chances, axis=1) - chances < enough, axis=1)
    return probed


class Parts:
    """Deals the buckets of one table, in order, to parts of about ``limit`` vectors."""

    def __init__(self, sizes: np.ndarray, limit: int, offset: int):
        self.sizes, self.offset = sizes, offset
        ends = np.cumsum(sizes)
        # where buckets begin and end in the row of all vectors, in units of parts
        self.first = (ends - sizes) // limit
        self.last = np.maximum(self.first, (ends - 1) // limit)
        self.count = int(self.last[-1]) + 1

    def of_vectors(self, buckets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Part of each vector; those of a bucket with several parts are spread by id."""
        return self.offset + self.first[buckets] + ids % (self.last[buckets] - self.first[buckets] + 1)


def _matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    values = batch.column(batch.schema.get_field_index(name))
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def _by_width(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch in runs of vectors with equal length."""
    for batch in batches:
        widths = np.asarray(batch.column(batch.schema.get_field_index("width")))
        for width in np.unique(widths):
            yield batch.filter(pa.array(widths == width))


def _typical_nearness(vectors: DataFrame, queries: DataFrame, longest: float, k: int) -> float:
    """Mean cosine (after scaling) of the k-th nearest vector, measured exactly for a few queries."""
    some = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).collect()
    asked = {}
    for r in some:
        q = np.array(r["x"], float)
        asked.setdefault(len(q), []).append(q / np.linalg.norm(q))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_width(batches):
            x = _matrix(batch)
            if x.shape[1] in asked:
                scores = np.sort(np.stack(asked[x.shape[1]]) @ x.T / longest, axis=1)[:, -k - 1:]
                names = np.repeat(np.arange(len(scores)), scores.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(scores.size, x.shape[1], np.int32)),
                                                  pa.array(names), pa.array(scores.ravel())],
                                                 ["width", "asked", "score"])

    scores = vectors.mapInArrow(best, "width int, asked long, score double")
    kth = top_k_per_group(scores, ["width", "asked"], [F.desc("score")], k + 1).groupBy("width", "asked").agg(F.min("score").alias("s"))
    return min(0.99, max(0.01, kth.agg(F.avg("s")).first()[0] or 0.01))


def search_nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, tables: int = TABLES,
                   functions: int = FUNCTIONS, part_vectors: int = PART_VECTORS) -> DataFrame:
    """The ``k`` largest inner products found for each query among all vectors but its own.

    Both tables have ``vec_id`` and ``x``, see ``usable_vectors``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    id, and fewer rows where fewer vectors are found. Vectors of another length
    than the query's do not meet it. A repeated id counts once, with its best
    score. Of equal vectors only the ``k + 1`` smallest ids are indexed, since no
    others can be among the results, and equal queries are searched once.
    """
    width = F.size("x").alias("width")
    same = top_k_per_group(vectors.select("vec_id", "x", width).distinct(), ["x"], [F.asc("vec_id")], k + 1)
    vectors = written(same.drop("rank"), "vectors")
    asking = written(queries.select("vec_id", "x").distinct(), "queries")
    searched = written(asking.groupBy("x").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "x", width), "searched")
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    longest = vectors.agg(F.max(length)).first()[0] or 1.0
    near = _typical_nearness(vectors, searched, longest, k)
    enough = 1 - (1 - recall) ** (1 / tables)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_width(batches):
            x = _matrix(batch)
            found = np.concatenate([buckets_of(x, longest, t, functions) for t in range(tables)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(tables), len(x))), pa.array(found)], ["tab", "bucket"])

    # at most CELLS ** functions buckets a table, whatever the number of vectors
    sizes = np.zeros((tables, CELLS ** functions), np.int64)
    for r in vectors.mapInArrow(hashed, "tab long, bucket long").groupBy("tab", "bucket").count().collect():
        sizes[r["tab"], r["bucket"]] = r["count"]
    parts = []
    for size in sizes:
        parts.append(Parts(size, part_vectors, sum(p.count for p in parts)))

    columns = ["part", "asks", "width", "bucket", "vec_id", "x", "visits"]
    schema = "part long, asks boolean, width int, bucket int, vec_id long, x " \
        + vectors.schema["x"].dataType.simpleString() + ", visits binary"

    def rows(batch: pa.RecordBatch, row: np.ndarray, part: np.ndarray, bucket: np.ndarray, visits) -> pa.RecordBatch:
        kept = batch.select(["width", "vec_id", "x"]).take(pa.array(row))
        return pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(np.full(len(row), visits is not None)), kept.column(0),
             pa.array(bucket.astype(np.int32)), kept.column(1), kept.column(2),
             pa.nulls(len(row), pa.binary()) if visits is None else pa.array(visits, pa.binary())], columns)

    def deal_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_width(batches):
            x, ids = _matrix(batch), np.asarray(batch.column(batch.schema.get_field_index("vec_id")))
            for t in range(tables):
                bucket = buckets_of(x, longest, t, functions)
                yield rows(batch, np.arange(len(x)), parts[t].of_vectors(bucket, ids), bucket, None)

    def deal_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _by_width(batches):
            for at in range(0, whole.num_rows, _TOGETHER):
                batch = whole.slice(at, _TOGETHER)
                x = _matrix(batch)
                x /= np.sqrt((x * x).sum(axis=1))[:, None]
                for t, deal in enumerate(parts):
                    shares = success_estimates(x[:1], 0.0, t, functions)
                    probed = probed_buckets(success_estimates(x, near, t, functions), shares, enough)
                    for part in range(deal.count):
                        inside = np.flatnonzero((deal.first <= part) & (part <= deal.last) & (deal.sizes > 0))
                        visited = probed[:, inside]
                        row = np.flatnonzero(visited.any(axis=1))
                        if len(row):
                            visits = [v.tobytes() for v in np.packbits(visited[row], axis=1)]
                            yield rows(batch, row, np.full(len(row), deal.offset + part),
                                       np.full(len(row), inside[0]), visits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, index = None, [], None
        for batch in batches:
            keys = [np.asarray(batch.column(i)) for i in (0, 2)] + [batch.column(1).to_numpy(zero_copy_only=False)]
            borders = np.flatnonzero(np.any([np.diff(key.astype(np.int64), prepend=-1) != 0 for key in keys], axis=0))
            for a, b in zip(borders, [*borders[1:], batch.num_rows]):
                if (keys[0][a], keys[1][a]) != part:
                    part, waiting, index = (keys[0][a], keys[1][a]), [], None
                run = batch.slice(a, b - a)
                if not keys[2][a]:
                    waiting.append(run)
                elif waiting:
                    if index is None:
                        held = pa.Table.from_batches(waiting).sort_by("bucket").combine_chunks().to_batches()[0]
                        index = _matrix(held), np.asarray(held.column(4)), np.asarray(held.column(3))
                    yield _best_of_part(run, *index, parts, k + 1)

    both = vectors.mapInArrow(deal_vectors, schema).unionByName(searched.mapInArrow(deal_queries, schema))
    together = both.repartition("part").sortWithinPartitions("part", "width", "asks")
    found = together.mapInArrow(search, "searched long, vec_id long, score double")
    best = top_k_per_group(found.groupBy("searched", "vec_id").agg(F.max("score").alias("score")),
                           ["searched"], [F.desc("score"), F.asc("vec_id")], k + 1).drop("rank")
    members = asking.join(searched.select("x", F.col("vec_id").alias("searched")), "x").select(
        F.col("vec_id").alias("query_id"), "searched")
    others = members.join(best, "searched").filter("query_id <> vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top_k_per_group(others, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def _best_of_part(run: pa.RecordBatch, x: np.ndarray, ids: np.ndarray, buckets: np.ndarray,
                  parts: list[Parts], k: int) -> pa.RecordBatch:
    """The ``k`` best vectors of a part for each query, among those in the buckets that it visits."""
    part = run.column(0)[0].as_py()
    deal = next(p for p in reversed(parts) if p.offset <= part)
    inside = np.flatnonzero((deal.first <= part - deal.offset) & (part - deal.offset <= deal.last) & (deal.sizes > 0))
    place = np.searchsorted(inside, buckets)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for query, asked, visits in zip(_matrix(run), np.asarray(run.column(4)), run.column(6)):
        visited = np.unpackbits(np.frombuffer(visits.as_py(), np.uint8), count=len(inside)).astype(bool)
        at = np.flatnonzero(visited[place])
        if len(at) > k:
            rough = x[at] @ query
            kth = np.partition(rough, len(at) - k)[len(at) - k]
            at = at[rough >= kth - 1e-9 * max(1.0, abs(kth))]
        # sums along rows round alike wherever a vector stands, so that equal vectors tie
        scores = (x[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), asked), ids[at[best]], scores[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                      ["searched", "vec_id", "score"])
