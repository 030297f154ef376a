"""Exact similarity join of texts in the metric space of Jaccard distance.

A text is the set of its word shingles, and two texts link when their sets
share enough. Texts with equal sets are one point. The join has two parts.

**Regions.** Nearly all texts share nothing, so their distance is 1 and no
pivot could tell them apart. Sets are therefore cut into parts by the hashes of
their shingles. Two linked sets differ in few shingles, hence in few parts, so
they have a part in common among the first few of each (see ``part_keys``).
Points that share a part belong to one region, and so do chains of them. The more
texts there are, the more of them share a part by chance, until chains tie most
texts together. Large regions are therefore thinned out first: a point with too
many shingles that no other point has cannot link, and without such points the
chains break.

**Pivots.** Inside a region, pivots divide the points into Voronoi cells. By the
triangle inequality a point links only into cells whose pivot is hardly farther
from it than its own, and it is copied into those. Cells are joined in the same
way until they are small. A crowd of near copies cannot be divided: there,
points that are linked already need no comparison with each other, and only the
others serve as pivots against all.

A region that fits into a task is joined there. Larger ones take the same steps
as Spark jobs: their points are dealt into slices, each slice meets all pivots,
and cells that fit go back to single tasks. No task holds more than the pivots
and the points at hand.

Everything is exact but for collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrelay.llm import textarrays as ta
from custrelay.llm.tables import maybe_in, written
from custrelay.operators.components import connected_components

WORDS = 5
PERCENT = 80
PIVOTS = 8
# Cells of so many points are joined directly.
FEW = 24
# Shingles of a region that one task joins; each takes about 50 bytes there.
TASK_SHINGLES = 1 << 23
# Shingles of a region above which points that cannot link are taken out first.
CROWD_SHINGLES = 1 << 18
# Most pivots that a large region is compared with at a time.
MOST_PIVOTS = 2048


def shingle_sets(texts: ta.Texts, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, one without words none.

    A-Z count as a-z.
    """
    data = ta.LOWER[texts.data]
    starts, ends, firsts = ta.spans(~ta.SPACE[data], texts.offsets)
    hashes = ta.span_hashes(data, starts, ends)
    shingles, owner = ta.windows(hashes, firsts, words)
    borders = np.searchsorted(owner, np.arange(len(texts) + 1))
    sets = [np.unique(shingles[a:b]) for a, b in zip(borders, borders[1:])]
    for i in np.flatnonzero((np.diff(firsts) > 0) & (np.diff(firsts) < words)):
        run = hashes[firsts[i]:firsts[i + 1]]
        sets[i] = ta.windows(run, np.array([0, len(run)]), len(run))[0]
    return sets


def set_signature(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    total = np.sum(ta.mix(shingles ^ np.uint64(0xA0761D6478BD642F))) + np.uint64(len(shingles))
    return int(ta.mix(np.array([total]))[0].view(np.int64))


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets that link have one in common.

    For sets of similar size the range of hashes is cut into the same parts.
    Let two linked sets differ in at most ``d`` shingles. Then they differ in at
    most ``d`` parts. Order all parts that are not empty by size and content: if
    the sets have an equal part, their first equal one is among the first
    ``d + 1`` of each. If they have none, each has at most ``d`` parts at all,
    and such sets, which are very rare, have a key of their own.
    """
    n, keys = len(shingles), []
    largest = 100 * n // percent  # shingles of a set that links
    for c in range(n.bit_length(), largest.bit_length() + 1):  # by the size of the larger set
        partner = min(largest, (1 << c) - 1)
        differ = (100 - percent) * (n + partner) // (100 + percent)
        if not differ:
            continue
        part = ((shingles >> np.uint64(32)) * np.uint64(max(4, (1 << c) // 4))) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(1 << 40)))
        content = np.add.reduceat(ta.mix(shingles + np.uint64(c)), starts)
        sizes = np.diff(starts, append=n)
        first = np.lexsort((content, -sizes))[:differ + 1]
        keys.append(ta.mix(content[first] + np.uint64(c)))
        if len(starts) <= differ:
            keys.append(ta.mix(np.array([c], np.uint64)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def divides(largest, copies, points):
    """Whether cells are worth their copies: the size of the largest, of all together, and of the whole."""
    return (largest < 0.7 * points) & (copies < 1.5 * points)


class Region:
    """The points of one region and which of them are linked so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.reach = 1 - percent / 100 + 1e-9
        self.sizes = np.array([len(s) for s in sets])
        self.universe, flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(flat, np.cumsum(self.sizes)[:-1])
        self.component = np.arange(len(sets))

    def compare(self, pivot: int, points: np.ndarray, flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Distances of the points from a pivot; those that link join its component."""
        marks = np.zeros(len(self.universe), np.int64)
        marks[self.sets[pivot]] = 1
        shared = np.add.reduceat(marks[flat], begins)
        union = self.sizes[points] + self.sizes[pivot] - shared
        joined = np.unique(self.component[points[100 * shared >= self.percent * union]])
        if np.any(joined != self.component[pivot]):
            joined = np.append(joined, self.component[pivot])
            self.component[np.isin(self.component, joined)] = joined.min()
        return 1 - shared / union

    def _flat(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate([self.sets[i] for i in points]), np.cumsum(self.sizes[points]) - self.sizes[points]

    def join(self, points: np.ndarray) -> None:
        """Link all pairs of ``points`` that are near enough."""
        if len(points) < 2:
            return
        flat, begins = self._flat(points)
        if len(points) > FEW:
            pivots = points[:: len(points) // PIVOTS][:PIVOTS]
            far = np.stack([self.compare(p, points, flat, begins) for p in pivots])
            cells = far <= far.min(axis=0) + 2 * self.reach
            if divides(cells.sum(axis=1).max(), cells.sum(), len(points)):
                for cell in cells:
                    self.join(points[cell])
                return
        self._join_rest(points, flat, begins)

    def _join_rest(self, points: np.ndarray, flat: np.ndarray, begins: np.ndarray) -> None:
        """Link all pairs of ``points`` that no pivot can tell apart.

        Sets that link share one of their rarest shingles: so many of each that
        the others are too few for a link. Only points that do are compared.
        The largest component needs no comparisons of its own, since each pair
        across components has an end outside of it.
        """
        sizes = self.sizes[points]
        rarest = sizes - -(-self.percent * sizes // 100) + 1
        owner = np.repeat(np.arange(len(points)), sizes)
        order = np.lexsort((flat, np.bincount(flat)[flat], owner))
        chosen = order[np.arange(len(flat)) - np.repeat(begins, sizes) < np.repeat(rarest, sizes)]
        shingles, ends = flat[chosen], np.cumsum(rarest)
        by_shingle = np.argsort(shingles, kind="stable")
        holders, found = owner[chosen][by_shingle], shingles[by_shingle]
        first, last = np.searchsorted(found, shingles, "left"), np.searchsorted(found, shingles, "right")
        names, counts = np.unique(self.component[points], return_counts=True)
        for i in np.flatnonzero(self.component[points] != names[counts.argmax()]):
            own = np.arange(ends[i] - rarest[i], ends[i])
            own = own[last[own] - first[own] > 1]
            if len(own):
                others = points[np.unique(np.concatenate([holders[a:b] for a, b in zip(first[own], last[own])]))]
                others = others[self.component[others] != self.component[points[i]]]
                if len(others):
                    self.compare(points[i], others, *self._flat(others))


def _join_regions(words: int, percent: int):
    """Joins regions whose rows follow each other: ``region, node, text`` to ``node, component``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, nodes, sets = None, [], []

        def joined() -> pa.RecordBatch:
            points = Region(sets, percent)
            points.join(np.arange(len(sets)))
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(np.array(nodes)[points.component])],
                                              ["node", "component"])

        for texts in ta.slices(batches):
            rows = zip(texts.rows.column(0).to_pylist(), texts.rows.column(1).to_pylist(), shingle_sets(texts, words))
            for place, node, shingles in rows:
                if not len(shingles) or set_signature(shingles) != node:
                    continue  # another row with the same id
                if place != region:
                    if len(nodes) > 1:
                        yield joined()
                    region, nodes, sets = place, [], []
                if not nodes or nodes[-1] != node:
                    nodes.append(node)
                    sets.append(shingles)
        if len(nodes) > 1:
            yield joined()

    return run


def _join_small(cells: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` for the points of cells (``cell, node, text``) that each fit into a task."""
    return cells.select("cell", "node", "text").repartition("cell").sortWithinPartitions("cell", "node") \
        .mapInArrow(_join_regions(words, percent), "node long, component long")


class Pivots:
    """Points that all others of their cell are compared with."""

    def __init__(self, nodes: list[int], sets: list[np.ndarray], percent: int):
        self.nodes, self.percent = np.array(nodes), percent
        self.universe = np.unique(np.concatenate(sets))
        self.sets = [np.searchsorted(self.universe, s) for s in sets]

    def compare(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each point and pivot: whether they link, and whether the point belongs into the pivot's cell."""
        sizes, flat = np.array([len(s) for s in sets]), np.concatenate(sets)
        at = np.searchsorted(self.universe, flat)
        at[self.universe[np.minimum(at, len(self.universe) - 1)] != flat] = len(self.universe)
        begins, linked, far = np.cumsum(sizes) - sizes, [], []
        for pivot in self.sets:
            marks = np.zeros(len(self.universe) + 1, np.int64)
            marks[pivot] = 1
            shared = np.add.reduceat(marks[at], begins)
            union = sizes + len(pivot) - shared
            linked.append(100 * shared >= self.percent * union)
            far.append(1 - shared / union)
        far = np.stack(far, axis=1)
        return np.stack(linked, axis=1), far <= far.min(axis=1, keepdims=True) + 2 * (1 - self.percent / 100 + 1e-9)


_COMPARED = "cell long, node long, n_shingles long, text string, linked array<long>, near array<long>"


def _compare_with_pivots(words: int, percent: int):
    """Compares slices of cells, whose pivots come first, with these; rows as ``_COMPARED`` says."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, found, pivots, last = None, {}, None, None
        for texts in ta.slices(batches):
            cells, slices, chosen, nodes = (texts.rows.column(i).to_pylist() for i in range(4))
            sets = shingle_sets(texts, words)
            valid = [i for i, s in enumerate(sets) if len(s) and set_signature(s) == nodes[i]]
            for (cell, part, pivot), rows in groupby(valid, lambda i: (cells[i], slices[i], chosen[i])):
                if (cell, part) != place:
                    place, found, pivots, last = (cell, part), {}, None, None
                if pivot:
                    found |= {nodes[i]: sets[i] for i in rows}
                    continue
                pivots = pivots or Pivots(list(found), list(found.values()), percent)
                once = []
                for i in rows:
                    if nodes[i] != last:
                        once.append(i)
                        last = nodes[i]
                if once:
                    lists = [pa.array([pivots.nodes[m] for m in marks], pa.list_(pa.int64()))
                             for marks in pivots.compare([sets[i] for i in once])]
                    points = texts.rows.select(["cell", "node", "n_shingles", "text"]).take(pa.array(once))
                    yield pa.RecordBatch.from_arrays([*points.columns, *lists], [*points.schema.names, "linked", "near"])

    return run


def _join_large(cells: DataFrame, words: int, percent: int, task_shingles: int) -> DataFrame:
    """``node, component`` for linked points of cells (``cell, node, n_shingles, text``) of any size.

    Each round compares every point of a cell with some pivots. Then the cell is
    divided, if its points lie far enough apart. Otherwise it stays as it is
    until all points outside its largest component have been pivots.
    """
    cells = written(cells, "large-cells")
    waiting, spent, links, pivots = cells.select("cell", "node").distinct(), None, None, PIVOTS
    while True:
        order = Window.partitionBy("cell").orderBy(F.xxhash64("node"), "node")
        chosen = written(waiting.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= pivots)
                         .select("cell", "node", F.lit(True).alias("pivot")), "pivots")
        if chosen.isEmpty():
            return links
        spent = chosen if spent is None else spent.unionByName(chosen)
        slices = written(cells.join(chosen.select("cell").distinct(), "cell", "left_semi").groupBy("cell").agg(
            F.ceil(F.sum("n_shingles") / task_shingles).alias("slices")), "slices")
        own = F.struct(F.pmod(F.xxhash64("node"), "slices").alias("slice"), F.lit(False).alias("pivot"))
        everywhere = F.transform(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1),
                                 lambda s: F.struct(s.alias("slice"), F.lit(True).alias("pivot")))
        dealt = cells.join(slices, "cell").join(chosen, ["cell", "node"], "left").select(
            "cell", "node", "n_shingles", "text",
            F.explode(F.when(F.col("pivot"), F.concat(F.array(own), everywhere)).otherwise(F.array(own))).alias("place"))
        compared = written(
            dealt.select("cell", "place.slice", "place.pivot", "node", "n_shingles", "text").repartition("cell", "slice")
            .sortWithinPartitions("cell", "slice", F.desc("pivot"), "node")
            .mapInArrow(_compare_with_pivots(words, percent), _COMPARED), "compared")

        sizes = compared.select("cell", F.explode("near").alias("pivot")).groupBy("cell", "pivot").agg(F.count(F.lit(1)).alias("n")) \
            .groupBy("cell").agg(F.max("n").alias("largest"), F.sum("n").alias("copies"))
        divided = written(compared.groupBy("cell").agg(F.count(F.lit(1)).alias("points")).join(sizes, "cell").select(
            "cell", divides(F.col("largest"), F.col("copies"), F.col("points")).alias("divided")), "divided-cells")
        inner = F.transform("near", lambda p: F.xxhash64("cell", p))
        cells = compared.join(divided, "cell").select(
            F.explode(F.when(F.col("divided"), inner).otherwise(F.array("cell"))).alias("cell"), "node", "n_shingles", "text")
        fits = written(cells.groupBy("cell").agg((F.sum("n_shingles") <= task_shingles).alias("fits")), "cell-sizes")

        pairs = compared.select("node", F.explode("linked").alias("component")).unionByName(
            _join_small(cells.join(fits.filter("fits"), "cell", "left_semi"), words, percent))
        pairs = pairs if links is None else pairs.unionByName(links)
        links = written(connected_components(pairs.select(F.col("node").alias("src"), F.col("component").alias("dst"))), "links")
        cells = cells.join(fits.filter("NOT fits"), "cell", "left_semi")
        known = written(cells.select("cell", "node").join(links, "node", "left").select(
            "cell", "node", F.coalesce("component", "node").alias("component")), "known-links")
        main = known.groupBy("cell", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("cell").agg(
            F.max_by("component", F.struct("n", "component")).alias("main"))
        waiting = known.join(main, "cell").filter("component <> main").join(spent, ["cell", "node"], "left_anti").select("cell", "node")
        pivots = min(4 * pivots, MOST_PIVOTS)


def _tied(points: DataFrame) -> DataFrame:
    """``doc_id, node, n_shingles, cell`` of the points that share parts; a cell is a region."""
    # every point of a part is tied to the smallest one there
    parts = points.select("node", F.explode("parts").alias("part"))
    hubs = written(parts.groupBy("part").agg(F.min("node").alias("hub"), F.max("node").alias("_last"))
                   .filter("hub < _last").drop("_last"), "shared-parts")
    ties = parts.join(hubs, "part").filter("node <> hub").select(F.col("hub").alias("src"), F.col("node").alias("dst")).distinct()
    return written(connected_components(ties).join(points.select("node", "doc_id", "n_shingles"), "node")
                   .select("doc_id", "node", "n_shingles", F.col("component").alias("cell")), "regions")


def _without_strangers(rows: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``members`` (``doc_id, node, n_shingles``) without points that can link to no other member.

    Of the shingles of a point that links, at most ``100 - percent`` percent are
    missing in its partner. A point with more shingles that no other member has
    is a stranger. Half of all shingles, the same ones for every text, are
    enough to tell: those that a point has alone among them are a lower bound.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in ta.slices(batches):
            sets = [s for s in shingle_sets(texts, words) if len(s)]
            halves = [s[s & np.uint64(1) == 0] for s in sets]
            if halves:
                nodes = np.repeat(np.array([set_signature(s) for s in sets]), [len(h) for h in halves])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(halves).view(np.int64))],
                                                 ["node", "shingle"])

    alone = maybe_in(rows, "doc_id", members).mapInArrow(run, "node long, shingle long").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("_last")).filter("node = _last").groupBy("node").agg(
        F.count(F.lit(1)).alias("alone"))
    strangers = members.join(alone, "node").filter(100 * F.col("alone") > (100 - percent) * F.col("n_shingles"))
    return members.join(strangers.select("node"), "node", "left_anti")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                   task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two rows link if the shared shingles of ``words`` words are at least
    ``percent`` percent of all shingles of both. ``component_id`` is the
    smallest id that links lead to. Rows without words have no shingles and are
    a group of their own. Rows with a null id link only to rows with an equal
    set of shingles. Regions of more than ``task_shingles`` shingles are joined
    by many tasks; the result is the same.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in ta.slices(batches):
            sets = shingle_sets(texts, words)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_signature(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([part_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "parts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(rows.mapInArrow(describe, "doc_id long, n_shingles long, node long, parts array<long>"), "shingle-sets")
    points = written(described.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parts").alias("parts")), "points")

    known = points.filter("doc_id IS NOT NULL")
    regions = _tied(known)
    crowds = written(regions.groupBy("cell").agg(F.sum("n_shingles").alias("n"))
                     .filter(F.col("n") > min(CROWD_SHINGLES, task_shingles)).select("cell"), "crowds")
    if not crowds.isEmpty():
        members = regions.join(crowds, "cell", "left_semi").select("doc_id", "node", "n_shingles")
        stay = written(_without_strangers(rows, members, words, percent).select("node"), "crowd-members")
        regions = regions.join(crowds, "cell", "left_anti").unionByName(_tied(known.join(stay, "node", "left_semi")))
    large = written(regions.groupBy("cell").agg(F.sum("n_shingles").alias("n")).filter(F.col("n") > task_shingles)
                    .select("cell"), "large-regions")

    def with_texts(members: DataFrame) -> DataFrame:
        return maybe_in(rows, "doc_id", members).join(members, "doc_id").select("cell", "node", "n_shingles", "text")

    linked = written(_join_small(with_texts(regions.join(large, "cell", "left_anti")), words, percent), "linked-points")
    if not large.isEmpty():
        linked = linked.unionByName(_join_large(with_texts(regions.join(large, "cell", "left_semi")), words, percent, task_shingles))
    smallest = points.select("node", "doc_id").join(linked, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = written(linked.join(smallest, "component").select("node", "component_id"), "groups")
    alone = points.select("node", F.col("doc_id").alias("_first"))
    return described.drop("parts").join(alone, "node", "left").join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "_first", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without near copies: of each group one row stays, with the smallest id that is not null.

    Rows are told apart by id and text together, so an id that is repeated with
    another text loses only the copy. Of rows that agree in both, one stays,
    also if they have no words or no id.
    """
    key = F.xxhash64("doc_id", "text")
    groups = similar_groups(docs.select(key.alias("doc_id"), "text"), words, percent)
    members = written(groups.groupBy(F.col("doc_id").alias("_key")).agg(
        F.first("component_id").alias("component"), F.count(F.lit(1)).alias("rows")), "group-members")
    ids = docs.groupBy(key.alias("_key")).agg(F.first("doc_id").alias("doc_id"))
    stay = members.join(ids, "_key").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).getField("_key").alias("_key"))
    copies = written(members.join(stay, "_key", "left_anti").select("_key"), "near-copies")
    repeated = written(members.filter("rows > 1").join(copies, "_key", "left_anti").select("_key"), "repeated-rows")
    kept = docs.withColumn("_key", key).join(copies, "_key", "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
        kept = kept.join(repeated, "_key", "left_anti").unionByName(once)
    return kept.select(*docs.columns)
