"""Groups spelling variants: words that differ by one letter, and the common form each belongs to.

Near words are found in a trie that is kept as a table of edges. A search state
says how far a word has been read, at which node, and whether an edit was made.
All states move down one level at a time, by a join with the edges that leave
their nodes. A state whose word is read to its end, with one edit, at a node
that ends another word, has found a neighbour.

Close to the root a node has many edges, which would let the states multiply.
The trie therefore holds each word twice, forwards and backwards, and an edit is
only made in the second half of what is read. Of the edits, only replacements by
a later letter and insertions are followed: they find every pair of near words
from one of the two, and the pair is turned around afterwards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.llm import textarrays
from custrelay.llm.tables import WorkTables, written
from custrelay.operators.grouped import join_checked

# One occurrence in so many, picked by a hash, loses a letter.
MISSPELLED = 199
LEAST_LETTERS = 6
LEAST_COUNT = 5
# How many times as frequent the common form must be.
MORE_FREQUENT = 5
# Longer words are compared by hashes, not level by level.
LONGEST_IN_TRIE = 40

_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True
_HIGH = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, begun: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:start + size]``, continuing from the checksum in ``begun``."""
    crc = ~begun.astype(np.uint32)
    order = np.argsort(-sizes, kind="stable")
    crc, at, left = crc[order], starts[order], sizes[order]
    short = int(np.searchsorted(-left, -64))  # longer spans come first, and go to the library
    for i in range(short):
        crc[i] = ~np.uint32(zlib.crc32(data[at[i]:at[i] + left[i]].tobytes(), int(~crc[i])))
    alive = len(order)
    for j in range(int(left[short]) if short < alive else 0):
        alive = int(np.searchsorted(-left, -j))
        part = slice(short, alive)
        crc[part] = _CRC[(crc[part] ^ data[at[part] + j]) & 0xFF] ^ (crc[part] >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~crc
    return out


def _count_shard(texts: textarrays.Texts) -> pa.RecordBatch:
    data = textarrays.LOWER[texts.data]
    high = data == _HIGH
    inside = _LETTER[data] | high
    inside[1:] |= high[:-1]
    starts, ends, firsts = textarrays.spans(inside, texts.offsets)
    before = np.concatenate([[0], np.cumsum(high)])
    letters = ends - starts - (before[ends] - before[starts])
    long = np.flatnonzero(letters >= LEAST_LETTERS)
    ids = texts.rows.column(texts.rows.schema.get_field_index("doc_id")).to_pylist()
    begun = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], np.uint32)
    document = np.repeat(np.arange(len(texts)), np.diff(firsts))[long]
    starts, sizes, letters = starts[long], (ends - starts)[long], letters[long]
    crc = checksums(data, starts, sizes, begun[document])
    cut = crc % MISSPELLED == 0
    found = pc.value_counts(textarrays.copied(data, starts[~cut], sizes[~cut]))
    misspelled = []
    for i in np.flatnonzero(cut & (letters > LEAST_LETTERS)):
        word = data[starts[i]:starts[i] + sizes[i]].tobytes().decode()
        at = int(crc[i]) % len(word)
        misspelled.append(word[:at] + word[at + 1:])
    words = pa.concat_arrays([found.field("values"), pa.array(misspelled, pa.string())])
    return pa.RecordBatch.from_arrays([words, pa.concat_arrays([found.field("counts"), pa.array(np.ones(len(misspelled), np.int64))])],
                                      ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n``, for all words of enough letters that occur often enough.

    Words are maximal runs of Latin letters (``[A-Za-z\\u00C0-\\u00FF]+``) with A
    to Z in lower case. To have misspellings at a known rate, a word loses one
    letter where the checksum of its document's id and the word says so.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in textarrays.slices(batches, size=1 << 23):
            yield _count_shard(texts)

    found = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


# Most edges of one level that are sent to every task.
_SMALL_LEVEL = 200_000


def _edges(words: DataFrame) -> DataFrame:
    """All edges of the trie of ``words``: from ``node`` by ``letter`` to ``child``.

    ``follows`` holds the letters that leave the child, and ``found_n`` the count of the
    word that ends there.
    """
    ends = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("depth")
    path = words.select("word", "n", ends).select(
        F.substring("word", F.lit(1), F.col("depth")).alias("child"), F.substring("word", F.col("depth") + 1, F.lit(1)).alias("next"),
        F.when(F.col("depth") == F.length("word"), F.col("n")).alias("n"))
    nodes = path.groupBy("child").agg(F.array_join(F.collect_set("next"), "").alias("follows"), F.max("n").alias("found_n"))
    depth = F.length("child") - 1
    return nodes.select(depth.alias("depth"), F.substring("child", F.lit(1), depth).alias("node"),
                        F.substring("child", -1, 1).alias("letter"), "child", "follows", "found_n")


def _letter(at) -> Column:
    """Letter of the word at a position from 0; empty behind its end."""
    return F.substring("word", at + 1, F.lit(1))


def _goes_on(read) -> Column:
    """Whether a word read so far can be read on, or ends together with the child's word."""
    after = _letter(read)
    return F.when(after == "", F.col("found_n").isNotNull()).otherwise(F.instr(F.col("follows"), after) > 0)


# What the two readings of a word begin with in the trie.
_FORWARDS, _BACKWARDS = ">", "<"


def _undirected(reading: str) -> Column:
    text = F.substring(reading, 2, 1 << 30)
    return F.when(F.col(reading).startswith(_BACKWARDS), F.reverse(text)).otherwise(text)


def near_in_trie(words: DataFrame, work: WorkTables) -> DataFrame:
    """Pairs of ``words`` that differ by one letter: ``word``, ``n``, ``near``, ``near_n``; each pair once.

    ``words`` has ``word`` and its count ``n``.
    """
    half = F.length("word") / 2
    words = words.select("n", F.inline(F.array(
        F.struct(F.concat(F.lit(_FORWARDS), "word").alias("word"), (1 + F.floor(half)).alias("half")),
        F.struct(F.concat(F.lit(_BACKWARDS), F.reverse("word")).alias("word"), (1 + F.ceil(half)).alias("half")))))
    words = work.written(words, "readings")
    edges = work.written(_edges(words), "edges")
    begin = words.agg(F.min("half")).first()[0]
    levels = dict(sorted((r["depth"], r["count"]) for r in edges.groupBy("depth").count().collect()))
    states, found = None, words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    read, letter = F.col("read"), F.col("letter")
    for depth, size in levels.items():
        if depth < begin:
            continue
        level = edges.filter(F.col("depth") == depth).drop("depth")
        here = F.lit(depth)
        replaced = (letter > _letter(here)) & (_letter(here) != "") & _goes_on(here + 1)
        # a letter put before an equal one gives the same word as behind it
        inserted = (letter != _letter(here)) & _goes_on(here)
        unread = words.filter((F.length("word") >= depth) & (F.col("half") <= depth)).withColumn("node", F.substring("word", F.lit(1), here))
        edited = join_checked(unread, level, "node", small_rows=size, max_broadcast_rows=_SMALL_LEVEL).select(
            "word", "n", F.explode(F.array_compact(F.array(F.when(replaced, here + 1), F.when(inserted, here)))).alias("read"),
            F.col("child").alias("node"), "found_n")
        if states is not None:
            matched = join_checked(states.withColumn("letter", _letter(read)), level, ["node", "letter"], small_rows=size,
                                   max_broadcast_rows=_SMALL_LEVEL).filter(_goes_on(read + 1))
            edited = edited.unionByName(matched.select("word", "n", (read + 1).alias("read"), F.col("child").alias("node"), "found_n"))
        reached = work.written(edited, f"level-{depth}")
        at_end = read == F.length("word")
        found = found.unionByName(reached.filter(at_end).select("word", "n", F.col("node").alias("near"), F.col("found_n").alias("near_n")))
        states = reached.filter(~at_end).drop("found_n")
    return found.select(_undirected("word").alias("word"), "n", _undirected("near").alias("near"), "near_n").distinct()


def _without_one_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each word (place -1) and of what is left of it without the letter at each place."""
    base = 0x9E3779B97F4A7C15
    back = np.uint64(pow(base, -1, 1 << 64))
    for batch in batches:
        for word, n in zip(*(c.to_pylist() for c in batch.columns)):
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            powers = np.multiply.accumulate(np.full(len(letters), base, np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers)])
            hashes = textarrays.mix(np.append(sums[-1:], sums[:-1] + (sums[-1] - sums[1:]) * back)).view(np.int64)
            empty = len(letters)
            yield pa.RecordBatch.from_arrays(
                [pa.array([word] + [None] * empty, pa.string()), pa.array([n] + [None] * empty, pa.int64()),
                 pa.array(np.full(empty + 1, hashes[0])), pa.array(np.arange(-1, empty)), pa.array(hashes)],
                ["word", "n", "whole", "place", "rest"])


def near_long_words(words: DataFrame) -> DataFrame:
    """Like ``near_in_trie`` for very long words, whose length costs rows instead of levels.

    Two words differ by a replaced letter if the same is left of both without
    the letter at one place, and by an inserted one if this leaves the other word.
    Hashes find the pairs, and the words themselves confirm them.
    """
    left = words.select("word", "n").mapInArrow(_without_one_letter, "word string, n long, whole long, place long, rest long")
    named, cut = left.filter("place < 0"), left.filter("place >= 0").select("whole", "place", "rest")
    replaced = cut.join(cut.withColumnRenamed("whole", "other"), ["place", "rest"]).filter("whole < other").select("whole", "other")
    inserted = cut.join(named.select(F.col("whole").alias("other"), "rest"), "rest").filter("whole <> other").select("whole", "other")
    pairs = replaced.unionByName(inserted).distinct() \
        .join(named.select("whole", "word", "n"), "whole") \
        .join(named.select(F.col("whole").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")), "other")
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame, work: WorkTables) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it.

    Each round doubles how far a word looks ahead. A form is several times as
    frequent as its word, so few rounds lead to the end.
    """
    rounds = 0
    roots = work.written(forms.select("word", F.col("form").alias("root")), "roots-0")
    while True:
        rounds += 1
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = work.written(join_checked(roots.select("word", "root"), ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{rounds}")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def common_forms(words: DataFrame) -> DataFrame:
    """Each word's common form: its most frequent near word, if that is frequent enough.

    ``words`` has distinct ``word`` and count ``n``. Returns ``word``, ``form``
    and its count ``form_n`` (null without one), ``root`` (where the forms lead in the
    end, the word itself without one), ``n`` and ``n_near``, the number of words
    that differ by one letter. Of equally frequent near words the first in
    code-point order counts.
    """
    work = WorkTables(words.sparkSession)
    words = work.written(words.select("word", "n"), "words")
    short = words.filter(F.length("word") <= LONGEST_IN_TRIE)
    pairs = near_in_trie(short, work)
    long = words.filter(F.length("word") >= LONGEST_IN_TRIE)
    if not long.isEmpty():
        pairs = pairs.unionByName(near_long_words(long)).distinct()
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    first = F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near").alias("form")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("best"))
    found = words.join(near, "word", "left")
    often = -F.col("best.fewer") >= MORE_FREQUENT * F.col("n")
    found = work.written(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.fewer")).alias("form_n")), "forms")
    roots = _roots(found.filter("form IS NOT NULL"), work)
    result = written(found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"), "spelling-variants")
    work.remove()
    return result


def group_spellings(docs: DataFrame) -> DataFrame:
    """The words of all texts with their common forms, see ``count_words`` and ``common_forms``.

    Only ``doc_id`` and ``text`` are read. A null text has no words, a null id
    counts as an empty one, and repeated rows count again.
    """
    return common_forms(count_words(docs))
