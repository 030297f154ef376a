"""How the word use of each source differs from other sources and from its language.

Terms are counted with pointers instead of copies: each points to where a term
starts in the Arrow buffer of a slice of texts. The pointers are sorted by what
they point to, by multikey quicksort with eight bytes as one key. Equal terms
then form runs, whose lengths are counts. Pointers start out in the order of
sources and documents and keep it inside a run, so that its borders also tell
the counts of each source and the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custrelay.llm import textarrays
from custrelay.llm.tables import written
from custrelay.operators.grouped import join_checked, top_k_per_group

# Bytes of letters and of all characters outside ASCII.
TERM = np.zeros(256, bool)
TERM[ord("A"):ord("Z") + 1] = TERM[ord("a"):ord("z") + 1] = TERM[0x80:] = True
SHARD_BYTES = 1 << 23
# Keys of eight bytes compared before the rest of equal, long terms is sorted as a whole.
KEYS = 8
# Shares (terms times sources) compared in one task at a time, on average.
BLOCK_SHARES = 1 << 20
# Shares are counted in units of one part in so many.
UNITS = 1_000_000_000
_FIRST_BYTES = np.array([(0xFFFFFFFFFFFFFFFF << (64 - 8 * n)) & 0xFFFFFFFFFFFFFFFF for n in range(9)], np.uint64)


def sort_pointers(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the spans ``data[start:start + size]``, and which of them differ from the one before.

    Equal spans keep their order. No span may hold a zero byte.
    """
    words = np.ndarray((len(data) + 1,), ">u8", np.append(data, np.zeros(8, np.uint8)).tobytes(), strides=(1,))

    def keys(pointers: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(sizes[pointers] - 8 * depth, 0, 8)
        at = np.minimum(starts[pointers] + 8 * depth, len(data))
        return words[at].astype(np.uint64) & _FIRST_BYTES[left]

    first = keys(np.arange(len(starts)), 0)
    order = np.argsort(first, kind="stable")
    differs = np.diff(first[order], prepend=~first[order[:1]]) != 0
    for depth in range(1, KEYS + 1):
        runs = np.cumsum(differs) - 1
        # only runs with several pointers and with bytes left need another key
        longest = np.zeros(runs[-1] + 1 if len(runs) else 0, np.int64)
        np.maximum.at(longest, runs, sizes[order])
        open_ = (longest > 8 * depth) & (np.bincount(runs, minlength=len(longest)) > 1)
        at = np.flatnonzero(open_[runs])
        if not len(at):
            break
        if depth < KEYS:
            key = keys(order[at], depth)
        else:
            rest = [data[starts[p] + 8 * depth:starts[p] + sizes[p]].tobytes() for p in order[at]]
            place = {r: i for i, r in enumerate(sorted(set(rest)))}
            key = np.array([place[r] for r in rest])
        inner = np.lexsort((key, runs[at]))
        order[at], key = order[at[inner]], key[inner]
        differs[at[1:]] |= (key[1:] != key[:-1]) & (runs[at[1:]] == runs[at[:-1]])
    return order, differs


def _count_shard(texts: textarrays.Texts) -> pa.RecordBatch:
    groups = texts.rows.select(["lang", "source"])
    names = groups.column(0).dictionary_encode().indices.to_numpy().astype(np.int64) * (1 << 32) \
        + groups.column(1).dictionary_encode().indices.to_numpy()
    _, sample, group = np.unique(names, return_index=True, return_inverse=True)
    data = textarrays.LOWER[texts.data]
    starts, ends, firsts = textarrays.spans(TERM[data], texts.offsets)
    document = np.repeat(np.arange(len(texts)), np.diff(firsts))
    by_group = np.argsort(group[document], kind="stable")
    starts, sizes, document = starts[by_group], (ends - starts)[by_group], document[by_group]
    order, new = sort_pointers(data, starts, sizes)
    document = document[order]
    new_group = new | (np.diff(group[document], prepend=-1) != 0)
    new_document = new_group | (np.diff(document, prepend=-1) != 0)
    runs = np.flatnonzero(new_group)
    terms = textarrays.copied(data, starts[order[runs]], sizes[order[runs]])
    counts = np.diff(runs, append=len(order))
    documents = np.add.reduceat(new_document.astype(np.int64), runs) if len(runs) else counts
    rows = groups.take(pa.array(sample[group[document[runs]]]))
    return pa.RecordBatch.from_arrays([*rows.columns, terms, pa.array(counts), pa.array(documents)],
                                      ["lang", "source", "term", "n", "documents"])


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``documents`` that hold it.

    Terms are maximal runs of ASCII letters and characters outside ASCII, with
    A to Z in lower case. Each row counts as a document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in textarrays.slices(batches, size=SHARD_BYTES):
            yield _count_shard(texts)

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in whole units: 1 + UNITS * (n + 1) / (total + terms), rounded down."""
    return F.expr(f"1 + (CAST({UNITS} AS DECIMAL(10,0)) * CAST({n} + 1 AS DECIMAL(20,0))) "
                  f"div nullif(CAST({total} + {terms} AS DECIMAL(20,0)), 0)")


_PAIR = "lang string, source string, item string, value long"


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of each source from each other one, summed over the terms of one block."""
    sources, absent = groups["source"].combine_chunks(), groups["absent"].fill_null(1).to_numpy()
    term = terms["term"].combine_chunks().dictionary_encode()
    share = np.tile(absent, (len(term.dictionary), 1))
    share[term.indices.to_numpy(), pc.index_in(terms["source"].combine_chunks(), sources).to_numpy()] = terms["share"].to_numpy()
    found = []
    for i in range(len(sources)):
        distance = share[:, i, None] - share
        found.append((distance * distance // share).sum(axis=0))
    n = len(sources)
    one, other = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
    some = one != other
    return pa.table({"lang": groups["lang"].combine_chunks().take(pa.array(one[some])), "source": sources.take(pa.array(one[some])),
                     "item": sources.take(pa.array(other[some])), "value": np.concatenate(found)[some]})


def audit_sources(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Which sources of a language differ in their words, and by which terms.

    Terms in at least ``least_documents`` documents of their language count.
    A source's share of a term is smoothed by one occurrence. The divergence of
    share p from share q is ``(p - q)^2 / q``, rounded down. Rows with part
    ``pair`` sum it over all terms for each two sources of a language (``item``
    is the other one, whose shares are q). Rows with part ``term`` name the
    ``top`` terms that a source uses more than its language does as a whole.
    ``rank`` counts from 1, the largest value first, then by text.

    Only ``lang``, ``source`` and ``text`` are read, and null is read as an
    empty text in each. A source without any term still has its pairs. Repeated
    rows count again. All arithmetic is in whole numbers.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = written(count_terms(docs), "source-terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n")) \
        .filter(F.col("documents") >= least_documents).drop("documents")
    counts = written(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    # one row for each language and source
    sources = docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    per_lang = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    per_lang = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(per_lang, "lang", "left")
    groups = written(sources.join(per_lang, "lang").fillna(0, ["total", "terms", "lang_total"]).withColumn(
        "blocks", F.ceil((F.col("terms") * F.col("sources") + 1) / BLOCK_SHARES)), "sources")

    shares = join_checked(counts, groups, ["lang", "source"]).select(
        "lang", "source", "term", "blocks", _share("n", "total", "terms").alias("share"),
        _share("lang_n", "lang_total", "terms").alias("usual"))
    over = F.expr("((share - usual) * (share - usual)) div usual")
    terms = top_k_per_group(shares.filter("share > usual").select("lang", "source", F.col("term").alias("item"), over.alias("value")),
                            ["lang", "source"], [F.desc("value"), F.asc("item")], top)

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    everywhere = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
                               _share("0", "total", "terms").alias("absent"))
    pairs = shares.select("lang", block, "term", "source", "share").groupBy("lang", "block").cogroup(
        everywhere.groupBy("lang", "block")).applyInArrow(_compare, _PAIR)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(by_value))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")
