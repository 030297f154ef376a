"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. Whole sequences are done
at once. The remainders are dealt into random groups, and each group packs its
own by first-fit decreasing: largest first, each into the first sequence with
room. A tournament tree over the free room of all sequences finds that sequence
in a few steps. A group holds a bounded number of remainders, so groups run
anywhere, and a lost one is packed again to the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrelay.llm.encoding import word_encoder
from custrelay.llm.tables import returning_memory

LENGTH = 2048
END_ID = 1
# Documents in a group on average; more leave less room unused, but need more memory.
GROUP_DOCUMENTS = 4096
# Most remainders packed together, should a group turn out larger than expected.
GROUP_PIECES = 4 * GROUP_DOCUMENTS
_ID = np.dtype("<u4")
# Bytes of text encoded together, about; more cost less time, but need more memory.
_TEXT_BYTES = 4 << 20
# Ids cross the shuffle compressed, in which they take a third less room there.
_CODEC = "zstd"


class FirstFit:
    """Finds the first bin with enough room; inner nodes hold the most room below them."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Take ``size`` from the first bin that has it; returns the bin and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        free = room[node]
        room[node] = free - size
        place = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return place, free


def first_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece; equal sizes keep their order."""
    bins, offsets, tree = [0] * len(sizes), [0] * len(sizes), FirstFit(len(sizes), capacity)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[i], free = tree.put(sizes[i])
        offsets[i] = capacity - free
    return bins, offsets


_PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID,
                  codec: str | None = None) -> DataFrame:
    """Pieces of at most ``length`` ids, with the columns of ``docs`` other than ``text``.

    Each document ends with ``end_id``; a null text is only that. ``ids`` holds
    little-endian unsigned 32-bit numbers, ``start`` the document's ids before
    the piece, ``doc_tokens`` all of its ids. With a ``codec`` of Arrow, each
    piece's ids are compressed.
    """
    columns = [c for c in docs.columns if c != "text"]
    end = np.array([end_id], _ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = word_encoder(tokenizer_file), length * _ID.itemsize
        for batch in batches:
            together = max(1, batch.num_rows * _TEXT_BYTES // max(1, batch.nbytes))
            for first in range(0, batch.num_rows, together):
                part = batch.slice(first, together)
                texts = [t or "" for t in part.column(part.schema.get_field_index("text")).to_pylist()]
                row, start, total, pieces = [], [], [], []
                for i, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    for at in range(0, len(ids), width):
                        row.append(i)
                        start.append(at // _ID.itemsize)
                        total.append(len(ids) // _ID.itemsize)
                        pieces.append(ids[at:at + width])
                sizes = [len(p) // _ID.itemsize for p in pieces]
                if codec:
                    pieces = [pa.compress(p, codec, asbytes=True) for p in pieces]
                kept = part.select(columns).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(start, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(pieces, pa.binary())],
                    names=[*columns, "start", "length", "doc_tokens", "ids"])
        encoder.forget()

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(returning_memory(run), f"{kinds}, start long, length long, doc_tokens long, ids binary")


def _pack(length: int):
    def number(rows: pa.RecordBatch, group: int, first: int) -> tuple[pa.RecordBatch, int]:
        sizes = rows.column(rows.schema.get_field_index("length")).to_pylist()
        bins, offsets = first_fit_decreasing(sizes, length)
        sequences = pa.array([(group << 32) + first + b for b in bins], pa.int64())
        ids = pa.array([pa.decompress(p.as_buffer(), n * _ID.itemsize, _CODEC, asbytes=True)
                        for p, n in zip(rows.column(rows.schema.get_field_index("ids")), sizes)], pa.binary())
        return pa.RecordBatch.from_arrays([*rows.columns[1:-1], ids, sequences, pa.array(offsets, pa.int64())],
                                          [*rows.schema.names[1:], "sequence_id", "offset"]), first + max(bins) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, used, waiting, n = None, 0, [], 0

        def flush():
            nonlocal used, waiting, n
            if waiting:
                rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                packed, used = number(rows, group, used)
                waiting, n = [], 0
                yield packed

        for batch in batches:
            groups = batch.column(0).to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
            for a, b in zip(borders, borders[1:]):
                if groups[a] != group:
                    yield from flush()
                    group, used = int(groups[a]), 0
                part = batch.slice(a, b - a)
                whole = np.equal(part.column(part.schema.get_field_index("length")).to_numpy(), length)
                if whole.any():
                    packed, used = number(part.filter(pa.array(whole)), group, used)
                    yield packed
                rest = part.filter(pa.array(~whole))
                if rest.num_rows:
                    waiting.append(rest)
                    n += rest.num_rows
                if n >= GROUP_PIECES:
                    yield from flush()
        yield from flush()

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID,
                   group_documents: int = GROUP_DOCUMENTS, seed: int = 0) -> DataFrame:
    """Every piece of every row of ``docs``, with its ids and its place in a sequence.

    Columns: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (see
    ``cut_documents``), ``sequence_id`` and ``offset``, the ids before it there.
    Only ``doc_id`` and ``text`` are read. Repeated rows are packed like any
    others; a null id stays null. The outcome depends on rows and seed alone.
    """
    groups = max(1, -(-docs.count() // group_documents))
    rows = docs.select(F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(groups)).cast("long").alias("grp"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = cut_documents(rows, tokenizer_file, length, end_id, _CODEC)
    dealt = pieces.repartition("grp").sortWithinPartitions("grp", "doc_id", "start", "doc_tokens")
    return dealt.mapInArrow(returning_memory(_pack(length)), f"{_PIECE}, sequence_id long, offset long")
