"""Whole texts as flat numpy arrays: word spans, 64-bit hashes and shingles.

Arrow hands a batch of texts over as one byte buffer plus offsets. The helpers
here work on that buffer directly, so that a task spends a few vector
operations per megabyte instead of Python work per word. Batches are walked in
slices of about ``SLICE_BYTES``, which bounds memory whatever the batch holds;
a single longer text forms a slice of its own.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``, the
pattern ``[^\\x20\\x09-\\x0D]+``; these bytes never occur inside a UTF-8
sequence, so splitting bytes equals splitting code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


@dataclass
class Texts:
    """Some rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is row i's text in UTF-8."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Walk ``batches`` in runs of rows with about ``size`` bytes of text; a null text is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield Texts(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def of_column(texts: pa.Array) -> Iterator[Texts]:
    """The slices of one column of texts."""
    yield from slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 1 << int(n - 1).bit_length()), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; equal bytes have equal hashes wherever they stand."""
    power, inverse = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true positions, cut at text borders: starts, ends and each text's first run."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true positions in each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def windows(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the text that each lies in.

    ``firsts`` has each text's first word, and the number of words last.
    """
    n = len(hashes) - width + 1
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[i:n + i]
    whole = owner[:n] == owner[width - 1:]
    return mix(out[whole]), owner[:n][whole]


def copied(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The texts ``data[start:start + size]`` as an Arrow column."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    held = data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(held)]).cast(pa.string())
