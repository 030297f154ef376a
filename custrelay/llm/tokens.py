"""Token counts of whole texts under a byte-pair vocabulary, merged with arrays.

A text is cut into pre-tokens, which no vocabulary piece spans. Most pre-tokens
recur, so a task remembers their counts and merges only new ones, a batch at a
time: symbols lie one after another in ragged arrays, and in every step each
pre-token applies its own lowest-ranked pair (``merging``). The symbols that
are left when no pair has a rank are the tokens.

The vocabulary comes from a ``sentencepiece`` model, and the counts equal those
of that library: symbols start as code points, ties go to the left, and a code
point without a piece of its own counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.llm.merging import MergeTable

SPACE = "▁"
# Pre-tokens whose counts a task remembers before it starts over.
REMEMBERED = 1_000_000
# Texts are split in runs of about so many code points.
RUN = 1 << 20
_PRETOKEN = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")


def split_words(text: str) -> list[str]:
    """Pre-tokens of a text, each without the one space mark that it starts with."""
    if not text:
        return []
    if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
        return _PRETOKEN.findall(SPACE + text.replace(" ", SPACE))
    return text.split(" ")


class MergeCounter:
    """Counts tokens with the pieces of one model; ``remembered`` maps words to their counts."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = {model.id_to_piece(i): i for i in range(len(model))
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        probe = " ﬁ  x　\t"
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE) \
                or not all(c in pieces for p in pieces for c in p) \
                or any(SPACE in p.lstrip(SPACE) or model.is_unused(i) for p, i in pieces.items()) \
                or not any(model.is_byte(i) for i in range(len(model))):
            raise ValueError("needs a model with byte fallback that keeps texts as they are and words apart")
        _, ranks = np.unique([-model.get_score(i) for i in pieces.values()], return_inverse=True)
        rank = dict(zip(pieces, ranks.tolist()))
        # every way to put a piece together from two others
        self.table = MergeTable([(pieces[p[:i]], pieces[p[i:]], rank[p], pieces[p]) for p in pieces
                                 for i in range(1, len(p)) if p[:i] in pieces and p[i:] in pieces], len(model))
        self.symbols = np.full(0x110000, -1, np.int64)
        single = [p for p in pieces if len(p) == 1]
        self.symbols[[ord(p) for p in single]] = [pieces[p] for p in single]
        self.remembered: dict[str, int] = {}

    def merge(self, pretokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token; none of them may be empty."""
        points = np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(pretokens)), [len(p) for p in pretokens])
        n_bytes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        symbols = self.symbols[points]
        symbols, owner = self.table.merge(np.where(symbols < 0, -n_bytes, symbols), owner)
        return np.bincount(owner, np.where(symbols < 0, -symbols, 1), len(pretokens)).astype(np.int64)

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        words, ends = [], []
        for text in texts:
            words += split_words(text)
            ends.append(len(words))
        counts = list(map(self.remembered.get, words))
        if None in counts:
            new = list({w for w, n in zip(words, counts) if n is None})
            found = dict(zip(new, self.merge([SPACE + w for w in new]).tolist()))
            counts = [found[w] if n is None else n for w, n in zip(words, counts)]
            if len(self.remembered) + len(new) > REMEMBERED:
                self.remembered.clear()
            self.remembered.update(found)
        sums = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
        return np.diff(sums[[0, *ends]]).tolist()


@lru_cache(maxsize=2)
def merge_counter(model_file: str) -> MergeCounter:
    """The counter of a model; each Python worker loads it once."""
    return MergeCounter(model_file)


def token_count(text: str | Column, model_file: str) -> Column:
    """Number of tokens of a text, without begin, end or other added tokens; 0 for null.

    ``model_file`` must lead to the model on every machine.
    """
    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        counter, out, run, size = merge_counter(model_file), [], [], 0
        for t in column:
            run.append(t.as_py() or "")
            size += len(run[-1])
            if size >= RUN:
                out += counter.count(run)
                run, size = [], 0
        return pa.array(out + counter.count(run), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """All rows of ``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``, more than ``limit`` tokens.

    Columns of ``docs`` with these names are replaced. A null text counts as empty.
    """
    return docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")) \
        .withColumn("n_tokens", token_count("text", model_file)) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
