"""Languages of a text, found as a mixture.

A text is modelled as words that each come from one of the known languages.
A language is a distribution over hashed four-byte windows of lower-cased
letters. Expectation maximisation estimates the share of each language in a
text. A second or further language is accepted only if it raises the
likelihood by more than a penalty that grows with the number of words, so that
chance resemblances do not count as languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.llm import textarrays as ta

BUCKETS = 1 << 16
# Pseudo-counts that pull a language's model towards the average of all.
PRIOR = BUCKETS
ROUNDS = 10
# Neighbouring windows overlap, so a word's evidence is divided by their length.
WINDOW = 4
UNKNOWN = "und"

# Letters in lower case; everything else separates words.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _letter_windows(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the texts, and the bucket of the window that starts just before each byte."""
    letters = _LETTERS[texts.data]
    padded = np.concatenate([[0x20], letters, np.full(WINDOW, 0x20, np.uint8)]).astype(np.uint32)
    padded[texts.offsets[1:-1]] = 0x20  # the last byte of a text does not touch the next text
    code = np.zeros(len(letters), np.uint32)
    for i in range(WINDOW):
        code = (code << np.uint32(8)) | padded[i:i + len(letters)]
    return letters, ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


class LanguageModel:
    """Log probabilities of each bucket, one column for each of ``languages``."""

    def __init__(self, languages: list[str], log_p: np.ndarray):
        self.languages, self.log_p = languages, log_p

    def word_likelihoods(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of every word under every language, and each text's first word."""
        letters, buckets = _letter_windows(texts)
        starts, ends, firsts = ta.spans(letters != 0x20, texts.offsets)
        sums = np.zeros((len(letters) + 1, len(self.languages)))
        np.cumsum(self.log_p[buckets], axis=0, out=sums[1:])
        return (sums[ends] - sums[starts]) / WINDOW, firsts

    def shares(self, texts: ta.Texts) -> np.ndarray:
        """Share of each language in each text; rows of texts without letters are zero."""
        words, firsts = self.word_likelihoods(texts)
        out = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(firsts))
        if not len(filled) or not self.languages:
            return out
        begins, counts = firsts[:-1][filled], np.diff(firsts)[filled]
        peak = words.max(axis=1, keepdims=True)
        odds = np.exp(words - peak)
        single = np.add.reduceat(words - peak, begins)
        best, score = single.argmax(axis=1), single.max(axis=1)
        chosen = np.zeros(single.shape)
        chosen[np.arange(len(filled)), best] = 1
        mixed, likelihood = _maximise(odds, begins, counts, np.ones(single.shape, bool))
        order = np.argsort(-mixed, axis=1)
        penalty = np.log(counts + 1)
        rows = np.flatnonzero(likelihood - penalty > score)  # no subset is likelier than the whole mixture
        for size in range(2, len(self.languages) + 1):
            if not len(rows):
                break
            allowed = np.zeros((len(rows), odds.shape[1]), bool)
            np.put_along_axis(allowed, order[rows, :size], True, axis=1)
            words_of = np.repeat(begins[rows] - np.cumsum(counts[rows]) + counts[rows], counts[rows]) \
                + np.arange(counts[rows].sum())
            part, gained = _maximise(odds[words_of], np.cumsum(counts[rows]) - counts[rows], counts[rows], allowed)
            gained -= (size - 1) * penalty[rows]
            better = gained > score[rows]
            chosen[rows[better]], score[rows[better]] = part[better], gained[better]
            rows = rows[likelihood[rows] - size * penalty[rows] > score[rows]]
        out[filled] = chosen
        return out


def _maximise(odds: np.ndarray, begins: np.ndarray, counts: np.ndarray,
              allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages by expectation maximisation, and the log likelihood they reach."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = odds * np.repeat(share, counts, axis=0)
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        share = np.add.reduceat(joint, begins) / counts[:, None]
    total = (odds * np.repeat(share, counts, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), begins)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` whose ``lang`` and ``text`` are not null.

    Each task adds up its counts first; the driver receives ``BUCKETS`` numbers
    for each language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for texts in ta.slices(batches):
            letters, buckets = _letter_windows(texts)
            langs = texts.rows.column(0).dictionary_encode()
            code = np.repeat(langs.indices.to_numpy(), np.diff(texts.offsets))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(buckets[(code == i) & (letters != 0x20)], minlength=BUCKETS)
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(n[seen])],
                                             ["lang", "bucket", "n"])

    rows = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string"), "text")
    table = rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table.lang.unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[table.bucket, np.searchsorted(languages, table.lang)] = table.n
    average = (counts.sum(axis=1, keepdims=True) + 0.5) / (counts.sum() + 0.5 * BUCKETS)
    return LanguageModel(languages, np.log((counts + PRIOR * average) / (counts.sum(axis=0) + PRIOR)))


def language_mixture(text: str | Column, model: LanguageModel) -> Column:
    """Struct of ``languages`` and their ``shares``, largest first; both empty for a text without letters.

    Equal shares are ordered by the languages' names. A null text is empty.
    """
    text = F.col(text) if isinstance(text, str) else text
    names = np.array(model.languages, object)

    @F.arrow_udf("languages array<string>, shares array<double>")
    def mixture(column: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(names)))] + [model.shares(texts) for texts in ta.of_column(column)]
        share = np.concatenate(found)
        order = np.argsort(-share, axis=1, kind="stable")
        sizes = np.concatenate([[0], np.cumsum((share > 0).sum(axis=1))]).astype(np.int32)
        ranked = np.take_along_axis(share, order, axis=1)
        lists = [pa.ListArray.from_arrays(pa.array(sizes), values) for values in
                 (pa.array(names[order][ranked > 0], pa.string()), pa.array(ranked[ranked > 0]))]
        return pa.StructArray.from_arrays(lists, ["languages", "shares"])

    return mixture(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows of ``docs`` with ``lang_pred``, its share as ``score``, and the whole ``mixture``.

    A text that is null or has no letters is ``und`` with score 0. Columns of
    ``docs`` with these names are replaced; ``lang`` is not looked at.
    """
    return docs.withColumn("mixture", language_mixture("text", model)) \
        .withColumn("lang_pred", F.coalesce(F.get("mixture.languages", F.lit(0)), F.lit(UNKNOWN))) \
        .withColumn("score", F.coalesce(F.least(F.get("mixture.shares", F.lit(0)), F.lit(1.0)), F.lit(0.0)))


def documents_in_a_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with their own columns and ``language``.

    Every text with letters has one: the known language that fits best, however
    badly, so texts in a language that ``model`` does not know stay as well. If
    it knows none, all texts with letters stay, as ``und``. A column
    ``language`` of ``docs`` is replaced; ``lang`` is not looked at.
    """
    docs = docs.drop("language")
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).withColumn("language", F.lit(UNKNOWN))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), language_mixture("text", model).alias("mixture"))
    return rows.filter(F.size("mixture.languages") > 0).select("doc.*", F.get("mixture.languages", F.lit(0)).alias("language"))
