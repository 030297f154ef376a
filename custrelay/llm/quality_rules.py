"""Quality rules that learn what is normal for each language and source.

Every text is reduced to a few statistics. Two fixed rules reject very short
and very repetitive texts. The others are held against a robust estimate of
the middle of their language and source: the mean and covariance of the most
central rows (minimum covariance determinant). A text whose transformed
statistics lie too far out by Mahalanobis distance is rejected.

The estimate starts from medians and quartile ranges and is improved by
concentration steps: keep the ``CORE_SHARE`` of rows nearest to the estimate,
estimate again from those. Each step is two aggregates over the narrow table of
statistics, so a source with most of the rows costs no more than many small
ones, and every row takes part.

A group's figures are drawn towards those of its language, and these towards
those of all rows, as if each held ``PRIOR_ROWS`` further rows of that kind. So
small groups lean on the rest, and one more row never turns a verdict by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrelay.llm import textarrays as ta
from custrelay.llm.tables import written
from custrelay.session import cut_lineage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Rows that the figures of a language count for in those of its sources.
PRIOR_ROWS = 50
# Share of a group's rows that an estimate is made from. With half of them, it
# holds as long as fewer than half of the texts are bad.
CORE_SHARE = 0.5
STEPS = 4
# Share of normally distributed rows that the distance limit would reject.
TAIL = 1e-6
# Least standard deviation of each transformed statistic: many statistics are
# zero for all ordinary texts, and a single symbol must not condemn a text.
FEATURES = {"f_length": 0.25, "f_word_length": 0.05, "f_symbols": 0.1, "f_dup_lines": 0.05, "f_repeats": 0.15}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether its text holds it more than once."""
    keys = ta.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _duplicate_lines(texts: ta.Texts, word_starts: np.ndarray) -> np.ndarray:
    starts, ends, firsts = ta.spans(texts.data != 0x0A, texts.offsets)
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))[with_word]
    hashes = ta.span_hashes(texts.data, starts[with_word], ends[with_word])
    different = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64) \
        if len(owner) else owner
    return np.bincount(owner, minlength=len(texts)) - np.bincount(different, minlength=len(texts))


def count_statistics(texts: ta.Texts) -> dict[str, np.ndarray]:
    """The five statistics of each text; see ``text_statistics``."""
    inside = ~ta.SPACE[texts.data]
    starts, ends, firsts = ta.spans(inside, texts.offsets)
    triples, owner = ta.windows(ta.span_hashes(texts.data, starts, ends), firsts, 3)
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(triples):
        again = np.flatnonzero(_repeats(owner, triples))
        # the i-th window of a text starts at its i-th word; short texts have no window
        n_windows = np.maximum(np.diff(firsts) - 2, 0)
        first_window = np.cumsum(n_windows) - n_windows
        word = again - first_window[owner[again]] + firsts[:-1][owner[again]]
        for i in range(3):
            covered[word + i] = 1
    return {"n_words": np.diff(firsts),
            "word_chars": ta.per_text(inside & ((texts.data & 0xC0) != 0x80), texts.offsets),
            "n_symbols": ta.per_text(_SYMBOL[texts.data], texts.offsets),
            "n_dup_lines": _duplicate_lines(texts, starts),
            "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(covered)])[firsts])}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and what the rules look at, one row per row of ``docs``.

    * ``n_words``: words, split at spaces, tabs and line breaks.
    * ``word_chars``: code points inside words.
    * ``n_symbols``: characters of ``#*$%&|<>``.
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words inside three-word windows that the text holds twice or more.

    A null or empty text has zeros. Other columns of ``docs`` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in ta.slices(batches):
            counts = count_statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(i) for i in range(3)), *(pa.array(counts[c], pa.int64()) for c in STATISTICS)],
                names=["doc_id", "lang", "source", *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return rows.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in STATISTICS))


def fails_fixed_rules() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _with_features(stats: DataFrame) -> DataFrame:
    share = lambda c: F.sqrt(F.col(c) / F.col("n_words"))
    return stats.withColumns({
        "f_length": F.log("n_words"), "f_word_length": F.log(F.col("word_chars") / F.col("n_words")),
        "f_symbols": share("n_symbols"), "f_dup_lines": share("n_dup_lines"), "f_repeats": share("n_repeat_words")})


def _with_groups(rows: DataFrame) -> DataFrame:
    """Columns ``_l`` and ``_s``: language and source, where null counts as an empty name."""
    return rows.withColumns({k: F.coalesce(F.col(c), F.lit("")) for k, c in (("_l", "lang"), ("_s", "source"))})


def _blended(rows: DataFrame, values: list[Column], prior_rows: float, used: Column | bool = True) -> DataFrame:
    """``_l, _s, blend``: aggregates of each group's rows, drawn towards its language and all rows.

    They are added up in every task first, for all three levels at once.
    ``values`` are null where a group has no ``used`` rows; the others decide there.
    """
    levels = cut_lineage(rows.rollup("_l", "_s").agg(
        F.grouping_id().alias("level"), F.count_if(F.lit(used)).alias("n"),
        F.array(*(F.coalesce(v, F.lit(0.0)) for v in values)).alias("own")))
    total = levels.filter("level = 3").select("own").first()
    langs = levels.filter("level = 1").select("_l", F.col("n").alias("n_lang"), F.col("own").alias("of_lang"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blend = np.array(total.own, float)
            for n, column in (("n_lang", "of_lang"), ("n", "own")):
                share = (batch[n] / (batch[n] + prior_rows)).to_numpy()[:, None]
                blend = share * np.array(batch[column].tolist(), float) + (1 - share) * blend
            yield batch[["_l", "_s"]].assign(blend=list(blend))

    return levels.filter("level = 0").join(langs, "_l").mapInPandas(run, "_l string, _s string, blend array<double>")


def _first_moments(rows: DataFrame, prior_rows: float) -> DataFrame:
    """Medians, and variances from the quartile ranges; statistics start as independent."""
    quartiles = {f: F.percentile_approx(f, [0.25, 0.5, 0.75], 1000) for f in FEATURES}
    middle = {f: q[1] for f, q in quartiles.items()}
    spread = {f: (q[2] - q[0]) / 1.349 for f, q in quartiles.items()}
    return _blended(rows, [*middle.values(), *(
        middle[f] * middle[g] + (spread[f] * spread[f] if f == g else F.lit(0.0)) for f in FEATURES for g in FEATURES)],
        prior_rows)


def _core_moments(rows: DataFrame, prior_rows: float) -> DataFrame:
    """Means of the statistics and of their products, over rows no farther out than ``limit``."""
    core = F.col("distance") <= F.col("limit") * (1 + 1e-9)
    mean = lambda value: F.avg(F.when(core, value))
    return _blended(rows, [*(mean(F.col(f)) for f in FEATURES),
                           *(mean(F.col(f) * F.col(g)) for f in FEATURES for g in FEATURES)], prior_rows, core)


def _estimates(moments: DataFrame) -> DataFrame:
    """``mean`` and inverse covariance ``inv`` of each group, after adding each statistic's least variance.

    Written as a table, so that Spark broadcasts it while it is small and a
    group with most of the rows needs no shuffle.
    """
    k = len(FEATURES)
    floor = np.diag(np.square(list(FEATURES.values())))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blend = np.array(batch.pop("blend").tolist(), float).reshape(-1, k + k * k)
            mean, products = blend[:, :k], blend[:, k:].reshape(-1, k, k)
            inverse = np.linalg.inv(products - mean[:, :, None] * mean[:, None, :] + floor)
            yield batch.assign(mean=list(mean), inv=list(inverse.reshape(-1, k * k)))

    return written(moments.mapInPandas(run, "_l string, _s string, mean array<double>, inv array<double>"), "estimates")


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    k = len(FEATURES)
    off = [F.col(f) - F.col("mean")[i] for i, f in enumerate(FEATURES)]
    terms = [off[i] * off[j] * F.col("inv")[i * k + j] for i in range(k) for j in range(k)]
    return rows.join(estimates, ["_l", "_s"]).withColumn("distance", sum(terms[1:], terms[0])).drop("mean", "inv")


def _with_middle_distance(rows: DataFrame, share: float, prior_rows: float) -> DataFrame:
    """Column ``limit``: the distance within which ``share`` of a group's rows lie."""
    limits = _blended(rows, [F.percentile_approx("distance", share, 1000)], prior_rows)
    return rows.join(written(limits.select("_l", "_s", F.col("blend")[0].alias("limit")), "distance-limits"), ["_l", "_s"])


def chi_square_quantile(p: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread ** 0.5) ** 3


def judge_documents(docs: DataFrame, prior_rows: float = PRIOR_ROWS, steps: int = STEPS,
                    tail: float = TAIL) -> DataFrame:
    """The statistics of every document, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` is the outcome of the two fixed rules. ``distance`` is the
    squared Mahalanobis distance from the middle of the document's language
    and source, scaled so that half of a group's rows lie as near as half of a
    normal distribution would; it is null for rows that the fixed rules
    reject. ``kept`` needs both to pass. Repeated rows are judged alike.
    """
    stats = cut_lineage(text_statistics(docs).withColumn("base_failed", fails_fixed_rules()))
    rows = cut_lineage(_with_groups(_with_features(stats.filter(~F.col("base_failed")))))
    estimates = _estimates(_first_moments(rows, prior_rows))
    for _ in range(steps):
        near = _with_middle_distance(_with_distance(rows, estimates), CORE_SHARE, prior_rows)
        estimates = _estimates(_core_moments(near, prior_rows))
    judged = _with_middle_distance(_with_distance(rows, estimates), 0.5, prior_rows)
    scale = F.greatest(F.col("limit") / chi_square_quantile(0.5, len(FEATURES)), F.lit(1.0))
    judged = judged.withColumn("distance", F.col("distance") / scale)
    columns = ["doc_id", "lang", "source", *STATISTICS, "base_failed"]
    limit = chi_square_quantile(1 - tail, len(FEATURES))
    return judged.select(*columns, "distance", (F.col("distance") <= limit).alias("kept")).unionByName(
        stats.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"),
                                           F.lit(False).alias("kept")))
