"""Statistics, tokens, packing, mixing and languages, each against a plain computation."""

import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custrelay.llm import encoding, importance, language, mixing, packing, quality_rules, tokens
from custrelay.llm import textarrays as ta
from custrelay.llm.encoding import WordEncoder
from custrelay.session import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    covered = {j for i, t in enumerate(triples) if counts[t] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_statistics_match_a_plain_count():
    rng = np.random.default_rng(3)
    alphabet = np.array(["a", "b", "é ", " ", "\n", "a b c ", "#", "漢", "\t", "\x0b"])
    texts = ["".join(rng.choice(alphabet, rng.integers(0, 80))) for _ in range(400)] + ["", None, "x"]
    found = {k: [] for k in quality_rules.STATISTICS}
    for part in ta.slices(iter([pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])]), size=500):
        for k, v in quality_rules.count_statistics(part).items():
            found[k] += v.tolist()
    assert [dict(zip(found, row)) for row in zip(*found.values())] == [plain_statistics(t) for t in texts]


def test_quality_rules_on_odd_rows(odd_docs, no_docs):
    rows = quality_rules.judge_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r.kept for r in rows)
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_quality_rules_reject_far_texts_only(spark):
    plain = [(i, " ".join(f"w{(i * 37 + j * j) % 991}" for j in range(60 + i % 90)), "en", "a") for i in range(400)]
    noisy = [(1000 + i, plain[i][1].replace(" ", " ### "), "en", "a") for i in range(10)]
    docs = spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).filter("kept").collect()}
    assert kept == {r[0] for r in plain}


def test_quality_rules_hold_where_many_texts_are_bad(spark):
    # made-up texts; two in five are noisy, each in its own way
    plain = [(i, " ".join(f"w{(i * 37 + j * j) % 991}" for j in range(60 + i % 90)), "en", "a") for i in range(300)]
    noisy = [(1000 + i, plain[i][1].replace(" ", " " + "#" * (2 + i % 5) + " "), "en", "a") for i in range(200)]
    docs = spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs).filter("kept").collect()}
    assert kept == {r[0] for r in plain}


def test_quality_rules_do_not_jump_with_one_more_row(spark):
    # made-up texts in one large source and in one that gets its 200th row
    def text(i, mark=""):
        return f" {mark}".join(f"w{(i * 37 + j * j) % 991}" for j in range(60 + i % 90))

    rows = [(i, text(i), "en", "a") for i in range(600)] + [(1000 + i, text(i, "# " * (i % 12 == 0)), "en", "b") for i in range(199)]
    schema = "doc_id long, text string, lang string, source string"
    before, after = ({r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(part, schema)).collect()}
                     for part in (rows, [*rows, (2000, text(7), "en", "b")]))
    assert all(r.kept == after[i].kept and abs(r.distance - after[i].distance) <= 0.25 * (r.distance + 1) for i, r in before.items())


def test_quality_rules_reject_junk_spread_over_many_small_sources(spark):
    # made-up texts; every source has a single one, every third is noisy
    plain = [(i, " ".join(f"w{(i * 37 + j * j) % 991}" for j in range(60 + i % 90)), "en", f"s{i}") for i in range(300)]
    noisy = [(1000 + i, plain[i][1].replace(" ", " " + "#" * (2 + i % 5) + " "), "en", f"t{i}") for i in range(100)]
    docs = spark.createDataFrame(plain + noisy, "doc_id long, text string, lang string, source string")
    rows = quality_rules.judge_documents(docs).collect()
    assert len(rows) == 400 and {r.doc_id for r in rows if r.kept} == {r[0] for r in plain}


def test_resampling_repeats_where_ids_repeat(spark, sf001):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    repeated = docs.unionByName(docs.withColumn("text", F.lower("text"))).repartition(7)
    sizes = [importance.resample_documents(repeated.repartition(n), labels).filter("kept").count() for n in (3, 7)]
    assert sizes[0] == sizes[1] > 0


def test_resampling_keeps_text_like_the_target(spark, sf001):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    rows = importance.resample_documents(docs, labels).join(labels, "doc_id")
    share = {r.quality: r.share for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.97 and share[0] < 0.2


def test_resampling_draws_the_size_asked_for(spark, sf001):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    assert importance.resample_documents(docs, labels, sample_size=123).filter("kept").count() == 123
    again = [importance.drawn_documents(docs, labels, 50, seed=4).select("doc_id").collect() for _ in range(2)]
    assert sorted(again[0]) == sorted(again[1])


def test_resampling_without_labels_keeps_all(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert importance.drawn_documents(odd_docs, labels).count() == odd_docs.count()
    assert importance.drawn_documents(no_docs, labels).columns == odd_docs.columns


def test_kth_largest(spark):
    values = [float(v % 50) for v in range(3000)] + [1e9, -1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 3002):
        assert importance.kth_largest(rows, "v", k, few=40) == sorted(values, reverse=True)[k - 1]


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.fit_languages(docs.filter("doc_id % 3 > 0"))
    rows = language.identify_languages(docs.filter("doc_id % 3 = 0"), model).select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_mixed_text_has_both_languages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.fit_languages(docs)
    two = docs.filter("lang IN ('de', 'fr') AND n_chars BETWEEN 1500 AND 3000").groupBy("lang").agg(F.min("text").alias("text"))
    both = two.agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    found = both.select(language.language_mixture("text", model).alias("m")).first().m
    assert set(found.languages[:2]) == {"de", "fr"} and abs(sum(found.shares) - 1) < 1e-6


def test_languages_of_odd_rows(odd_docs, no_docs):
    model = language.fit_languages(odd_docs)
    rows = language.identify_languages(odd_docs, model).collect()
    for r in rows:
        letters = r.text is not None and any(c.isalpha() for c in r.text)
        assert (r.lang_pred != "und") == letters and 0 <= r.score <= 1
    with_letters = sorted(str(r.doc_id) for r in rows if r.lang_pred != "und")
    for known in (model, language.fit_languages(no_docs)):
        kept = language.documents_in_a_language(odd_docs, known)
        assert kept.columns == [*odd_docs.columns, "language"] and sorted(str(r.doc_id) for r in kept.collect()) == with_letters


def random_texts(seed, extra=()):
    rng = np.random.default_rng(seed)
    parts = np.array([*"aabehnrt  .,'0é", "ing", "the", "  ", "\n", "漢字", "😀", "ﬁ", "́", "İ", *extra])
    return ["".join(rng.choice(parts, rng.integers(0, 60))) for _ in range(3000)] + ["", " ", "a" * 300, "ab" * 200]


def test_token_counts_equal_the_library(tokenizer_dir):
    import sentencepiece

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    counter, library = tokens.MergeCounter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = random_texts(1, ["▁", "<s>", "</s>", "<0x0A>", "\x00"])
    assert counter.count(texts) == [len(x) for x in library.encode(texts)]


def test_word_ids_equal_the_library(tokenizer_dir):
    encoder = WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    texts = random_texts(2, ["<|endoftext|>", "'re", "\xa0", "\x85"])
    expected = [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_marks_and_digits_inside_words_need_no_library(tokenizer_dir):
    encoder = WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    texts = ["It's 5 o'clock!'s", "(Über)A4/b2...\tnaïve\r\n'RE're", "", " \n "]
    expected = [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    encoder.library = None
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_a_small_memory_gives_the_same_ids(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 20)
    encoder, merged = WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json"), []
    merge = encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda parts: merged.append(parts) or merge(parts))
    texts = random_texts(3)[:400]
    expected = [e.ids for e in encoder.library.encode_batch(texts, add_special_tokens=False)]
    got = []
    for at in range(0, len(texts), 50):
        merged.clear()
        got += encoder.encode(texts[at:at + 50])
        parts = [p for new in merged for p in new]
        assert len(parts) == len(set(parts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == expected


def test_very_long_words(tokenizer_dir):
    """Made-up running text without spaces: letters, base64, Chinese signs, one letter."""
    import base64

    import sentencepiece

    rng = np.random.default_rng(5)
    n = 200_000
    texts = ["".join(rng.choice(list("etaoinshrdlu"), n)), base64.b64encode(rng.bytes(n)).decode(),
             "".join(map(chr, rng.integers(0x4E00, 0x5200, n))), "a" * n]
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    begin = time.perf_counter()
    counts = tokens.MergeCounter(path).count(texts)
    encoder = WordEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    ids = encoder.encode(texts)
    assert time.perf_counter() - begin < 60
    assert counts == [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    assert [len(i) // 4 for i in ids] == [len(e.ids) for e in encoder.library.encode_batch(texts, add_special_tokens=False)]


def test_tokens_of_odd_rows(odd_docs, tokenizer_dir):
    rows = tokens.count_tokens(odd_docs, f"{tokenizer_dir}/piece_bpe_32k.model").collect()
    assert all((r.n_tokens == 0) == (not r.text) and r.n_bytes == len((r.text or "").encode()) for r in rows)
    assert [r.doc_id for r in rows if r.over_limit] == [6]


def test_idle_workers_remember_no_words_after_packing(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(encoding.word_encoder(path).parts)])], ["n"])

    assert packing.pack_documents(odd_docs, path).filter("length > 1").count()
    rows = odd_docs.sparkSession.range(0, 8, 1, 8).mapInArrow(remembered, "n long").collect()
    assert {r.n for r in rows} == {0}


def test_first_fit_decreasing():
    rng = np.random.default_rng(7)
    sizes = rng.integers(1, 100, 500).tolist()
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room, plain = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [100] * (b == len(room))
        plain[i] = b, 100 - room[b]
        room[b] -= sizes[i]
    assert plain == {i: (bins[i], offsets[i]) for i in range(len(sizes))}


def test_packing_holds_every_id_once(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = packing.pack_documents(odd_docs, path, length=64, group_documents=4).collect()
    encoder = WordEncoder(path)
    want = Counter((r.doc_id, encoder.encode([r.text or ""])[0] + b"\x01\0\0\0") for r in odd_docs.collect())
    pieces = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert len(r.ids) == 4 * r.length <= 256
        pieces.setdefault((r.doc_id, r.doc_tokens), {}).setdefault(r.start, []).append(r.ids)
    whole = Counter((doc, b"".join(copies)) for (doc, _), parts in pieces.items() for copies in zip(*parts.values()))
    assert whole == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(no_docs, path).count() == 0


def test_mix_reaches_its_targets(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = mixing.with_copies(docs)
    by_source = rows.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                           F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r["size"] for r in by_source))
    assert all(abs(r.taken - r.target) < 0.03 * r.target and r.target <= 2 * r["size"] for r in by_source)
    assert mixing.mix_documents(docs).count() == rows.agg(F.sum("copies")).first()[0]
    assert sorted(rows.collect()) == sorted(mixing.with_copies(docs).collect())


def test_mix_of_odd_rows(odd_docs, no_docs):
    rows = mixing.with_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.copies <= 2 and r.size == len(WORD.findall(t or "")) for r, t in
               zip(sorted(rows, key=lambda r: (str(r.doc_id), r.size)),
                   [d.text for d in sorted(odd_docs.collect(), key=lambda d: (str(d.doc_id), len(WORD.findall(d.text or ""))))]))
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_documents(no_docs).count() == 0
