"""Spelling variants, source divergence and hashed vector search against plain versions."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from custrelay.llm import divergence, jobs, neighbours, spelling
from custrelay.session import read_table

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_word_counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(ASCII_LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def plain_forms(counts):
    gaps, near, form = defaultdict(set), defaultdict(set), {}
    for w in counts:
        for i in range(len(w)):
            gaps[w[:i], w[i + 1:]].add(w)
            if w[:i] + w[i + 1:] in counts:
                near[w].add(w[:i] + w[i + 1:])
                near[w[:i] + w[i + 1:]].add(w)
    for words in gaps.values():
        for w in words:
            near[w] |= words - {w}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best
    out = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return out


def test_spelling_variants_of_a_corpus(spark, sf0001):
    rows = read_table(spark, sf0001, "documents").select("doc_id", "text").collect()
    got = jobs.spelling_variants(spark, sf0001)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_forms(plain_word_counts(rows)), key=str)


def test_common_forms_of_odd_words(spark):
    # made-up words: runs of one letter, chains of forms, ties, letters outside ASCII, lengths around the trie's limit
    long = "ab" * 19
    words = {"aaaaaa": 1000, "aaaaaaa": 100, "aaaaaaaa": 20, "baaaaa": 20, "abaaaa": 100, "zebras": 5, "zebrás": 5, "zebra": 24,
             "zebrass": 25, long + "a": 10, long + "ab": 50, long + "aba": 10, long + "abab": 300, "x" * 70_000: 6, "x" * 69_999 + "y": 30,
             "x" * 69_999: 31}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = spelling.common_forms(table).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_forms({w: n for w, n in words.items() if len(w) < 100}) | {
        (w, "x" * 69_999 if n == 6 else None, "x" * 69_999 if n == 6 else w, n, 2, 31 if n == 6 else None)
        for w, n in words.items() if len(w) > 100}, key=str)


def test_word_counts_of_odd_documents(spark, odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert dict(map(tuple, spelling.count_words(odd_docs).collect())) == plain_word_counts(rows)
    assert spelling.group_spellings(no_docs).count() == 0


def plain_audit(rows, least=3, top=200):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [t.translate(ASCII_LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}
        each = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            p = each[s]
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in each.items() if o != s]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t) for t in kept if counts[lang, s][t] and p[t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))[:top if part == "term" else None]
                out += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return out


def test_source_divergence_of_a_corpus(spark, sf0001):
    rows = read_table(spark, sf0001, "documents").select("lang", "source", "text").collect()
    got = jobs.source_divergence(spark, sf0001)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_audit(rows))


def test_source_divergence_of_odd_documents(spark, odd_docs, no_docs):
    rows = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, divergence.audit_sources(odd_docs).collect())) == sorted(plain_audit(rows))
    assert divergence.audit_sources(no_docs).count() == 0


def test_pointers_sort_long_and_equal_spans():
    spans = [b"abc", b"abcdefgh", b"abcdefghi", b"q" * 100 + b"b", b"q" * 100 + b"a", b"abc", b"q" * 100 + b"b", b"abcdefgh", b"q" * 64]
    data = np.frombuffer(b"".join(spans), np.uint8)
    sizes = np.array([len(s) for s in spans])
    order, new = divergence.sort_pointers(data, np.cumsum(sizes) - sizes, sizes)
    assert order.tolist() == sorted(range(len(spans)), key=lambda i: (spans[i], i))
    ordered = [spans[i] for i in order]
    assert new.tolist() == [i == 0 or ordered[i] != ordered[i - 1] for i in range(len(spans))]


def plain_search(vectors, queries, k):
    out = {}
    for q, x in queries.items():
        scores = sorted((-float((np.array(v, float) * np.array(x, float)).sum()), i) for i, v in vectors.items() if i != q and len(v) == len(x))
        out[q] = [i for _, i in scores[:k]]
    return out


def test_hashed_search_finds_nearly_all_neighbours(spark, odd):
    vectors = neighbours.usable_vectors(read_table(spark, odd, "embeddings"))
    table = {r.vec_id: r.x for r in vectors.collect()}
    want = plain_search(table, {q: x for q, x in table.items() if q % 20 == 0}, 20)
    got = jobs.similar_vectors(spark, odd).orderBy("query_id", "rank").collect()
    found = defaultdict(list)
    for r in got:
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(np.dot(np.array(table[r.query_id], float), np.array(table[r.vec_id], float)), abs=1e-12)
        assert r["rank"] == len(found[r.query_id])
    assert sum(len(set(found[q]) & set(w)) for q, w in want.items()) >= 0.9 * sum(map(len, want.values()))


def test_hashed_search_over_odd_vectors(spark):
    # made-up vectors: equal ones, other lengths, other norms, unusable ones
    rows = [(i, [3.0, 4.0]) for i in range(40)] + [(50, [0.0, 0.0]), (51, None), (None, [1.0, 0.0]), (52, [float("nan"), 1.0]),
                                                   (53, [1.0, None]), (54, [1.0, 2.0, 3.0]), (55, [30.0, 40.0]), (56, [-1.0, 0.5])]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = neighbours.search_nearest(vectors, vectors.filter("vec_id in (0, 30, 54)"), k=5, recall=0.9999, part_vectors=8)
    found = defaultdict(list)
    for r in got.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert found == {0: [(55, 250.0), *[(i, 25.0) for i in (1, 2, 3, 4)]], 30: [(55, 250.0), *[(i, 25.0) for i in (0, 1, 2, 3)]]}
    assert neighbours.search_nearest(vectors.limit(0), vectors.limit(0)).count() == 0
