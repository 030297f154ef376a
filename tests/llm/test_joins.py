"""Near copies, vector search, url rules and web archives against brute force."""

import random

import numpy as np
import pyarrow as pa

from custrelay.llm import jaccard, tables, textarrays, url_rules, vector_search, warc


def shingles(text, n):
    words = (text or "").lower().split()
    return frozenset(zip(*(words[i:] for i in range(n)))) if len(words) >= n else frozenset([tuple(words)]) - {()}


def plain_groups(texts, n, percent):
    sets = {i: shingles(t, n) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in sets:
        for j in sets:
            both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if i < j and either and 100 * both >= percent * either and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_of_edited_copies(spark):
    rng = random.Random(11)
    texts = {}
    for _ in range(60):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 6, 9, 14, 40, 150]))]
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(99)}"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for words, percent in ((4, 85), (2, 60)):
        rows = jaccard.similar_groups(docs, words, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, words, percent)


def test_cell_larger_than_a_task(spark):
    rng = random.Random(17)
    texts = []
    for centre in range(3):  # crowds whose edges do not link with each other, with half of their words in common
        words = [f"s{i}" for i in range(60)] + [f"c{centre}-{i}" for i in range(60)]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts = sorted(set(texts))
    sets = [s for part in textarrays.of_column(pa.array(texts)) for s in jaccard.shingle_sets(part, 4)]
    nodes = [jaccard.set_signature(s) for s in sets]
    cells = spark.createDataFrame([(1, n, len(s), t) for n, s, t in zip(nodes, sets, texts)],
                                  "cell long, node long, n_shingles long, text string")
    linked = {r.node: r.component for r in jaccard._join_large(cells, 4, 85, 2000).collect()}
    first = {}
    got = [first.setdefault(linked.get(n, n), i) for i, n in enumerate(nodes)]
    assert got == [group for _, group in plain_groups(dict(enumerate(texts)), 4, 85).values()]


def test_a_common_passage_makes_no_large_region(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(50))
    texts = {n: " ".join(f"t{n}-{i}" for i in range(45)) + " " + passage for n in range(120)}
    texts |= {200 + n: texts[n] + " end" for n in range(5)}

    def too_large(*_):
        raise AssertionError("texts that cannot link are joined as one region")

    monkeypatch.setattr(jaccard, "_join_large", too_large)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = jaccard.similar_groups(docs, 4, 85, task_shingles=2000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, 4, 85)


def test_crowded_region_is_joined_exactly():
    rng = np.random.default_rng(12)
    centres = [rng.choice(1 << 40, 60, replace=False).astype(np.uint64) for _ in range(4)]
    centres[1][:30] = centres[0][:30]
    sets = []
    for i in range(300):
        s = centres[i % 4].copy()
        s[rng.integers(0, 60, rng.integers(0, 9))] = rng.integers(1 << 41, 1 << 42, dtype=np.uint64)
        sets.append(np.unique(s))
    region = jaccard.Region(sets, 85)
    region.join(np.arange(300))
    group = np.arange(300)
    for i in range(300):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                group[np.isin(group, [group[i], group[j]])] = min(group[i], group[j])
    assert (region.component == group).all()


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(13)
    for n in [6, 7, 8, 9, 15, 16, 17, 31, 60, 130, 500] * 20:
        first = rng.integers(1, 1 << 63, n, dtype=np.uint64)
        second = first[:n - int(rng.integers(0, n // 6 + 1))]
        second = np.unique(np.append(second, rng.integers(1, 1 << 63, int(rng.integers(0, n // 12 + 1)), dtype=np.uint64)))
        first = np.unique(first)
        both = len(np.intersect1d(first, second))
        if 100 * both >= 85 * (len(first) + len(second) - both) and both < max(len(first), len(second)):
            assert np.intersect1d(jaccard.part_keys(first, 85), jaccard.part_keys(second, 85)).size


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = jaccard.similar_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}
    assert all(r.n_shingles == 0 and r.component_id == r.doc_id for r in rows if r.doc_id in (3, 4, 5))
    kept = jaccard.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("doc_id = 2").count() == 0
    assert jaccard.one_of_each_group(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (2, text("a") + " end"), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("a") + " more"),
            (None, text("d")), (None, text("d")), (None, text("d") + " end"), (4, ""), (4, ""), (5, ""), (6, None)]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "")[:2]) for r in kept if r.doc_id) == \
        [(1, "a0"), (2, "b0"), (3, "c0"), (4, ""), (5, ""), (6, "")]
    assert [r.text[:2] for r in kept if r.doc_id is None] == ["d0"]


def test_membership_filter_loses_no_member(spark):
    members = spark.range(0, 3000, 3).withColumnRenamed("id", "k")
    passed = {r.k for r in tables.maybe_in(spark.range(3000).withColumnRenamed("id", "k"), "k", members).collect()}
    assert passed >= set(range(0, 3000, 3)) and len(passed) < 1100


def test_search_against_all_products(spark):
    rng = np.random.default_rng(14)
    vectors = [(i, rng.normal(0, 0.3, 16).round(1).tolist()) for i in range(500)]
    odd = [(600, None), (601, [None] * 16), (602, [float("nan")] * 16), (603, [float("inf")] * 16), (None, [1.0] * 16)]
    table = vector_search.rounded_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    rows = vector_search.search_largest(table, table.filter("vec_id % 20 = 0"), k=7, shard_vectors=90, block_queries=9).collect()
    terms = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float))
    want = []
    for q in range(0, 500, 20):
        scores = terms @ terms[q]
        best = sorted((-scores[i], i) for i in range(500) if i != q)[:7]
        want += [(q, n + 1, i, int(-s)) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, rows)) == want
    few = table.filter("vec_id < 3")
    assert vector_search.search_largest(few, few).count() == 6
    assert vector_search.search_largest(table.limit(0), table.limit(0)).count() == 0


def test_search_with_repeated_query_rows():
    rng = np.random.default_rng(18)
    for copies, others in ((2, 20), (3, 500), (90, 500)):
        vectors = rng.integers(-20, 20, (copies + others, 8)).astype(float)
        vectors[:copies] = 30
        ids = np.maximum(np.arange(copies + others) - copies + 1, 0)
        (at, scores), = vector_search.best_in_shard(vectors[:1], ids[:1], vectors, ids, 20)
        want = sorted((-s, i) for s, i in zip(vectors @ vectors[0], ids) if i)[:20]
        assert list(zip(-scores, ids[at])) == want


def test_longest_url_rule_wins(spark):
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "A.com", "c.a.com", ""]
    rng = random.Random(15)
    path = lambda: "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))
    rules = [(h, path(), rng.choice(["allow", "block"])) for h in hosts[:6] for _ in range(3)] + [(None, "/", "block")]
    urls = [None, "org/x", "http://", "http://a.org"] + [f"http://{rng.choice(hosts)}{path()}?q=/" for _ in range(300)] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        fit = [(len(h) + len(p), len(h), v, h.lower() + p) for h, p, v in rules[:-1]
               if (r.host == h.lower() or r.host.endswith("." + h.lower())) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == ((max(fit)[3], max(fit)[2]) if fit else (None, "allow"))


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(16)
    parts = ["\r\n", "\n", "\r\n\r\n", "WARC/1.1", "é", "x" * 5000]
    pages = [(i, None if i % 7 == 0 else f"http://h/{i} é\r\n", "".join(rng.choices(parts, k=rng.randrange(4)))) for i in range(800)]
    pages += [(900, "http://h/", None), (900, "http://h/", None), (None, None, "no id")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    first, second = f"{tmp_path}/captured", f"{tmp_path}/deduplicated"
    warc.write_captures(table, first)
    read = warc.read_archives(spark, first)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.record_id, bytes(r.payload).decode()) for r in read.collect()), key=key) == \
        sorted(((i, html or "") for i, _, html in pages), key=key)
    warc.deduplicate(spark, first, second)
    original = {}
    for i, _, html in pages:
        original[html or ""] = min(original.get(html or "", i or 0), i or 0)
    by_id = {i: html or "" for i, _, html in pages}
    rows = warc.resolve(warc.read_archives(spark, second)).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = by_id[r.record_id]
        stored = r.record_id is None or original[html] == r.record_id
        assert (r.record_type, r.refers_to) == (("response", None) if stored else ("revisit", original[html]))
        assert r.payload_bytes == len(html.encode()) and r.payload_digest == warc.payload_digest(html.encode())
