"""The registered corpus jobs over small tables, each against a plain computation with its own parameters."""

import os
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from custrelay.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, odd_docs, tmp_path_factory):
    """Made-up documents whose overlap lies just above and below the limit, next to odd rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    words = [f"w{i}" for i in range(103)]  # 100 shingles of four words
    rows = [(100, " ".join(words)), (101, " ".join(words[:88])), (102, " ".join(words[:87])),
            (103, " ".join(words).upper()), (104, " ".join(words[:50] + ["x"] + words[51:]))]
    near = spark.createDataFrame([(i, t, "en", s) for (i, t), s in zip(rows, ["a", "b", "c", "d", None])],
                                 "doc_id long, text string, lang string, source string")
    odd_docs.select(*near.columns).filter("doc_id IS NOT NULL AND doc_id <> 6").unionByName(near) \
        .write.parquet(f"{folder}/documents.parquet")
    return folder


def documents(folder):
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def test_near_duplicates_take_four_words_and_85_percent(spark, tables):
    def shingles(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    docs = [(d["doc_id"], shingles(d["text"])) for d in documents(tables)]
    group = {i: i for i, _ in docs}
    for _ in docs:  # smallest ids spread along the links
        for i, a in docs:
            for j, b in docs:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in jobs.near_duplicate_groups(spark, tables).collect())
    assert found == sorted((i, len(s), group[i]) for i, s in docs)
    assert group[101] == group[103] == 100 and group[104] == 100


def test_mix_meets_the_weighted_targets(spark, tables):
    sizes = defaultdict(int)
    for d in documents(tables):
        sizes[d["source"]] += len(WORD.findall(d["text"] or ""))
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    left, open_sources, target = Fraction(3, 2) * sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit >= 2 * sizes[s]}
        for s in full or open_sources:
            target[s] = 2 * sizes[s] if full else weight[s] * unit
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    rows = jobs.source_mixing(spark, tables).collect()
    assert len(rows) == len(documents(tables))
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(target[r.source]))
        assert r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0)


def test_every_twentieth_vector_is_searched(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "embeddings.parquet")).to_pylist()
    queries = {r["vec_id"] for r in table if r["vec_id"] % 20 == 0}
    for job in (jobs.nearest_vectors, jobs.similar_vectors):
        ranks = defaultdict(list)
        for r in job(spark, sf0001).collect():
            assert r.vec_id != r.query_id
            ranks[r.query_id].append(r["rank"])
        assert set(ranks) == queries and all(sorted(v) == list(range(1, 21)) for v in ranks.values())


def test_url_rules_of_the_job(spark, tmp_path):
    # made-up addresses, one for each rule and two that none decides
    urls = {"http://A.org/x": ("org/", "allow"), "https://www.example.org/es/1": ("example.org/es/", "block"),
            "https://example.org/en/12?q": ("example.org/en/1", "block"), "https://b.com/fr/": ("com/fr/", "allow"),
            "https://b.com/de/#x": ("com/de/", "block"), "https://b.com/fr": (None, None), "b.org/": (None, None)}
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    for i, (rule, verdict) in enumerate(urls.values()):
        assert found[i][0] == rule and found[i][1] in ([verdict] if rule else ["allow", "block"])
