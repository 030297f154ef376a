"""The whole pipeline over odd and over empty tables."""

from collections import Counter

import corpus_pipeline


def run(spark, docs, labels, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).select("doc_id", "start", "length", "doc_tokens").collect()


def test_pipeline_packs_one_of_each_text_with_letters(spark, odd_docs, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")  # nothing labelled: every document is drawn
    docs = odd_docs.select("doc_id", "text", "lang", "source")
    pieces = run(spark, docs, labels, tmp_path)
    # 2 repeats 1 in capitals; 3, 4, 5 and 8 have no letters; the mix may leave out documents, but repeats none over twice
    assert {p.doc_id for p in pieces} <= {1, 6, 7, 9, None} and 6 in {p.doc_id for p in pieces}
    assert max(Counter(p.doc_id for p in pieces if p.start == 0).values()) <= 2
    whole = {p.doc_id: p.doc_tokens for p in pieces}
    ids = Counter()
    for p in pieces:
        ids[p.doc_id] += p.length
    assert all(ids[i] in (n, 2 * n) for i, n in whole.items())


def test_pipeline_over_empty_tables(spark, no_docs, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert run(spark, no_docs.select("doc_id", "text", "lang", "source"), labels, tmp_path) == []


def test_found_languages_decide_the_mix(spark):
    rows = [(i, f"text {i}", None, "s", "de" if i < 10 else "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, language string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    # weights 5 and 2: German stops at twice its size, English fills up to one and a half times all words
    assert Counter(r.language for r in mixed.collect()) == {"de": 20, "en": 10}
    assert mixed.columns == docs.columns and {r.source for r in mixed.collect()} == {"s"}
