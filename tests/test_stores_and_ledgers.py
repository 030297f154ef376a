"""Stores whose folders disagree on types, ledgers of the old format, and ids that last."""

import datetime as dt
import json

from custrelay.operators.legacy import read_printed
from custrelay.operators.ranking import number_new_values
from custrelay.plans.delivery import import_legacy_ledger
from custrelay.schemas import PAYLOAD_FIELDS
from custrelay.sources.csv import write_csv
from custrelay.sources.keyed import scan_varied_items


def test_attributes_with_several_types_become_text(spark, tmp_path):
    when = dt.datetime(2026, 5, 1)
    parts = [("id string, city struct<name:string,district:long>, n int, at timestamp", [("a", ("Ulm", 3), 1, when), ("b", None, None, None)]),
             ("id string, city string, n long, zip double", [("c", "", 1 << 40, 501.0), ("d", "Bonn", 2, 1.5e12), ("e", None, 3, 0.25)]),
             ("id string, city array<int>, zip string", [("f", [1, 2], "00501")])]
    for i, (schema, rows) in enumerate(parts):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / str(i)))
    got = scan_varied_items(spark, *[str(tmp_path / str(i)) for i in range(3)])
    assert dict(got.dtypes) == {"id": "string", "city": "string", "n": "bigint", "at": "timestamp", "zip": "string"}
    rows = {r.id: r for r in got.collect()}
    assert json.loads(rows["a"].city) == {"name": "Ulm", "district": 3} and json.loads(rows["f"].city) == [1, 2]
    assert [rows[i].city for i in "bcde"] == [None, "", "Bonn", None]
    assert [rows[i].zip for i in "abcdef"] == [None, None, "501", "1500000000000", "0.25", "00501"]
    assert (rows["c"].n, rows["f"].n, rows["a"]["at"], rows["c"]["at"]) == (1 << 40, None, when, None)


def test_old_ledger_rows(spark, tmp_path):
    # made-up values that are hard to print: quotes, backslashes, line breaks, controls, signs outside the BMP
    texts = ["O'Brien", 'the "Q"', "'\"", "a\\n\nb\r\t", "\x07é漢😀 ", "", None, "None", "{'x': 1}"]
    payloads = [dict.fromkeys(PAYLOAD_FIELDS, t) | {"country_id": None} for t in texts]
    codes = ["200", "404 Client Error: Not Found for url: https://x.invalid", "503 Server Error", "5030", "500\n", "ReadTimeout:\nread timed out",
             "500", None, "404 client error"]
    rows = [("success" if c == "200" else "failed", str(p), c) for p, c in zip(payloads, codes)] + [("failed", "{'firstname': 'cut", "500")]
    write_csv(spark.createDataFrame(rows, "status string, payload string, status_code string"), str(tmp_path / "old"), single_file=False)
    got = import_legacy_ledger(spark, str(tmp_path / "old")).collect()
    numbers = [200, 404, 503, None, None, None, 500, None, None]
    want = [(s, n, None if s == "success" else c, *p.values()) for (s, _, c), n, p in zip(rows, numbers, payloads)]
    assert sorted(map(tuple, got), key=repr) == sorted([*want, ("failed", 500, "500", *[None] * 9)], key=repr)


def test_one_unreadable_payload_leaves_the_others():
    assert read_printed(["{'a': 1}", "{'a': ", None, "{}, {}", "{'a': 2}"]) == [{"a": 1}, {}, {}, {}, {"a": 2}]


def test_ids_last_when_new_files_come(spark, tmp_path):
    files = [("f1", ["Norvale", "albania", None]), ("f2", ["Åland", "", "Norvale", "Zambia"]), ("f3", ["Belize", "norvale"])]

    def table(some):
        return spark.createDataFrame([(f, c) for f, values in some for c in values], "export_file string, country string")
    want = {"Norvale": 1, "albania": 2, "": 3, "Zambia": 4, "Åland": 5, "Belize": 6, "norvale": 7, None: None}
    at_once = number_new_values(table(files), str(tmp_path / "once")).collect()
    assert {r.country: r.country_id for r in at_once} == want and len(at_once) == 9
    for end in (1, 2, 2, 3, 3):
        rows = number_new_values(table(files[:end]), str(tmp_path / "runs")).collect()
        assert all(r.country_id == want[r.country] for r in rows)
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 7
