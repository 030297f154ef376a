"""Customers recovered from rejected bodies, against a plain reading of each body."""

import json

import pytest

from custrelay.operators.recovery import recovered_customers
from custrelay.plans import intake
from custrelay.schemas import PROFILE_FIELDS
from custrelay.session import read_table

NOT_JSON = object()


def strict(text):
    try:
        return json.loads(text.strip(" \t\r\n"))
    except (ValueError, AttributeError):
        return NOT_JSON


def plain_recovery(body):
    """(part, form, fields) of every customer in one rejected body; values that are not text as parsed JSON."""
    if body is None or isinstance(strict(body), dict):
        return []

    def profile(found):
        return tuple(found.get(f, "") for f in PROFILE_FIELDS)
    value = strict(body)
    if isinstance(value, list):
        return [(i, "array", profile(v)) for i, v in enumerate(value, 1) if isinstance(v, dict)]
    if value is NOT_JSON:
        try:
            first = json.JSONDecoder().raw_decode(body.lstrip(" \t\r\n"))[0]
        except ValueError:
            first = None
        if isinstance(first, dict):
            return [(1, "trailing", profile(first))]
    quoted = strict(body.replace("'", '"'))
    if isinstance(quoted, dict):
        return [(1, "quotes", profile(quoted))]
    pieces = [p.split("=", 1) for p in body.split("&")]
    if all(len(p) == 2 for p in pieces) and any(p[0] in PROFILE_FIELDS for p in pieces):
        return [(1, "form", profile(dict(pieces)))]
    return []


def compared(got, want):
    assert set(got) == set(want)
    for key, fields in want.items():
        for mine, plain in zip(got[key], fields):
            if plain is not None and not isinstance(plain, str):
                assert json.loads(mine) == plain
            else:
                assert mine == plain


# Made-up broken bodies.
ODD = ['[{"email":"a@x.example"},3,{"email":null,"email":"b"}]', "[]", '{"city":"Ulm"} {"city":"Bonn"}', ' {"city":{"b":1,"a":[2]}} x', "{'city':'Ulm'}",
       "{'city':'L'Aquila'}", "city=Ulm&email=a=b&city=%20Bonn", "city=Ulm&", "town=Ulm", "city", "", "  ", None, "null", "7", '"x=1"', '{"city":"Ulm"',
       '[{"city":"Ulm"}] x', "city=", "=&phone=1\n2", '{"zipcode":501,"phone":true}}', "['a']", "City=Ulm", '{"city":"a&b=c"', "city={'a':1}"]


def test_forms_of_odd_bodies(spark):
    got = recovered_customers(spark.createDataFrame(list(enumerate(ODD)), "request_id long, body string")).collect()
    compared({(r.request_id, r.part, r.form): r[3:] for r in got},
             {(i, part, form): fields for i, b in enumerate(ODD) for part, form, fields in plain_recovery(b)})


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_quarantine_of_a_request_log(spark, request, tmp_path, tables):
    tables = request.getfixturevalue(tables)
    bodies = {r.request_id: r.body for r in read_table(spark, tables, "ingest_requests").select("request_id", "body").collect()}
    taken = intake.ingest_bodies_job(spark, tables, work_dir=str(tmp_path / "taken"))
    paths = intake.reprocess_quarantine_job(spark, taken["quarantine"], taken["store"], str(tmp_path / "again"))
    recovered, store, quarantine = (spark.read.parquet(paths[p]) for p in ("recovered", "store", "quarantine"))
    found = recovered.collect()
    compared({(r.request_id, r.part, r.form): [r[f] for f in PROFILE_FIELDS] for r in found},
             {(i, part, form): fields for i, b in bodies.items() for part, form, fields in plain_recovery(b)})
    ids = {r.id for r in found}
    assert len(ids) == len(found) and ids <= {r.id for r in store.select("id").collect()}
    assert store.count() == spark.read.parquet(taken["store"]).count() + len(found)
    rejected = {r.request_id for r in spark.read.parquet(taken["quarantine"]).select("request_id").collect()}
    assert {r.request_id for r in quarantine.collect()} == rejected - {r.request_id for r in found}
