"""Request body validation, normalization, ids and replies."""

import json
import uuid

import pandas as pd
from pyspark.sql import functions as F

from custrelay.functions.ids import repeatable_uuid
from custrelay.operators import intake
from custrelay.plans import intake as intake_jobs

# Request bodies made up for the tests, one per edge case.
BODIES = [
    (1, '{"firstname":"Ada", "lastname":"Quill"}'),
    (2, "{}"),
    (3, '{"email": null}'),
    (4, '{"Email": "x"}'),
    (5, '{"zipcode": 501}'),
    (6, '{"city": {"k": 1}}'),
    (7, "{bad"),
    (8, "{'city': 'x'}"),
    (9, ""),
    (10, None),
    (11, "[1]"),
    (12, "null"),
    (13, '{"city": "a", "city": "b"}'),
    (14, '{"city": "a"} junk'),
    (15, '  {"newsletter": true, "country_id": 7}\n'),
    (16, '{"a":1}, {"b":2}'),
    (17, '{"a":1}] x'),
    (18, '"text"'),
    (19, "   "),
    (20, "a=1&b=2"),
]


def _frame(spark):
    return spark.createDataFrame(BODIES, "request_id long, body string")


def python_reason(body):
    if body is None:
        return "null_body"
    try:
        value = json.loads(body)
    except ValueError:
        return "not_json"
    return None if isinstance(value, dict) else "not_object"


def test_reasons_match_python_json(spark):
    got = {r.request_id: r.reason for r in intake.request_reasons(_frame(spark)).collect()}
    for rid, body in BODIES:
        assert got[rid] == python_reason(body), (rid, body)


def test_normalized_fields_keep_absent_apart_from_null(spark):
    rows = {r.request_id: r for r in intake.normalize_bodies(_frame(spark).withColumn(
        "received_at", F.current_timestamp())).collect()}
    assert rows[1].firstname == "Ada" and rows[1].lastname == "Quill" and rows[1].email == ""
    assert rows[1].absent_fields == ["email", "phone", "city", "state", "country", "zipcode"]
    assert all(getattr(rows[2], f) == "" for f in ("firstname", "email", "zipcode"))
    assert rows[3].email is None and "email" not in rows[3].absent_fields
    assert rows[4].email == ""
    assert rows[5].zipcode == "501"
    assert json.loads(rows[6].city) == {"k": 1}
    assert rows[13].city == "b"
    assert 14 not in rows and 7 not in rows


def test_reference_acknowledgement(spark):
    """A body with only first and last name: 200, names unchanged, canonical UUID id."""
    log = spark.createDataFrame([(1, '{"firstname":"Ada", "lastname":"Quill"}'), (2, "[1]")],
                                "request_id long, body string")
    outcomes = intake.ingest_outcomes(log).checkpoint()
    replies = {r.request_id: r for r in intake.acknowledgements(outcomes).collect()}
    assert replies[1].statusCode == 200
    body = json.loads(replies[1].body)
    assert body["message"] == "Customer created"
    item = body["item"]
    assert item["firstname"] == "Ada" and item["lastname"] == "Quill"
    assert str(uuid.UUID(item["id"])) == item["id"] and uuid.UUID(item["id"]).version == 4
    assert item["email"] == "" and item["zipcode"] == ""
    assert replies[2].statusCode == 400
    bad = json.loads(replies[2].body)
    assert bad["message"] and "item" not in bad


def test_same_body_twice_gets_two_ids(spark):
    log = spark.createDataFrame([(1, '{"firstname":"A"}'), (2, '{"firstname":"A"}'), (2, '{"firstname":"A"}')],
                                "request_id long, body string")
    rows = intake.ingest_outcomes(log).checkpoint().collect()
    assert len(rows) == 2 and len({r.id for r in rows}) == 2


def test_repeatable_uuid_form():
    import hashlib

    def expected(seed, key):
        h = list(hashlib.md5(f"{seed}:{key}".encode()).hexdigest())
        h[12] = "4"
        h[16] = "0123456789abcdef"[8 + int(h[16], 16) % 4]
        s = "".join(h)
        return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.range(0, 200).select(repeatable_uuid(7, F.col("id")).alias("u"), "id")
    for r in df.collect():
        assert r.u == expected(7, r.id)


def test_ingest_job_laws(spark, sf0001):
    paths = intake_jobs.ingest_bodies_job(spark, sf0001)
    outcomes = spark.read.parquet(paths["outcomes"]).toPandas()
    store = spark.read.parquet(paths["store"]).toPandas()
    replies = spark.read.parquet(paths["replies"]).toPandas()
    log = pd.read_parquet(f"{sf0001}/ingest_requests.parquet").drop_duplicates("request_id")
    assert len(outcomes) == len(log) == len(replies)
    accepted = outcomes[outcomes.accepted]
    assert accepted.id.is_unique and accepted.id.notna().all()
    assert set(store.id) == set(accepted.id)
    ids_in_replies = {json.loads(b)["item"]["id"] for b in replies[replies.statusCode == 200].body}
    assert ids_in_replies == set(accepted.id)
    assert (outcomes.status_code == outcomes.accepted.map({True: 200, False: 400})).all()
    quarantine = spark.read.parquet(paths["quarantine"]).toPandas().set_index("request_id")
    rejected = outcomes[~outcomes.accepted]
    assert set(quarantine.index) == set(rejected.request_id)
    bodies = log.set_index("request_id").body
    for rid, row in quarantine.iterrows():
        assert row.reason and ((row.body is None and bodies[rid] is None) or row.body == bodies[rid])


FIELDS = ["firstname", "lastname", "email", "phone", "city", "state", "country", "zipcode"]


def _python_requests(tables):
    log = pd.read_parquet(f"{tables}/ingest_requests.parquet").drop_duplicates("request_id")
    out = {}
    for rid, body in zip(log.request_id, log.body):
        out[int(rid)] = (python_reason(body), json.loads(body) if python_reason(body) is None else None)
    return out


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def _same_text(got, value):
    if isinstance(value, (dict, list)):
        return got is not None and json.loads(got) == value
    if isinstance(value, bool):
        return got == ("true" if value else "false")
    if isinstance(value, (int, float)):
        return got is not None and float(got) == float(value)
    return got == value


def test_request_log_against_python_json(spark, sf001, odd):
    for tables in (sf001, odd):
        ref = _python_requests(tables)
        reasons = {r.request_id: r.reason for r in intake_jobs.validate_request_bodies(spark, tables).collect()}
        assert reasons == {k: v[0] for k, v in ref.items()}
        norm = {r.request_id: r for r in intake_jobs.normalize_bodies(spark, tables).collect()}
        accepted = {k: v[1] for k, v in ref.items() if v[0] is None}
        assert set(norm) == set(accepted)
        for rid, obj in accepted.items():
            row = norm[rid]
            for f in FIELDS:
                got = getattr(row, f)
                if f not in obj:
                    assert got == "" and f in row.absent_fields
                elif obj[f] is None:
                    assert got is None
                else:
                    assert _same_text(got, obj[f]), (rid, f, got, obj[f])
        keys = {(r.request_id, r.key): (r.value_type, r.value_text)
                for r in intake_jobs.parse_body_keys(spark, tables).collect()}
        want = {(rid, k): v for rid, obj in accepted.items() for k, v in obj.items()}
        assert set(keys) == set(want)
        for key, value in want.items():
            vtype, text = keys[key]
            assert vtype == _json_type(value)
            assert (text is None) if value is None else _same_text(text, value)


def test_acknowledgements_on_log(spark, sf0001):
    replies = intake_jobs.build_acknowledgements(spark, sf0001).toPandas()
    reasons = {r.request_id: r.reason for r in intake_jobs.validate_request_bodies(spark, sf0001).collect()}
    assert set(replies.request_id) == set(reasons)
    ids = []
    for r in replies.itertuples():
        body = json.loads(r.body)
        if reasons[r.request_id] is None:
            assert r.statusCode == 200 and body["message"] == "Customer created"
            ids.append(body["item"]["id"])
            assert uuid.UUID(ids[-1]).version == 4 and str(uuid.UUID(ids[-1])) == ids[-1]
        else:
            assert r.statusCode == 400 and body["message"] and "item" not in body
    assert len(ids) == len(set(ids))


def test_intake_store_lag_against_exact(spark, sf001):
    import numpy as np
    got = intake_jobs.intake_store_lag(spark, sf001).toPandas().set_index("day")
    log = pd.read_parquet(f"{sf001}/ingest_requests.parquet").drop_duplicates("request_id")
    items = pd.read_parquet(f"{sf001}/stored_customers.parquet").dropna(subset=["request_id", "written_at"])
    j = items.merge(log[["request_id", "received_at"]], on="request_id")
    j["lag"] = (j.written_at - j.received_at).dt.total_seconds()
    j["day"] = j.received_at.dt.tz_convert("UTC").dt.date if j.received_at.dt.tz is not None else j.received_at.dt.date
    assert len(got) == j.day.nunique()
    for day, g in j.groupby("day"):
        row = got.loc[day]
        vals = np.sort(g.lag.to_numpy())
        n = len(vals)
        assert row["items"] == n and abs(row["max_seconds"] - vals[-1]) < 1e-6
        for q, p in ((0.5, row["p50_seconds"]), (0.95, row["p95_seconds"])):
            below, at_most = (vals < p - 1e-9).sum(), (vals <= p + 1e-9).sum()
            assert below <= q * n + 0.01 * n + 1 and at_most >= q * n - 0.01 * n - 1


def test_rejection_report_against_python(spark, sf001, odd):
    for tables in (sf001, odd):
        got = intake_jobs.body_rejection_report(spark, tables).toPandas().set_index(["day", "source"])
        log = pd.read_parquet(f"{tables}/ingest_requests.parquet").drop_duplicates("request_id")
        log["r"] = log.body.map(lambda b: python_reason(b) or "accepted")
        log["day"] = log.received_at.dt.tz_convert("UTC").dt.date if log.received_at.dt.tz is not None \
            else log.received_at.dt.date
        want = log.groupby(["day", "source", "r"]).size().unstack(fill_value=0)
        assert len(got) == len(want)
        for key in want.index:
            for col in ("accepted", "null_body", "not_json", "not_object"):
                assert got.loc[key, col] == want.loc[key].get(col, 0)
        assert (got.requests == got[["accepted", "null_body", "not_json", "not_object"]].sum(axis=1)).all()
