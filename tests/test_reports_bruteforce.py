"""Reports without reference SQL, checked against brute-force Python over the same tables."""

import hashlib
import json

import numpy as np
import pandas as pd

from custrelay.plans import delivery, exports, intake, pipelines

FIELDS = ["firstname", "lastname", "email", "phone", "city", "state", "country", "zipcode"]
PAYLOAD = FIELDS + ["country_id"]


def _accepted(tables):
    log = pd.read_parquet(f"{tables}/ingest_requests.parquet").drop_duplicates("request_id")
    out = {}
    for r in log.itertuples():
        if r.body is None:
            continue
        try:
            v = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(v, dict):
            out[int(r.request_id)] = (v, r.body, r.source)
    return out, log


def _none(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else v


def test_payload_json(spark, sf001, odd):
    for tables in (sf001, odd):
        got = {r.export_row: json.loads(r.payload) for r in exports.profile_payload_json(spark, tables).collect()}
        rows = pd.read_parquet(f"{tables}/profile_exports.parquet")
        assert len(got) == len(rows)
        for r in rows.itertuples():
            assert got[r.export_row] == {f: _none(getattr(r, f)) for f in PAYLOAD}


def test_key_reports(spark, sf001, odd):
    for tables in (sf001, odd):
        acc, _ = _accepted(tables)
        unknown = {}
        types = {}
        for obj, _, _ in acc.values():
            for k, v in obj.items():
                if k not in FIELDS:
                    unknown[k] = unknown.get(k, 0) + 1
            for f in FIELDS:
                if f in obj and obj[f] is not None and not isinstance(obj[f], str):
                    t = ("boolean" if isinstance(obj[f], bool) else "number" if isinstance(obj[f], (int, float))
                         else "object" if isinstance(obj[f], dict) else "array")
                    types[(f, t)] = types.get((f, t), 0) + 1
        got = {r.key: (r.near_field, r.requests) for r in intake.unknown_body_keys(spark, tables).collect()}
        want = {k: (k.strip(" \t\r\n").lower() if k.strip(" \t\r\n").lower() in FIELDS else None, n)
                for k, n in unknown.items()}
        assert got == want
        got_types = {(r.field, r.value_type): r.requests for r in intake.nonstring_field_values(spark, tables).collect()}
        assert got_types == types


def test_same_body_requests(spark, sf001, odd):
    for tables in (sf001, odd):
        acc, _ = _accepted(tables)
        groups = {}
        for rid, (_, body, source) in acc.items():
            groups.setdefault(body, []).append((rid, source))
        want = {hashlib.md5(b.encode("utf-8")).hexdigest(): (len(v), min(r for r, _ in v), sorted({s for _, s in v}))
                for b, v in groups.items() if len(v) >= 2}
        got = {r.body_md5: (r.requests, r.first_request_id, list(r.sources))
               for r in intake.same_body_requests(spark, tables).collect()}
        assert got == want


def test_heavy_hitters_on_log(spark, sf001):
    acc, _ = _accepted(sf001)
    emails = [obj["email"].strip(" \t\r\n").lower() for obj, _, _ in acc.values()
              if isinstance(obj.get("email"), str) and obj["email"].strip(" \t\r\n")]
    n = len(emails)
    counts = pd.Series(emails).value_counts()
    got = {r.email: r.est_requests for r in intake.heavy_hitter_emails(spark, sf001).collect()}
    for e, c in counts.items():
        if c > 0.01 * n:
            assert e in got
        if c < 0.005 * n:
            assert e not in got
    for e, est in got.items():
        assert abs(est - counts[e]) <= 0.001 * n


def test_ledger(spark, sf001, tmp_path):
    got = delivery.delivery_ledger(spark, sf001, str(tmp_path / "ledger")).toPandas().set_index("attempt_id")
    attempts = pd.read_parquet(f"{sf001}/delivery_attempts.parquet")
    rows = pd.read_parquet(f"{sf001}/profile_exports.parquet").set_index("export_row")
    assert len(got) == len(attempts)
    for a in attempts.itertuples():
        g = got.loc[a.attempt_id]
        status = None if pd.isna(a.http_status) else int(a.http_status)
        ok = status is not None and 100 <= status <= 399
        assert g.status == ("success" if ok else "failed")
        assert (pd.isna(g.error) if ok else g.error == a.error or (pd.isna(g.error) and a.error is None))
        legacy = a.error if a.error is not None else (None if status is None else str(status))
        assert (g.legacy_status_code == legacy) or (legacy is None and pd.isna(g.legacy_status_code))
        if a.export_row in rows.index:
            r = rows.loc[a.export_row]
            assert json.loads(g.payload) == {f: _none(r[f]) for f in PAYLOAD}


def test_request_item_reconcile(spark, sf001):
    acc, log = _accepted(sf001)
    items = pd.read_parquet(f"{sf001}/stored_customers.parquet")
    counts = items.dropna(subset=["request_id"]).groupby("request_id").size()
    got = {r.request_id: (r.in_log, r.accepted, r.items)
           for r in intake.request_item_reconcile(spark, sf001).collect()}
    ids = set(int(x) for x in log.request_id) | set(int(x) for x in counts.index)
    assert set(got) == ids
    for rid in ids:
        in_log = rid in set(log.request_id)
        want = (in_log, (rid in acc) if in_log else None, int(counts.get(rid, 0)))
        assert got[rid] == want


def test_partition_reports(spark, sf001):
    n = len(pd.read_parquet(f"{sf001}/profile_exports.parquet"))
    row = pipelines.repartition_by_row_count(spark, sf001).first()
    assert row.total_rows == n and row.partitions == max(1, round(n / 800))
    profile = pipelines.partition_profile(spark, sf001).toPandas()
    assert profile.rows.sum() == n and len(profile) == row.partitions
    assert profile.rows.max() - profile.rows.min() <= 1
