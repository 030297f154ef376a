"""Requests sent again within a day store no second customer."""

import datetime as dt
import json
import random

from custrelay.streaming import resends
from custrelay.streaming.common import apply_stream_conf, stream_parquet

DAY = dt.timedelta(days=1)


def plain_outcomes(rows):
    seen, out = {}, {}
    for received, request, body in sorted({(r[1], r[0], r[2]) for r in rows}):
        try:
            if not isinstance(json.loads(body), dict):
                continue
        except (TypeError, ValueError):
            continue
        last, stored = seen.get(body, (None, None))
        resend = last is not None and received - last <= DAY
        stored = stored if resend else request
        seen[body] = received, stored
        out[request] = ("resend" if resend else "stored", stored)
    return out


def test_resends_over_batches_and_restarts(spark, tmp_path):
    """Made-up requests: few bodies, sent at random times of ten days, some exactly a day apart."""
    apply_stream_conf(spark)
    rng, start = random.Random(4), dt.datetime(2026, 5, 1)
    rows = [(i, start + dt.timedelta(seconds=rng.randrange(0, 10 * 86_400, 3_600)), rng.choice(
        ['{"city":"%d"}' % rng.randrange(25), '{"city":"often"}' if i % 3 else "[]", None, "{'city':1}"])) for i in range(600)]
    rows += rng.sample(rows, 40)
    days = sorted({r[1].date() for r in rows})
    files, work = str(tmp_path / "files"), str(tmp_path / "work")
    for some in (days[:1], days[1:4], days[4:], []):
        for day in some:
            part = [r for r in rows if r[1].date() == day]
            spark.createDataFrame(rng.sample(part, len(part)), "request_id long, received_at timestamp, body string") \
                .coalesce(1).write.mode("append").parquet(files)
        paths = resends.run_ingest_resends(stream_parquet(spark, files, max_files_per_trigger=2), work)
    want = plain_outcomes(rows)
    got = resends.resend_outcomes(spark, paths).collect()
    assert len(got) == len(want) and {r.request_id: (r.outcome, r.stored_request_id) for r in got} == want
    stored = spark.read.parquet(paths["store"]).collect()
    assert {r.request_id for r in stored} == {i for i, (outcome, _) in want.items() if outcome == "stored"}
    assert len({r.id for r in stored}) == len(stored)
    assert spark.read.parquet(paths["resends"]).count() == len(want) - len(stored)
    last = spark.read.parquet(paths["seen"]).orderBy("batch_id", ascending=False).first().batch_id
    kept = spark.read.parquet(paths["seen"]).filter(f"batch_id = {last}")
    assert 0 < kept.count() < 26 and kept.filter("last_at < timestamp'2026-05-09 00:00:00'").isEmpty()
