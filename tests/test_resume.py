"""Resuming a delivery until every row has arrived."""

import os

from pyspark.sql import functions as F

from custrelay import deliver
from custrelay.plans import resume
from custrelay.session import read_table
from custrelay.sources.csv import read_csv


def endpoint_down_for(country, city=None):
    """Made up for the test: answers 503 to rows of ``country``, drops one city's connection, accepts all others."""
    def connect():
        import json

        def send(payload):
            row = json.loads(payload)
            if row["city"] is not None and row["city"] == city:
                raise ConnectionError("connection reset")
            return (503, None) if row["country"] == country else (200, None)
        return send
    return connect


def due_rows(tables):
    import duckdb

    return {r[0] for r in duckdb.sql(f"""
        SELECT p.export_row FROM '{tables}/profile_exports.parquet' p LEFT JOIN (
          SELECT export_row, last(http_status ORDER BY attempted_at, attempt_id) AS s FROM '{tables}/delivery_attempts.parquet' GROUP BY 1) a
        USING (export_row) WHERE NOT coalesce(a.s BETWEEN 100 AND 399, false)""").fetchall()}


def test_each_run_sends_only_what_is_still_open(spark, sf0001, tmp_path):
    exports, attempts = (read_table(spark, sf0001, t) for t in ("profile_exports", "delivery_attempts"))
    log = str(tmp_path / "log")
    country = exports.groupBy("country").count().orderBy(F.desc("count")).first()["country"]
    city = exports.filter(F.col("country") != country).groupBy("city").count().orderBy(F.desc("count")).first()["city"]

    def run(name, endpoint):
        found = resume.resume_delivery(spark, exports, attempts, endpoint, log, str(tmp_path / name), rows_per_commit=20)
        return found, {r.export_row: r for r in resume.resumed_rows(spark, log, found).collect()}

    first, sent = run("first", endpoint_down_for(country, city))
    assert set(sent) == due_rows(sf0001)
    failed = {r for r, o in sent.items() if o.status == "failed"}
    assert failed and all((o.error is None) == (o.status == "success") for o in sent.values())
    before = {r.export_row: r["count"] for r in attempts.groupBy("export_row").count().collect()}
    assert all(o.attempts == before.get(r, 0) + 1 for r, o in sent.items())
    summary = read_csv(spark, first["summary"]).first()
    assert [int(x) for x in summary] == [len(sent) - len(failed), len(failed), len(sent)]
    assert {int(r.export_row) for r in read_csv(spark, first["ledger"]).collect()} == set(sent)

    _, again = run("second", endpoint_down_for(country))
    assert set(again) == failed
    _, last = run("third", endpoint_down_for("nowhere"))
    assert set(last) == {r for r, o in again.items() if o.status == "failed"}
    _, nothing = run("fourth", endpoint_down_for("nowhere"))
    assert not nothing


def test_deliveries_from_the_command_line(spark, sf0001, tmp_path):
    asked = []

    def transport(endpoint, timeout):
        asked.append((endpoint, timeout))
        return endpoint_down_for("nowhere")
    work = str(tmp_path / "resumed")
    found = deliver.main(["resume", sf0001, "https://intake.invalid/customer", work, "--log", str(tmp_path / "log"), "--timeout", "3",
                          "--master", "local[4]"], transport)
    assert asked == [("https://intake.invalid/customer", 3.0)]
    assert spark.read.parquet(found["due"]).count() == len(due_rows(sf0001))
    sent = deliver.main(["csv", found["ledger"], "https://intake.invalid/customer", str(tmp_path / "csv"), "--master", "local[4]"],
                        lambda endpoint, timeout: lambda: lambda payload: (200, None))
    assert os.path.isdir(sent["summary"])
