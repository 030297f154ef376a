"""Writing rows with the format ``http_post``, and loading a warehouse over JDBC, against stand-ins."""

import json
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from custrelay.plans.store import load_store_to_warehouse
from custrelay.sources.http_format import SUMMARY_SCHEMA, HttpPost


def recording_format(folder):
    class Recorded(HttpPost):
        """Notes every request in a file; each seventh fails, each eleventh breaks."""

        @classmethod
        def name(cls):
            return "recorded_post"

        def transport(self):
            def factory():
                path = f"{folder}/{uuid.uuid4().hex}"

                def send(payload):
                    with open(path, "a") as out:
                        out.write(payload + "\n")
                    n = json.loads(payload)["n"]
                    if n % 11 == 0:
                        raise RuntimeError("broken")
                    return (500, "500 Server Error") if n % 7 == 0 else (200, None)
                return send
            return factory

    return Recorded


def test_every_row_is_sent_once_and_counted(spark, tmp_path):
    got, summary = tmp_path / "got", tmp_path / "summary"
    got.mkdir()
    spark.dataSource.register(recording_format(str(got)))
    for rows in (spark.range(1, 501, numPartitions=7), spark.range(0)):
        rows.selectExpr("id", "to_json(struct(id AS n)) AS payload").write.format("recorded_post").mode("append") \
            .option("summary", summary.as_uri()).save()
    sent = [json.loads(line)["n"] for f in got.iterdir() for line in f.read_text().splitlines()]
    assert sorted(sent) == list(range(1, 501))
    failed = sum(n % 7 == 0 or n % 11 == 0 for n in sent)
    counts = spark.read.schema(SUMMARY_SCHEMA).json(str(summary)).collect()
    assert sorted(map(tuple, counts)) == [(0, 0, 0), (500 - failed, failed, 500)]


def test_wrong_use_is_refused(spark):
    spark.dataSource.register(HttpPost)
    rows = spark.range(1).selectExpr("'{}' AS payload", "id")
    for write in (rows.write.format("http_post").mode("append"),
                  rows.write.format("http_post").mode("overwrite").option("endpoint", "http://intake.invalid"),
                  rows.write.format("http_post").mode("append").option("endpoint", "http://intake.invalid").option("payload", "id")):
        with pytest.raises(Exception, match="http_post|overwritten"):
            write.save()


def test_load_job_passes_its_jdbc_options_on(spark, sf0001, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode=None, properties=None:
                        calls.append((url, table, mode, properties, self._df.count())))
    store = f"{sf0001}/stored_customers.parquet"
    place = load_store_to_warehouse(spark, [store], str(tmp_path), "overwrite", jdbc_url="jdbc:example:warehouse",
                                    jdbc_properties={"user": "loader"}, table="crm.customers")
    assert place == "crm.customers"
    assert calls == [("jdbc:example:warehouse", "crm.customers", "overwrite", {"user": "loader"}, spark.read.parquet(store).count())]
