"""Delivery: partition sizing, one request per row, ledger and summary laws."""

import json
import os
import sys
import uuid

import pandas as pd
import pytest
from pyspark import cloudpickle

from custrelay.operators.delivery import partitions_for_rows
from custrelay.plans import pipelines
from custrelay.sources.csv import read_csv, write_csv


# the stand-in endpoints below run on Python workers, which cannot import this file
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("rows,parts", [(0, 1), (400, 1), (401, 1), (1199, 1), (1200, 2), (2000, 2),
                                        (2800, 4), (50000, 62)])
def test_partition_sizing(rows, parts):
    assert partitions_for_rows(rows) == parts


class ZipRule:
    """Stand-in endpoint made up for the test: 500 when zip % 10 == 0, time-out when zip % 25 == 1."""

    def __call__(self):
        def send(payload):
            z = json.loads(payload).get("zipcode")
            z = z.strip(" \t\r\n") if isinstance(z, str) else z
            if isinstance(z, str) and z.isascii() and z.isdigit():
                if int(z) % 10 == 0:
                    return 500, "500 Server Error"
                if int(z) % 25 == 1:
                    return None, "ReadTimeout: Read timed out."
            return 200, None
        return send


class Recorder:
    """Stand-in endpoint that records each payload it receives in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl")

        def send(payload):
            with open(path, "a", encoding="utf-8") as fh:
                fh.write(payload + "\n")
            return 200, None
        return send


def _export_csv(spark, tables, folder):
    cols = ["firstname", "lastname", "email", "phone", "city", "state", "country", "zipcode", "country_id"]
    write_csv(spark.read.parquet(f"{tables}/profile_exports.parquet").select(*cols), folder, single_file=False)
    return cols


def _expected_status(z):
    if isinstance(z, str):
        z = z.strip(" \t\r\n")
        if z.isascii() and z.isdigit():
            if int(z) % 10 == 0:
                return "failed"
            if int(z) % 25 == 1:
                return "failed"
    return "success"


@pytest.mark.parametrize("concurrency", [1, 8])
def test_deliver_ledger_and_summary(spark, sf001, tmp_path, concurrency):
    csv_dir = str(tmp_path / "exports")
    _export_csv(spark, sf001, csv_dir)
    paths = pipelines.deliver_csv(spark, csv_dir, ZipRule(), str(tmp_path / "run"), concurrency=concurrency)
    ledger = spark.read.parquet(paths["outcomes"]).toPandas()
    exports = pd.read_parquet(f"{sf001}/profile_exports.parquet")
    assert len(ledger) == len(exports)
    want = exports.zipcode.map(_expected_status).value_counts()
    got = ledger.status.value_counts()
    assert got.to_dict() == want.to_dict()
    payload_zips = sorted(json.loads(p)["zipcode"] or "" for p in ledger.payload)
    assert payload_zips == sorted(z or "" for z in exports.zipcode)
    assert ledger[ledger.status == "failed"].error.notna().all()
    assert ledger[ledger.status == "success"].error.isna().all()
    summary = read_csv(spark, paths["summary"]).toPandas().astype(int).iloc[0]
    assert summary.success_count + summary.failure_count == summary.TotalCount == len(exports)
    assert len([f for f in os.listdir(paths["ledger"]) if f.startswith("part-")]) == 1


def test_post_sends_each_row_once(spark, sf001, tmp_path):
    csv_dir = str(tmp_path / "exports")
    cols = _export_csv(spark, sf001, csv_dir)
    received = str(tmp_path / "received")
    pipelines.post_csv(spark, csv_dir, Recorder(received))
    got = [json.loads(line) for f in os.listdir(received) for line in open(os.path.join(received, f))]
    exports = pd.read_parquet(f"{sf001}/profile_exports.parquet")[cols]
    want = sorted(json.dumps([None if pd.isna(v) else v for v in row]) for row in exports.itertuples(index=False))
    assert sorted(json.dumps([g[c] for c in cols]) for g in got) == want


def test_empty_summary_is_zero(spark):
    from custrelay.operators.delivery import overall_summary
    empty = spark.createDataFrame([], "status string")
    assert tuple(overall_summary(empty).first()) == (0, 0, 0)


def test_chain_writes_profiles_in_many_parts(spark, sf0001, tmp_path):
    table = pipelines.chain(spark, sf0001, Recorder(str(tmp_path / "received")), str(tmp_path / "chain"), n=2000)
    assert table.count() == 2000
    assert len(list((tmp_path / "chain" / "profiles").glob("part-*.csv"))) > 1
