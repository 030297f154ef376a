"""The command-line runner resolves jobs by dotted name and writes their result."""

import pytest

from custrelay.__main__ import main, resolve


def test_resolve_only_jobs():
    assert resolve("plans.exports.country_rank").__name__ == "country_rank"
    with pytest.raises(SystemExit):
        resolve("session.build_session")
    with pytest.raises(SystemExit):
        resolve("plans.exports.no_such_job")


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "rank")
    main(["plans.exports.country_dimension", sf0001, out, "--master", "local[2]", "--shuffle-partitions", "4"])
    got = spark.read.parquet(out)
    assert got.columns == ["country", "country_id", "rows"] and got.count() > 0
