"""Lossless CSV round trip and single part file."""

import os

from custrelay.plans.pipelines import csv_roundtrip

# Values made up to cover what default CSV options lose.
ROWS = [
    ("1", "00501", 'q"x,y', "line one\nline two"),
    ("2", "", "  a  ", "\ttabbed\t"),
    ("3", None, "Åland ø é ł", None),
    ("4", "\\n", "comma,inside", '"quoted"'),
    ("5", "cr\rinside", "crlf\r\ninside", " \r"),
    ("6", "\\", "back\\slash\"", "\u2028sep"),
]


def test_roundtrip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ROWS, "k string, a string, b string, c string")
    out = str(tmp_path / "csv")
    back = csv_roundtrip(df, out)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(ROWS)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "k,a,b,c"


def test_overwrite_replaces_only_target(spark, tmp_path):
    sibling = tmp_path / "keep"
    sibling.mkdir()
    (sibling / "x.txt").write_text("keep")
    df = spark.createDataFrame(ROWS, "k string, a string, b string, c string")
    target = str(tmp_path / "csv")
    csv_roundtrip(df, target)
    csv_roundtrip(df.limit(1), target)
    assert (sibling / "x.txt").read_text() == "keep"
    assert spark.read.option("header", True).option("multiLine", True).csv(target).count() == 1


def test_many_tasks_read_a_file_without_line_breaks(spark, tmp_path):
    rows = [r for r in ROWS if not any(c in (v or "") for v in r for c in "\r\n")] * 50
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        back = csv_roundtrip(df, str(tmp_path / "csv"))
        assert back.rdd.getNumPartitions() > 1
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len([f for f in os.listdir(tmp_path / "csv") if f.startswith("part-")]) == 1
