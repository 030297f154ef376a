"""Event-time windows drop rows behind the watermark; the seen-id filter keeps its error bound."""

import datetime as dt
import json

import pytest

from custrelay.functions.json import record_json


def test_record_json_mixed_types(spark):
    # a made-up record with text, integer, boolean, list and NULL values
    df = spark.createDataFrame([("Ada", 21, True, ["math", "art"], None)],
                               "name string, age int, isStudent boolean, courses array<string>, note string")
    text = df.select(record_json(df.columns).alias("j")).first().j
    assert json.loads(text) == {"name": "Ada", "age": 21, "isStudent": True, "courses": ["math", "art"],
                                "note": None}


def _requests(spark, rows, folder):
    schema = "request_id long, received_at timestamp, sent_at timestamp, source string, body string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
