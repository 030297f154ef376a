"""Dense rank, per-key sequences and top-k per group against brute force."""

import random

from pyspark.sql import functions as F

from custrelay.operators.grouped import dense_rank_distinct, join_checked, sequence_within_key, top_k_per_group
from custrelay.operators.ranking import dense_rank_id


def test_dense_rank_code_point_order_null_first(spark):
    values = [None, "", "Chad", "Chad", "Zambia", "albania", "Åland"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, country string")
    got = [r.country_id for r in dense_rank_id(df).orderBy("k").collect()]
    assert got == [1, 2, 3, 3, 4, 5, 6]


def test_dense_rank_many_partitions(spark):
    keys = spark.createDataFrame([(f"v{i:05d}",) for i in random.Random(1).sample(range(100000), 3000)], "v string")
    ranked = dense_rank_distinct(keys, "v", "r", n_partitions=13).toPandas().sort_values("v")
    assert list(ranked.r) == list(range(1, len(ranked) + 1))


def test_sequence_within_key_with_hot_key(spark):
    rng = random.Random(3)
    rows = []
    seq = 0
    for key, n in [("hot", 4000), ("a", 3), ("b", 1), ("c", 250)]:
        for _ in range(n):
            seq += 1
            rows.append((key, rng.randint(0, 50), seq))  # repeated times on purpose
    df = spark.createDataFrame(rows, "id string, t int, s long")
    got = sequence_within_key(df, "id", ["t", "s"], "t", hot_rows=100, buckets=8).toPandas()
    # brute force
    exp = {}
    for key in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == key], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered):
            nxt = ordered[i + 1][1] if i + 1 < len(ordered) else None
            exp[r[2]] = (i + 1, nxt)
    assert len(got) == len(rows)
    plain = sequence_within_key(df, "id", ["t", "s"], "t").toPandas()
    assert sorted(map(tuple, plain[["s", "seq"]].values)) == sorted(map(tuple, got[["s", "seq"]].values))
    for r in got.itertuples():
        want = exp[r.s]
        assert r.seq == want[0]
        assert (None if r.next_value != r.next_value else r.next_value) == want[1]


def test_top_k_per_group_plan_limits_before_shuffle(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 4)
    got = sorted((r.g, r.rank, r.v) for r in top.collect())
    assert got == sorted((g, i + 1, v) for g in range(3)
                         for i, v in enumerate(sorted([x for x in range(5000) if x % 3 == g], reverse=True)[:4]))
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_wide_small_side_is_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(50).selectExpr("id", "repeat('x', 100) AS note")
        plans = [join_checked(spark.range(100), small, "id", max_broadcast_bytes=most)._jdf.queryExecution()
                 .executedPlan().toString() for most in (5000, 4999)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ["BroadcastHashJoin" in p for p in plans] == [True, False]
