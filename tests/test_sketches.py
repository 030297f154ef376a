"""Heavy hitters, approximate percentiles and the seen-id Bloom filter."""

import random

import numpy as np
from pyspark.sql import functions as F

from custrelay.operators.delivery import approx_percentiles


def test_approx_percentiles_rank_error(spark):
    rng = random.Random(4)
    vals = [int(rng.expovariate(1 / 200)) for _ in range(20000)] + [10000] * 300
    df = spark.createDataFrame([(1, v) for v in vals], "run_id int, elapsed_ms int")
    row = approx_percentiles(df).first()
    s = np.sort(np.array(vals))
    n = len(vals)
    for q, p in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        below = int((s < p).sum())
        at_most = int((s <= p).sum())
        assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n
        assert p in set(vals)


def test_exact_percentile_rank_is_exact(spark):
    from custrelay.operators.delivery import exact_percentiles
    # 0.07 * 100 is 7.000000000000001 in floating point; the nearest rank is 7
    df = spark.createDataFrame([(1, v) for v in range(1, 101)], "run_id int, elapsed_ms int")
    row = exact_percentiles(df, qs=(0.07, 0.5)).first()
    assert row.p7 == 7 and row.p50 == 50 and row.n == 100
