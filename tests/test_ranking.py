"""Parallel row numbers, tiles, ranks and medians against plain Python."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.ranking import exact_median, with_ntile, with_rank


def python_ntile(n_rows, tiles):
    q, r = divmod(n_rows, tiles)
    out = []
    for t in range(1, tiles + 1):
        out += [t] * (q + (1 if t <= r else 0))
    return out


@pytest.mark.parametrize("n,tiles", [(0, 4), (3, 10), (10, 10), (23, 4), (101, 10), (1000, 5)])
def test_ntile_matches_definition(spark, n, tiles):
    rng = random.Random(n)
    rows = [(i, rng.randint(0, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v long") if rows else spark.createDataFrame([], "id long, v long")
    got = [r["t"] for r in with_ntile(df, tiles, [F.col("v"), F.col("id")], "t", partitions=4)
           .orderBy("v", "id").collect()]
    assert got == python_ntile(n, tiles)


def test_ntile_all_values_equal(spark):
    df = spark.createDataFrame([(i, 1) for i in range(17)], "id long, v long")
    got = sorted(r["t"] for r in with_ntile(df, 5, [F.col("v"), F.col("id")], "t", partitions=3).collect())
    assert got == python_ntile(17, 5)


def test_rank_and_percent_rank(spark):
    rng = random.Random(7)
    vals = [rng.choice([0.1, 0.2, 0.2, 0.5, None]) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(vals)), "id long, v double")
    out = {r["id"]: (r["rk"], r["pr"]) for r in
           with_rank(df, ["v"], [F.col("v").asc_nulls_last()], "rk", percent="pr", partitions=4).collect()}
    key = [(v is None, v or 0.0) for v in vals]
    for i, k in enumerate(key):
        rank = 1 + sum(1 for other in key if other < k)
        assert out[i][0] == rank
        assert out[i][1] == pytest.approx((rank - 1) / (len(vals) - 1))


def test_dense_rank(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 3), (4, 9)], "id long, v long")
    out = {r["id"]: r["d"] for r in with_rank(df, ["v"], [F.col("v").desc()], "d", dense=True).collect()}
    assert out == {4: 1, 1: 2, 2: 2, 3: 3}


@pytest.mark.parametrize("values", [[5], [1, 9], [3, 1, 2], [4, 4, 1, 10, 7, 7], [0.5, 0.25, 0.125, 1.0],
                                    [0.0] * 50 + [1.0, 2.0, 3.0], [2.0] * 7 + [1.0] * 7])
def test_exact_median(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert exact_median(df, "v", "m", partitions=3).first()["m"] == pytest.approx(statistics.median(values))
