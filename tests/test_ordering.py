"""The chunked ordered operators against a brute-force pandas computation, for many numbers of chunks."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators import ordering


def _rows(seed: int, n: int = 300) -> list[tuple]:
    # Made-up rows for the test: one key holds most of them, some values are null, and one key is null.
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [(i, rng.choice(keys), None if rng.random() < 0.1 else rng.randint(-50, 50)) for i in range(n)]


def _brute(rows: list[tuple]) -> pd.DataFrame:
    pdf = pd.DataFrame(rows, columns=["seq", "k", "v"]).sort_values("seq")
    pdf["k"] = pdf["k"].fillna("<null>")
    g = pdf.groupby("k", sort=False)["v"]
    # A null value keeps the running totals of the rows before it.
    pdf["run_sum"] = g.transform(lambda s: s.cumsum().ffill().where(s.notna().cumsum() > 0))
    pdf["run_count"] = g.transform(lambda s: s.notna().cumsum())
    pdf["run_max"] = g.transform(lambda s: s.cummax().ffill())
    pdf["prev_v"] = g.shift(1)
    return pdf


@pytest.mark.parametrize("seed,chunks", [(1, 60), (2, 17), (3, 5), (4, 1)])
def test_running_and_neighbors_match_brute_force(spark, seed, chunks):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    ko = ordering.KeyedOrder(df, ["k"], ["seq"], chunks=chunks)
    run = ko.running([("run_sum", "sum", F.col("v")), ("run_count", "count", F.col("v")),
                      ("run_max", "max", F.col("v"))], finish=False)

    def compute(d, w):
        return d.withColumn("prev_v", F.lag("v").over(w))

    got = ko.reuse(run).neighbors(compute, 1).toPandas().set_index("seq").sort_index()
    exp = _brute(rows).set_index("seq").sort_index()
    for col in ("run_sum", "run_count", "run_max", "prev_v"):
        a = got[col].astype("float").fillna(float("nan")).tolist()
        b = exp[col].astype("float").fillna(float("nan")).tolist()
        assert all((x != x and y != y) or x == y for x, y in zip(a, b)), col


def test_a_stray_order_value_leaves_chunks_even(spark):
    times = spark.range(4000).select("id", F.timestamp_seconds(F.when(F.col("id") == 7, 0).otherwise(1_772_409_600 + F.col("id"))).alias("ts"))
    sizes = [r["count"] for r in ordering.KeyedOrder(times, [], ["ts"], chunks=20).df.groupBy(ordering.CHUNK).count().collect()]
    assert len(sizes) == 20 and max(sizes) <= 400
