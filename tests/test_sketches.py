"""Approximate aggregates against exact answers on built data."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyloom.operators.sketches import approx_distinct, approx_quantiles, distinct_estimate, heavy_hitters


def zipf_items(n, vocab, seed=3):
    rng = random.Random(seed)
    weights = [1 / (i + 1) for i in range(vocab)]
    return rng.choices([f"w{i}" for i in range(vocab)], weights=weights, k=n)


def test_heavy_hitters_bounds(spark):
    items = zipf_items(60000, 5000) + ["hot"] * 20000 + ["", "x\ty"] * 50
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    support, error = 0.01, 0.001
    got = {r["word"]: r["cnt_est"] for r in heavy_hitters(df, "word", support, error).collect()}
    truth = Counter(items)
    n = len(items)
    for word, c in truth.items():
        if c >= support * n:
            assert word in got
        if c < (support - error) * n:
            assert word not in got
    for word, est in got.items():
        assert truth[word] - error * n <= est <= truth[word]


def test_heavy_hitters_small_input_is_exact(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "word string")
    got = {r["word"]: r["cnt_est"] for r in heavy_hitters(df, "word", 0.1, 0.01).collect()}
    assert got == {"a": 2, "b": 1}


def test_approx_quantile_rank_error(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([-50, 0, 0, 10, 22, 22, 22, 300]) + rng.randint(0, 40)) for g in range(3) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g int, t int")
    out = approx_quantiles(df, ["g"], "t", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy=10000).collect()
    for r in out:
        values = sorted(t for g, t in rows if g == r["g"])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_approx_distinct_error(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20011).cast("string").alias("k"))
    est = df.agg(approx_distinct(F.col("k"), 0.005).alias("e")).first()["e"]
    assert abs(est - 20011) <= 0.02 * 20011


def test_distinct_estimate_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("a",)], "k string")
    assert df.agg(distinct_estimate(F.col("k")).alias("e")).first()["e"] == 2
