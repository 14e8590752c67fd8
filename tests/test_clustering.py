"""Stations with the same seasonal shape land in the same cluster."""

import datetime as dt
import math

from tallyloom.operators.clustering import profile_clusters


def test_profile_clusters_group_by_shape(spark):
    shapes = {
        "north": lambda m: -100 * math.cos(2 * math.pi * (m - 1) / 12),
        "south": lambda m: 100 * math.cos(2 * math.pi * (m - 1) / 12),
        "flat": lambda m: 0.0,
    }
    rows = []
    for shape, f in shapes.items():
        for s in range(4):
            level = 50 * s
            for m in range(1, 13):
                for d in (3, 17):
                    rows.append((f"{shape}{s}", dt.datetime(1910, m, d, 12), int(level + f(m) + (s % 2))))
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, t int")
    out = {r["station"]: r["cluster"] for r in profile_clusters(df, "station", "ts", "t", k=3, seed=1).collect()}
    assert len(out) == 12
    for shape in shapes:
        assert len({out[f"{shape}{s}"] for s in range(4)}) == 1
    assert len(set(out.values())) == 3


def test_profile_clusters_with_fewer_stations_than_clusters(spark):
    rows = [("only", dt.datetime(1910, m, 1), m) for m in range(1, 13)] * 2
    df = spark.createDataFrame(rows, "station string, ts timestamp_ntz, t int")
    out = profile_clusters(df, "station", "ts", "t", k=6).collect()
    assert [(r["station"], r["cluster"], r["n"]) for r in out] == [("only", 0, 24)]
