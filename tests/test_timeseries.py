"""Gaps, seasonal fits and z-score outliers against direct computations."""

import datetime as dt
import math
import random

import numpy as np

from tallyloom.operators.timeseries import best_cuts, consecutive_gaps, level_runs, seasonal_fit, zscore_outliers


def test_gaps_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for station in ("a", "b", "hot"):
        t = dt.datetime(1901, 1, 1)
        for _ in range(300 if station == "hot" else 40):
            t += dt.timedelta(hours=rng.choice([1, 5, 24 * 10, 24 * 31, 24 * 45, 24 * 30 + 1]))
            rows.append((station, t))
            if rng.random() < 0.1:
                rows.append((station, t))
    rows.append(("lonely", dt.datetime(1905, 5, 5)))
    df = spark.createDataFrame(rows, "s string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in consecutive_gaps(df, "s", "ts", 30 * 86400).collect())
    expected = []
    for station in {s for s, _ in rows}:
        times = sorted({t for s, t in rows if s == station})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 30 * 86400:
                expected.append((station, a, b, int((b - a).total_seconds() // 60)))
    assert got == sorted(expected)


def test_seasonal_fit_matches_least_squares(spark):
    rng = random.Random(2)
    rows = []
    for station, (a, b, c) in {"s1": (100.0, -80.0, 20.0), "s2": (-5.0, 10.0, 3.0)}.items():
        for _ in range(400):
            day = dt.datetime(1910, 1, 1) + dt.timedelta(days=rng.randint(0, 364), hours=rng.randint(0, 23))
            w = 2 * math.pi * (day.timetuple().tm_yday - 1) / 365.25
            rows.append((station, day, int(round(a + b * math.cos(w) + c * math.sin(w) + rng.gauss(0, 15)))))
    rows += [("few", dt.datetime(1910, 1, 1), 1)] * 5
    df = spark.createDataFrame(rows, "s string, ts timestamp_ntz, t int")
    got = {r["s"]: r for r in seasonal_fit(df, "s", "ts", "t", min_n=24).collect()}
    assert set(got) == {"s1", "s2"}
    for station, r in got.items():
        data = [(ts, t) for s, ts, t in rows if s == station]
        w = np.array([2 * math.pi * (ts.timetuple().tm_yday - 1) / 365.25 for ts, _ in data])
        x = np.column_stack([np.ones_like(w), np.cos(w), np.sin(w)])
        y = np.array([t for _, t in data], dtype=float)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        rmse = math.sqrt(np.mean((y - x @ beta) ** 2))
        assert np.allclose([r["a"], r["b"], r["c"]], beta, rtol=1e-6, atol=1e-6)
        assert math.isclose(r["rmse"], rmse, rel_tol=1e-6)
        assert r["n"] == len(data)


def test_zscore_outliers(spark):
    rows = [(i, "s", 1, 10) for i in range(50)] + [(100, "s", 1, 500), (101, "flat", 2, 7), (102, "flat", 2, 7)]
    df = spark.createDataFrame(rows, "id bigint, s string, m int, t int")
    out = zscore_outliers(df, ["s", "m"], "t", 3.0).collect()
    assert [r["id"] for r in out] == [100]
    values = [t for _, s, _, t in rows if s == "s"]
    mean = sum(values) / len(values)
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    assert math.isclose(out[0]["z"], (500 - mean) / std, rel_tol=1e-9)


def test_late_arrivals_against_direct_count(spark, tmp_dir):
    from tallyloom.plans.weather import weather_late_arrivals

    t0 = dt.datetime(2026, 3, 1)
    rows = [(i, "1901", t0 + dt.timedelta(hours=i), "x") for i in range(101)]
    rows += [(200, "1901", t0 + dt.timedelta(days=30), "x"), (201, "1901-resent", t0 + dt.timedelta(days=3), "x")]
    rows += [(202, "1901-resent", t0 + dt.timedelta(days=60), "x")]
    folder = f"{tmp_dir}/tables"
    spark.createDataFrame(rows, "line_id bigint, source_file string, arrived_at timestamp_ntz, line string").write.parquet(
        f"{folder}/ncdc_lines.parquet"
    )
    got = {r["source_file"]: r for r in weather_late_arrivals(spark, folder).collect()}
    anchor = t0 + dt.timedelta(hours=50)
    assert got["1901"]["n_rows"] == 102 and got["1901"]["n_late"] == 1
    assert got["1901-resent"]["n_late"] == 1
    assert abs(got["1901-resent"]["max_delay_days"] - ((t0 + dt.timedelta(days=60)) - anchor).total_seconds() / 86400) < 0.1


def test_gaps_ignore_the_session_time_zone(spark):
    rows = [("s", dt.datetime(2020, 2, 1, 1, 30)), ("s", dt.datetime(2020, 4, 1, 1, 30))]
    df = spark.createDataFrame(rows, "s string, ts timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = consecutive_gaps(df, "s", "ts", 30 * 86400).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["gap_minutes"] for r in got] == [60 * 24 * 60]


def test_seasonal_fit_of_one_or_two_days_of_the_year(spark):
    rows = [("one", dt.datetime(1901, 1, 1, h % 24), 10 + h % 3) for h in range(30)]
    rows += [("other", dt.datetime(1901, 7, 9, h % 24), 10 + h % 3) for h in range(30)]
    rows += [("two", dt.datetime(1901, 1 + 6 * (h % 2), 5, h % 24), 50 * (h % 2)) for h in range(30)]
    df = spark.createDataFrame(rows, "s string, ts timestamp, t int")
    got = {r.s: r for r in seasonal_fit(df, "s", "ts", "t", min_n=24).collect()}
    for s in ("one", "other"):
        assert (round(got[s].a, 6), got[s].b, got[s].c) == (11.0, 0.0, 0.0)
    for day, mean in ((5, 0), (186, 50)):
        w = 2 * math.pi * (day - 1) / 365.25
        assert abs(got["two"].a + got["two"].b * math.cos(w) + got["two"].c * math.sin(w) - mean) < 1e-6


def test_best_cuts_match_a_search_over_all_cuts():
    rng = random.Random(3)
    for _ in range(30):
        x, penalty = np.array([float(rng.choice([0, 0, 1, 5])) for _ in range(rng.randint(1, 9))]), rng.choice([0.0, 0.5, 2.0])
        ways = []
        for mask in range(1 << (len(x) - 1)):
            starts = [0] + [i for i in range(1, len(x)) if mask >> (i - 1) & 1]
            runs = [x[i:j] for i, j in zip(starts, [*starts[1:], len(x)])]
            ways.append((round(sum(((r - r.mean()) ** 2).sum() + penalty for r in runs), 6), len(starts), starts))
        assert best_cuts(x, penalty) == min(ways)[2]


def test_level_runs_find_planted_shifts(spark):
    rng = random.Random(8)
    month = lambda i: dt.date(1901 + i // 12, i % 12 + 1, 1)
    rows = [("moved", month(i), (0.0 if i < 40 else 60.0) + rng.gauss(0, 5)) for i in range(100)]
    rows += [("still", month(i), rng.gauss(0, 5)) for i in range(100)] + [("flat", month(i), 1.0) for i in range(30)] + [("short", month(i), 1.0) for i in range(23)]
    got = sorted(tuple(r)[:5] for r in level_runs(spark.createDataFrame(rows, "s string, m date, x double"), "s", "m", "x").collect())
    assert got == [("flat", 1, month(0), month(29), 30), ("moved", 1, month(0), month(39), 40), ("moved", 2, month(40), month(99), 60), ("still", 1, month(0), month(99), 100)]
