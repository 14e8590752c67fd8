"""Reports over the given tables (smallest scale and the odd copy with nulls,
repeats and repeated keys) against the DuckDB statements kept beside them."""

import math
import os
from collections import Counter

import duckdb
import pytest

from tallyloom.plans import archive, jobs, keys, persons, streams, weather, words
from tallyloom.sources.tables import SCHEMAS

TABLES = ["corpus_lines", "word_buckets", "key_values", "staff_lines", "ncdc_lines"]

CASES = [
    (words.word_count_query, words.WORD_COUNT_SQL),
    (words.word_tokens, words.WORD_TOKENS_SQL),
    (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    (words.word_top_k, words.WORD_TOP_K_SQL),
    (words.word_hot_report, words.WORD_HOT_REPORT_SQL),
    (words.word_line_index, words.WORD_LINE_INDEX_SQL),
    (words.word_bigram_count, words.WORD_BIGRAM_COUNT_SQL),
    (words.corpus_file_stats, words.CORPUS_FILE_STATS_SQL),
    (words.corpus_repeated_lines, words.CORPUS_REPEATED_LINES_SQL),
    (words.corpus_file_keywords, words.CORPUS_FILE_KEYWORDS_SQL),
    (words.word_spelling_variants, words.WORD_SPELLING_VARIANTS_SQL),
    (words.word_bucket_route, words.WORD_BUCKET_ROUTE_SQL),
    (words.word_bucket_totals, words.WORD_BUCKET_TOTALS_SQL),
    (words.word_count_routed, words.WORD_COUNT_ROUTED_SQL),
    (words.kv_text_sink, words.KV_TEXT_SINK_SQL),
    (keys.key_sum, keys.KEY_SUM_SQL),
    (keys.key_sum_int32_wrap, keys.KEY_SUM_INT32_WRAP_SQL),
    (keys.key_top_k, keys.KEY_TOP_K_SQL),
    (keys.key_values_dedup, keys.KEY_VALUES_DEDUP_SQL),
    (keys.key_sum_dedup, keys.KEY_SUM_DEDUP_SQL),
    (keys.key_skew_report, keys.KEY_SKEW_REPORT_SQL),
    (persons.staff_parse, persons.STAFF_PARSE_SQL),
    (persons.staff_quarantine, persons.STAFF_QUARANTINE_SQL),
    (persons.staff_quarantine_report, persons.STAFF_QUARANTINE_REPORT_SQL),
    (persons.staff_quarantine_replay, persons.STAFF_QUARANTINE_REPLAY_SQL),
    (archive.bad_line_policies, archive.BAD_LINE_POLICIES_SQL),
    (archive.weather_archive_update, archive.WEATHER_ARCHIVE_UPDATE_SQL),
    (persons.person_dedup, persons.PERSON_DEDUP_SQL),
    (persons.person_record_text, persons.PERSON_RECORD_TEXT_SQL),
    (persons.person_secondary_sort, persons.PERSON_SECONDARY_SORT_SQL),
    (persons.person_top_earners, persons.PERSON_TOP_EARNERS_SQL),
    (persons.person_salary_rank_by_age, persons.PERSON_SALARY_RANK_BY_AGE_SQL),
    (persons.person_salary_stats_by_age, persons.PERSON_SALARY_STATS_BY_AGE_SQL),
    (weather.weather_decode, weather.WEATHER_DECODE_SQL),
    (weather.weather_quarantine, weather.WEATHER_QUARANTINE_SQL),
    (weather.weather_quality_summary, weather.WEATHER_QUALITY_SUMMARY_SQL),
    (weather.weather_clean, weather.WEATHER_CLEAN_SQL),
    (weather.weather_dedup_lines, weather.WEATHER_DEDUP_LINES_SQL),
    (weather.weather_split_points, weather.WEATHER_SPLIT_POINTS_SQL),
    (weather.weather_balanced_splits, weather.WEATHER_BALANCED_SPLITS_SQL),
    (weather.weather_range_buckets, weather.WEATHER_RANGE_BUCKETS_SQL),
    (weather.weather_station_daily_extremes, weather.WEATHER_STATION_DAILY_EXTREMES_SQL),
    (weather.weather_max_by_year, weather.WEATHER_MAX_BY_YEAR_SQL),
    (weather.weather_station_year_stats, weather.WEATHER_STATION_YEAR_STATS_SQL),
    (weather.weather_station_skew, weather.WEATHER_STATION_SKEW_SQL),
    (weather.weather_temperature_histogram, weather.WEATHER_TEMPERATURE_HISTOGRAM_SQL),
    (weather.weather_top_hottest, weather.WEATHER_TOP_HOTTEST_SQL),
    (weather.weather_station_coverage, weather.WEATHER_STATION_COVERAGE_SQL),
    (weather.weather_station_gaps, weather.WEATHER_STATION_GAPS_SQL),
    (weather.weather_monthly_means, weather.WEATHER_MONTHLY_MEANS_SQL),
    (weather.weather_temperature_index, weather.WEATHER_TEMPERATURE_INDEX_SQL),
    (weather.station_hot_split_plan, weather.STATION_HOT_SPLIT_PLAN_SQL),
    (weather.weather_anomalies, weather.WEATHER_ANOMALIES_SQL),
    (weather.seqfile_text_export, weather.SEQFILE_TEXT_EXPORT_SQL),
    (streams.key_sum_stream, streams.KEY_SUM_STREAM_SQL),
    (streams.weather_dedup_stream, streams.WEATHER_DEDUP_STREAM_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.9g}") if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    base, con = scale
    df = query(spark, base)
    rel = con.sql(sql)
    assert df.columns == list(rel.columns)
    assert _rows(df.collect()) == _rows(rel.fetchall())


def test_ordered_reports_match_sql_positions(spark, scale):
    base, con = scale
    got = _rows(words.word_count_ordered(spark, base).select("word", "cnt", "pos").collect())
    assert got == _rows(con.sql(words.WORD_COUNT_ORDERED_SQL).fetchall())
    got = _rows(keys.key_values_total_order(spark, base).select("pair_id", "key", "value", "pos").collect())
    assert got == _rows(con.sql(keys.KEY_VALUES_TOTAL_ORDER_SQL).fetchall())
    got = _rows(weather.weather_total_sort(spark, base).select("key", "value", "pos").collect())
    assert got == _rows(con.sql(weather.WEATHER_TOTAL_SORT_SQL).fetchall())


def test_station_count_estimate_within_five_percent(spark, scale):
    base, con = scale
    exact = dict(con.sql(weather.WEATHER_STATION_COUNT_EXACT_SQL).fetchall())
    for r in weather.weather_station_count_approx(spark, base).collect():
        assert abs(r["n_stations_est"] - exact[r["year"]]) <= 0.05 * exact[r["year"]]


def _rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + slack * n and at_or_below >= q * n - slack * n


def test_quantiles_within_rank_error(spark, scale):
    base, con = scale
    temps = {}
    for year, t in con.sql(f"SELECT year, temperature FROM ({weather.VALID_SQL})").fetchall():
        temps.setdefault(year, []).append(t)
    for r in weather.weather_quantiles_approx(spark, base).collect():
        values = temps[r["year"]]
        assert r["n"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[name], q, 0.01)


def test_median_salary_within_rank_error(spark, scale):
    base, con = scale
    salaries = {}
    for age, s in con.sql(f"SELECT age, salary FROM ({persons.STAFF_PARSE_SQL})").fetchall():
        salaries.setdefault(age, []).append(s)
    for r in persons.person_salary_median_approx(spark, base).collect():
        assert r["n"] == len(salaries[r["age"]])
        assert _rank_ok(salaries[r["age"]], r["median_salary"], 0.5, 0.01)


def test_sampled_splits_within_bounds(spark, data_dir):
    # A ten percent sample estimates a rank to about sqrt(q(1-q)/(0.1 m));
    # the 3% bound is reliable only when that is well below 3%, so this
    # runs on the larger tables (m is about 86,000 valid readings).
    base = os.path.join(data_dir, "sf0.1")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ncdc_lines AS SELECT * FROM '{base}/ncdc_lines.parquet'")
    temps = sorted(t for (t,) in con.sql(f"SELECT temperature FROM ({weather.VALID_SQL})").fetchall())
    m = len(temps)
    splits = [r["split"] for r in weather.weather_sampled_splits(spark, base).orderBy("idx").collect()]
    assert splits == sorted(set(splits)) and len(splits) <= 2
    for i, s in enumerate(splits, start=1):
        share_below = sum(1 for t in temps if t < s) / m
        share_at = sum(1 for t in temps if t <= s) / m
        heavy = (share_at - share_below) > 0.03
        assert s in temps
        assert heavy or (share_below <= i / 3 + 0.03 and share_at >= i / 3 - 0.03)


def test_vocabulary_estimate_and_heavy_hitters(spark, scale):
    base, con = scale
    counts = dict(con.sql(words.WORD_COUNT_SQL).fetchall())
    n = sum(counts.values())
    row = words.word_distinct_approx(spark, base).first()
    assert row["n_tokens"] == n
    assert abs(row["n_words_est"] - len(counts)) <= 0.02 * len(counts)
    got = {r["word"]: r["cnt_est"] for r in words.word_heavy_hitters_approx(spark, base).collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0009 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.0001 * n


def test_by_year_layout_positions_match_sql(spark, scale):
    base, con = scale
    got = _rows(weather.weather_by_year_layout(spark, base).collect())
    sql = f"""
        SELECT year, temperature AS key, line AS value,
               row_number() OVER (PARTITION BY year ORDER BY temperature, encode(line)) AS pos
        FROM ({weather.VALID_SQL})"""
    assert got == _rows(con.sql(sql).fetchall())


def test_range_balance_counts_every_reading(spark, scale):
    base, con = scale
    m = con.sql(f"SELECT count(*) FROM ({weather.VALID_SQL})").fetchall()[0][0]
    rows = weather.weather_range_balance(spark, base).collect()
    for method in ("sample", "exact"):
        part = sorted((r for r in rows if r["method"] == method), key=lambda r: r["file"])
        assert sum(r["n"] for r in part) == m
        assert abs(sum(r["share"] for r in part) - 1.0) < 1e-9
        assert all(a["max_key"] < b["min_key"] for a, b in zip(part, part[1:]))


def test_person_orders_against_sorted_rows(spark, scale):
    base, con = scale
    parsed = con.sql(persons.STAFF_PARSE_SQL).fetchall()
    got = persons.person_global_order(spark, base).collect()
    assert len(got) == len(parsed)
    seq = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in seq] == list(range(1, len(seq) + 1))
    keys = [(-r["salary"], r["age"]) for r in seq]
    assert keys == sorted(keys)
    assert sorted((r["line_id"], r["name"], r["age"], r["salary"]) for r in got) == sorted(parsed)

    files = persons.person_hash_sorted_files(spark, base).collect()
    assert sorted((r["line_id"], r["name"], r["age"], r["salary"]) for r in files) == sorted(parsed)
    file_of = {}
    for r in files:
        assert file_of.setdefault((r["salary"], r["age"]), r["file"]) == r["file"]
    for f in {r["file"] for r in files}:
        part = sorted((r for r in files if r["file"] == f), key=lambda r: r["pos"])
        assert [r["pos"] for r in part] == list(range(1, len(part) + 1))
        assert [(-r["salary"], r["age"]) for r in part] == sorted((-r["salary"], r["age"]) for r in part)


def test_clean_sort_positions_match_sql(spark, scale):
    base, con = scale
    got = weather.weather_clean_sort(spark, base).collect()
    assert _rows((r["key"], r["value"], r["pos"]) for r in got) == _rows(con.sql(weather.WEATHER_TOTAL_SORT_SQL).fetchall())
    files = [r["file"] for r in sorted(got, key=lambda r: r["pos"])]
    assert files == sorted(files) and len(set(files)) <= 3


def test_seasonal_fit_matches_numpy(spark, scale):
    import numpy as np

    base, con = scale
    rows = con.sql(
        f"SELECT DISTINCT line_id, station_id, dayofyear(obs_ts) AS d, temperature FROM ({weather.DATED_SQL})"
    ).fetchall()
    by_station = {}
    for _, station, d, t in rows:
        by_station.setdefault(station, []).append((d, t))
    got = {r["station_id"]: r for r in weather.station_seasonal_fit(spark, base).collect()}
    assert set(got) == {s for s, v in by_station.items() if len(v) >= 24}
    for station, r in got.items():
        d = np.array([x for x, _ in by_station[station]], dtype=float)
        y = np.array([t for _, t in by_station[station]], dtype=float)
        w = 2 * np.pi * (d - 1) / 365.25
        x = np.column_stack([np.ones_like(w), np.cos(w), np.sin(w)])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert r["n"] == len(y)
        assert np.allclose([r["a"], r["b"], r["c"]], beta, rtol=1e-6, atol=1e-5)
        assert math.isclose(r["rmse"], float(np.sqrt(np.mean((y - x @ beta) ** 2))), rel_tol=1e-6, abs_tol=1e-6)


def test_daily_max_stream_in_one_batch_equals_daily_extremes(spark, scale):
    base, con = scale
    got = _rows(streams.weather_daily_max_stream(spark, base).collect())
    want = _rows(
        con.sql(
            f"SELECT station_id, CAST(obs_ts AS DATE), max(temperature), count(*) FROM ({weather.DATED_SQL}) GROUP BY ALL"
        ).fetchall()
    )
    assert got == want


def test_hot_word_share_against_counts(spark, scale):
    base, con = scale
    counts = sorted(con.sql(words.WORD_COUNT_SQL).fetchall(), key=lambda r: (-r[1], r[0].encode("utf-8")))
    n = sum(c for _, c in counts)
    got = sorted(words.hot_word_share(spark, base).collect(), key=lambda r: r["rank"])
    assert [(r["word"], r["cnt"]) for r in got] == counts[:100]
    running = 0
    for r, (_, c) in zip(got, counts):
        running += c
        assert math.isclose(r["share"], c / n) and math.isclose(r["cum_share"], running / n)


def test_ordered_outputs_keep_equal_keys_together(spark, scale):
    base, _ = scale
    for rows, key in (
        (words.word_count_ordered(spark, base).collect(), "cnt"),
        (keys.key_values_total_order(spark, base).collect(), "key"),
    ):
        file_of = {}
        for r in rows:
            assert file_of.setdefault(r[key], r["file"]) == r["file"]
        files = [r["file"] for r in sorted(rows, key=lambda r: r["pos"])]
        assert files == sorted(files)
        assert sorted(set(files)) == list(range(len(set(files)))) and len(set(files)) <= 3


def test_station_time_order_cuts_hot_stations_evenly(spark, scale):
    base, con = scale
    rows = archive.weather_station_time_order(spark, base).collect()
    expected = con.sql(archive.WEATHER_STATION_TIME_ORDER_SQL).fetchall()
    assert _rows((r.line_id, r.station_id, r.obs_ts, r.temperature, r.pos) for r in rows) == _rows(expected)
    files = [r.file for r in sorted(rows, key=lambda r: r.pos)]
    assert files == sorted(files) and set(files) == set(range(max(files) + 1)) and max(files) < 20
    sizes, groups, file_of = Counter(files), Counter((r.station_id, r.obs_ts) for r in rows), {}
    assert all(file_of.setdefault((r.station_id, r.obs_ts), r.file) == r.file for r in rows)
    assert max(sizes.values()) <= 1.5 * len(rows) / 20 + max(groups.values())


def test_archive_index_finds_every_reading_in_one_file(spark, scale):
    base, con = scale
    rows = sorted(archive.weather_archive_index(spark, base, n=10).collect())
    counts = con.sql(f"SELECT temperature, count(*) FROM ({weather.VALID_SQL}) GROUP BY 1 ORDER BY 1").fetchall()
    assert [(r.key, r.n_records) for r in rows] == counts
    sizes, before = Counter(), 0
    for r in rows:
        assert r.first_pos == before + 1
        before += r.n_records
        sizes[r.file] += r.n_records
    assert [r.file for r in rows] == sorted(r.file for r in rows) and set(sizes) == set(range(len(sizes)))
    assert max(sizes.values()) <= before / 10 + max(n for _, n in counts)


def test_archived_readings_open_one_file(spark, scale, tmp_dir):
    base, _ = scale
    jobs.indexed_archive(weather.ncdc(spark, base), f"{tmp_dir}/archive", n=5, on_error="drop")
    pairs = weather.valid(spark, base).where("temperature = 100")
    got = jobs.archived_readings(spark, f"{tmp_dir}/archive", 100)
    assert sorted(r.value for r in got.collect()) == sorted(r.line for r in pairs.select("line").collect())
    with pytest.raises(FileExistsError):
        jobs.indexed_archive(weather.ncdc(spark, base), f"{tmp_dir}/archive", on_error="drop")


@pytest.mark.parametrize(
    "query",
    [words.word_count_routed, words.word_bucket_balance, words.word_spelling_variants, words.corpus_file_keywords, weather.weather_by_year_layout]
    + [archive.weather_station_time_order, archive.weather_archive_index, weather.station_break_points, weather.weather_total_sort],
)
def test_empty_tables_give_no_rows(spark, tmp_dir, query):
    for name in ("ncdc_lines", "corpus_lines", "word_buckets"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert query(spark, tmp_dir).count() == 0


def test_a_file_without_words_counts_as_a_file(spark, tmp_dir):
    rows = [(1, "a", 1, "x x y"), (2, "b", 1, "x z"), (3, "blank", 1, "   ")]
    spark.createDataFrame(rows, SCHEMAS["corpus_lines"]).write.parquet(f"{tmp_dir}/corpus_lines.parquet")
    got = {(r.source_file, r.word): r.score for r in words.corpus_file_keywords(spark, tmp_dir).collect()}
    assert got == {("a", "x"): round(2 * math.log(3 / 2), 6), ("a", "y"): round(math.log(3), 6), ("b", "x"): round(math.log(3 / 2), 6), ("b", "z"): round(math.log(3), 6)}
