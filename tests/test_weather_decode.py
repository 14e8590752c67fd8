"""Decoding of fixed-width weather lines built by the tests."""

import datetime as dt

import pytest

from tallyloom.sources.weather import decode_weather, quarantine_weather, scan_weather_records, valid_readings


def record(usaf="029070", wban="99999", when="190101010600", temp="-0078", quality="1", tail=""):
    """A made-up NCDC-style line: fields at their fixed offsets, filler elsewhere."""
    head = "0000" + usaf + wban + when
    filler = "0" * (87 - len(head))
    return head + filler + temp + quality + "ADDAA1" + tail


def weather_df(spark, lines):
    return spark.createDataFrame(
        [(i, "1901", s) for i, s in enumerate(lines)], "line_id bigint, source_file string, line string"
    )


def test_layout_offsets():
    line = record()
    assert line[4:10] == "029070" and line[10:15] == "99999" and line[15:27] == "190101010600"
    assert line[87:92] == "-0078" and line[92] == "1"


CASES = [
    # temp field, quality, (temperature_text, temperature, malformed, missing, valid)
    ("-0078", "1", ("-0078", -78, False, False, True)),
    ("+0022", "1", ("0022", 22, False, False, True)),
    ("-0000", "5", ("-0000", 0, False, False, True)),
    ("+9999", "1", ("9999", 9999, False, True, False)),
    ("-9999", "1", ("-9999", -9999, False, False, True)),
    ("+0022", "2", ("0022", 22, False, False, False)),
    ("+0022", "A", ("0022", 22, False, False, False)),
    ("?0022", "1", (None, None, True, False, False)),
]


def test_flags(spark):
    df = decode_weather(weather_df(spark, [record(temp=t, quality=q) for t, q, _ in CASES]))
    got = {r["line_id"]: r for r in df.collect()}
    for i, (_, _, expected) in enumerate(CASES):
        r = got[i]
        assert r["reason"] is None
        assert (r["temperature_text"], r["temperature"], r["is_malformed"], r["is_missing"], r["is_valid"]) == expected


def test_fields_and_dates(spark):
    lines = [
        record(),
        record(when="190102301200"),
        record(when="190104311200"),
        record(when="190101012400"),
        record(when="190113011200"),
        record(when="19x101011200"),
        record(usaf="22�070", when="190403311300") + "\r",
    ]
    rows = {r["line_id"]: r for r in decode_weather(weather_df(spark, lines)).collect()}
    assert rows[0]["station_id"] == "029070-99999"
    assert rows[0]["obs_ts"] == dt.datetime(1901, 1, 1, 6, 0)
    assert rows[0]["year"] == 1901 and rows[0]["year_text"] == "1901"
    for i in (1, 2, 3, 4, 5):
        assert rows[i]["obs_ts"] is None
        assert rows[i]["is_valid"]
    assert rows[5]["year"] is None and rows[5]["year_text"] == "19x1"
    assert rows[6]["station_id"] == "22�070-99999"
    assert rows[6]["line"].endswith("\r")


def test_quarantine_reasons(spark):
    lines = [record(), "short line", "", record(temp="+00x2"), record(temp="-12 4"), record(temp="?00x2")]
    bad = {r["line_id"]: r["reason"] for r in quarantine_weather(weather_df(spark, lines)).collect()}
    assert bad == {1: "short", 2: "short", 3: "bad_temperature", 4: "bad_temperature"}
    good = {r["line_id"] for r in scan_weather_records(weather_df(spark, lines)).collect()}
    assert good == {0, 5}


def test_valid_readings_keep_line_untouched(spark):
    lines = [record(temp="+0150") + "  \r", record(temp="+9999"), record(quality="3")]
    rows = valid_readings(weather_df(spark, lines)).collect()
    assert [(r["temperature"], r["line"]) for r in rows] == [(150, lines[0])]


def test_fail_mode(spark):
    with pytest.raises(Exception, match="bad weather line"):
        scan_weather_records(weather_df(spark, [record(), "tiny"]), on_error="fail").collect()
