"""Property tests: column expressions agree with direct Python rules on
generated strings, including tabs, no-break spaces, CR and non-ASCII
digits."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions.numbers import strict_int
from tallyloom.functions.text import tokens

LINE_CHARS = st.sampled_from(["a", "b", " ", " ", "\t", "\u00a0", "\u00e9", "\u0301", "\r", ","])
NUMBER_CHARS = st.sampled_from(["0", "1", "7", "9", "+", "-", " ", ".", "\r", "\u0664", "e"])


def python_tokens(line):
    trimmed = line.rstrip(" ")
    if line != "" and trimmed == "":
        return []
    return trimmed.split(" ")


def python_int(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=LINE_CHARS, max_size=12), min_size=1, max_size=60))
def test_tokens_match_python_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", tokens(F.col("line")).alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [python_tokens(s) for s in lines]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.one_of(st.text(alphabet=NUMBER_CHARS, max_size=12), st.integers(-(2**33), 2**33).map(str)),
        min_size=1,
        max_size=60,
    )
)
def test_strict_int_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", strict_int(F.col("s")).alias("v")).collect()}
    assert [got[i] for i in range(len(texts))] == [python_int(s) for s in texts]


def python_weather(line):
    """Direct Python reading of one line: (reason, temperature, malformed, missing, valid, obs_ts)."""
    import datetime as dt

    if len(line) < 93:
        return ("short", None, None, None, None, None)
    sign, digits = line[87], line[88:92]
    four = re.fullmatch(r"[0-9]{4}", digits, flags=re.ASCII) is not None
    if sign in "+-" and not four:
        return ("bad_temperature", None, None, None, None, None)
    temperature = int(line[87:92]) if sign in "+-" else None
    malformed = sign not in "+-"
    missing = line[87:92] == "+9999"
    valid = not malformed and not missing and line[92] in "01459"
    when = line[15:27]
    try:
        ts = dt.datetime.strptime(when, "%Y%m%d%H%M") if re.fullmatch(r"[0-9]{12}", when, flags=re.ASCII) else None
    except ValueError:
        ts = None
    return (None, temperature, malformed, missing, valid, ts)


WEATHER_LINES = st.builds(
    lambda date, sign, digits, quality, pad, cut: (
        "0000" + "029070" + "99999" + date + "0" * 60 + sign + digits + quality + pad
    )[: cut if cut else None],
    st.sampled_from(["190101010600", "190102301200", "190412312359", "190101012400", "19x101010000", "190002290000"]),
    st.sampled_from(["+", "-", "?", " "]),
    st.text(alphabet=st.sampled_from(["0", "1", "9", "x", " "]), min_size=4, max_size=4),
    st.sampled_from(["0", "1", "4", "5", "9", "2", "A"]),
    st.sampled_from(["", "ADD", "\r", "  "]),
    st.sampled_from([0, 0, 0, 92, 40]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(WEATHER_LINES, min_size=1, max_size=60))
def test_weather_decoding_matches_python_rule(spark, lines):
    from tallyloom.sources.weather import decode_weather

    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id bigint, line string")
    rows = {r["line_id"]: r for r in decode_weather(df).collect()}
    for i, line in enumerate(lines):
        reason, temperature, malformed, missing, valid, ts = python_weather(line)
        r = rows[i]
        assert r["reason"] == reason
        if reason is None:
            got = (r["temperature"], r["is_malformed"], r["is_missing"], r["is_valid"], r["obs_ts"])
            assert got == (temperature, malformed, missing, valid, ts)
