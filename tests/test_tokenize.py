"""Tokenizer and word counting on lines built by the tests."""

from collections import Counter

from pyspark.sql import functions as F

from tallyloom.functions.text import tokens
from tallyloom.operators.aggregate import tokenize, word_count

# Made-up lines, several deliberately odd;
# line, expected tokens (as the JDK's String.split(" ") gives them)
CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("x\u00a0y z", ["x\u00a0y", "z"]),
    ("caf\u00e9 cafe\u0301", ["caf\u00e9", "cafe\u0301"]),
    (None, []),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id bigint, line string")


def test_tokens_match_java_split(spark):
    df = lines_df(spark, [c[0] for c in CASES])
    got = {r["line_id"]: r["t"] for r in df.select("line_id", tokens(F.col("line")).alias("t")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected


def test_tokenize_positions(spark):
    df = lines_df(spark, [" a  b", "c"])
    rows = sorted(tuple(r) for r in tokenize(df, keep=["line_id"], pos=True).collect())
    assert rows == [(0, 1, ""), (0, 2, "a"), (0, 3, ""), (0, 4, "b"), (1, 1, "c")]


def test_word_count_law_and_repeats(spark):
    lines = [c[0] for c in CASES] + ["a b", "a b"]
    counts = {r["word"]: r["cnt"] for r in word_count(lines_df(spark, lines)).collect()}
    expected = Counter(t for line, toks in CASES for t in toks) + Counter(["a", "b", "a", "b"])
    assert counts == dict(expected)
    assert sum(counts.values()) == sum(len(t) for _, t in CASES) + 4


def test_word_count_empty_input(spark):
    assert word_count(lines_df(spark, [])).count() == 0
