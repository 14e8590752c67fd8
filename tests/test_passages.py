"""Shared passages against a search over all stretches of all files."""

import random

import pytest

from tallyloom.operators import passages

SCHEMA = "file string, line_no int, line_id long, line string"


def every_passage(files, least):
    """{(file, start, n, passage, files)} by looking at every stretch."""
    stretches = {}
    for name, words in files.items():
        for i in range(len(words)):
            for j in range(i + least, len(words) + 1):
                stretches.setdefault(tuple(words[i:j]), set()).add(name)
    want = set()
    for name, words in files.items():
        shared = lambda i, j: 0 <= i and j <= len(words) and len(stretches[tuple(words[i:j])]) > 1
        for i in range(len(words)):
            for j in range(i + least, len(words) + 1):
                if shared(i, j) and not shared(i - 1, j) and not shared(i, j + 1):
                    want.add((name, i + 1, j - i, " ".join(words[i:j]), len(stretches[tuple(words[i:j])])))
    return want


def as_lines(files, rng):
    """The words over lines of any length, with extra spaces and empty lines."""
    rows = []
    for name, words in files.items():
        at, number = 0, 1
        while at < len(words):
            n = rng.choice([0, 1, 2, 5, 9])
            rows.append((name, number, len(rows), rng.choice(["", " "]) + rng.choice([" ", "  "]).join(words[at : at + n])))
            at, number = at + n, number + rng.choice([0, 1, 1, 2])
        rows.append((name, number + 1, len(rows), "  "))
    rng.shuffle(rows)
    return rows


def quoting_files(rng):
    """Files that repeat stretches of each other, and of themselves."""
    files = {}
    for name in "abcde":
        words = []
        while len(words) < 110:
            if files and rng.random() < 0.5:
                source = rng.choice([*files.values(), words or ["x"]])
                start = rng.randrange(len(source))
                words += source[start : start + rng.choice([3, 5, 9, 14, 40])]
            else:
                words += rng.choices(["x", "y", "é", "\U0001f600"], k=rng.randint(1, 6))
        files[name] = words
    return files


@pytest.mark.parametrize("seed, least, block", [(1, 3, 7), (2, 5, 16), (3, 8, 4096)])
def test_passages_match_a_search_over_all_stretches(spark, monkeypatch, seed, least, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    monkeypatch.setattr(passages, "LINES", 5)
    rng = random.Random(seed)
    files = quoting_files(rng)
    want = every_passage(files, least)
    assert len(want) > 20
    found = passages.shared_passages(spark.createDataFrame(as_lines(files, rng), SCHEMA), least)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


@pytest.mark.parametrize("rows", [[], [("a", 1, 1, "")], [("a", 1, 1, "one two three one two three")], [("a", 1, 1, "one two"), ("b", 1, 2, "one two")]])
def test_nothing_shared_gives_no_rows(spark, rows):
    assert passages.shared_passages(spark.createDataFrame(rows, SCHEMA), 3).count() == 0
