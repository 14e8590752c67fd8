"""Spelling variants and balanced dictionaries against plain searches."""

import random
from collections import Counter

import pytest

from tallyloom.operators.balance import balanced_buckets, equal_shares
from tallyloom.operators.edits import intended_words


def one_edit(word):
    letters = {*"abcé\U0001f600 "}
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters}


def test_intended_words_match_a_search_over_all_edits(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcé\U0001f600", k=rng.randint(1, 6))): rng.choice([1, 2, 3, 10, 20, 30, 200, 2000]) for _ in range(400)}
    want = set()
    for word, n in words.items():
        near = [v for v in one_edit(word) - {word} if words.get(v, 0) >= 10 * n]
        if near:
            best = min(near, key=lambda v: (-words[v], v.encode()))
            want.add((word, n, best, words[best]))
    assert len(want) > 50
    assert {tuple(r) for r in intended_words(spark.createDataFrame(list(words.items()), "word string, cnt long")).collect()} == want


@pytest.mark.parametrize("seed", range(20))
def test_equal_items_go_to_the_emptiest_bucket(seed):
    rng = random.Random(seed)
    loads, size, count = [rng.randint(0, 30) for _ in range(rng.randint(1, 6))], rng.randint(1, 9), rng.randint(0, 40)
    want = list(loads)
    for _ in range(count):
        want[want.index(min(want))] += size
    got = [load + share * size for load, share in zip(loads, equal_shares(loads, size, count), strict=True)]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("n", [1, 4, 7])
def test_buckets_are_even(spark, n):
    rng = random.Random(n)
    counts = {f"w{i}": int(1.5 ** rng.uniform(0, 15)) for i in range(500)} | {"": 3}
    rows = balanced_buckets(spark.createDataFrame(list(counts.items()), "word string, cnt long").repartition(5), n).collect()
    assert {r.word: r.cnt for r in rows} == counts and len(rows) == len(counts)
    loads, rarest = Counter(dict.fromkeys(range(n), 0)), {}
    for r in rows:
        loads[r.bucket] += r.cnt
        rarest[r.bucket] = min(rarest.get(r.bucket, r.cnt), r.cnt)
    assert set(loads) == set(range(n))
    assert all(loads[b] - rarest[b] <= min(loads.values()) for b in rarest)
