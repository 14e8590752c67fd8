"""Words one letter apart, against a search over all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm.spelling import letter_runs, near_words, spelling_variants

COLUMNS = "word string, other int"


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(words, least_length, least_count, ratio):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= least_length and c >= least_count}
    around = {w: [v for v in n if near(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(around[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("least_length", [2, 5, 6])
def test_variants_equal_a_search_over_all_pairs(spark, least_length):
    rng = random.Random(least_length)
    # Few letters, so that words have many neighbours and many share their letters.
    pool = ["".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(150)]
    pool += [w[:i] + rng.choice(["", "d", "é"]) + w[i + 1 :] for w in pool for i in (0, len(w) - 1, len(w) // 2)]
    words = [w for w in pool for _ in range(int(3 ** rng.uniform(0, 5)))] + [None] * 3
    got = spelling_variants(spark.createDataFrame([(w, 1) for w in words], COLUMNS), least_length, 2, 3)
    want = expected(words, least_length, 2, 3)
    assert any(form and root != form for _, form, root, *_ in want)
    assert {tuple(r) for r in got.collect()} == want
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_chains_lead_to_their_end(spark):
    words = ["aaaaaa"] * 1000 + ["aaaaab"] * 200 + ["aaaabb"] * 40 + ["aaabbb"] * 8 + ["zzzzzz"] * 8
    got = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(w, 1) for w in words], COLUMNS)).collect()}
    assert got == {"aaaaaa": (None, "aaaaaa"), "aaaaab": ("aaaaaa", "aaaaaa"), "aaaabb": ("aaaaab", "aaaaaa"), "aaabbb": ("aaaabb", "aaaaaa"), "zzzzzz": (None, "zzzzzz")}


def test_the_vocabulary_is_never_broadcast(spark):
    counts = spark.createDataFrame([("aaaaaa", 100), ("aaaaab", 9)], "word string, n long")
    words = counts.select("word", F.explode(F.sequence(F.lit(1), "n")))
    for found in (near_words(counts, 6), spelling_variants(words)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_runs_of_letters_in_odd_documents(spark, make_docs, odd_docs):
    runs = letter_runs(make_docs([(1, "Écart ÀB-c÷d\nİx"), (2, None), (3, "")])).collect()
    # Only A-Z are lower-cased; the division sign lies among the letters.
    assert sorted(runs) == [(1, "c÷d"), (1, "x"), (1, "Àb"), (1, "Écart")]
    assert spelling_variants(letter_runs(odd_docs)).columns[0] == "word"
    assert spelling_variants(letter_runs(odd_docs.where("false"))).count() == 0
