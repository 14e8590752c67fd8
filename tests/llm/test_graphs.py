"""Components, similar vectors and URL aliases against plain restatements."""

import numpy as np
import pytest

from tallyloom.llm import urls, vectors
from tallyloom.llm.components import connected_components


def plain_components(edges):
    label = {n: n for e in edges for n in e}
    while True:
        new = dict(label)
        for a, b in edges:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            return label
        label = new


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    draw = np.random.default_rng(0).integers(1000, 1300, (200, 2)).tolist()
    edges = [*chain, *((500, i) for i in range(501, 600)), (7, 7), (9, 8), (8, 9), *map(tuple, draw)]
    df = spark.createDataFrame([*edges, (None, 3), (4, None)], "a long, b long")
    expected = plain_components([e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in connected_components(df).collect()} == expected


@pytest.mark.parametrize("cell", [4096, 16])
def test_similar_vectors_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL", cell)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    rows = [(centres[i % 12] + draw.normal(size=8) * 0.35).tolist() for i in range(150)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], [0.0] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, None] * 4, None, [], [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label string, node int")
    found = {r.vec_id: r for r in vectors.similar_vectors(df).collect()}
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if v and None not in v and np.isfinite(v).all() and any(v) else None for v in rows]
    near = [[j for j, y in enumerate(unit) if i != j and x is not None and y is not None and len(x) == len(y) and x @ y >= 0.9] for i, x in enumerate(unit)]
    label = plain_components([(i, i) for i in range(len(rows))] + [(i, j) for i, js in enumerate(near) for j in js])
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(near[i]), label[i], label[i] == i)
    assert vectors.similar_vectors(df.where("false")).count() == 0


def test_vectors_without_ids_name_no_component(spark):
    rows = [(i if i % 4 == 1 else None, [1.0, i / 1000]) for i in range(20)] + [(None, [-1.0, 0.0]), (None, [-1.0, 0.1]), (None, None), (50, None)]
    found = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    big, pair, alone = ([r for r in found if r.n_links == n] for n in (19, 1, 0))
    assert len(big) == 20 and {r.component_id for r in big} == {1} and sum(r.kept for r in big) == 1
    assert [tuple(r) for r in pair] == [(None, 1, None, True)] * 2
    assert sorted(map(tuple, alone), key=repr) == [(50, 0, 50, True), (None, 0, None, True)]


RULES = [urls.Rule("org", "/", "allow"), urls.Rule("bad.org", "/x", "block"), urls.Rule("com", "/ads/", "block")]


def test_rules_hosts_and_aliases(spark):
    canonical = '<LINK rel="canonical" href="{}">'
    pages = [
        (1, "https://Sub.Bad.org/x/1?q", "", "sub.bad.org", "/x/1", "bad.org/x", "block"),
        (2, "http://nobad.org/x#t", None, "nobad.org", "/x", "org/", "allow"),
        (3, "http://a.net/p", canonical.format("http://a.com/ads/1"), "a.net", "/p", None, "block"),
        (4, "http://a.com/ads/1", "", "a.com", "/ads/1", "com/ads/", "block"),
        (5, "http://b.net/p", canonical.format("http://a.com/ads/2"), "b.net", "/p", None, "allow"),
        (6, "http://a.com/ads/2", "", "a.com", "/ads/2", "com/ads/", "block"),
        (7, "http://c.org/", canonical.format("http://a.com/ads/2"), "c.org", "/", "org/", "allow"),
        (8, "https://www.a.net/p/?page=2", "", "www.a.net", "/p/", None, "block"),
        (9, None, None, "", "", None, "allow"),
        (10, "no scheme", "", "", "", None, "allow"),
        (11, "x://y", "", "y", "", None, "allow"),
    ]
    df = spark.createDataFrame([(*p[:3], "z") for p in pages], "page_id long, url string, html string, host string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(df, RULES).collect()}
    assert found == {p[0]: p[3:] for p in pages}
    moved = spark.createDataFrame([("http://x.net/1", "http://y/"), ("http://y", "http://a.com/ads/9")], "old string, new string")
    more = spark.createDataFrame([(1, "http://x.net/1", None), (2, "http://a.com/ads/9", None)], "page_id long, url string, html string")
    assert {r.verdict for r in urls.judge_urls(more, RULES, moved).collect()} == {"block"}


def test_relative_links_are_seen_from_their_page(spark):
    page = "https://A.net/x/y/page.html?q#f"
    targets = {
        "/ads/1": "a.net/ads/1", "//b.com/ads/": "b.com/ads", "z": "a.net/x/y/z", "./z/./w": "a.net/x/y/z/w", "../z": "a.net/x/z", "../../../z": "a.net/z", "?p=2": "a.net/x/y/page",
        "#top": "a.net/x/y/page", "http://c.org/1": "c.org/1", "mailto:me": None,
    }
    rows = spark.createDataFrame([(t, page) for t in targets], "target string, url string")
    got = {r[0]: r[1] for r in rows.select("target", urls.address(urls.resolved(rows.target, rows.url))).collect()}
    assert got == targets
    html = '<link href="/ads/1" rel="canonical">'
    pages = spark.createDataFrame([(1, "http://a.com/p", html), (2, "http://a.com/ads/1", ""), (3, "no scheme", html)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, RULES).collect()} == {1: "block", 2: "block", 3: "allow"}
