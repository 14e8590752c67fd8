"""Trees and proofs, against a plain tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import merkle

SCHEMA = "tree string, id long, node string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The last node, and for each leaf its siblings as (before, after)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                own = ("".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k))
                for leaf in members[k]:
                    paths[leaf].append(own)
        nodes, members = [digest(*(nodes[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return nodes[0], paths


def expected(rows):
    trees = {}
    for tree, id_, node, _ in rows:
        trees.setdefault(tree, []).append((id_ is not None, id_, node))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    own = {name: plain_tree([node for *_, node in sorted(trees[name])]) for name in names}
    root, above = plain_tree([own[name][0] for name in names])
    return sorted(
        ((name, id_, node, own[name][0], root, path + up) for name, up in zip(names, above) for (_, id_, node), path in zip(sorted(trees[name]), own[name][1])), key=repr
    )


# A lone leaf, one subtree, one row more than that, and several levels of them.
@pytest.mark.parametrize("sizes", [[1], [1, 3, 4, 9, 10, 27, 28, 82], [730, 1], [1] * 40])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    names = [None, "", "é", "a", "B", "\U0001f600", "￮", *map(str, range(40))]
    rows = [(names[t], 7 * i % size, digest(f"{t} {i}"), "x") for t, size in enumerate(sizes) for i in range(size)]
    got = merkle.proofs(spark.createDataFrame(rows, SCHEMA).drop("path").repartition(5))
    found = got.select("tree", "id", "node", "subroot", "root", "path").collect()
    assert sorted(((*r[:5], [tuple(s) for s in r.path]) for r in found), key=repr) == expected(rows)
    checks = got.select("root", merkle.folded(F.col("node"), F.col("path")).alias("folded"), merkle.folded(F.lit("changed"), F.col("path")).alias("other")).collect()
    assert all(r.folded == r.root and (r.other != r.root) for r in checks)
    assert {r[0] for r in got.select(merkle.proof_digest(F.col("path"))).collect()} == {digest("".join(b + a for b, a in path)) for *_, path in expected(rows)}


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [("a", None, digest("x"), "x"), ("a", None, digest("y"), "x"), ("a", 1, digest("z"), "x"), ("a", 1, digest("z"), "x"), ("a", 1, digest("w"), "x")]
    got = merkle.proofs(spark.createDataFrame(rows, SCHEMA).drop("path"))
    found = got.select("tree", "id", "node", "subroot", "root", "path").collect()
    assert sorted(((*r[:5], [tuple(s) for s in r.path]) for r in found), key=repr) == expected(rows)


def test_row_digests_and_an_empty_table(spark, odd_docs):
    columns = ["doc_id", "source", "lang", "text"]
    for row in odd_docs.select(*columns, merkle.row_digest(*columns).alias("node")).collect():
        assert row.node == digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]))
    rows = odd_docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), merkle.row_digest(*columns).alias("node"), "line")
    proven = merkle.proofs(rows)
    assert proven.count() == odd_docs.count() and "line" in proven.columns
    assert proven.where(merkle.folded(F.col("node"), F.col("path")) == F.col("root")).count() == odd_docs.count()
    assert merkle.proofs(rows.where("false")).count() == 0
