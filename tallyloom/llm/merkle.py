"""Merkle trees over datasets: one digest for all rows, and a short proof for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored

# Nodes that become one, and levels that a stored one stands for.
ARITY = 3
LEVELS = 3
SPAN = ARITY**LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of all parts, one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and itself, a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place in their tree, from 0, and its number of nodes.

    Rows are sorted over all tasks at once; only the counts for each task and
    tree meet, so a tree may hold any share of the rows.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "sorted-nodes")
    each = rows.groupBy("part", "tree").agg(F.count("*").alias("own"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("part")) - F.col("own")
    each = stored(each.select("part", "tree", before.alias("before"), F.sum("own").over(tree).alias("size")), "tree-counts")
    inside = F.row_number().over(Window.partitionBy("part", "tree").orderBy(*order))
    placed = rows.withColumn("inside", inside).join(each, ["part", "tree"])
    return placed.select(*nodes.columns, (F.col("before") + F.col("inside") - 1).alias("place"), "size")


def subtrees(nodes: DataFrame) -> DataFrame:
    """(tree, subtree, size, nodes): neighbours that share an ancestor ``LEVELS``
    above, in order, with the digests of the levels up to it in l0, l1, ..."""
    others = [c for c in nodes.columns if c not in ("tree", "place", "size")]
    members = F.array_sort(F.collect_list(F.struct("place", *others)))
    found = nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("subtree")).agg(F.first("size").alias("size"), members.alias("nodes"))
    found = found.withColumn("l0", F.col("nodes.node"))
    for level in range(LEVELS):
        below, runs = F.col(f"l{level}"), F.ceil(F.size(f"l{level}") / ARITY).cast("int")
        above = F.transform(F.sequence(F.lit(0), runs - 1), lambda i: digest(F.array_join(F.slice(below, i * ARITY + 1, ARITY), "")))
        # A tree ends at the level where one node is left.
        found = found.withColumn(f"l{level + 1}", F.when(F.col("size") > ARITY**level, above).otherwise(below))
    return found


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves (tree, place, size, node) and every ``LEVELS``-th level above
    them.  Each tree is in as many levels as it needs to come down to one node."""
    levels = [stored(leaves, "merkle-leaves")]
    while not (rest := levels[-1].where("size > 1")).isEmpty():
        above = subtrees(rest).select("tree", F.col("subtree").alias("place"), F.ceil(F.col("size") / SPAN).alias("size"), F.col(f"l{LEVELS}")[0].alias("node"))
        levels.append(stored(above, "merkle-level"))
    return levels


def top_nodes(levels: list[DataFrame]) -> DataFrame:
    """(tree, node): the last node of each tree."""
    tops = levels[0].where("size = 1").select("tree", "node")
    for level in levels[1:]:
        tops = tops.union(level.where("size = 1").select("tree", "node"))
    return tops


def siblings(level: int, place: Column) -> Column:
    """What stands before and after a node in its run, as joined digests."""
    row, at = F.col(f"l{level}"), F.floor(place / ARITY**level).cast("int")
    mine = at % ARITY
    return F.struct(F.array_join(F.slice(row, at - mine + 1, mine), "").alias("before"), F.array_join(F.slice(row, at + 2, ARITY - 1 - mine), "").alias("after"))


def with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path``: their siblings on each level, from below.

    ``above`` (tree, path, ...) has how each tree's last node goes on; its other
    columns are handed down.  From the top, each subtree is built again from its
    stored nodes, its inner nodes go into the paths of those, and are dropped.
    Paths are joined once for each subtree, not for each leaf.
    """
    known = None
    for level in reversed(levels):
        handed = [c for c in above.columns if c not in ("tree", "path")]
        lone = level.where("size = 1").join(above, "tree")
        if known is not None:
            whole = subtrees(level.where("size > 1")).join(known.withColumnRenamed("place", "subtree"), ["tree", "subtree"])
            own = lambda node: F.concat(*(F.when(F.col("size") > ARITY**k, F.array(siblings(k, node["place"] % SPAN))).otherwise(F.array().cast("array<struct<before:string,after:string>>")) for k in range(LEVELS)), F.col("path"))
            paths = F.transform("nodes", lambda node: F.struct(node.alias("node"), own(node).alias("path")))
            whole = whole.select("tree", "size", *handed, F.inline(paths))
            members = [F.col("node")[c].alias(c) for c in level.columns if c not in ("tree", "size")]
            whole = whole.select("tree", "size", *members, "path", *handed)
            lone = lone.select(*whole.columns).union(whole)
        known = lone if level is levels[0] else stored(lone.select("tree", "place", "path", *handed), "merkle-paths")
    return known


def proofs(rows: DataFrame) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the proof of each row.

    ``rows`` has ``tree`` (a text; null is a tree of its own), ``id`` and
    ``node``, the digest of the row; other columns are kept.  Rows of a tree are
    its leaves in the order of their ids (null first, equal ids by digest).
    While a tree has several nodes, each run of three becomes one, the last run
    may be shorter.  What remains is the ``subroot``; those of all trees, in the
    order of their names, are the leaves of the tree that ends in ``root``.

    Only the leaves and every third level are stored; the levels between are
    computed again for the proofs.  No rows give no rows.
    """
    # A text that sorts as the name does, null first, and equals itself.
    name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))
    trees = stored_levels(numbered(rows.withColumn("tree", name), ["id", "node"]))
    top = top_nodes(trees).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    crown = stored_levels(numbered(top, ["name"]))
    root = top_nodes(crown).select("tree", F.col("node").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    subroots = with_paths(crown, root).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    found = with_paths(trees, stored(subroots, "merkle-subroots"))
    names = F.when(F.col("tree") != "", F.substr("tree", F.lit(2)))
    return found.select(names.alias("tree"), *(c for c in rows.columns if c != "tree"), "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from below, left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, node, lambda below, step: digest(step["before"], below, step["after"]))
