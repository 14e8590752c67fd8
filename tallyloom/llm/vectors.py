"""Near-duplicate embeddings: all pairs within a cosine, without all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.storage import stored

# Vectors of one cell that one task compares with as many others.
CELL = 16_384
MOST_PIVOTS = 1024
# Vectors whose rows have no id are numbered from here on, beyond all ids.
NAMELESS = 1 << 62
# Single-precision cosines this close to the limit are computed again.
MARGIN = 1e-5


def choose_pivots(points: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of the commonest dimension, by a hash."""
    size = points.groupBy(F.length("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return np.zeros((0, 0))
    rows = points.where(F.length("vector") == size["size"]).orderBy(F.xxhash64("node"), "node").limit(count).select("vector")
    return np.stack([np.frombuffer(r[0]) for r in rows.collect()])


def cell_rows(points: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Each vector in the cell of its nearest pivot (``home``), and a copy in
    every cell that may hold a vector within ``radius`` of it.

    By the triangle inequality a neighbour in another cell lies behind the
    plane half-way between both pivots, so only vectors within ``radius`` of
    that plane are copied.  Vectors of other dimensions have cells of their own.
    """
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["vector"].to_pylist()
            usual = np.array([len(v) == 8 * pivots.shape[1] for v in data], bool)
            rows, cells, homes = [np.flatnonzero(~usual)], [np.array([-len(v) for v in data], int)[~usual]], [np.ones((~usual).sum(), bool)]
            if usual.any():
                near = np.stack([np.frombuffer(data[i]) for i in np.flatnonzero(usual)]) @ pivots.T
                home = near.argmax(1)
                behind = near[np.arange(len(near)), home][:, None] - near
                at, cell = np.nonzero(behind <= (radius + 1e-9) * apart[home] + 1e-12)
                rows.append(np.flatnonzero(usual)[at])
                cells.append(cell)
                homes.append(cell == home[at])
            taken = batch.take(pa.array(np.concatenate(rows)))
            yield pa.record_batch([taken["node"], taken["weight"], taken["vector"], pa.array(np.concatenate(cells), pa.int64()), pa.array(np.concatenate(homes))], ["node", "weight", "vector", "cell", "home"])

    return points.select("node", "weight", "vector").mapInArrow(run, "node long, weight long, vector binary, cell long, home boolean")


def compare(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the rows of side 0, the weight of their neighbours on side 1 and
    the smallest node that links within this table reach, as (node, links,
    root); the third kind of row, links = 0, is for neighbours of side 1."""
    node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
    vector = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(node), -1)
    asks = table["side"].to_numpy() == 0
    ask, other = np.flatnonzero(asks), np.flatnonzero(~asks)
    names, place = np.unique(node, return_inverse=True)
    parent = np.arange(len(names))

    def roots(at: np.ndarray) -> np.ndarray:
        at = parent[at]
        while (parent[at] != at).any():
            at = parent[at]
        return at

    links = np.zeros(len(ask), np.int64)
    single = vector.astype(np.float32)
    for start in range(0, len(ask), 512):
        own = ask[start : start + 512]
        cosine = single[own] @ single[other].T
        rows, columns = np.divmod(np.flatnonzero(cosine >= least - MARGIN), max(len(other), 1))
        sure = cosine[rows, columns] >= least + MARGIN
        check = np.flatnonzero(~sure)
        sure[check] = np.einsum("ij,ij->i", vector[own[rows[check]]], vector[other[columns[check]]]) >= least
        sure &= node[own[rows]] != node[other[columns]]
        rows, columns = rows[sure], other[columns[sure]]
        links[start : start + 512] = np.bincount(rows, weight[columns], minlength=len(own))
        for i, mates in zip(np.unique(rows), np.split(columns, np.flatnonzero(np.diff(rows)) + 1)):
            met = np.unique(roots(np.append(place[mates], place[own[i]])))
            parent[met] = met[0]
    return names, np.bincount(place[ask], links, minlength=len(names)).astype(np.int64), names[roots(np.arange(len(names)))]


def links_within_cells(cells: DataFrame, least: float) -> DataFrame:
    """(node, links, root): the neighbours of each vector in its home cell,
    and links that join what is connected there.

    A large cell is cut into blocks of its own vectors and blocks of all that
    it holds.  One block of each kind is one task's work, so no task holds
    more than two of them.
    """
    blocks = lambda count: F.greatest(F.ceil(count / CELL), F.lit(1)).cast("int")
    size = cells.groupBy("cell").agg(blocks(F.count_if("home")).alias("asking"), blocks(F.count("*")).alias("asked"))
    rows = stored(cells, "cells").join(F.broadcast(stored(size, "cell-sizes")), "cell")
    block = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asks = rows.where("home").select("cell", block("asking").alias("a"), every("asked").alias("b"), F.lit(0).alias("side"), "node", "weight", "vector")
    others = rows.select("cell", every("asking").alias("a"), block("asked").alias("b"), F.lit(1).alias("side"), "node", "weight", "vector")

    def run(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("node", "links", "root"), map(pa.array, compare(table, least)))))

    return asks.union(others).groupBy("cell", "a", "b").applyInArrow(run, "node long, links long, root long")


def similar_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors are linked if their cosine is ``least`` or more.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    that links reach, and ``kept`` marks the row that has it.  Vectors that
    are null, zero, or hold a null or a non-finite number link with nothing;
    neither do vectors of different dimensions.  Equal vectors are compared
    once.  Rows with a null id count as links but name no component; one that
    only such rows make up has none.  Ids have to be below 2**62.
    """
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    norm = F.when(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), norm)
    rows = rows.select("vec_id", "v", norm.alias("norm")).select("vec_id", F.when((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.transform("v", lambda x: x / F.col("norm"))).alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [None if v is None else np.array(v, "<f8").tobytes() for v in batch["v"].to_pylist()]
            yield pa.record_batch([batch["vec_id"], pa.array(data, pa.binary())], ["vec_id", "vector"])

    rows = stored(rows.mapInArrow(pack, "vec_id long, vector binary"), "vectors")
    same = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight"))
    points = stored(same.withColumn("node", F.coalesce("first", NAMELESS + F.pmod(F.xxhash64("vector"), F.lit(NAMELESS)))), "points")
    pivots = choose_pivots(points, max(1, min(MOST_PIVOTS, points.count() // CELL)))
    found = stored(links_within_cells(cell_rows(points, pivots, float(np.sqrt(2 - 2 * least))), least), "links")
    groups = connected_components(found.where("node != root").select("node", "root")).withColumnRenamed("component", "root")
    total = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = points.join(total, "node", "left").join(groups, "node", "left").select("vector", F.coalesce("links", F.lit(0)).alias("links"), "weight", F.coalesce("root", "node").alias("component_id"))
    out = rows.join(stored(named, "named-vectors"), "vector", "left")
    component = F.when(F.col("component_id").isNull(), F.col("vec_id")).when(F.col("component_id") < NAMELESS, F.col("component_id"))
    return out.select("vec_id", F.coalesce(F.col("links") + F.col("weight") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
