"""Text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters count as one of 64 kinds: each small letter and each ASCII sign is
# its own kind; capitals, digits, other bytes, line ends and blanks are one each.
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 64
# Letters besides ASCII count by four of their bytes in a row as well, about two
# neighbouring letters, hashed to so many terms.
LETTERS = 1024
NEIGHBOURS = KINDS * KINDS + LETTERS
# Steps of the measure of how rich a text's vocabulary is for its length.
RICHNESS = 12
RICHNESS_WEIGHT = 0.7
TERMS = NEIGHBOURS + RICHNESS
BLOCK = 512


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 128:
        return 28
    if char.islower():
        return byte - ord("a")
    if char.isupper():
        return 26
    if char.isdigit():
        return 27
    return 31 + SIGNS.index(char) if char in SIGNS else 29 + (char != "\n")


_KIND = np.array([_kind(b) for b in range(256)], np.int64)


def term_vector(text: bytes) -> np.ndarray:
    """Square roots of the shares of each pair of neighbouring character kinds and
    of neighbouring letters besides ASCII, and one mark for the vocabulary's
    richness; all zero for an empty text."""
    vector = np.zeros(TERMS, np.float32)
    raw = np.frombuffer(text, np.uint8)
    kinds = _KIND[raw]
    words = text.lower().split()
    if len(kinds) > 1:
        pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        vector[: KINDS * KINDS] = np.sqrt(pairs / pairs.sum())
        high = raw >= 128
        rows = np.flatnonzero(high[:-3] & high[1:-2] & high[2:-1] & high[3:])
        if len(rows):
            four = sum(raw[rows + i].astype(np.uint32) << (8 * i) for i in range(4))
            letters = np.bincount((four * np.uint32(2654435761)) >> 22, minlength=LETTERS)
            vector[KINDS * KINDS : NEIGHBOURS] = np.sqrt(letters / pairs.sum())
    if words:
        # Distinct words grow more slowly than words, hence the power.
        rich = len(set(words)) / len(words) ** 0.85
        vector[NEIGHBOURS + min(RICHNESS - 1, int(rich * 6))] = 1
    return vector


@dataclass
class Voters:
    """Labelled documents as unit vectors in a latent space."""

    weights: np.ndarray  # of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # documents x dimensions
    labels: np.ndarray
    neighbours: int

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest voters, each weighted by the
        fourth power of its cosine.  A text without terms scores 0; without
        any voter nothing speaks against a text, and all score 1."""
        if not len(self.labels):
            return np.ones(len(terms))
        cosines = np.maximum(_units(_weighted(terms, self.weights) @ self.axes) @ self.vectors.T, 0)
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(cosines, near, 1).astype(float) ** 4
        return np.minimum((votes * self.labels[near]).sum(1) / np.maximum(votes.sum(1), 1e-12), 1.0)


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    shares = _units(terms[:, :NEIGHBOURS] * weights)
    return np.hstack([shares, RICHNESS_WEIGHT * terms[:, NEIGHBOURS:]])


def fit_voters(docs: DataFrame, labels: DataFrame, sample: int = 3000, dimensions: int = 64, neighbours: int = 15) -> Voters:
    """Place a bounded sample of labelled documents in a latent space.

    ``labels`` has doc_id and quality (0 or 1); ids with a null or with both
    labels are left out.  At most ``sample`` documents vote, chosen by a hash
    of their ids, so the model has one size whatever the corpus; the space is
    spanned by the first singular vectors of their weighted terms.
    """
    agreed = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
    agreed = agreed.agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_vector(t or b"").astype(np.float16).tobytes() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(terms, pa.binary())], ["doc_id", "quality", "terms"])

    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    rows = known.mapInArrow(run, "doc_id long, quality int, terms binary").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    labels_ = np.array(rows["quality"].to_pylist(), float)
    terms = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    weights = np.log(max(len(terms), 1) / (1 + (terms[:, :NEIGHBOURS] > 0).sum(0))).clip(0) + 0.1
    weighted = _weighted(terms, weights.astype(np.float32))
    axes = _leading_axes(weighted, dimensions)
    return Voters(weights.astype(np.float32), axes, _units(weighted @ axes), labels_, neighbours)


def _leading_axes(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The first right singular vectors, by subspace iteration."""
    if not len(rows):
        return np.zeros((rows.shape[1], 1), np.float32)
    start = np.random.default_rng(0).normal(size=(rows.shape[1], min(dimensions + 32, len(rows))))
    basis = start.astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    turn = np.linalg.svd(rows @ basis, full_matrices=False)[2][:dimensions]
    return np.ascontiguousarray((basis @ turn.T).astype(np.float32))


def quality_scores(docs: DataFrame, voters: Voters) -> DataFrame:
    """(doc_id, score) of every row from its whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                terms = np.stack([term_vector(t or b"") for t in part["text"].cast(pa.binary()).to_pylist()])
                yield pa.record_batch({"doc_id": part["doc_id"], "score": pa.array(voters.scores(terms), pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, voters: Voters, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                terms = np.stack([term_vector(t or b"") for t in part["text"].cast(pa.binary()).to_pylist()])
                yield part.filter(pa.array(voters.scores(terms) >= least))

    return docs.mapInArrow(run, docs.schema).select(columns)
