"""Packing tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
# Bytes that a task remembers words and their ids in, and what each takes besides.
REMEMBERED = 256 << 20
OVERHEAD = 200
# Counts of pieces, one for each length and task, that are broadcast at most.
BROADCAST_ROWS = 1_000_000


class WordEncoder:
    """Encodes texts word by word and remembers words it has seen.

    Exact for tokenizers that drop blanks and split there, lower all letters,
    and keep a word's letters apart from the signs after it: what stands
    between two blanks then has the same ids alone as in its text.
    """

    WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:&*$%#|)]*)")

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # For lower-case Latin letters alone the costly normalisation changes nothing.
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.size = 0

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if self.size > REMEMBERED:
                self.known.clear()
                self.size = 0
            new = {w for w in words if w not in self.known}
            self._learn(new)
            self.size += sum(len(w) + len(self.known[w]) + OVERHEAD for w in new)
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        split = {w: (m[1].lower(), m[2]) for w in words if (m := self.WORD.fullmatch(w))}
        letters = list({core for core, _ in split.values() if core not in self.known})
        if letters:
            ids = np.array(self.plain.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            data = ids.tobytes()
            for word, start, end in zip(letters, [0, *ends], ends, strict=False):
                self.known[word] = data[start:end]
        rest = list((words - split.keys()) | {tail for _, tail in split.values() if tail not in self.known})
        for word, code in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(code.ids, "<u4").tobytes()
        for word, (core, tail) in split.items():
            self.known[word] = self.known[core] + (self.known[tail] if tail else b"")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's ids, ``end_id`` last, in pieces of at most ``capacity``.

    Only documents longer than that are cut.  ``part`` and ``place`` number
    the pieces of equal length in each task.  A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder, seen = TaskContext.get().partitionId(), WordEncoder(tokenizer_file), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.ids(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            names = [f.split()[0] for f in PIECES.split(", ")]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else pa.record_batch([pa.array([], t) for t in types], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_pattern(price: np.ndarray) -> np.ndarray:
    """How often each size 1, 2, ... occurs in the sequence of the highest
    price, whose room is the largest size.

    Dynamic programme over the room used: the best way to fill some room is
    the best way to fill less of it, and one more piece.
    """
    worth, last = np.zeros(len(price) + 1), np.zeros(len(price) + 1, np.int64)
    for room in range(1, len(worth)):
        with_one = worth[room - 1 :: -1] + price[:room]
        last[room] = with_one.argmax()
        worth[room] = with_one[last[room]]
    pattern, room = np.zeros(len(price), np.int64), len(price)
    while room:
        pattern[last[room]] += 1
        room -= int(last[room]) + 1
    return pattern


def fractional_patterns(demand: np.ndarray, rounds: int = 2000, rate: float = 8.0) -> list[tuple[np.ndarray, float]]:
    """A nearly cheapest mix (pattern, times) of sequences that holds about
    ``demand`` pieces of each size 1, 2, ...

    The linear program over all patterns, solved by multiplicative weights:
    each round takes the pattern worth most for an equal part of the sequences
    needed, and lowers the price of each size by the share of its demand that
    this covers.
    """
    sizes = np.arange(1, len(demand) + 1)
    times = float(demand @ sizes) / len(demand) / rounds
    wanted, mix = demand > 0, Counter()
    weight = np.where(wanted, sizes * 1.0, 0.0)
    for _ in range(rounds if wanted.any() else 0):
        pattern = best_pattern(weight) * wanted
        mix[tuple(pattern)] += times
        weight = weight * np.exp(-rate * np.minimum(pattern * times / np.maximum(demand, 1), 1.0))
        weight /= weight.max()
    return [(np.array(pattern), share) for pattern, share in mix.most_common()]


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int = 4096, sizes: int = 64) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) that together hold exactly the given pieces.

    The linear program works on lengths rounded up to one of ``sizes`` steps.
    Each of its patterns, those of the longest pieces first, is then filled with pieces of those sizes, longest
    first, all but the last; the room that this leaves goes to the longest that
    fits, whatever its size.  A pattern is used as long as that leaves no room at
    all.  What is left over is packed by best fit alone.
    """
    left, plan = counts.astype(np.int64).copy(), []
    size = -(-lengths * sizes // capacity) - 1

    def fill(pattern: np.ndarray, most: int, spare: int = capacity) -> int:
        """Add the longest pieces that fit, then repeat the sequence, unless it
        has more than ``spare`` room left."""
        room = capacity - int(pattern @ lengths)
        while len(fits := np.flatnonzero((left > pattern) & (lengths <= room))):
            at = fits[-1]
            pattern[at] += min(left[at] - pattern[at], room // lengths[at])
            room = capacity - int(pattern @ lengths)
        if room > spare:
            return 0
        used = pattern > 0
        times = int(min(most, (left[used] // pattern[used]).min()))
        left[used] -= pattern[used] * times
        plan.append((pattern, times))
        return times

    demand = np.bincount(size, counts, minlength=sizes)
    for outline, share in sorted(fractional_patterns(demand), key=lambda mix: tuple(-mix[0][::-1])):
        times = int(share)
        while times > 0:
            pattern = np.zeros(len(lengths), np.int64)
            for step in np.repeat(np.arange(sizes), outline)[:0:-1]:
                own = np.flatnonzero((size == step) & (left > pattern))
                if len(own):
                    pattern[own[-1]] += 1
            done = fill(pattern, times, spare=0) if pattern.any() else 0
            if not done:
                break
            times -= done
    while left.any():
        fill(np.zeros(len(lengths), np.int64), int(left.max()))
    return plan


class Slots:
    """Where the n-th piece of each length goes under a plan."""

    SPAN = 1 << 48

    def __init__(self, lengths: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> None:
        runs, placed, sequence = [], np.zeros(len(lengths), np.int64), 0
        for pattern, times in plan:
            offset = 0
            for at in np.flatnonzero(pattern):
                copies, length = int(pattern[at]), int(lengths[at])
                runs.append((length * self.SPAN + int(placed[at]), sequence, copies, offset))
                placed[at] += copies * times
                offset += copies * length
            sequence += times
        table = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.starts, self.sequences, self.copies, self.offsets = (np.ascontiguousarray(c) for c in table.T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces with these lengths and ranks."""
        key = length * self.SPAN + rank
        run = np.searchsorted(self.starts, key, "right") - 1
        turn, copy = np.divmod(key - self.starts[run], self.copies[run])
        return self.sequences[run] + turn, self.offsets[run] + copy * length


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every piece of every document in a sequence of ``capacity`` ids.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    The plan depends only on how many pieces of each length there are, so what
    reaches the driver is one count per length.  Every row of ``docs`` is
    packed, repeated and null ones too (a null text is the end id alone).
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    each = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    total = sorted(each.groupBy("length").agg(F.sum("n").alias("n")).collect())
    lengths, counts = (np.array([r[i] for r in total], np.int64) for i in (0, 1))
    slots = Slots(lengths, plan_sequences(lengths, counts, capacity))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    before = each.select("length", "part", earlier.alias("earlier"))
    ranked = pieces.join(before if each.count() <= BROADCAST_ROWS else before.hint("merge"), ["length", "part"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = slots.find(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    ranked = ranked.select(*columns, (F.col("earlier") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
