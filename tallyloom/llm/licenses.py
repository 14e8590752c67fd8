"""Licence notices in texts, misspelt and shortened ones included."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of licences, looked up word for word.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short notices, looked up with errors.  Words are in lower case, without signs.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the apache license version 2 0": "apache",
    "under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "creative commons attribution": "cc",
    "all rights reserved": "reserved",
}
# Letters of a notice for each error that it may have.
LETTERS_PER_ERROR = 10

# Small letters, digits and all bytes of non-ASCII characters make up words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label string, first_word long, end_word long, errors int>>"
)


class Notice:
    """One notice with its seeds.

    A text with at most n errors leaves one of n + 1 pieces of the notice as
    it is, so only the surroundings of exact pieces need the costly search.
    """

    def __init__(self, words: str, label: str) -> None:
        self.text, self.label = f" {words} ".encode(), label
        self.errors = len(words) // LETTERS_PER_ERROR
        cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(start, self.text[start:end]) for start, end in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(b"(?b)(?:" + regex.escape(self.text, literal_spaces=True) + b"){e<=%d}" % self.errors)

    def windows(self, text: bytes) -> list[tuple[int, int]]:
        """Where the notice may stand: merged ranges around each seed found."""
        found = []
        for start, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                found.append((max(0, at - start - self.errors), at - start + len(self.text) + self.errors))
                at = text.find(seed, at + 1)
        merged: list[tuple[int, int]] = []
        for low, high in sorted(found):
            if merged and low <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
            else:
                merged.append((low, high))
        return merged

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of the places where the notice stands."""
        ranges = [(low, min(high, len(text))) for low, high in self.windows(text)]
        while ranges:
            low, high = ranges.pop()
            match = self.pattern.search(text, low, high)
            if match:
                yield match.start(), match.end(), sum(match.fuzzy_counts)
                # This is the best place; others may be before and after it, and share a blank with it.
                ranges += [(low, match.start() + 1), (match.end() - 1, high)]


def scan(text: bytes, phrases: list[tuple[bytes, str]], notices: list[Notice]) -> tuple:
    """The row of one text, without its id; see ``scan_licenses``."""
    words = text.translate(_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    starts, base, near = [], set(), []
    for phrase, label in phrases:
        at = line.find(phrase)
        while at >= 0:
            starts.append(line.count(b" ", 0, at))
            base.add(label)
            at = line.find(phrase, at + 1)
    for notice in notices:
        for start, end, errors in notice.find(line):
            first = line.count(b" ", 0, start + 1) - 1
            near.append((notice.label, max(first, 0), first + len(line[start:end].split()), errors, 1 - errors / len(notice.text)))
    labels = base | {n[0] for n in near}
    score = 1.0 if base else max((n[4] for n in near), default=0.0)
    join = lambda names: ",".join(sorted(names))
    spans = [dict(zip(("label", "first_word", "end_word", "errors"), n)) for n in sorted(near)]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), join(base), join(labels), score, spans


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licences named in each whole text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    ``phrases`` stand word for word (first words, counted from 0), ``notices``
    where a notice stands with at most one error for every ten letters.
    ``labels`` has the labels of both.  ``score`` is 1 for a phrase, else the
    share of the closest notice's letters that are right, or 0.  Every row
    gives one row; a null text counts as empty and has no labels.
    """
    exact = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]
    fields = [f.split()[0] for f in COLUMNS.split(", notices")[0].split(", ")] + ["notices"]
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("errors", pa.int32())])
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fuzzy = [Notice(words, label) for words, label in notices.items()]
        for batch in batches:
            rows = [scan(t or b"", exact, fuzzy) for t in batch["text"].cast(pa.binary()).to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], fields)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COLUMNS)
