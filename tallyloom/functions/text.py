"""Tokenizing text lines into space-separated words.

A line is split on every single U+0020 space after its trailing spaces are
dropped.  Leading and inner empty tokens are kept, an empty line is one empty
token and a line made only of spaces has no tokens.  Tabs, no-break spaces,
punctuation, case and Unicode normal form stay inside the tokens, so words
compare by their exact characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_tokens(line: Column) -> Column:
    """True when the line yields at least one token (NULL lines yield none)."""
    return F.coalesce((line == F.lit("")) | (F.rtrim(line) != F.lit("")), F.lit(False))


def tokens(line: Column) -> Column:
    """Array of the line's tokens; empty for a blank or NULL line.

    ``rtrim`` without a trim string removes only U+0020, and ``split`` keeps
    inner and leading empty strings, so the array equals the JDK's
    ``line.split(" ")`` for every line.
    """
    return F.when(has_tokens(line), F.split(F.rtrim(line), " ")).otherwise(
        F.array().cast("array<string>")
    )


def token_count(line: Column) -> Column:
    """Number of tokens of a line, without building the array for blank lines."""
    return F.when(has_tokens(line), F.size(F.split(F.rtrim(line), " "))).otherwise(F.lit(0))


def is_blank(line: Column) -> Column:
    """A non-empty line made only of U+0020 spaces."""
    return (line != F.lit("")) & (F.rtrim(line) == F.lit(""))
