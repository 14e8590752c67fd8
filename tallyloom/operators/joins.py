"""Joining a large table with a derived one of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import shared_dir

# Largest side, in rows and in bytes of text, that is sent to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the stored result instead of recomputing
    it (which for sampled or nondeterministic plans could differ)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows and they
    take at most ``max_bytes`` when written out.  Reads ``df`` once."""
    size = df.agg(F.count("*").alias("n"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return F.broadcast(df) if size["n"] <= max_rows and (size["bytes"] or 0) <= max_bytes else df


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with a derived table that is usually small.

    ``small`` is materialized and measured first.  Within ``max_rows``, and if
    its rows are not very long, it is broadcast, so ``big`` is not shuffled at all and a hot key on its side
    costs nothing extra.  Beyond that it is a regular shuffle join, where
    adaptive execution splits skewed partitions.
    """
    return big.join(broadcast_if_small(materialize(small), max_rows), on=on, how=how)
