"""Top-k rows, overall or per group.

``rank <= k`` over a window lets Spark insert a partial group limit before
the shuffle, so each partition forwards at most k rows per group: a global
top-k moves k rows per partition, never the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "rank",
    copies_of: str | None = None,
) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``by`` group), with a 1-based rank.

    ``order`` must be total over distinct rows.  With ``copies_of`` naming an
    id column whose equal values mark identical copies, each id counts once:
    copies share a dense rank and are collapsed after the limit.
    """
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranker = F.dense_rank() if copies_of else F.row_number()
    ranked = df.withColumn(rank_col, ranker.over(window)).where(F.col(rank_col) <= F.lit(k))
    if copies_of:
        ranked = ranked.dropDuplicates([*by, copies_of])
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
