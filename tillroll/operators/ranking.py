"""Top-k operators.

``top_k_per_group`` numbers rows within each group and keeps the first k. The
filter sits directly on ``row_number`` so Spark plans a ``WindowGroupLimit``:
every map task keeps only its own top k per group before the shuffle, so a
group with a third of all rows still moves at most k rows per input partition.
``top_k`` is a global sort with limit, planned as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(col: str | Column, nulls_last: bool = True) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def asc(col: str | Column, nulls_first: bool = True) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group of ``keys`` by ``order``.

    ``order`` must end with a unique key of the group so that ranks do not
    depend on how the input was split.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first k rows of ``df`` by ``order``; optionally numbered 1..k.

    The numbering runs over the k kept rows only, as one explicit group of at
    most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    return limited.withColumn(rank_col, F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
