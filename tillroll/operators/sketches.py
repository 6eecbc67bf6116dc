"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's DataSketches HyperLogLog aggregate and quantiles
its approximate percentile aggregate; both merge partial states across tasks,
so a hot group never needs its rows in one place.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", 2012). Each task folds its Arrow batches into at most ``counters``
(item, count) pairs; the summaries of all tasks are then added up per item by
an ordinary aggregate. An item's summed count is at most its true count and
at least the true count minus n / (counters + 1), n being the rows seen.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str | Column, lg_k: int = 13) -> Column:
    """HyperLogLog estimate of distinct non-null values with 2**lg_k registers.

    Uses the DataSketches HLL aggregate: relative standard error about
    1.04 / sqrt(2**lg_k), exact-list state while a group has few values (so
    small groups stay small), and mergeable sketches.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def quantile_estimates(col: str | Column, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles; each returned value is an actual input value.

    Its rank is within n / accuracy of the requested rank.
    """
    return F.percentile_approx(col, quantiles, accuracy)


def heavy_hitters(df: DataFrame, column: str, report_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values whose estimated frequency reaches ``report_share`` of all rows: (value, rows_estimate).

    Each task keeps at most ``tracked`` counters, so memory stays bounded; an
    estimate is off by at most the rows that were not tracked.
    """
    most = int(1 / report_share) + 1
    total = df.select(F.count(F.lit(1))).scalar()
    top = df.where(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).toDF(column, "rows_estimate").where(F.col("rows_estimate") >= total * F.lit(report_share))
