"""Partition layout profiles: how evenly a layout spreads a table.

``partition_sizes`` counts rows per partition with one aggregate keyed by
``spark_partition_id`` and fills empty partitions with zero from a range of
ids, so the result has exactly one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_k


def partition_sizes(df: DataFrame, n: int | None = None) -> DataFrame:
    """(partition_id, row_count) for partitions 0..n-1 of ``df``, empty ones included.

    ``n`` defaults to the number of partitions of ``df`` as planned.
    """
    spark = df.sparkSession
    if n is None:
        n = df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("row_count"))
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def hashed(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Rows placed by a hash of ``keys`` into exactly ``n`` partitions."""
    return df.repartition(n, *keys)


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Rows dealt out in turn over exactly ``n`` partitions."""
    return df.repartition(n)


def merged(df: DataFrame, n: int) -> DataFrame:
    """Partitions merged into at most ``n`` without a shuffle."""
    return df.coalesce(n)


def value_frequencies(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The k most frequent values of ``column`` with their rows and share of all rows.

    Values are returned as text, null is one value, ties go to the smaller
    value (null first). The row total is a scalar subquery, evaluated once.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("value").asc_nulls_first()]
    best = top_k(counts, order, k, rank_col="rank")
    return best.select("rank", "value", "rows", (F.col("rows") / total).alias("share"))
