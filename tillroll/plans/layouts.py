"""Layout jobs over ``restocks``: partition sizes under several layouts, key skew.

These compare candidate partitioning keys before a large write or join: the
hot product of the shop shows up as one oversized partition when restocks are
hashed by product and month, while hashing by order id or dealing round-robin
spreads rows evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.operators import layout
from tillroll.plans.restocking import stock_month
from tillroll.sources import sinks
from tillroll.sources.tables import read_csv, read_table


def restocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "restocks")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_sizes_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each partition of restocks as read."""
    return layout.partition_sizes(restocks(spark, root))


def partition_sizes_by_key(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Rows per partition after hashing by order id into the session's shuffle partition count."""
    n = n or default_partitions(spark)
    return layout.partition_sizes(layout.hashed(restocks(spark, root), n, ["id"]), n)


def partition_sizes_round_robin(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return layout.partition_sizes(layout.round_robin(restocks(spark, root), n), n)


def partition_sizes_hashed(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return layout.partition_sizes(layout.hashed(restocks(spark, root), n, ["id"]), n)


def partition_sizes_composite(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Rows per partition after hashing (product, UTC order month) into n partitions."""
    by_month = stock_month(restocks(spark, root))
    return layout.partition_sizes(layout.hashed(by_month, n, ["product_id", "month"]), n)


def partition_sizes_coalesced(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Rows per partition after merging the scan's partitions into fewer (half, at least one)."""
    df = restocks(spark, root)
    if n is None:
        n = max(1, df.rdd.getNumPartitions() // 2)
    return layout.partition_sizes(layout.merged(df, n))


LAYOUTS = ("by_id_default", "round_robin_15", "by_id_15", "by_product_month_15")


def layout_profiles(stock: DataFrame, default_n: int) -> DataFrame:
    """Partition sizes of four layouts of the same table, with a ``layout`` column."""
    by_month = stock_month(stock)
    parts = {
        "by_id_default": layout.partition_sizes(layout.hashed(stock, default_n, ["id"]), default_n),
        "round_robin_15": layout.partition_sizes(layout.round_robin(stock, 15), 15),
        "by_id_15": layout.partition_sizes(layout.hashed(stock, 15, ["id"]), 15),
        "by_product_month_15": layout.partition_sizes(layout.hashed(by_month, 15, ["product_id", "month"]), 15),
    }
    result = None
    for name in LAYOUTS:
        part = parts[name].select(F.lit(name).alias("layout"), "partition_id", "row_count")
        result = part if result is None else result.unionByName(part)
    return result


def partition_layout_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole layout job: four layout profiles, each written as CSV with header.

    Writes ``out/layout=<name>/`` folders (replacing earlier output) and
    returns the profiles read back from them.
    """
    out = out or workspace.output_dir(spark, "partition_layout_report")
    profiles = layout_profiles(restocks(spark, root), default_partitions(spark))
    sinks.write_csv(profiles.repartition("layout"), out, partition_by=["layout"])
    back = read_csv(spark, out, ("partition_id int, row_count bigint, layout string"))
    return back.select("layout", "partition_id", "row_count")


def key_skew_profile(spark: SparkSession, root: str, table: str = "purchases",
                     column: str = "product_id", k: int = 20) -> DataFrame:
    """The k most frequent values of ``table.column`` and their share of all rows."""
    return layout.value_frequencies(read_table(spark, root, table), column, k)


KEY_SKEW_PROFILE_SQL = """
WITH c AS (SELECT CAST(product_id AS VARCHAR) AS value, COUNT(*) AS rows FROM purchases GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, value ASC NULLS FIRST) AS INTEGER) AS rank, value, rows,
       rows / (SELECT COUNT(*) FROM purchases) AS share
FROM c ORDER BY rows DESC, value ASC NULLS FIRST LIMIT 20
"""
