"""Estimates over ``purchases`` with stated error bounds, from mergeable sketches.

These answer dashboard questions (distinct buyers, spend percentiles, heavy
products, monthly active shoppers) in one pass with memory bounded per group,
where exact answers would need a shuffle of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.operators import sketches
from tillroll.sources.tables import read_table


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def distinct_buyers(orders: DataFrame, lg_k: int = 13) -> DataFrame:
    """Estimated distinct shoppers per product (HyperLogLog).

    2**13 registers give a standard error near 1.15%, so the 5% bound holds at
    more than four standard errors; products with few buyers keep an exact
    list of them instead of the register array.
    """
    return orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        sketches.distinct_estimate("client_id", lg_k).alias("buyers_estimate"))


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return distinct_buyers(purchases(spark, root))


def spending_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: exact line count and approximate median, 90th and 99th percentile of amounts."""
    spark = orders.sparkSession
    q = sketches.quantile_estimates("total", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(F.col("timestamp").isNotNull() & F.col("total").isNotNull())
        .groupBy(cal.hour(spark, "timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("hour", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_spending_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return spending_quantiles(purchases(spark, root))


def heavy_products(orders: DataFrame, report_share: float = 0.01) -> DataFrame:
    """Products with at least about ``report_share`` of all sales lines (Misra-Gries)."""
    return sketches.heavy_hitters(orders, "product_id", report_share)


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return heavy_products(purchases(spark, root))


def monthly_active(orders: DataFrame, lg_k: int = 15) -> DataFrame:
    """Per UTC month: exact lines and estimated distinct shoppers.

    2**15 registers give a standard error near 0.57%, so the 3% bound holds at
    five standard errors; there are few months, so the larger state is cheap.
    """
    spark = orders.sparkSession
    return (
        orders.where(F.col("timestamp").isNotNull())
        .groupBy(cal.month_start(spark, "timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"),
             sketches.distinct_estimate("client_id", lg_k).alias("shoppers_estimate"))
    )


def approx_monthly_active_shoppers(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active(purchases(spark, root))
