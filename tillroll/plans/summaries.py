"""Sales summed up along several dimensions at once, and typical line amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.functions import money
from tillroll.operators import selection
from tillroll.plans.shoppers import current_registrations
from tillroll.sources.tables import read_table

# ---------------------------------------------------------------- typical amounts


def median_amounts(orders: DataFrame) -> DataFrame:
    """Per product its lines with an amount and their exact median amount, counting replayed rows once."""
    lines = orders.distinct().select("product_id", (money.cents("total") * 100).cast("bigint").alias("cents"))
    return selection.medians(lines, "product_id", "cents").select("product_id", F.col("rows").alias("lines"), (F.col("median") / 100).alias("median_total"))


@workspace.self_contained
def product_median_amounts(spark: SparkSession, root: str) -> DataFrame:
    return median_amounts(read_table(spark, root, "purchases"))


PRODUCT_MEDIAN_AMOUNTS_SQL = """
SELECT product_id, COUNT(*) AS lines, median(CAST(CAST(total AS DECIMAL(18,2)) * 100 AS BIGINT)) / 100 AS median_total
FROM (SELECT DISTINCT * FROM purchases) WHERE product_id IS NOT NULL AND total IS NOT NULL GROUP BY 1
"""

# ---------------------------------------------------------------- totals of every combination

DIMENSIONS = ("country", "category", "month")


def cube(orders: DataFrame, registrations: DataFrame, lg_k: int = 12) -> DataFrame:
    """Lines, units, sales and estimated shoppers for every combination of country, category and month, and all totals over them.

    ``totals_over`` names the dimensions that a row sums over; they are null there. A null in any other
    dimension stands for rows without one: unregistered shoppers, ids or times that are missing.
    Replayed rows count once. A shopper may buy in many cells, so cells carry sketches of their shoppers, which
    the totals merge; the estimates' standard error is 1.04 / sqrt(2**lg_k).
    """
    spark = orders.sparkSession
    country = F.regexp_replace("country", r"^\s+|\s+$", "")
    current = current_registrations(registrations).select(F.col("id").alias("client_id"), country.alias("country"))
    bought = orders.distinct().groupBy("client_id", F.left("id", F.lit(2)).alias("category"), cal.month_start(spark, "timestamp").alias("month")).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), money.exact_sum("total").alias("sales"))
    cells = bought.join(current, "client_id", "left").groupBy(*DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in ("lines", "units", "sales")), F.hll_sketch_agg("client_id", lg_k).alias("shoppers"))
    over = F.array_compact(F.array(*(F.when(F.grouping(name) == 1, F.lit(name)) for name in DIMENSIONS)))
    return cells.cube(*DIMENSIONS).agg(
        F.array_join(over, ",").alias("totals_over"), F.sum("lines").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("sales"), F.hll_sketch_estimate(F.hll_union_agg("shoppers")).alias("shoppers_estimate"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return cube(read_table(spark, root, "purchases"), read_table(spark, root, "shoppers"))
