"""What products cost, when they ran out and what restocks led to, from sales and restocks in order of time.

Rows that arrive twice, equal in every column, count once. Amounts are kept in
whole cents while they are added and multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.functions import money
from tillroll.operators import timeline
from tillroll.sources.tables import read_table


def _whole_cents(amount: Column | str) -> Column:
    return (money.cents(amount) * 100).cast("bigint")


def unit_costs(stock: DataFrame) -> DataFrame:
    """Cost of one unit in whole cents per product and restock time, exact halves to even."""
    priced = stock.distinct().where("product_id IS NOT NULL AND timestamp IS NOT NULL AND total IS NOT NULL AND quantity > 0")
    sums = priced.groupBy("product_id", "timestamp").agg(F.sum(_whole_cents("total")).alias("c"), F.sum("quantity").alias("q"))
    rest = sums.withColumn("r", F.pmod("c", "q")).withColumn("low", F.expr("(c - r) div q"))
    up = F.expr("2 * r > q OR (2 * r = q AND low % 2 <> 0)")
    return rest.select("product_id", "timestamp", (F.col("low") + up.cast("int")).alias("unit_cost"))


def margins(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per product and UTC month: lines, lines without a known cost, and sales, cost and margin of the others.

    A line costs its units times the unit cost of the product's latest restock
    at or before the sale.
    """
    lines = orders.distinct().dropna(subset=["product_id", "timestamp", "quantity", "total"]).select(
        "product_id", "timestamp", "quantity", _whole_cents("total").alias("sales"))
    costed = timeline.with_latest(lines, unit_costs(stock), "product_id", "timestamp", "unit_cost")
    known = F.col("unit_cost").isNotNull()
    sums = costed.groupBy("product_id", cal.month_start(orders.sparkSession, "timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~known).alias("uncosted_lines"),
        F.coalesce(F.sum(F.when(known, F.col("sales"))), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0)).alias("c"))
    return sums.select("product_id", "month", "lines", "uncosted_lines", (F.col("s") / 100).alias("sales"),
                       (F.col("c") / 100).alias("cost"), ((F.col("s") - F.col("c")) / 100).alias("margin"))


@workspace.self_contained
def product_margins(spark: SparkSession, root: str) -> DataFrame:
    return margins(read_table(spark, root, "purchases"), read_table(spark, root, "restocks"))


PRODUCT_MARGINS_SQL = """
WITH sums AS (
  SELECT product_id, "timestamp", SUM(CAST(CAST(total AS DECIMAL(18,2)) * 100 AS BIGINT)) AS c, SUM(quantity) AS q
  FROM (SELECT DISTINCT * FROM restocks)
  WHERE product_id IS NOT NULL AND "timestamp" IS NOT NULL AND total IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
costs AS (
  SELECT product_id, "timestamp", c // q + CASE WHEN 2 * (c % q) > q OR (2 * (c % q) = q AND (c // q) % 2 = 1) THEN 1 ELSE 0 END AS unit
  FROM sums),
sold AS (
  SELECT product_id, "timestamp", quantity, CAST(CAST(total AS DECIMAL(18,2)) * 100 AS BIGINT) AS s
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE product_id IS NOT NULL AND "timestamp" IS NOT NULL AND quantity IS NOT NULL AND total IS NOT NULL),
l AS (SELECT sold.*, unit FROM sold ASOF LEFT JOIN costs
      ON sold.product_id = costs.product_id AND sold."timestamp" >= costs."timestamp"),
m AS (
  SELECT product_id, CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE unit IS NULL) AS uncosted_lines,
         coalesce(SUM(s) FILTER (WHERE unit IS NOT NULL), 0) AS s, coalesce(SUM(quantity * unit), 0) AS c
  FROM l GROUP BY 1, 2)
SELECT product_id, month, lines, uncosted_lines, CAST(s AS DOUBLE) / 100 AS sales, CAST(c AS DOUBLE) / 100 AS cost,
       CAST(s - c AS DOUBLE) / 100 AS margin
FROM m
"""


def shortfalls(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per product: the opening stock that would have covered every sale, and when stock was short.

    The balance starts from nothing and counts all units restocked and sold up
    to and including an instant. Both times are null if it never falls below 0.
    """
    def units(rows: DataFrame, sign: int) -> DataFrame:
        kept = rows.distinct().dropna(subset=["product_id", "timestamp", "quantity"])
        return kept.select("product_id", "timestamp", (F.col("quantity").cast("bigint") * sign).alias("units"))

    changes = units(stock, 1).unionByName(units(orders, -1)).groupBy("product_id", "timestamp").agg(F.sum("units").alias("units"))
    short = F.col("balance") < 0
    found = timeline.running_totals(changes, "product_id", "timestamp", balance="units").groupBy("product_id").agg(
        F.min(F.when(short, F.struct("balance", "timestamp"))).alias("lowest"),
        F.min(F.when(short, F.col("timestamp"))).alias("first_short_at"), F.sum("units").alias("closing_balance"))
    return found.select("product_id", F.coalesce(-F.col("lowest.balance"), F.lit(0)).alias("opening_stock_needed"),
                        "first_short_at", F.col("lowest.timestamp").alias("lowest_at"), "closing_balance")


@workspace.self_contained
def stock_shortfalls(spark: SparkSession, root: str) -> DataFrame:
    return shortfalls(read_table(spark, root, "purchases"), read_table(spark, root, "restocks"))


STOCK_SHORTFALLS_SQL = """
WITH c AS (
  SELECT product_id, "timestamp" AS t, SUM(u) AS u FROM (
    SELECT product_id, "timestamp", quantity AS u FROM (SELECT DISTINCT * FROM restocks)
    UNION ALL SELECT product_id, "timestamp", -quantity FROM (SELECT DISTINCT * FROM purchases))
  WHERE product_id IS NOT NULL AND "timestamp" IS NOT NULL AND u IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, SUM(u) OVER (PARTITION BY product_id ORDER BY t) AS balance FROM c),
l AS (SELECT *, MIN(balance) OVER (PARTITION BY product_id) AS lowest FROM b)
SELECT product_id, CAST(greatest(0, -MIN(balance)) AS BIGINT) AS opening_stock_needed,
       MIN(t) FILTER (WHERE balance < 0) AS first_short_at,
       MIN(t) FILTER (WHERE balance < 0 AND balance = lowest) AS lowest_at, CAST(SUM(u) AS BIGINT) AS closing_balance
FROM l GROUP BY product_id
"""


# ---------------------------------------------------------------- times without stock

def stockouts(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Every unbroken period with a balance below 0 per product, and the sales within it.

    The balance is that of ``shortfalls``. A period lasts from its first instant below 0
    until the next instant at 0 or more, which is null if none follows.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.distinct().dropna(subset=["product_id", "timestamp", "quantity"])

    units = F.col("quantity").cast("bigint")
    sold = usable(orders).select("product_id", "timestamp", (-units).alias("change"), F.lit(1).alias("line"), money.cents("total").alias("amount"))
    bought = usable(stock).select("product_id", "timestamp", units.alias("change"), F.lit(0).alias("line"), F.lit(None).alias("amount"))
    instants = sold.unionByName(bought).groupBy("product_id", "timestamp").agg(
        F.sum("change").alias("change"), F.sum("line").alias("lines"), F.sum(F.when(F.col("line") == 1, -F.col("change"))).alias("units"),
        F.sum("amount").alias("amount"))
    balances = timeline.running_totals(instants, "product_id", "timestamp", balance="change")
    short, was_short = F.col("balance") < 0, F.col("balance") - F.col("change") < 0
    turns = balances.where(short | was_short).withColumn("start", (short & ~was_short).cast("bigint"))
    # the number of starts so far tells the periods of a product apart; each also gets the instant that ends it
    periods = timeline.running_totals(turns, "product_id", "timestamp", period="start").groupBy("product_id", "period")

    def during(column: str) -> Column:
        return F.coalesce(F.sum(F.when(short, F.col(column))), F.lit(0))

    return periods.agg(
        F.min("timestamp").alias("started_at"), F.max(F.when(~short, F.col("timestamp"))).alias("ended_at"), during("lines").alias("lines"),
        during("units").alias("units"), during("amount").cast("double").alias("sales"), F.min("balance").alias("lowest_balance")).drop("period")


@workspace.self_contained
def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    return stockouts(read_table(spark, root, "purchases"), read_table(spark, root, "restocks"))


STOCKOUT_PERIODS_SQL = """
WITH c AS (
  SELECT product_id, "timestamp" AS t, SUM(u) AS u, SUM(n) AS n, coalesce(SUM(u) FILTER (WHERE n = 1), 0) AS sold, SUM(s) AS s FROM (
    SELECT product_id, "timestamp", quantity AS u, 0 AS n, NULL AS s FROM (SELECT DISTINCT * FROM restocks)
    UNION ALL SELECT product_id, "timestamp", -quantity, 1, CAST(total AS DECIMAL(18,2)) FROM (SELECT DISTINCT * FROM purchases))
  WHERE product_id IS NOT NULL AND "timestamp" IS NOT NULL AND u IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, SUM(u) OVER (PARTITION BY product_id ORDER BY t) AS balance FROM c),
p AS (SELECT *, COUNT(*) FILTER (WHERE balance >= 0) OVER (PARTITION BY product_id ORDER BY t) AS p,
             MIN(t) FILTER (WHERE balance >= 0) OVER (PARTITION BY product_id ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after
      FROM b)
SELECT product_id, MIN(t) AS started_at, MIN(after) AS ended_at, CAST(SUM(n) AS BIGINT) AS lines, CAST(-SUM(sold) AS BIGINT) AS units,
       CAST(coalesce(SUM(s), 0) AS DOUBLE) AS sales, CAST(MIN(balance) AS BIGINT) AS lowest_balance
FROM p WHERE balance < 0 GROUP BY product_id, p
"""


# ---------------------------------------------------------------- sales after a restock

def uptake(restocked: DataFrame, sold: DataFrame, window_days: int = 30) -> DataFrame:
    """Units of each product sold from each restock until ``window_days`` later, and the first such sale.

    Both tables have one row of ``units`` per product and timestamp. What was sold
    within a window is the difference of two running totals, and its first
    sale is known by number, so restocks never meet all sales of their window.
    """
    opened = restocked.select("product_id", F.col("timestamp").alias("restocked_at"), F.col("units").alias("units_stocked"))
    closes = F.timestamp_add("DAY", F.lit(window_days), F.col("restocked_at"))
    opened = opened.withColumn("closes_at", closes)
    none = [F.lit(0).cast("bigint").alias(name) for name in ("units", "sale")]
    ends = ("restocked_at", "closes_at")
    points = sold.select("product_id", "timestamp", "units", F.lit(1).cast("bigint").alias("sale"), *(F.lit(False).alias(at) for at in ends))
    for mark in ends:
        points = points.unionByName(opened.select("product_id", F.col(mark).alias("timestamp"), *none, *(F.lit(at == mark).alias(at) for at in ends)))
    points = points.groupBy("product_id", "timestamp").agg(F.sum("units").alias("units"), F.sum("sale").alias("sale"), *(F.bool_or(at).alias(at) for at in ends))
    sums = workspace.cut_lineage(timeline.running_totals(points, "product_id", "timestamp", total="units", number="sale"))  # read three times
    start, end = (sums.where(at).select("product_id", F.col("timestamp").alias(at), (F.col("total") - F.col("units")).alias(f"{at}_total"),
                                        (F.col("number") - F.col("sale")).alias(f"{at}_number")) for at in ends)
    first = sums.where("sale = 1").select("product_id", (F.col("number") - 1).alias("restocked_at_number"), F.col("timestamp").alias("first"))
    found = opened.join(start, ["product_id", "restocked_at"]).join(end, ["product_id", "closes_at"]).join(first, ["product_id", "restocked_at_number"], "left")
    return found.select("product_id", "restocked_at", "units_stocked", (F.col("closes_at_total") - F.col("restocked_at_total")).alias("units_sold"),
                        F.when(F.col("closes_at_number") > F.col("restocked_at_number"), F.col("first")).alias("first_sale_at"))


RESTOCK_UPTAKE_SQL = """
WITH r AS (SELECT product_id, "timestamp" AS t, SUM(quantity) AS stocked FROM (SELECT DISTINCT * FROM restocks)
           WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND received_at <= "timestamp" + INTERVAL 31 DAY GROUP BY 1, 2),
s AS (SELECT product_id, "timestamp" AS t, quantity FROM (SELECT DISTINCT * FROM purchases)
      WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND received_at <= "timestamp" + INTERVAL 31 DAY)
SELECT r.product_id, r.t AS restocked_at, CAST(MIN(stocked) AS BIGINT) AS units_stocked,
       CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS units_sold, MIN(s.t) AS first_sale_at
FROM r LEFT JOIN s ON r.product_id = s.product_id AND s.t >= r.t AND s.t < r.t + INTERVAL 30 DAY
GROUP BY 1, 2
"""
