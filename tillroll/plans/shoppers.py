"""Shopper and stock reports: sales joined to registrations, and restocks to sales.

Registrations are not unique per shopper id: identical repeats and changed
re-registrations both occur. Reports that follow the shop's historic rules let
repeated ids multiply joined rows; ``shopper_current`` gives one row per id
for reports that must not.

Joins are plain equi-joins. Spark picks broadcast or sort-merge from the
runtime sizes (adaptive execution), and splits a hot shopper's partition in
sort-merge joins. Sales are pre-aggregated before they meet registrations
wherever the result only needs sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.functions import money
from tillroll.operators.names import MIN_LETTERS, one_letter_apart, plain_name
from tillroll.operators.ranking import asc, desc, top_k
from tillroll.sources import sinks
from tillroll.sources.tables import read_csv, read_table

REGISTRATION = ["country", "gender", "name", "registration_date"]


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- best clients

def best_clients_of(orders: DataFrame, shoppers: DataFrame, k: int = 10) -> DataFrame:
    """The k shoppers with most lines, then most spend, with their registrations.

    Ranking happens before the join, so unregistered shoppers leave fewer than
    k rows and a shopper registered on several rows repeats. The ranked side
    holds at most k rows and is broadcast. A null country becomes ''.
    """
    per_client = orders.groupBy("client_id").agg(
        F.count("id").alias("total_transactions"),
        F.sum("quantity").alias("total_products"),
        money.money_sum("total").alias("total_amount"),
    )
    order = [desc("total_transactions"), desc("total_amount"), asc("client_id")]
    best = top_k(per_client, order, k)
    joined = F.broadcast(best).join(shoppers, best["client_id"] == shoppers["id"])
    return (
        joined.select("client_id", "total_transactions", "total_products", "total_amount",
                      "country", "gender", "name", "registration_date")
        .fillna("", subset=["country"])
        .orderBy(*order)
    )


def best_clients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    orders, shoppers = _tables(spark, root, "purchases", "shoppers")
    return best_clients_of(orders, shoppers, k)


BEST_CLIENTS_SQL = """
WITH c AS (
  SELECT client_id, COUNT(id) AS total_transactions, CAST(SUM(quantity) AS BIGINT) AS total_products,
         CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
  FROM purchases GROUP BY client_id
  ORDER BY total_transactions DESC NULLS LAST, total_amount DESC NULLS LAST, client_id ASC NULLS FIRST
  LIMIT 10)
SELECT client_id, total_transactions, total_products, total_amount, coalesce(country, '') AS country,
       gender, name, registration_date
FROM c JOIN shoppers s ON s.id = c.client_id
"""


# ---------------------------------------------------------------- registered orders

def registered_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each sales line paired with every registration row of its shopper."""
    s = shoppers.select(F.col("id").alias("_sid"), *REGISTRATION)
    joined = orders.join(s, orders["client_id"] == s["_sid"])
    return joined.select("client_id", "id", "timestamp", "product_id", "quantity", "total",
                         "received_at", *REGISTRATION)


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, shoppers = _tables(spark, root, "purchases", "shoppers")
    return registered_orders(orders, shoppers)


VALID_ORDERS_SQL = """
SELECT p.client_id, p.id, p."timestamp", p.product_id, p.quantity, p.total, p.received_at,
       s.country, s.gender, s.name, s.registration_date
FROM purchases p JOIN shoppers s ON s.id = p.client_id
"""


def stock_health_of(orders: DataFrame, stock: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per product on both sides: units restocked, units sold to registered shoppers, enough?

    Equal to summing quantity over ``registered_orders`` per product, computed
    without materializing that join: sales are summed per (shopper, product)
    and weighted by the number of registration rows of the shopper.
    """
    per_pair = (
        orders.where(F.col("client_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("client_id", "product_id").agg(F.sum("quantity").alias("_q"))
    )
    copies = shoppers.groupBy(F.col("id").alias("client_id")).agg(F.count(F.lit(1)).alias("_n"))
    sold = (
        per_pair.join(copies, "client_id")
        .groupBy("product_id").agg(F.sum(F.col("_q") * F.col("_n")).alias("total_sold"))
    )
    bought = (
        stock.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.sum("quantity").alias("total_bought"))
    )
    return bought.join(sold, "product_id").select(
        "product_id", "total_bought", "total_sold",
        (F.col("total_bought") >= F.col("total_sold")).alias("is_valid"),
    )


def stock_health(spark: SparkSession, root: str) -> DataFrame:
    orders, stock, shoppers = _tables(spark, root, "purchases", "restocks", "shoppers")
    return stock_health_of(orders, stock, shoppers)


STOCK_HEALTH_SQL = """
WITH b AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_bought FROM restocks
           WHERE product_id IS NOT NULL GROUP BY 1),
s AS (SELECT p.product_id, CAST(SUM(p.quantity) AS BIGINT) AS total_sold
      FROM purchases p JOIN shoppers sh ON sh.id = p.client_id WHERE p.product_id IS NOT NULL GROUP BY 1)
SELECT product_id, total_bought, total_sold, total_bought >= total_sold AS is_valid
FROM b JOIN s USING (product_id)
"""


def client_stock_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write best-shopper and stock-health reports as CSV with header.

    Reads the three inputs with their declared types, writes
    ``out/best_clients`` and ``out/stock_health`` (replacing earlier output)
    and returns the stock-health rows read back from their files.
    """
    out = out or workspace.output_dir(spark, "client_stock_reports")
    orders, stock, shoppers = _tables(spark, root, "purchases", "restocks", "shoppers")
    sinks.write_csv(best_clients_of(orders, shoppers), f"{out}/best_clients", single_file=True,
                    sort_by=[desc("total_transactions"), desc("total_amount"), asc("client_id")])
    sinks.write_csv(stock_health_of(orders, stock, shoppers), f"{out}/stock_health")
    return read_csv(spark, f"{out}/stock_health", (
        "product_id string, total_bought bigint, total_sold bigint, is_valid boolean"))


CLIENT_STOCK_REPORTS_SQL = STOCK_HEALTH_SQL


# ---------------------------------------------------------------- registrations

def current_registrations(shoppers: DataFrame) -> DataFrame:
    """One row per shopper id: its latest registration, with the number of rows merged.

    Latest ``registration_date`` wins (null is oldest); ties go to the
    smallest country, gender, then name, nulls first. One hash aggregate with
    ``min_by`` over a composite key; no window, so a repeated id never makes a
    task hold a whole group.
    """
    key = F.struct(
        F.col("registration_date").isNull(), (-F.unix_micros("registration_date")),
        F.col("country").isNotNull(), F.col("country"),
        F.col("gender").isNotNull(), F.col("gender"),
        F.col("name").isNotNull(), F.col("name"),
    )
    picked = shoppers.groupBy("id").agg(
        F.min_by(F.struct(*REGISTRATION), key).alias("_r"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return picked.select("id", *[F.col(f"_r.{c}").alias(c) for c in REGISTRATION], "row_count")


def shopper_current(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current registration per shopper id, written as a table keyed by id.

    The table is hash-partitioned by id and sorted within files, and each
    run rewrites it from all registrations, so changed rows are updated and
    new ids inserted; rerunning over the same input leaves it unchanged.
    """
    out = out or workspace.output_dir(spark, "shopper_current")
    (shoppers,) = _tables(spark, root, "shoppers")
    current = current_registrations(shoppers)
    sinks.write_parquet(current.repartition("id").sortWithinPartitions("id"), out)
    return spark.read.parquet(out)


SHOPPER_CURRENT_SQL = """
SELECT id,
  arg_min_null(country, k) AS country, arg_min_null(gender, k) AS gender, arg_min_null(name, k) AS name,
  arg_min_null(registration_date, k) AS registration_date, COUNT(*) AS row_count
FROM (SELECT *, (registration_date IS NULL, -epoch_us(registration_date), country IS NOT NULL, country,
                 gender IS NOT NULL, gender, name IS NOT NULL, name) AS k FROM shoppers)
GROUP BY id
"""


def registration_conflicts(shoppers: DataFrame) -> DataFrame:
    """Shopper ids on two or more rows, with rows, distinct versions and distinct countries."""
    return (
        shoppers.groupBy("id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*REGISTRATION)).alias("distinct_versions"),
            F.count_distinct("country").alias("distinct_countries"),
        )
        .where(F.col("row_count") >= 2)
    )


def shopper_conflicts(spark: SparkSession, root: str) -> DataFrame:
    (shoppers,) = _tables(spark, root, "shoppers")
    return registration_conflicts(shoppers)


SHOPPER_CONFLICTS_SQL = """
SELECT id, COUNT(*) AS row_count,
       COUNT(DISTINCT (country, gender, name, registration_date)) AS distinct_versions,
       COUNT(DISTINCT country) AS distinct_countries
FROM shoppers GROUP BY id HAVING COUNT(*) >= 2
"""


def similar_registrations(shoppers: DataFrame) -> DataFrame:
    """Shoppers who may be registered under several ids, for review.

    Per id the number of other ids with the same name (``same_name``) and with a name one letter
    off (``near_name``), and the smallest id among all of these and its own (``first_id``). Case,
    accents and spaces of names don't count. Ids without either are left out. Ids that share
    a name are compared as one, so a common name costs no more than a rare one.
    """
    named = workspace.cut_lineage(current_registrations(shoppers).select("id", plain_name("name").alias("name")).dropna())
    distinct = workspace.cut_lineage(named.groupBy("name").agg(F.min("id").alias("node"), F.count("*").alias("ids")))
    pairs = one_letter_apart(distinct)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(distinct.select(F.col("node").alias("b"), "ids"), "b").groupBy(F.col("a").alias("node")).agg(
        F.sum("ids").alias("near_name"), F.min("b").alias("first_near"))
    found = distinct.join(near, "node", "left").where((F.col("ids") > 1) | F.col("near_name").isNotNull())
    return named.join(found, "name").select(
        "id", "name", (F.col("ids") - 1).alias("same_name"), F.coalesce("near_name", F.lit(0)).alias("near_name"),
        F.least("node", "first_near").alias("first_id"))


@workspace.self_contained
def repeated_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Stored shoppers who may be registered under several ids."""
    (shoppers,) = _tables(spark, root, "shoppers")
    return similar_registrations(shoppers)


REPEATED_SHOPPERS_SQL = f"""
WITH cur AS ({SHOPPER_CURRENT_SQL}),
n AS (SELECT id, trim(regexp_replace(strip_accents(lower(name)), '[\\s\\p{{Z}}]+', ' ', 'g')) AS name FROM cur),
d AS (SELECT name, MIN(id) AS node, COUNT(*) AS ids FROM n WHERE name <> '' GROUP BY name),
near AS (SELECT a.name, SUM(b.ids) AS near_name, MIN(b.node) AS first_near
         FROM d a JOIN d b ON abs(length(a.name) - length(b.name)) <= 1 AND least(length(a.name), length(b.name)) >= {MIN_LETTERS}
                           AND levenshtein(a.name, b.name) = 1 GROUP BY a.name)
SELECT n.id, n.name, d.ids - 1 AS same_name, CAST(coalesce(near_name, 0) AS BIGINT) AS near_name, least(node, first_near) AS first_id
FROM n JOIN d USING (name) LEFT JOIN near USING (name) WHERE d.ids > 1 OR near_name > 0
"""


def unregistered_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales lines whose shopper id is null or matches no registration (anti-join)."""
    ids = shoppers.select(F.col("id").alias("_sid"))
    return orders.join(ids, orders["client_id"] == ids["_sid"], "left_anti")


def unregistered_client_orders(spark: SparkSession, root: str) -> DataFrame:
    orders, shoppers = _tables(spark, root, "purchases", "shoppers")
    return unregistered_orders(orders, shoppers)


UNREGISTERED_CLIENT_ORDERS_SQL = """
SELECT * FROM purchases p WHERE p.client_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.id = p.client_id)
"""


def never_stocked(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Products sold but never restocked, with units, lines and sales.

    Both sides are reduced to one row per product before they meet, so a hot
    product costs nothing extra.
    """
    sold = (
        orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
            F.sum("quantity").alias("units_sold"), F.count("id").alias("orders_count"),
            money.money_sum("total").alias("sales"))
    )
    # an anti-join would be moved below the aggregate
    stocked = stock.select("product_id").distinct().withColumn("stocked", F.lit(True))
    return sold.join(stocked, "product_id", "left").where(F.col("stocked").isNull()).drop("stocked")


def never_stocked_products(spark: SparkSession, root: str) -> DataFrame:
    orders, stock = _tables(spark, root, "purchases", "restocks")
    return never_stocked(orders, stock)


NEVER_STOCKED_PRODUCTS_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold, COUNT(id) AS orders_count,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS sales
FROM purchases p WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM restocks r WHERE r.product_id = p.product_id)
GROUP BY product_id
"""


# ---------------------------------------------------------------- scorecards

def client_scores(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per registered shopper: lines, units, spend, first and last purchase.

    Replayed lines (identical in every column) count once.
    """
    per_client = orders.distinct().groupBy("client_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        money.money_sum("total").alias("spend"),
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
    )
    ids = shoppers.select(F.col("id").alias("client_id")).distinct()
    return ids.join(per_client, "client_id", "left").select(
        "client_id",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        "first_purchase", "last_purchase",
    )


def client_scorecard(spark: SparkSession, root: str) -> DataFrame:
    orders, shoppers = _tables(spark, root, "purchases", "shoppers")
    return client_scores(orders, shoppers)


CLIENT_SCORECARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT client_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS spend,
             MIN("timestamp") AS first_purchase, MAX("timestamp") AS last_purchase
      FROM d GROUP BY client_id),
i AS (SELECT DISTINCT id FROM shoppers)
SELECT i.id AS client_id, coalesce(lines, 0) AS lines, coalesce(units, 0) AS units,
       coalesce(spend, 0.0) AS spend, first_purchase, last_purchase
FROM i LEFT JOIN c ON c.client_id = i.id
"""


def product_scores(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Per product code: sales, buyers, restocks and stock balance; replays count once."""
    # Two aggregation levels instead of a distinct count next to sums: Spark
    # would otherwise expand every line once per kind of aggregate.
    per_buyer = (
        orders.distinct().where(F.col("product_id").isNotNull()).groupBy("product_id", "client_id").agg(
            F.sum("quantity").alias("_q"), money.exact_sum("total").alias("_s"))
    )
    sold = per_buyer.groupBy("product_id").agg(
        F.sum("_q").alias("units_sold"), F.sum("_s").alias("_sales"), F.count("client_id").alias("buyers"))
    stocked = (
        stock.distinct().where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
            F.sum("quantity").alias("units_stocked"), money.exact_sum("total").alias("_cost"))
    )
    both = sold.join(stocked, "product_id", "full")
    units_sold = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    units_stocked = F.coalesce("units_stocked", F.lit(0)).cast("bigint")
    return both.select(
        "product_id",
        units_sold.alias("units_sold"),
        F.coalesce(F.col("_sales").cast("double"), F.lit(0.0)).alias("sales"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        units_stocked.alias("units_stocked"),
        F.coalesce(F.col("_cost").cast("double"), F.lit(0.0)).alias("stock_cost"),
        (units_stocked - units_sold).alias("balance"),
    )


def product_scorecard(spark: SparkSession, root: str) -> DataFrame:
    orders, stock = _tables(spark, root, "purchases", "restocks")
    return product_scores(orders, stock)


PRODUCT_SCORECARD_SQL = """
WITH s AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold,
                  CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS sales,
                  COUNT(DISTINCT client_id) AS buyers
           FROM (SELECT DISTINCT * FROM purchases) WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_stocked,
             CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS stock_cost
      FROM (SELECT DISTINCT * FROM restocks) WHERE product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.product_id, r.product_id) AS product_id, coalesce(units_sold, 0) AS units_sold,
       coalesce(sales, 0.0) AS sales, coalesce(buyers, 0) AS buyers,
       coalesce(units_stocked, 0) AS units_stocked, coalesce(stock_cost, 0.0) AS stock_cost,
       coalesce(units_stocked, 0) - coalesce(units_sold, 0) AS balance
FROM s FULL JOIN r ON s.product_id = r.product_id
"""


def country_months(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Monthly lines, shoppers and exact sales per registered country.

    Replayed lines count once; each line takes the country of its shopper's
    current registration, with surrounding white space removed.
    """
    spark = orders.sparkSession
    current = current_registrations(shoppers).select(F.col("id").alias("client_id"), "country")
    lines = orders.where(F.col("timestamp").isNotNull()).distinct()
    country = F.regexp_replace("country", r"^\s+|\s+$", "")
    # Per shopper and month first: the join sees few rows, and shoppers need no distinct count.
    per_shopper = lines.groupBy("client_id", cal.month_start(spark, "timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), money.exact_sum("total").alias("_s"))
    joined = per_shopper.join(current, "client_id").withColumn("country", country)
    return joined.groupBy("country", "month").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("shoppers"),
        F.sum("_s").cast("double").alias("sales"),
    )


def country_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    orders, shoppers = _tables(spark, root, "purchases", "shoppers")
    return country_months(orders, shoppers)


COUNTRY_MONTHLY_SALES_SQL = f"""
WITH cur AS ({SHOPPER_CURRENT_SQL}),
d AS (SELECT DISTINCT * FROM purchases WHERE "timestamp" IS NOT NULL)
SELECT regexp_replace(cur.country, '^\\s+|\\s+$', '', 'g') AS country,
       CAST(date_trunc('month', timezone('UTC', d."timestamp")) AS DATE) AS month,
       COUNT(*) AS lines, COUNT(DISTINCT d.client_id) AS shoppers,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS sales
FROM d JOIN cur ON cur.id = d.client_id GROUP BY 1, 2
"""
