"""Warehouse basket jobs over ``order_items`` and ``products``.

Order lines get product names by an equi-join with the catalogue. The
catalogue is small and Spark broadcasts it by its measured file size; if it
ever grows past the broadcast threshold the join becomes a sort-merge join
whose hot-product partition adaptive execution splits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.operators import baskets
from tillroll.operators.importance import importance
from tillroll.operators.ranking import asc, desc, top_k
from tillroll.sources.tables import read_table


def _items_products(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "order_items"), read_table(spark, root, "products")


def item_details(items: DataFrame, products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order lines whose product is in the catalogue, with the product name and the catalogue columns ``keep``."""
    p = products.select(F.col("product_id").alias("_pid"), "product_name", *keep)
    joined = items.join(p, items["order_item_product_id"] == p["_pid"])
    return joined.select(
        "order_item_id", F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_quantity").alias("quantity"), "product_name", *keep,
    )


def order_item_details(spark: SparkSession, root: str) -> DataFrame:
    return item_details(*_items_products(spark, root))


ORDER_ITEM_DETAILS_SQL = """
SELECT i.order_item_id, i.order_item_order_id AS order_id, i.order_item_quantity AS quantity, p.product_name
FROM order_items i JOIN products p ON p.product_id = i.order_item_product_id
"""


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_pairs_of(item_details(*_items_products(spark, root)))


BASKET_PAIRS_SQL = f"""
WITH d AS ({ORDER_ITEM_DETAILS_SQL}),
t AS (SELECT order_id, CAST(quantity AS BIGINT) AS q, product_name AS n, COUNT(*) AS c FROM d
      WHERE quantity IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2, 3),
p AS (
  SELECT a.order_id, least(a.n, b.n) AS product_a, greatest(a.n, b.n) AS product_b, a.q * b.q AS w
  FROM t a JOIN t b ON a.order_id = b.order_id AND (a.n < b.n OR (a.n = b.n AND a.q < b.q))
  UNION ALL
  SELECT order_id, n, n, q * q FROM t WHERE c >= 2)
SELECT order_id, product_a, product_b, CAST(SUM(w) AS BIGINT) AS weight FROM p GROUP BY 1, 2, 3
"""


def product_pair_weights(spark: SparkSession, root: str) -> DataFrame:
    return baskets.pair_weights(basket_pairs(spark, root))


PRODUCT_PAIR_WEIGHTS_SQL = f"""
SELECT product_a, product_b, CAST(SUM(weight) AS BIGINT) AS weight, COUNT(*) AS orders
FROM ({BASKET_PAIRS_SQL}) GROUP BY 1, 2
"""


def top_pairs(pairs_weights: DataFrame, k: int = 10) -> DataFrame:
    """The k heaviest name pairs, ties by names, numbered 1..k."""
    order = [desc("weight"), asc("product_a"), asc("product_b")]
    return top_k(pairs_weights, order, k, rank_col="rank").select("rank", "product_a", "product_b", "weight")


def product_pairs_top10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The whole basket job: the k name pairs most bought together."""
    return top_pairs(product_pair_weights(spark, root), k)


PRODUCT_PAIRS_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY weight DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, weight
FROM ({PRODUCT_PAIR_WEIGHTS_SQL}) ORDER BY weight DESC, product_a, product_b LIMIT 10
"""


def category_pair_weights(spark: SparkSession, root: str) -> DataFrame:
    """Which catalogue categories are bought together: pair weights rolled up to categories.

    One name may stand in several categories, so a product is its name
    together with its category.
    """
    lines = item_details(*_items_products(spark, root), keep=["product_category_id"])
    tuples = baskets.order_tuples(lines, keep=["product_category_id"])
    pairs = baskets.pairs_of_groups(tuples, "product_category_id", "category_a", "category_b")
    return baskets.pair_weights(pairs, "category_a", "category_b")


CATEGORY_PAIR_WEIGHTS_SQL = """
WITH t AS (
  SELECT i.order_item_order_id AS o, CAST(i.order_item_quantity AS BIGINT) AS q, p.product_name AS n,
         p.product_category_id AS k, COUNT(*) AS c
  FROM order_items i JOIN products p ON p.product_id = i.order_item_product_id
  WHERE i.order_item_quantity IS NOT NULL AND p.product_name IS NOT NULL GROUP BY 1, 2, 3, 4),
p AS (
  SELECT a.o, least(a.k, b.k) AS category_a, greatest(a.k, b.k) AS category_b, a.q * b.q AS w
  FROM t a JOIN t b ON a.o = b.o AND (a.q, a.n, a.k) < (b.q, b.n, b.k)
  UNION ALL
  SELECT o, k, k, q * q FROM t WHERE c >= 2)
SELECT category_a, category_b, CAST(SUM(w) AS BIGINT) AS weight, COUNT(DISTINCT o) AS orders FROM p GROUP BY 1, 2
"""


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "order_items")
    return baskets.basket_sizes(items)


BASKET_SIZE_HISTOGRAM_SQL = """
SELECT lines, COUNT(*) AS orders, MAX(order_item_order_id) AS max_order_id
FROM (SELECT order_item_order_id, COUNT(*) AS lines FROM order_items GROUP BY 1) GROUP BY lines
"""


# ---------------------------------------------------------------- rules from baskets

RULES = "given_products array<string>, added_product string, baskets bigint, confidence double, lift double"


def rules(lines: DataFrame, min_baskets: int = 5, min_share: float = 0.0005, min_confidence: float = 0.25) -> DataFrame:
    """Which product baskets hold beside some others, from all sets of products frequent enough.

    A basket is the set of product names of one order, which the catalogue bounds. A set is
    frequent if ``min_baskets`` baskets and a ``min_share`` of all hold it. Each
    of its names in turn is added to the others. Frequent sets are found by parallel FP-growth, whose
    tasks each hold the baskets' parts that matter to some of the names.
    """
    spark = lines.sparkSession
    named = lines.where("quantity IS NOT NULL AND product_name IS NOT NULL")
    sets = workspace.cut_lineage(named.groupBy("order_id").agg(F.collect_set("product_name").alias("items")))
    total = sets.count()
    if not total:
        return spark.createDataFrame([], RULES)
    needed = max(min_baskets, math.ceil(Decimal(str(min_share)) * total))
    model = FPGrowth(itemsCol="items", minSupport=min((needed - 0.5) / total, 1.0), minConfidence=1.0).fit(sets)
    frequent = workspace.cut_lineage(model.freqItemsets.where(F.col("freq") >= needed).select(F.array_sort("items").alias("items"), "freq"))
    parts = frequent.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("added_product"))
    parts = parts.select(F.array_except("items", F.array("added_product")).alias("given_products"), "added_product", F.col("freq").alias("baskets"))
    given = frequent.select(F.col("items").alias("given_products"), F.col("freq").alias("given"))
    added = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("added_product"), F.col("freq").alias("added"))
    confidence = F.col("baskets") / F.col("given")
    return parts.join(given, "given_products").join(added, "added_product").where(confidence >= min_confidence).select(
        "given_products", "added_product", "baskets", confidence.alias("confidence"), (confidence / (F.col("added") / total)).alias("lift"))


@workspace.self_contained
def basket_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules(item_details(*_items_products(spark, root)))


# ---------------------------------------------------------------- products that others are bought with

def together(items: DataFrame) -> DataFrame:
    """Pairs of products ``a`` < ``b`` with ``weight``, the number of orders that hold both."""
    held = items.select(F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("a")).dropna().distinct()
    return held.join(held.withColumnRenamed("a", "b"), "order_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("weight"))


@workspace.self_contained
def product_importance(spark: SparkSession, root: str) -> DataFrame:
    """How central each catalogue product is to what is bought together: ``score`` sums to 1.

    A product scores high if it shares orders with products that score high. Products
    never bought with others share the lowest score.
    """
    items, products = _items_products(spark, root)
    catalogue = products.select(F.col("product_id").alias("node"))
    pairs = together(items.join(products, items["order_item_product_id"] == products["product_id"], "left_semi"))
    return importance(catalogue, pairs).select(F.col("node").alias("product_id"), "score")
