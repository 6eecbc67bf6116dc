"""Results that must not depend on how the input is split or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import layout
from tillroll.plans import restocking, sales, shoppers, warehouse
from tillroll.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reports_ignore_input_partitioning(spark, sf001):
    stock = read_table(spark, sf001, "restocks")
    orders = read_table(spark, sf001, "purchases")
    reshuffled_stock = stock.repartition(13)
    reshuffled_orders = orders.repartition(11).sortWithinPartitions(F.rand(3))
    assert same(restocking.category_summaries(stock), restocking.category_summaries(reshuffled_stock))
    assert same(sales.top_products_by_weekday(orders), sales.top_products_by_weekday(reshuffled_orders))
    assert same(sales.hourly_spending_stats(orders), sales.hourly_spending_stats(reshuffled_orders))
    regs = read_table(spark, sf001, "shoppers")
    assert same(shoppers.current_registrations(regs), shoppers.current_registrations(regs.repartition(5)))


def test_basket_pairs_ignore_input_partitioning(spark, sf001):
    items = read_table(spark, sf001, "order_items")
    products = read_table(spark, sf001, "products")
    a = warehouse.item_details(items, products)
    b = warehouse.item_details(items.repartition(9), products)
    from tillroll.operators import baskets
    assert same(baskets.basket_pairs_of(a), baskets.basket_pairs_of(b))


def test_hashed_layout_ignores_input_order(spark, sf001):
    stock = read_table(spark, sf001, "restocks")
    a = layout.partition_sizes(layout.hashed(stock, 15, ["id"]), 15)
    b = layout.partition_sizes(layout.hashed(stock.repartition(7).orderBy(F.rand(1)), 15, ["id"]), 15)
    assert same(a, b)


def test_round_robin_sizes_are_even(spark, sf001):
    stock = read_table(spark, sf001, "restocks").coalesce(1)
    sizes = [r.row_count for r in layout.partition_sizes(layout.round_robin(stock, 15), 15).collect()]
    assert len(sizes) == 15 and sum(sizes) == stock.count()
    assert max(sizes) - min(sizes) <= 1


def test_null_ids_share_one_partition(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), (None,)], "id string")
    parts = layout.hashed(df, 8, ["id"]).where(F.col("id").isNull()) \
        .select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts == 1


def test_composite_layout_holds_the_largest_group(spark, sf001):
    stock = read_table(spark, sf001, "restocks")
    by_month = restocking.stock_month(stock)
    biggest = by_month.groupBy("product_id", "month").count().agg(F.max("count")).first()[0]
    sizes = layout.partition_sizes(layout.hashed(by_month, 15, ["product_id", "month"]), 15).collect()
    assert max(r.row_count for r in sizes) >= biggest
