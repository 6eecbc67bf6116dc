"""Plan shapes that matter at scale."""

from __future__ import annotations

import re

from tillroll.plans import matrices, restocking, sales, shoppers, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(sales.weekday_products_by_sales(spark, sf001))
    assert "WindowGroupLimit" in plan
    plan = plan_of(restocking.weekly_top_products(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (sales.hourly_spending(spark, sf001), shoppers.stock_health(spark, sf001),
               warehouse.product_pairs_top10(spark, sf001), restocking.category_summary(spark, sf001)):
        plan = plan_of(df)
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas", plan)
        assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = sales.order_calendar_job(spark, sf001)
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString()
                       .replace("\n", " "))
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("received_at" not in r and "quantity" not in r for r in read + scans)


def test_matrix_name_filter_reaches_the_scan(spark, sf001):
    cells = matrices.lines(spark, sf001).where("matrix = 'c'")
    plan = cells._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(matrix), EqualTo(matrix,c)]" in plan


def test_basket_pairs_shuffle_combined_tuples_only(spark, sf001):
    """Lines are combined map-side into tuples before any shuffle; the tuples
    are shuffled once, their names once, and both self-join sides read the same
    exchange."""
    df = warehouse.basket_pairs(spark, sf001)
    df.collect()
    final = plan_of(df)
    stages = final.count("ShuffleQueryStage")
    reused = final.count("ReusedExchange")
    assert stages - reused == 2
    assert "partial_count" in final


def test_hot_shopper_join_partition_is_split(spark):
    """A shopper holding a third of all lines: adaptive execution splits its join partition."""
    from pyspark.sql import functions as F

    from tillroll.sources import schemas

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up sales: 300,000 lines, a third of them by shopper "hot".
        orders = spark.range(300_000).select(
            F.concat(F.lit("o"), F.col("id").cast("string")).alias("id"),
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 5000).cast("string")))
            .alias("client_id"),
            F.lit(None).cast("timestamp").alias("timestamp"), F.lit("p").alias("product_id"),
            F.lit(1).alias("quantity"), F.lit(1.0).alias("total"), F.lit(None).cast("timestamp").alias("received_at"))
        regs = spark.range(5000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("id")) \
            .unionByName(spark.createDataFrame([("hot",)], "id string")) \
            .select("id", F.lit("X").alias("country"), F.lit("F").alias("gender"), F.lit("N").alias("name"),
                    F.lit(None).cast("timestamp").alias("registration_date"))
        joined = shoppers.registered_orders(orders.select(*schemas.struct(schemas.PURCHASES).fieldNames()), regs)
        # Run this DataFrame's own plan (kept on the JVM side) to see its final form.
        assert joined._jdf.collectAsList().size() == 300_000
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final and "skewed" in final
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_recency_bound_reaches_the_scan(spark, sf001):
    df = sales.recent_purchases(spark, sf001, as_of="2018-12-15")
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(timestamp,2018-05-01" in plan
