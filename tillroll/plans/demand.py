"""Next week's demand per product, to plan restocking.

Weekly units sold per product (distinct sales lines, weeks starting Monday,
UTC) are smoothed exponentially: s = x for the product's first week, then
s = alpha * x + (1 - alpha) * s for every later week up to the last complete
week of the data, weeks without sales counting as zero. A trailing partial
week is left out, since its few days would read as a drop in demand. The
smoothed value is the forecast for the following week.

The recursion has a closed form, a weighted sum over the weeks with sales, so
the forecast is one aggregate per product with no per-product series built
or sorted, and a product with a third of all sales costs one more row per week.
Stock on hand is units restocked less units sold; the suggested restock
covers the forecast beyond what is on hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar as cal
from tillroll.sources.tables import read_table


def distinct_sales(orders: DataFrame) -> DataFrame:
    """Distinct sales lines that name a product (replayed lines once)."""
    return orders.where(F.col("product_id").isNotNull()).distinct()


def weekly_units(orders: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Units sold per (product, week start) from distinct lines with a product.

    Lines without a time form one group with a null week, so the series also
    carries every unit sold.
    """
    spark = orders.sparkSession
    lines = orders if deduplicated else distinct_sales(orders)
    week = F.date_trunc("week", cal.utc_wall(spark, "timestamp")).cast("date")
    return lines.groupBy("product_id", week.alias("week")).agg(F.sum("quantity").alias("units"))


def last_complete_week(orders: DataFrame) -> Column:
    """Start of the last week (Monday, UTC) whose seven days the data covers."""
    spark = orders.sparkSession
    last_day = orders.select(F.max(F.to_date(cal.utc_wall(spark, "timestamp")))).scalar()
    return F.date_sub(F.date_trunc("week", F.date_add(last_day, 1)).cast("date"), 7)


def smoothed_forecast(weekly: DataFrame, alpha: float = 0.5, last: Column | None = None,
                      keep_unobserved: bool = False) -> DataFrame:
    """Exponentially smoothed units for the week after ``last`` (default: the latest week given).

    Weeks after ``last`` and the null week do not enter the smoothing. One
    aggregate per product also returns the units of the last observed week,
    of the week after ``last`` (``next_week_units``) and of all weeks
    (``total_units``), so callers need no second pass over the sales.
    Products without an observed week are dropped unless ``keep_unobserved``.
    """
    if last is None:
        last = weekly.select(F.max("week")).scalar()
    week = F.col("week")
    seen = week.isNotNull() & (week <= last)
    first = F.min(F.when(seen, week)).over(Window.partitionBy("product_id"))
    dated = weekly.select(
        "product_id", F.coalesce("units", F.lit(0)).alias("units"), seen.alias("_seen"),
        (F.datediff(last, week) / 7).cast("int").alias("age"),
        (F.datediff(last, first) / 7).cast("int").alias("span"),
        F.coalesce(week == F.date_add(last, 7), F.lit(False)).alias("_next"),
    )
    weight = F.when(~F.col("_seen"), F.lit(0.0)) \
        .when(F.col("age") == F.col("span"), F.pow(F.lit(1 - alpha), F.col("age"))) \
        .otherwise(F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("age")))
    out = dated.groupBy("product_id").agg(
        F.sum(F.col("units") * weight).alias("forecast_units"),
        (F.max(F.when(F.col("_seen"), F.col("span"))) + 1).alias("weeks_observed"),
        F.sum(F.when(F.col("_seen") & (F.col("age") == 0), F.col("units")).otherwise(F.lit(0))).alias("last_week_units"),
        F.sum(F.when(F.col("_next"), F.col("units")).otherwise(F.lit(0))).alias("next_week_units"),
        F.sum("units").alias("total_units"),
    )
    if not keep_unobserved:
        out = out.where(F.col("weeks_observed").isNotNull())
    return out.withColumn("forecast_week", F.date_add(last, 7))


def demand_plan(orders: DataFrame, stock: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Forecast, stock on hand and suggested restock per product with sales."""
    # Units sold come out of the same aggregate as the forecast, so the sales
    # lines are deduplicated and shuffled once.
    forecast = smoothed_forecast(weekly_units(orders), alpha, last_complete_week(orders))
    bought = stock.where(F.col("product_id").isNotNull()).distinct().groupBy("product_id").agg(
        F.sum("quantity").alias("_bought"))
    on_hand = (F.coalesce("_bought", F.lit(0)) - F.coalesce("total_units", F.lit(0))).cast("bigint")
    joined = forecast.join(bought, "product_id", "left")
    return joined.select(
        "product_id", "forecast_week", "forecast_units", "weeks_observed",
        F.col("last_week_units").cast("bigint").alias("last_week_units"),
        on_hand.alias("stock_on_hand"),
        F.greatest(F.lit(0), F.ceil(F.col("forecast_units") - F.greatest(on_hand, F.lit(0)))).cast("bigint")
        .alias("restock_units"),
    )


def weekly_demand_forecast(spark: SparkSession, root: str, alpha: float = 0.5) -> DataFrame:
    return demand_plan(read_table(spark, root, "purchases"), read_table(spark, root, "restocks"), alpha)


def backtest(orders: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Forecast the last complete week from the weeks before it and compare with what sold.

    One row per product sold before or in that week: the forecast, the units
    actually sold (0 if none), and the absolute error. Use it to compare
    smoothing factors before trusting a restock plan.
    """
    held = last_complete_week(orders)
    both = smoothed_forecast(weekly_units(orders), alpha, F.date_sub(held, 7), keep_unobserved=True)
    # Sold before the held-out week, or in it.
    joined = both.where(F.col("weeks_observed").isNotNull() | (F.col("next_week_units") > 0))
    units = F.col("forecast_units")
    sold = F.col("next_week_units").cast("bigint")
    return joined.select(
        "product_id", held.alias("held_out_week"), units.alias("forecast_units"), sold.alias("actual_units"),
        F.abs(units - sold).alias("abs_error"),
    )


def weekly_demand_backtest(spark: SparkSession, root: str, alpha: float = 0.5) -> DataFrame:
    return backtest(read_table(spark, root, "purchases"), alpha)
