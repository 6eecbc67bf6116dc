"""Demand forecast against the plain recursion and a held-out week; segment invariants."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.plans import demand
from tillroll.sources.tables import read_table


def test_forecast_equals_the_recursion(spark, sf0001):
    orders = read_table(spark, sf0001, "purchases")
    weekly = demand.weekly_units(orders)
    rows = [r for r in weekly.collect() if r.week is not None]
    last = max(r.week for r in rows)
    series = defaultdict(dict)
    for r in rows:
        series[r.product_id][r.week] = r.units or 0
    got = {r.product_id: r.forecast_units for r in demand.smoothed_forecast(weekly, 0.5).collect()}
    assert set(got) == set(series)
    for product, weeks in series.items():
        week = min(weeks)
        level = float(weeks[week])
        while week < last:
            week += dt.timedelta(days=7)
            level = 0.5 * weeks.get(week, 0) + 0.5 * level
        assert abs(got[product] - level) <= 1e-9 * max(1.0, level)


def test_forecast_beats_persistence_on_held_out_week(spark, sf001):
    orders = read_table(spark, sf001, "purchases")
    weekly = demand.weekly_units(orders)
    held_week = spark.range(1).select(demand.last_complete_week(orders).alias("w")).first().w
    history_end = held_week - dt.timedelta(days=7)
    forecast = demand.smoothed_forecast(weekly, 0.5, F.lit(history_end))
    actual = weekly.where(F.col("week") == F.lit(held_week)).select("product_id", F.col("units").alias("actual"))
    joined = forecast.join(actual, "product_id", "full").fillna(0.0, subset=["forecast_units"]) \
        .fillna(0, subset=["actual", "last_week_units"]).collect()
    err_model = sum((r.forecast_units - r.actual) ** 2 for r in joined)
    err_persistence = sum((r.last_week_units - r.actual) ** 2 for r in joined)
    assert err_model <= err_persistence
    assert all(r.forecast_units >= 0 for r in joined)


def test_demand_plan_columns(spark, sf0001):
    plan = demand.weekly_demand_forecast(spark, sf0001)
    assert plan.columns == ["product_id", "forecast_week", "forecast_units", "weeks_observed",
                            "last_week_units", "stock_on_hand", "restock_units"]
    assert plan.where(F.col("restock_units") < 0).count() == 0


def test_backtest_errors_are_consistent(spark, sf001):
    rows = demand.weekly_demand_backtest(spark, sf001).collect()
    assert rows
    assert all(abs(r.abs_error - abs(r.forecast_units - r.actual_units)) < 1e-9 for r in rows)
    weekly = demand.weekly_units(read_table(spark, sf001, "purchases"))
    held = rows[0].held_out_week
    sold = {r.product_id: r.units for r in weekly.where(F.col("week") == F.lit(held)).collect()}
    got = {r.product_id: r.actual_units for r in rows if r.actual_units}
    assert got == {k: v for k, v in sold.items() if v}
