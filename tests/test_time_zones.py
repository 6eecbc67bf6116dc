"""Calendar fields are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from tests import oracle
from tillroll.plans import restocking, sales, shoppers

CASES = [
    (sales.weekday_products_by_sales, sales.WEEKDAY_PRODUCTS_BY_SALES_SQL),
    (sales.monthly_clients_by_orders, sales.MONTHLY_CLIENTS_BY_ORDERS_SQL),
    (sales.hourly_spending, sales.HOURLY_SPENDING_SQL),
    (sales.discount_list, sales.DISCOUNT_LIST_SQL),
    (sales.recent_purchases, sales.RECENT_PURCHASES_SQL),
    (sales.sql_period_report, sales.SQL_PERIOD_REPORT_SQL),
    (sales.late_arrival_report, sales.LATE_ARRIVAL_REPORT_SQL),
    (restocking.weekly_product_totals, restocking.WEEKLY_PRODUCT_TOTALS_SQL),
    (restocking.stock_by_month, restocking.STOCK_BY_MONTH_SQL),
    (shoppers.country_monthly_sales, shoppers.COUNTRY_MONTHLY_SALES_SQL),
]


@pytest.fixture
def pacific(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_in_another_session_zone(pacific, sf001, job, sql):
    df = job(pacific, sf001)
    oracle.assert_same_rows(df, oracle.duck(sf001), sql)
