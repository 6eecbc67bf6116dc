"""Sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import pytest

from tests import oracle
from tillroll.plans import estimates


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


def test_distinct_buyers_bound(spark, sf001, con):
    exact = dict(con.execute(
        "SELECT product_id, COUNT(DISTINCT client_id) FROM purchases WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.buyers_estimate for r in estimates.approx_distinct_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1
        assert not (v >= 1 and got[k] == 0)


def test_heavy_products_bound(spark, sf001, con):
    n = con.execute("SELECT COUNT(*) FROM purchases").fetchone()[0]
    freq = dict(con.execute(
        "SELECT product_id, COUNT(*) FROM purchases WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.rows_estimate for r in estimates.approx_heavy_products(spark, sf001).collect()}
    assert {k for k, v in freq.items() if v >= 0.012 * n} <= set(got)
    assert not {k for k, v in freq.items() if v < 0.008 * n} & set(got)
    assert all(abs(got[k] - freq[k]) <= 0.002 * n for k in got)


def test_quantiles_are_values_near_their_rank(spark, sf001, con):
    rows = con.execute(
        "SELECT hour(timezone('UTC', \"timestamp\")), list(total ORDER BY total) FROM purchases "
        "WHERE \"timestamp\" IS NOT NULL AND total IS NOT NULL GROUP BY 1").fetchall()
    got = {r.hour: r for r in estimates.approx_spending_quantiles(spark, sf001).collect()}
    for hour, values in rows:
        n = len(values)
        assert got[hour].rows == n
        for q, v in ((0.5, got[hour].p50), (0.9, got[hour].p90), (0.99, got[hour].p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_monthly_active_bound(spark, sf001, con):
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', timezone('UTC', \"timestamp\")) AS DATE), COUNT(DISTINCT client_id) "
        "FROM purchases WHERE \"timestamp\" IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.shoppers_estimate for r in estimates.approx_monthly_active_shoppers(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.03 * v + 1 for k, v in exact.items())
