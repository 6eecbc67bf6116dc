"""Edge cases and golden values on small rows built here.

Ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, layout
from tillroll.operators import matrix as mx
from tillroll.plans import restocking, sales, shoppers, warehouse
from tillroll.sources import schemas

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def orders_df(spark, rows):
    """Sales lines from (id, client_id, timestamp, product_id, quantity, total) tuples."""
    full = [r + (r[2] or ts(2018, 1, 1),) for r in rows]
    return spark.createDataFrame(full, schemas.PURCHASES)


def stock_df(spark, rows):
    """Restocks from (id, product_id, quantity, timestamp, total) tuples."""
    full = [r + (ts(2018, 9, 1),) for r in rows]
    return spark.createDataFrame(full, schemas.RESTOCKS)


def test_ties_keep_smallest_ids(spark):
    day = ts(2018, 7, 1, 12)
    rows = [(f"i{n}", "c", day, f"p{n:02d}", 1, 5.0) for n in range(11)]
    got = sales.top_products_by_weekday(orders_df(spark, rows), "sales").orderBy("rank").collect()
    assert [r.product_id for r in got] == [f"p{n:02d}" for n in range(10)]
    assert all(r.day_of_week == 1 for r in got)


def test_money_sums_are_exact(spark):
    rows = [("a", "c", ts(2018, 7, 2), "p", 1, v) for v in (0.10, 0.20, 0.30)]
    got = sales.top_products_by_weekday(orders_df(spark, rows), "sales").collect()
    assert got[0].gross_sales == 0.6


def test_null_time_and_null_id(spark):
    rows = [
        ("a", "c", ts(2018, 7, 1), "p", 1, 2.0),
        (None, "c", ts(2018, 7, 1), "p", 1, 3.0),
        ("b", "c", None, "p", 1, 4.0),
    ]
    df = orders_df(spark, rows)
    by_sales = sales.top_products_by_weekday(df, "sales").collect()
    by_orders = sales.top_products_by_weekday(df, "orders").collect()
    assert [(r.day_of_week, r.gross_sales) for r in by_sales] == [(1, 5.0)]
    assert [(r.day_of_week, r.orders_count) for r in by_orders] == [(1, 1)]


def test_months_pool_years(spark):
    rows = [("a", "c", ts(2017, 1, 5), "p", 1, 1.0), ("b", "c", ts(2018, 1, 9), "p", 1, 2.0)]
    got = sales.top_clients_by_month(orders_df(spark, rows), "spending").collect()
    assert [(r.month, r.client_id, r.gross_spending) for r in got] == [(1, "c", 3.0)]


def test_recency_rule(spark):
    rows = [
        ("a", "c", ts(2018, 2, 26, 23), "p", 1, 1.0),
        ("b", "c", ts(2018, 2, 25, 23, 59, 59), "p", 1, 1.0),
        ("d", "c", ts(2019, 1, 1), "p", 1, 1.0),
        ("e", "c", None, "p", 1, 1.0),
    ]
    got = sorted(r.id for r in sales.recent(orders_df(spark, rows), as_of="2018-08-26").collect())
    assert got == ["a", "d"]


def test_discount_arithmetic(spark):
    rows = [("a", "c", ts(2018, 12, 1), "p1", 277, 21266.22),
            ("b", "c", ts(2018, 12, 1), "p2", 1, 1.05),
            ("d", "c", ts(2018, 12, 1), "p3", 0, 5.0)]
    got = {r.product_id: r for r in sales.discounts(orders_df(spark, rows), as_of="2018-12-15").collect()}
    assert (got["p1"].unit_product_price, got["p1"].new_unit_product_price) == (76.77, 69.09)
    assert got["p2"].new_unit_product_price == 0.95
    assert got["p3"].unit_product_price is None and got["p3"].new_unit_product_price is None


def test_category_is_from_order_id(spark):
    rows = [("18ab", "p", 1, ts(2018, 7, 2), 1.0), ("c2cd", "p", 1, ts(2018, 7, 2), 1.0)]
    got = restocking.weekly_totals(stock_df(spark, rows)).collect()
    assert sorted(r.category for r in got) == ["18", "c2"]


def test_calendar_year_with_iso_week(spark):
    rows = [("aa1", "p", 1, ts(2018, 1, 1), 1.0), ("aa2", "p", 2, ts(2018, 12, 31), 2.0)]
    got = restocking.weekly_totals(stock_df(spark, rows)).collect()
    assert [(r.year, r.week, r.quantity, r.total) for r in got] == [(2018, 1, 3, 3.0)]


def test_category_slots_take_earliest_week(spark):
    # Week 26 ranks a, b; week 27 ranks c, d, e (all in category 'zz').
    w26, w27 = ts(2018, 6, 26), ts(2018, 7, 3)
    rows = [("zz1", "a", 1, w26, 9.0), ("zz2", "b", 1, w26, 8.0),
            ("zz3", "c", 1, w27, 9.0), ("zz4", "d", 1, w27, 8.0), ("zz5", "e", 1, w27, 7.0)]
    got = restocking.category_summaries(stock_df(spark, rows)).collect()[0]
    assert got.top5_most == "a;b;e"
    assert got.total_qty_cat == 5 and got.total_spent == 41.0


def test_weekly_top_five_leaves_out_the_sixth(spark):
    # Six products of one week and category; spend falls from 60 to 10, units rise from 1 to 6.
    week = ts(2018, 6, 27)
    rows = [(f"6b{n}", f"product-{n}", n + 1, week, 60.0 - 10 * n) for n in range(6)]
    stock = stock_df(spark, rows)
    ranked = restocking.rank_weekly(restocking.weekly_totals(stock)).orderBy("rank").collect()
    assert [r.product_id for r in ranked] == [f"product-{n}" for n in range(5)]
    totals = restocking.ranked_totals(restocking.rank_weekly(restocking.weekly_totals(stock)), "top5").collect()[0]
    assert (totals.total_qty_top5, totals.total_spent_top5) == (15, 200.0)


def test_best_clients_join_after_ranking(spark):
    rows = [(f"o{n}", f"c{n % 11:02d}", ts(2018, 7, 2), "p", 1, 1.0) for n in range(11)]
    rows += [("x", "c00", ts(2018, 7, 2), "p", 1, 1.0)]
    registered = [(f"c{n:02d}", None if n == 1 else "Spain", "F", f"N{n}", ts(2012, 1, 1)) for n in range(1, 11)]
    reg_df = spark.createDataFrame(registered, schemas.SHOPPERS)
    got = shoppers.best_clients_of(orders_df(spark, rows), reg_df).collect()
    # c00 ranks first but is unregistered; c10 is ranked eleventh and cut before the join.
    assert [r.client_id for r in got] == [f"c{n:02d}" for n in range(1, 10)]
    assert got[0].country == ""


def test_stock_health_cases(spark):
    sold = [("o1", "c", ts(2018, 7, 2), "p5", 5, 1.0), ("o2", "c", ts(2018, 7, 2), "p6", 6, 1.0),
            ("o3", "c", ts(2018, 7, 2), "never", 1, 1.0)]
    bought = [("s1", "p5", 5, ts(2018, 7, 1), 1.0), ("s2", "p6", 5, ts(2018, 7, 1), 1.0)]
    reg = spark.createDataFrame([("c", "X", "F", "N", ts(2012, 1, 1))], schemas.SHOPPERS)
    got = {r.product_id: r.is_valid for r in
           shoppers.stock_health_of(orders_df(spark, sold), stock_df(spark, bought), reg).collect()}
    assert got == {"p5": True, "p6": False}


@pytest.mark.parametrize("lines,expected", [
    ([(2, "a"), (2, "a"), (3, "b")], {("a", "a"): 4, ("a", "b"): 6}),
    ([(1, "a"), (2, "a"), (3, "b")], {("a", "a"): 2, ("a", "b"): 9}),
    ([(1, "a")], {}),
])
def test_basket_pair_weights(spark, lines, expected):
    df = spark.createDataFrame([(7, q, n) for q, n in lines], "order_id bigint, quantity int, product_name string")
    got = {(r.product_a, r.product_b): r.weight for r in baskets.basket_pairs_of(df).collect()}
    assert got == expected


def test_basket_pairs_match_brute_force(spark, sf001):
    import itertools
    from collections import Counter

    details = warehouse.order_item_details(spark, sf001)
    got = {(r.order_id, r.product_a, r.product_b): r.weight for r in baskets.basket_pairs_of(details).collect()}
    by_order: dict = {}
    for r in details.collect():
        if r.quantity is not None and r.product_name is not None:
            by_order.setdefault(r.order_id, Counter())[(r.quantity, r.product_name)] += 1
    want: Counter = Counter()
    for order, tuples in by_order.items():
        for (q1, n1), (q2, n2) in itertools.combinations(sorted(tuples), 2):
            want[(order, min(n1, n2), max(n1, n2))] += q1 * q2
        for (q, n), c in tuples.items():
            if c >= 2:
                want[(order, n, n)] += q * q
    assert got == dict(want)


def test_partition_sizes_fill_empty_partitions(spark):
    df = spark.range(3).repartition(15)
    got = layout.partition_sizes(df, 15).collect()
    assert len(got) == 15 and sum(r.row_count for r in got) == 3


@pytest.mark.parametrize("keys", [["id"], ["id", "month"]])
def test_rows_with_equal_keys_share_a_partition(spark, keys):
    df = spark.range(300).select((F.col("id") % 40).cast("string").alias("id"), (F.col("id") % 3).alias("month"))
    placed = layout.hashed(df, 15, keys).select(*keys, F.spark_partition_id().alias("p"))
    per_key = placed.groupBy(*keys).agg(F.countDistinct("p").alias("n")).collect()
    assert {r.n for r in per_key} == {1}
    assert placed.select("p").distinct().count() > 5


A = [[21, 22], [23, 24]]
B = [[11, 12], [13, 14]]
C = [[0.4, 0.3], [0.2, 0.1]]
D = [[4, 3], [2, 1]]


def dense(m: mx.Matrix):
    out = [[0.0] * m.n_cols for _ in range(m.n_rows)]
    for r in m.cells.collect():
        out[r.i][r.j] += r.value
    return out


def close(a, b):
    return all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for ra, rb in zip(a, b) for x, y in zip(ra, rb))


def test_matrix_golden_chain(spark):
    ms = [mx.from_entries(spark, m) for m in (A, B, C, D)]
    assert close(dense(mx.multiply_chain(*ms)), [[1697.4, 1167.5], [1855.0, 1275.9]])


def test_matrix_golden_powers(spark):
    a = mx.from_entries(spark, A)
    assert close(dense(mx.power(a, 1)), A)
    assert close(dense(mx.power(a, 3)), [[42657, 44594], [46621, 48738]])
    assert close(dense(mx.repeated_square(a, 2)), [[1921459, 2008710], [2100015, 2195374]])
    terms = [(mx.from_entries(spark, m), 2) for m in (A, B, C, D)]
    assert close(dense(mx.product_of_powers(terms)), [[5537479.46, 3799534.35], [6052062.9, 4152615.11]])


def test_matrix_zero_product_and_mismatch(spark):
    left = mx.from_entries(spark, [[1, -1]])
    right = mx.from_entries(spark, [[1], [1]])
    product = mx.multiply(left, right)
    assert product.shape == (1, 1) and product.cells.count() == 0
    with pytest.raises(ValueError):
        mx.multiply(mx.from_entries(spark, [[1, 2, 3], [4, 5, 6]]), mx.from_entries(spark, B))
    with pytest.raises(ValueError):
        mx.power(mx.from_entries(spark, A), 0)


@pytest.mark.parametrize("field", ["x", "5d", "NaN", ""])
def test_matrix_text_is_strict(spark, field):
    lines = spark.createDataFrame([(f"0,1,{field}",)], "value string")
    with pytest.raises(Exception):
        mx.cells_from_lines(lines).collect()


def test_matrix_entry_lines(spark):
    cells = spark.createDataFrame([(0, 1, 5.0), (2, 3, -2.5), (1, 1, 1e7), (1, 2, 0.0009), (4, 4, 2e23)],
                                  "i bigint, j bigint, value double")
    got = sorted(r.line for r in mx.entry_lines(cells).collect())
    assert got == ["MatrixEntry(0,1,5.0)", "MatrixEntry(1,1,1.0E7)", "MatrixEntry(1,2,9.0E-4)",
                   "MatrixEntry(2,3,-2.5)", "MatrixEntry(4,4,2.0E23)"]


@pytest.mark.parametrize("broadcast_cells", [0, 100])
def test_product_with_infinite_repeated_and_zero_cells(spark, broadcast_cells):
    # Left (0,0) is infinite and (1,1) is given twice as 2; right (1,1) adds up to zero.
    left = mx.from_entries(spark, [(0, 0, float("inf")), (1, 1, 2.0), (1, 1, 2.0)], (2, 2))
    right = mx.from_entries(spark, [(0, 0, 3.0), (1, 0, 5.0), (1, 1, 1.0), (1, 1, -1.0)], (2, 2))
    cells = mx.multiply(left, right, broadcast_cells=broadcast_cells).cells.collect()
    assert {(c.i, c.j): c.value for c in cells} == {(0, 0): float("inf"), (1, 0): 20.0}


def test_stored_matrix_jobs_match_numpy(spark, sf0001):
    import numpy as np

    from tillroll.plans import matrices

    stored = {}
    for name in "abcdef":
        m = matrices.stored(spark, sf0001, name)
        stored[name] = np.zeros(m.shape)
        for c in m.cells.collect():
            stored[name][c.i, c.j] += c.value
    c, d, e, f = (stored[name] for name in "cdef")
    wanted = {"matrix_chain": c @ d @ e @ f, "matrix_power": np.linalg.matrix_power(c, 3)}
    for job, product in wanted.items():
        got = np.zeros(product.shape)
        for cell in getattr(matrices, job)(spark, sf0001).collect():
            got[cell.i, cell.j] = cell.value
        assert np.allclose(got, product), job


def test_hot_replay_group_is_spread_over_tasks(spark):
    from tillroll.plans import landing

    t = ts(2018, 7, 1)
    # One made-up line replayed 250,001 times, and one invalid line present three times.
    hot = spark.range(250_001).select(
        F.lit("a").alias("id"), F.lit("c").alias("client_id"), F.lit(t).alias("timestamp"),
        F.lit("p").alias("product_id"), F.lit(1).alias("quantity"), F.lit(2.0).alias("total"),
        F.lit(t).alias("received_at"))
    bad = orders_df(spark, [(None, "c", t, "p", 1, 2.0)] * 3)
    rows = hot.unionByName(bad)
    refused = landing.refused_purchases(rows)
    assert {r.reason: r["count"] for r in refused.groupBy("reason").count().collect()} == {
        "replay": 250_000, "missing_id": 3}
    per_task = [r["count"] for r in refused.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) <= landing.COPY_CHUNK
    assert landing.clean_purchases(rows).count() == 1


def test_blocked_product_equals_broadcast_product(spark, sf001):
    import numpy as np

    from tillroll.plans import matrices

    a = matrices.stored(spark, sf001, "a")
    b = matrices.stored(spark, sf001, "b")
    broadcast = mx.multiply(a, b)
    blocked = mx.multiply(a, b, broadcast_cells=0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = blocked.cells._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        rows = blocked.cells.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    want = np.zeros(broadcast.shape)
    for r in broadcast.cells.collect():
        want[r.i, r.j] = r.value
    got = np.zeros(blocked.shape)
    for r in rows:
        got[r.i, r.j] = r.value
    assert np.array_equal(got, want)


def test_leaderboard_with_both_measures(spark):
    rows = [("a", "c", ts(2018, 7, 1), "p1", 1, 5.0), (None, "c", ts(2018, 7, 1), "p1", 1, 5.0),
            ("b", "c", ts(2018, 7, 1), "p2", 1, 7.0)]
    got = sales.top_products_by_weekday(orders_df(spark, rows), "orders", both=True).orderBy("rank").collect()
    assert [(r.product_id, r.orders_count, r.gross_sales) for r in got] == [("p1", 1, 10.0), ("p2", 1, 7.0)]
