"""Layout profiles, key skew and sampling over the stored tables."""

from __future__ import annotations

import math

from tests import oracle
from tillroll.plans import layouts, restocking
from tillroll.sources.tables import read_table


def test_scan_and_coalesced_sizes_sum_to_rows(spark, sf001):
    n = read_table(spark, sf001, "restocks").count()
    for job in (layouts.partition_sizes_scan, layouts.partition_sizes_coalesced):
        sizes = job(spark, sf001).collect()
        assert sizes and sum(r.row_count for r in sizes) == n
        assert sorted(r.partition_id for r in sizes) == list(range(len(sizes)))


def test_by_key_uses_the_session_partition_count(spark, sf001):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = layouts.partition_sizes_by_key(spark, sf001).collect()
    assert len(sizes) == n


def test_skew_profile_of_integer_keys(spark, sf001):
    got = layouts.key_skew_profile(spark, sf001, table="order_items", column="order_item_product_id", k=5).collect()
    con = oracle.duck(sf001)
    want = con.execute(
        "SELECT CAST(order_item_product_id AS VARCHAR), COUNT(*) FROM order_items GROUP BY 1 "
        "ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 5").fetchall()
    assert [(r.value, r.rows) for r in got] == want
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_sample_size_and_seed(spark, sf001):
    n = read_table(spark, sf001, "restocks").count()
    a = restocking.restock_sample(spark, sf001, fraction=0.25, seed=5)
    b = restocking.restock_sample(spark, sf001, fraction=0.25, seed=5)
    m = a.count()
    assert abs(m - 0.25 * n) <= 5 * math.sqrt(n * 0.25 * 0.75)
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(read_table(spark, sf001, "restocks")).count() == 0
