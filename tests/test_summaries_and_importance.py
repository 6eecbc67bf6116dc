"""Medians, the sales cube and product importance against plain versions."""

from __future__ import annotations

import os
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests import oracle
from tillroll.operators import selection
from tillroll.operators.importance import importance
from tillroll.plans import summaries, warehouse

CUBE_SQL = """
WITH cur AS (SELECT id, arg_min_null(country, k) AS country
             FROM (SELECT *, (registration_date IS NULL, -epoch_us(registration_date), country IS NOT NULL, country) AS k FROM shoppers) GROUP BY id),
l AS (SELECT regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS country, left(p.id, 2) AS category,
             CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS month, client_id, quantity, total
      FROM (SELECT DISTINCT * FROM purchases) p LEFT JOIN cur ON cur.id = client_id)
SELECT country, category, month,
       concat_ws(',', CASE WHEN grouping(country) = 1 THEN 'country' END, CASE WHEN grouping(category) = 1 THEN 'category' END,
                 CASE WHEN grouping(month) = 1 THEN 'month' END) AS totals_over,
       COUNT(*) AS lines, CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(SUM(CAST(total AS DECIMAL(18,2))), 0) AS DOUBLE) AS sales, COUNT(DISTINCT client_id) AS shoppers
FROM l GROUP BY CUBE (country, category, month)
"""


@pytest.mark.parametrize("bits", [2, 12])
def test_medians_equal_the_sorted_middle(spark, monkeypatch, bits):
    monkeypatch.setattr(selection, "DIGIT_BITS", bits)
    draw = random.Random(5)
    rows = [(key, draw.choice([draw.randint(-40, 40), draw.randint(-10 ** 6, 10 ** 6)])) for key in "aaaaaabc" for _ in range(draw.randint(1, 60))]
    rows += [("one", 7), ("low", -3), ("low", -4), ("none", None), (None, 5)]
    values = defaultdict(list)
    for key, value in rows:
        if key and value is not None:
            values[key].append(value)
    found = selection.medians(spark.createDataFrame(rows, "key string, amount bigint"), "key", "amount")
    assert {row["key"]: (row["rows"], row["median"]) for row in found.collect()} == {key: (len(v), statistics.median(v)) for key, v in values.items()}


def test_medians_of_no_rows(spark):
    assert selection.medians(spark.createDataFrame([], "key string, amount bigint"), "key", "amount").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cube_equals_duckdb(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} is absent")
    found = {row[:7]: row[7] for row in oracle.rows_of_spark(summaries.sales_cube(spark, root))}
    wanted = {row[:7]: row[7] for row in oracle.rows_of_duck(oracle.duck(root), CUBE_SQL)}
    assert found.keys() == wanted.keys()
    assert all(abs(found[cell] - shoppers) <= 0.07 * shoppers for cell, shoppers in wanted.items())


def walk(nodes, pairs, damping=0.85):
    """The share of time per node, from the full matrix of the walk."""
    place = {node: i for i, node in enumerate(nodes)}
    steps = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in pairs:
        steps[place[a], place[b]] += weight
        steps[place[b], place[a]] += weight
    sums = steps.sum(axis=0)
    steps = np.where(sums > 0, steps / np.where(sums > 0, sums, 1), 1 / len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = (1 - damping) / len(nodes) + damping * steps @ scores
    return dict(zip(nodes, scores))


def test_importance_equals_the_walk(spark):
    draw = random.Random(3)
    nodes = list(range(30))
    pairs = [(a, b, draw.randint(1, 9)) for a in range(25) for b in range(a + 1, 25) if draw.random() < 0.08] + [(26, 27, 1)]  # 25, 28 and 29 have no link
    found = importance(spark.createDataFrame([(n,) for n in nodes] + [(3,), (None,)], "node bigint"),
                       spark.createDataFrame(pairs, "a bigint, b bigint, weight bigint"))
    assert {row["node"]: row["score"] for row in found.collect()} == pytest.approx(walk(nodes, pairs), abs=1e-7)


def test_importance_without_nodes_or_links(spark):
    none = spark.createDataFrame([], "a bigint, b bigint, weight bigint")
    assert importance(spark.createDataFrame([], "node bigint"), none).count() == 0
    assert [tuple(row) for row in importance(spark.range(2).toDF("node"), none).orderBy("node").collect()] == [(0, 0.5), (1, 0.5)]


def test_product_importance_covers_the_catalogue(spark, sf0001):
    items, products = warehouse._items_products(spark, sf0001)
    orders = defaultdict(set)
    known = {row["product_id"] for row in products.collect()}
    for row in items.dropna(subset=["order_item_product_id"]).collect():
        orders[row["order_item_order_id"]].add(row["order_item_product_id"])
    pairs = [(a, b, 1) for held in orders.values() for a in held & known for b in held & known if a < b]
    found = {row["product_id"]: row["score"] for row in warehouse.product_importance(spark, sf0001).collect()}
    assert found == pytest.approx(walk(sorted(known), pairs), abs=1e-7)
