"""Costs, shortfalls, column profiles, recommendations, matrix components and landed times on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import audit, matrices, stock
from tillroll.sources import schemas
from tillroll.sources.tables import read_landed, read_table


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2018, 5, day, hour)


def sales_of(spark, rows):
    return spark.createDataFrame([(str(i), "c", t, p, q, total, t) for i, (p, t, q, total) in enumerate(rows)], schemas.PURCHASES)


def restocks_of(spark, rows):
    return spark.createDataFrame([(str(i), p, q, t, total, t) for i, (p, t, q, total) in enumerate(rows)], schemas.RESTOCKS)


def test_sales_cost_what_the_latest_restock_cost(spark):
    bought = restocks_of(spark, [("a", at(2), 10, 50.0), ("a", at(2), 30, 90.0), ("a", at(9, 5), 8, 1.0)])  # 3.50, then 0.125 to even
    sold = sales_of(spark, [("a", at(1), 1, 9.0), ("a", at(2), 2, 10.0), ("a", at(9, 4), 1, 5.0), ("a", at(9, 5), 1, 1.0), ("b", at(3), 1, 2.0)])
    got = {r.product_id: tuple(r)[2:] for r in stock.margins(sold, bought).collect()}
    assert got == {"a": (4, 1, 16.0, 10.62, 5.38), "b": (1, 1, 0.0, 0.0, 0.0)}


def test_shortfall_of_three_instants(spark):
    found = stock.shortfalls(sales_of(spark, [("a", at(1), 3, 1.0), ("a", at(3), 6, 1.0)]), restocks_of(spark, [("a", at(2), 5, 1.0), ("b", at(1), 1, 1.0)]))
    assert {tuple(r) for r in found.collect()} == {("a", 4, at(1), at(3), -4), ("b", 0, None, None, 1)}


def test_profile_of_empty_and_odd_columns(spark):
    rows = spark.createDataFrame([(0.0, " a"), (-0.0, "a"), (float("nan"), "a\r"), (float("nan"), ""), (None, None)], "x double, y string")
    found = {r.column_name: tuple(r)[1:] for r in audit.profile(rows).collect()}
    assert found == {"x": (5, 1, 2, 0), "y": (5, 1, 4, 2)}
    assert {tuple(r) for r in audit.profile(rows.limit(0)).collect()} == {("x", 0, 0, 0, 0), ("y", 0, 0, 0, 0)}


def lines_of(spark, *texts):
    return spark.createDataFrame([("m", text) for text in texts], schemas.MATRIX_LINES)


def test_components_of_small_matrices(spark):
    found = {(r.i, r.component): r.value for r in matrices.components(lines_of(spark, "0,3,0", "1,0,-1", "7,0,0")).collect()}
    assert found == pytest.approx({(0, 1): 3, (1, 1): 0, (7, 1): 0, (0, 2): 0, (1, 2): -1, (7, 2): 0})
    assert matrices.components(lines_of(spark, "0,0,0")).collect() == []


def test_components_equal_singular_values(spark, sf001):
    summed = defaultdict(lambda: np.zeros(128))
    for r in read_table(spark, sf001, "matrix_lines").where("matrix = 'a'").collect():
        i, *values = r.value.split(",")
        summed[int(i)] += np.array(values, dtype=float)
    order = sorted(summed)
    _, sizes, directions = np.linalg.svd(np.array([summed[i] for i in order]), full_matrices=False)
    want = np.array([summed[i] for i in order]) @ (directions[:5] * np.sign([[d[np.abs(d).argmax()]] for d in directions[:5]])).T
    rows = matrices.matrix_components(spark, sf001).orderBy("i", "component").collect()
    assert np.allclose([r.value for r in rows], want.ravel(), atol=1e-6)
    assert np.allclose([r.singular_value for r in rows[:5]], sizes[:5])


def test_repeated_squares_and_products_of_powers(spark, sf001):
    def dense(cells):
        found = np.zeros((8, 8))
        for r in cells.collect():
            found[r.i, r.j] += r.value
        return found

    c, d, e, f = (dense(matrices.matrix_text_scan(spark, sf001).where(F.col("matrix") == name)) for name in "cdef")
    assert np.allclose(dense(matrices.matrix_repeated_square(spark, sf001)), np.linalg.matrix_power(c, 4))
    assert np.allclose(dense(matrices.matrix_product_of_powers(spark, sf001)), c @ c @ d @ d @ e @ e @ f @ f)


def test_landed_times_in_every_form(spark, tmp_path):
    times = ["2018-07-01T10:00:00Z", "2018-07-01T12:00:00+02:00", "2018-07-01T10:00:00.000000Z", "2018-07-01T05:30:00.0-0430",
             "2018-07-01", "noon", 1530439200, None]
    with open(tmp_path / "part.json", "w") as file:
        file.writelines(json.dumps({"id": f"é\n{i}", "quantity": "2" if i else 2, "timestamp": time}) + "\n" for i, time in enumerate(times))
    rows = read_landed(spark, str(tmp_path), "restocks").orderBy("id").collect()
    assert [r.timestamp for r in rows] == [dt.datetime(2018, 7, 1, 10)] * 4 + [None] * 4
    assert [r.quantity for r in rows] == [2] + [None] * 7 and rows[3].id == "é\n3"
