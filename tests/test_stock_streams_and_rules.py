"""Stock-outs, visits, restock uptake, basket rules, matrix fits and shared sales against plain versions; no tables left behind."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import oracle
from tillroll import workspace
from tillroll.plans import landing, matrices, profiles, sales, sharing, stock, warehouse
from tillroll.sources import schemas
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs, uptake, visits

START = dt.datetime(2018, 5, 1)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def sold(spark, rows):
    """Made-up sales lines: shopper, product, hour, units, amount, hours until received."""
    return spark.createDataFrame([(str(i), c, None if h is None else hours(h), p, q, total, hours((h or 0) + late))
                                  for i, (c, p, h, q, total, late) in enumerate(rows)], schemas.PURCHASES)


def test_a_failing_job_leaves_no_intermediate_table(spark):
    @workspace.self_contained
    def job(spark):
        workspace.cut_lineage(spark.range(3))
        raise RuntimeError("stopped")

    before = set(workspace._staged)
    with pytest.raises(RuntimeError, match="stopped"):
        job(spark)
    assert set(workspace._staged) == before


def test_stockouts_of_three_instants(spark):
    bought = spark.createDataFrame([("r", "a", 5, hours(2), 1.0, hours(2)), ("s", "b", 1, hours(0), 1.0, hours(0))], schemas.RESTOCKS)
    found = stock.stockouts(sold(spark, [("c", "a", 1, 3, 1.1, 0), ("c", "a", 3, 6, None, 0), ("c", "b", 0, 1, 1.0, 0), ("c", "a", 3, 0, 2.2, 0)]), bought)
    assert sorted(tuple(r) for r in found.select("product_id", "started_at", "ended_at", "lines", "units", "sales", "lowest_balance").collect()) == [
        ("a", hours(1), hours(2), 1, 3, 1.1, -3), ("a", hours(3), None, 2, 6, 2.2, -4)]


def plain_visits(rows, gap):
    lines = defaultdict(list)
    for row in set(rows):
        if row.client_id is not None and row.timestamp is not None:
            lines[row.client_id].append(row)
    out = []
    for client, own in lines.items():
        own.sort(key=lambda row: row.timestamp)
        starts = [i for i, row in enumerate(own) if not i or row.timestamp - own[i - 1].timestamp > gap]
        for start, end in zip(starts, [*starts[1:], len(own)]):
            visit = own[start:end]
            out.append((client, visit[0].timestamp, visit[-1].timestamp, len(visit), len({row.product_id for row in visit} - {None}),
                        sum(row.quantity or 0 for row in visit), round(sum(row.total or 0 for row in visit), 2)))
    return sorted(out)


@pytest.mark.parametrize("waves", [1, 4])
def test_visits_do_not_depend_on_the_order_of_arrival(spark, scratch, waves):
    draw = random.Random(4)
    rows = [("busy", "p", h, 1, 0.1, 0) for h in range(0, 200, 5)] + [("edge", "p", h, 1, 0.1, 0) for h in (0, 12, 6, 18.001)]
    rows += [(draw.choice(["a", "b", None]), draw.choice(["p", "q", None]), draw.choice([None, *range(0, 400, 3)]), draw.choice([1, None]), draw.choice([2.25, None]), 0)
             for _ in range(150)]
    lines = sold(spark, rows)
    lines = lines.union(lines.limit(20)).collect()
    draw.shuffle(lines)
    for wave in range(waves):
        spark.createDataFrame(lines[wave::waves], schemas.PURCHASES).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        visits.maintain_visits(jobs.stream_of(spark, f"{scratch}/landing", "purchases"), f"{scratch}/table", f"{scratch}/checkpoint", compact_every=2)
    got = sorted((*tuple(r)[:6], round(r.spend, 2)) for r in visits.current_visits(spark, f"{scratch}/table").collect())
    assert got == plain_visits(lines, dt.timedelta(hours=6))


@pytest.fixture
def staged(monkeypatch):
    """The columns of each intermediate table stored during a test."""
    found, store = [], workspace.cut_lineage
    monkeypatch.setattr(workspace, "cut_lineage", lambda df: found.append(df.columns) or store(df))
    return found


def test_a_batch_of_visits_is_stored_once_before_its_result(spark, scratch, staged):
    sold(spark, [("a", "p", h, 1, 0.1, 0) for h in (0, 12, 6)]).write.parquet(f"{scratch}/landing")
    visits.maintain_visits(jobs.stream_of(spark, f"{scratch}/landing", "purchases"), f"{scratch}/table", f"{scratch}/checkpoint")
    assert len(staged) == 1 and visits.current_visits(spark, f"{scratch}/table").count() == 1


def test_uptake_stores_only_late_rows_whole(spark, scratch, staged):
    sold(spark, [("a", "p", 1, 1, 0.1, 0), ("b", "p", 2, 1, 0.1, 24 * 40)]).write.parquet(f"{scratch}/purchases")
    spark.createDataFrame([("r", "p", 5, hours(0), 1.0, hours(0))], schemas.RESTOCKS).write.parquet(f"{scratch}/restocks")
    uptake.maintain_uptake(*(jobs.stream_of(spark, f"{scratch}/{name}", name) for name in ("restocks", "purchases")), f"{scratch}/t", f"{scratch}/ck")
    assert not {"client_id", "received_at"} & {column for columns in staged for column in columns}
    late = spark.read.parquet(f"{scratch}/t/late").collect()
    assert [(row.client_id, row.total, row.received_at) for row in late] == [("b", 0.1, hours(2 + 24 * 40))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visits_and_uptake_equal_duckdb(spark, data_root, scratch, scale):
    root = os.path.join(data_root, scale)
    con = oracle.duck(root)
    tables = {name: read_table(spark, root, name) for name in ("restocks", "purchases")}
    for early in (True, False):
        for name, rows in tables.items():
            rows.where(f"(received_at < '2018-07-10') = {early}").write.mode("append").parquet(f"{scratch}/{name}")
        streams = {name: jobs.stream_of(spark, f"{scratch}/{name}", name) for name in tables}
        visits.maintain_visits(streams["purchases"], f"{scratch}/visits", f"{scratch}/visits-progress")
        uptake.maintain_uptake(streams["restocks"], streams["purchases"], f"{scratch}/uptake", f"{scratch}/uptake-progress")
    oracle.assert_same_rows(visits.current_visits(spark, f"{scratch}/visits"), con, visits.SHOPPER_VISITS_SQL)
    oracle.assert_same_rows(uptake.current_uptake(spark, f"{scratch}/uptake"), con, stock.RESTOCK_UPTAKE_SQL)


def test_rows_too_late_for_uptake_are_set_aside(spark, scratch):
    rows = [("c", "p", 1, 2, 1.0, 0), ("c", "p", 30 * 24, 8, 1.0, 0), ("c", "p", 2, 4, 1.0, 31 * 24), ("c", "p", 3, 16, 1.0, 31 * 24 + 1)]
    sold(spark, rows).write.parquet(f"{scratch}/purchases")
    spark.createDataFrame([("r", "p", 5, hours(0), 1.0, hours(0)), ("s", "p", 7, hours(0), 1.0, hours(0)), ("t", "p", 1, hours(30 * 24 + 1), 1.0, hours(0))],
                          schemas.RESTOCKS).write.parquet(f"{scratch}/restocks")
    uptake.maintain_uptake(*(jobs.stream_of(spark, f"{scratch}/{name}", name) for name in ("restocks", "purchases")), f"{scratch}/t", f"{scratch}/ck")
    assert sorted(map(tuple, uptake.current_uptake(spark, f"{scratch}/t").collect())) == [
        ("p", hours(0), 12, 6, hours(1)), ("p", hours(30 * 24 + 1), 1, 0, None)]
    assert [r.quantity for r in spark.read.parquet(f"{scratch}/t/late").collect()] == [16]


def plain_rules(baskets, needed, min_confidence):
    counts = Counter(items for basket in baskets for size in range(1, len(basket) + 1) for items in itertools.combinations(sorted(basket), size))
    out = {}
    for items, n in counts.items():
        for name in items if len(items) > 1 and n >= needed else ():
            given = tuple(x for x in items if x != name)
            if n / counts[given] >= min_confidence:
                out[given, name] = n, n / counts[given], n / counts[given] / (counts[name,] / len(baskets))
    return out


def test_rules_equal_a_plain_count(spark):
    draw = random.Random(2)
    baskets = [{draw.choice("aaabbcdefgh") for _ in range(draw.randint(1, 6))} for _ in range(200)] + [{"a", "b"}] * 3
    lines = spark.createDataFrame([(n, 1, name) for n, basket in enumerate(baskets) for name in [*basket, *basket]] + [(0, None, "z"), (999, 1, None)],
                                  "order_id long, quantity int, product_name string")
    for share, needed in ((0.0005, 5), (0.1, 21)):
        got = {(tuple(r.given_products), r.added_product): tuple(r)[2:] for r in warehouse.rules(lines, min_share=share).collect()}
        want = plain_rules(baskets, needed, 0.25)
        assert got.keys() == want.keys() and all(got[rule] == pytest.approx(want[rule]) for rule in want)
    assert warehouse.rules(lines.where("false")).count() == 0


def test_rules_of_twenty_baskets(spark):
    baskets = ["ab"] * 6 + ["a"] * 2 + ["b"] * 4 + ["c"] * 8
    lines = spark.createDataFrame([(n, 1, name) for n, basket in enumerate(baskets) for name in basket], "order_id long, quantity int, product_name string")
    found = {(r.given_products[0], r.baskets, r.confidence, round(r.lift, 12)) for r in warehouse.rules(lines).collect()}
    assert found == {("a", 6, 0.75, 1.5), ("b", 6, 0.6, 1.5)}


def stored(spark, matrix):
    return spark.createDataFrame([(",".join(map(str, (i, *row))),) for i, row in enumerate(matrix)], "value string")


def test_fit_of_three_rows(spark):
    found = matrices.fit(stored(spark, [(1, 0, 2), (0, 1, 3), (0, 0, 1)])).collect()
    assert [r.j for r in found] == [0, 1] and [r.weight for r in found] == pytest.approx([2, 3]) and found[0].explained == pytest.approx(13 / 14)


def test_fit_takes_the_smallest_of_equal_weights(spark):
    draw = np.random.default_rng(1)
    matrix = draw.normal(size=(300, 6))
    matrix[:, 2], matrix[:, 4] = matrix[:, 1], 0  # a repeated column and one of zeros
    others = np.delete(matrix, 3, axis=1)
    want = np.linalg.pinv(others) @ matrix[:, 3]
    found = matrices.fit(stored(spark, matrix.tolist()).repartition(7), target=3).collect()
    assert [r.j for r in found] == [0, 1, 2, 4, 5] and [r.weight for r in found] == pytest.approx(want.tolist(), abs=1e-12)
    nothing = matrices.fit(stored(spark, [(1, 0), (2, 0)])).collect()
    assert (nothing[0].weight, nothing[0].explained) == (0, None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_sales_hide_shoppers(spark, data_root, scratch, scale):
    root, secret = os.path.join(data_root, scale), b"made up for this test"
    got = sharing.shared_sales_export(spark, root, f"{scratch}/out", secret)
    lines = landing.clean_purchases(read_table(spark, root, "purchases")).collect()
    keys = {row.client_id: hmac.new(secret, row.client_id.encode(), hashlib.sha256).hexdigest() for row in lines}
    rows = got.collect()
    assert Counter((r.shopper_key, r.order_date, r.product_id, r.quantity, r.total) for r in rows) == Counter(
        (keys[r.client_id], r.timestamp.date(), r.product_id, r.quantity, r.total) for r in lines)
    shared = defaultdict(set)
    for row in rows:
        shared[row.country, row.gender].add(row.shopper_key)
    assert all(len(found) >= 10 for pair, found in shared.items() if pair != (None, None)) and len(shared) > 1
    again = sharing.shared_sales_export(spark, root, f"{scratch}/out", secret[::-1])
    assert again.count() == len(rows) and not {r.shopper_key for r in again.collect()} & set(keys.values())
