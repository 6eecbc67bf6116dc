"""Streaming jobs over a landing folder filled in two waves, with a restart between."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tillroll.plans import landing, sales
from tillroll.sources import schemas
from tillroll.streaming import jobs

UTC = dt.timezone.utc


def lines(spark, rows):
    return spark.createDataFrame(rows, schemas.PURCHASES)


def wave_rows():
    # Made-up sales lines: a replay arriving a day later, an invalid line and a late line.
    t = dt.datetime(2018, 7, 2, 10, tzinfo=UTC)
    first = [
        ("a", "c1", t, "p1", 2, 3.0, t),
        ("b", "c2", t, "p2", 1, 4.5, t),
        ("x", None, t, "p1", 1, 1.0, t),
    ]
    later = t + dt.timedelta(days=1)
    second = [
        ("a", "c1", t, "p1", 2, 3.0, t),
        ("d", "c1", t - dt.timedelta(days=20), "p1", 3, 9.99, later),
        ("e", "c3", later, None, 1, 1.0, later),
    ]
    return first, second


def counts(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("horizon", [None, "3 days"])
def test_ingest_survives_restart_without_doubles(spark, tmp_path, horizon):
    first, second = wave_rows()
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    lines(spark, first).coalesce(1).write.mode("append").parquet(source)
    jobs.ingest_purchases(spark, source, f"{work}/table", f"{work}/q", f"{work}/ck", replay_horizon=horizon)
    lines(spark, second).coalesce(1).write.mode("append").parquet(source)
    jobs.ingest_purchases(spark, source, f"{work}/table", f"{work}/q", f"{work}/ck", replay_horizon=horizon)
    got = spark.read.parquet(f"{work}/table")
    want = landing.clean_purchases(lines(spark, first + second))
    assert counts(got.collect()) == counts(want.collect())
    assert spark.read.json(f"{work}/q").count() == 2


def test_running_counts_match_batch(spark, tmp_path):
    first, second = wave_rows()
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for wave in (first, second):
        lines(spark, wave).coalesce(1).write.mode("append").parquet(source)
        stream = jobs.stream_of(spark, source, "purchases")
        jobs.upsert_changes(jobs.product_order_counts_changes(stream), f"{work}/t", f"{work}/ck",
                            keys=["product_id"], compact_every=1)
    got = jobs.read_changes(spark, f"{work}/t", ["product_id"])
    want = sales.order_counts_per_product(lines(spark, first + second))
    assert counts(got.collect()) == counts(want.collect())


def test_hourly_stream_matches_batch(spark, tmp_path):
    first, second = wave_rows()
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for wave in (first, second):
        lines(spark, wave).coalesce(1).write.mode("append").parquet(source)
        stream = jobs.stream_of(spark, source, "purchases")
        jobs.upsert_changes(jobs.hourly_spending_changes(stream), f"{work}/t", f"{work}/ck")
    got = jobs.hourly_spending_current(jobs.read_changes(spark, f"{work}/t", ["hour"]))
    want = sales.hourly_spending_stats(lines(spark, first + second))
    assert counts(got.collect()) == counts(want.collect())


def test_watermark_drops_rows_later_than_the_allowance(spark, tmp_path):
    t = dt.datetime(2018, 7, 2, 10, tzinfo=UTC)
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    on_time = [(f"o{n}", "c", t + dt.timedelta(hours=n), "p", 1, 1.0, t + dt.timedelta(hours=n)) for n in range(6)]
    too_late = [("late", "c", t, "p", 1, 100.0, t + dt.timedelta(hours=6))]
    for wave in (on_time, too_late, [("z", "c", t + dt.timedelta(hours=12), "p", 1, 1.0, t)]):
        lines(spark, wave).coalesce(1).write.mode("append").parquet(source)
        stream = jobs.stream_of(spark, source, "purchases")
        jobs.write_windows(jobs.windowed_sales(stream, "1 hour", "2 hours"), f"{work}/t", f"{work}/ck")
    windows = {r.window_start.replace(tzinfo=None): (r.lines, r.sales) for r in spark.read.parquet(f"{work}/t").collect()}
    start = t.replace(tzinfo=None)
    assert windows[start] == (1, 1.0)


def test_compaction_keeps_the_current_rows(spark, tmp_path):
    first, second = wave_rows()
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for wave in (first, second, first):
        lines(spark, wave).coalesce(1).write.mode("append").parquet(source)
        stream = jobs.stream_of(spark, source, "purchases")
        jobs.upsert_changes(jobs.product_order_counts_changes(stream), f"{work}/t", f"{work}/ck",
                            keys=["product_id"], compact_every=2)
    got = jobs.read_changes(spark, f"{work}/t", ["product_id"])
    want = sales.order_counts_per_product(lines(spark, first + second + first))
    assert counts(got.collect()) == counts(want.collect())
    import os
    assert os.path.isdir(f"{work}/t/snapshots/upto=2")
    jobs.compact_changes(spark, f"{work}/t", ["product_id"])
    assert counts(jobs.read_changes(spark, f"{work}/t", ["product_id"]).collect()) == counts(want.collect())
