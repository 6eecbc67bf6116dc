"""Readers keep declared types: mistyped fields become null, nothing fails."""

from __future__ import annotations

import pytest

from tillroll.sources import schemas
from tillroll.sources.tables import conform, read_jsonl


def test_jsonl_with_declared_schema_nulls_mistyped_fields(spark, tmp_path):
    path = tmp_path / "lines.json"
    # Made-up landing lines: one good, one with a text quantity, one that is not JSON.
    path.write_text(
        '{"id":"a","client_id":"c","timestamp":"2018-07-01T10:00:00Z","product_id":"p","quantity":2,"total":3.5,'
        '"received_at":"2018-07-01T10:05:00Z"}\n'
        '{"id":"b","client_id":"c","timestamp":"2018-07-01T10:00:00Z","product_id":"p","quantity":"two",'
        '"total":1.0,"received_at":"2018-07-01T10:05:00Z"}\n'
        "not json at all\n"
    )
    rows = read_jsonl(spark, str(path), schemas.PURCHASES).collect()
    assert len(rows) == 3
    good = [r for r in rows if r.id == "a"][0]
    assert good.quantity == 2 and good.total == 3.5
    assert all(r.quantity is None for r in rows if r.id != "a")
    assert any(all(v is None for v in r) for r in rows)


def test_conform_casts_and_fills(spark):
    df = spark.createDataFrame([("a", "7", "x")], "id string, quantity string, extra string")
    out = conform(df, "id string, quantity int, total double")
    assert out.columns == ["id", "quantity", "total"]
    assert [tuple(r) for r in out.collect()] == [("a", 7, None)]
    bad = spark.createDataFrame([("a", "seven")], "id string, quantity string")
    assert conform(bad, "id string, quantity int").collect()[0].quantity is None


@pytest.mark.parametrize("header", [True, False])
def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, scratch, header):
    from tillroll.sources import sinks, tables

    ids = ["a\nb", 'q"x,\\', "", None, '\\"', "c\r\nd", " padded ", '"']
    rows = spark.createDataFrame([(text, n) for n, text in enumerate(ids)], "id string, n int")
    sinks.write_csv(rows, f"{scratch}/rows", header=header)
    got = {r.n: r.id for r in tables.read_csv(spark, f"{scratch}/rows", "id string, n int", header=header).collect()}
    assert got == dict(enumerate(ids))


def test_each_run_of_a_job_keeps_its_own_output(spark, sf0001):
    from tillroll.plans import sales

    first, second = sales.product_order_counts(spark, sf0001), sales.product_order_counts(spark, sf0001)
    assert first.collect() == second.collect()


def test_released_tables_leave_the_shared_folder(spark):
    import os

    from tillroll import workspace

    table = workspace.cut_lineage(spark.range(3))
    path = table.inputFiles()[0].removeprefix("file:").replace("///", "/")
    assert os.path.exists(path)
    workspace.release(table)
    assert not os.path.exists(path)
