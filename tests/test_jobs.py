"""File-to-file jobs: what they write, how, and that reruns behave."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from tillroll.plans import formats, landing, layouts, matrices, profiles, restocking, sales, shoppers


def test_calendar_reports_one_folder_per_report_and_period(spark, sf001, tmp_path):
    out = str(tmp_path / "cal")
    rows = sales.calendar_top10_reports(spark, sf001, out=out).collect()
    folders = {os.path.relpath(p, out) for p in glob.glob(f"{out}/report=*/period=*")}
    assert folders == {f"report={r.report}/period={r.period}" for r in rows}
    part = sorted(glob.glob(f"{out}/report=products_by_sales/period=1/*.csv"))[0]
    assert open(part).readline().strip() == "rank,entity_id,measure"
    # A rerun replaces the output instead of adding to it.
    again = sales.calendar_top10_reports(spark, sf001, out=out).count()
    assert again == len(rows)


def test_order_counts_written_without_header_in_order(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    got = sales.product_order_counts(spark, sf001, out=out).collect()
    parts = sorted(glob.glob(f"{out}/part-*"))
    lines = [line for p in parts for line in open(p).read().splitlines()]
    assert len(lines) == len(got)
    assert not lines[0].startswith("product_id")
    counts = [int(line.rsplit(",", 1)[1]) for line in lines]
    assert counts == sorted(counts, reverse=True)


def test_spending_reports_keep_row_order(spark, sf001, tmp_path):
    out = str(tmp_path / "spend")
    sales.spending_reports(spark, sf001, out=out).collect()
    for name in ("hourly_spending", "discount_list", "client_volume_histogram"):
        assert len(glob.glob(f"{out}/{name}/part-*.csv")) == 1
    hourly = open(glob.glob(f"{out}/hourly_spending/part-*.csv")[0]).read().splitlines()
    assert hourly[0] == "hour,average_spending,min_spending,max_spending"
    means = [float(line.split(",")[1]) for line in hourly[1:] if line.split(",")[1]]
    assert means == sorted(means)


def test_weekly_reports_are_single_gzip_files(spark, sf001, tmp_path):
    out = str(tmp_path / "weekly")
    restocking.weekly_category_reports(spark, sf001, out=out).collect()
    for name in ("top_5_most", "top_5_least", "categories"):
        parts = glob.glob(f"{out}/{name}/part-*.csv.gz")
        assert len(parts) == 1
        first = gzip.open(parts[0], "rt").readline()
        assert not first.startswith("year") and not first.startswith("category")


def test_client_stock_reports_write_both(spark, sf001, tmp_path):
    out = str(tmp_path / "cs")
    shoppers.client_stock_reports(spark, sf001, out=out).collect()
    best = open(glob.glob(f"{out}/best_clients/part-*.csv")[0]).readline().strip()
    assert best.startswith("client_id,total_transactions,total_products,total_amount")
    assert glob.glob(f"{out}/stock_health/part-*.csv")


def test_matrix_text_output_refuses_existing_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "m")
    cells = matrices.matrix_text_product(spark, sf001, out=out).count()
    lines = [line for p in glob.glob(f"{out}/part-*") for line in open(p).read().splitlines()]
    assert len(lines) == cells and all(line.startswith("MatrixEntry(") for line in lines)
    with pytest.raises(Exception):
        matrices.matrix_text_product(spark, sf001, out=out)


def test_matrix_sink_lines(spark, sf001, tmp_path):
    got = matrices.matrix_text_sink(spark, sf001, out=str(tmp_path / "s")).collect()
    assert got and all(r.line.startswith("MatrixEntry(") and r.line.endswith(")") for r in got)


def test_jsonl_roundtrip_is_gzip_and_exact(spark, sf001, tmp_path):
    out = str(tmp_path / "j")
    back = landing.restocks_jsonl_roundtrip(spark, sf001, out=out)
    assert glob.glob(f"{out}/part-*.json.gz")
    src = landing.read_table(spark, sf001, "restocks")
    src = src.withColumn("quantity", src["quantity"].cast("bigint"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_ingest_is_idempotent_and_partitioned(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    first = landing.purchases_ingest(spark, sf001, out=out)
    n = first.count()
    assert glob.glob(f"{out}/table/order_month=*")
    refused = spark.read.json(f"{out}/quarantine").count()
    assert n + refused == landing.read_table(spark, sf001, "purchases").count()
    again = landing.clean_purchases(first)
    assert again.count() == n and again.exceptAll(first).count() == 0


def test_layout_report_sums(spark, sf001, tmp_path):
    got = layouts.partition_layout_report(spark, sf001, out=str(tmp_path / "l")).collect()
    total = landing.read_table(spark, sf001, "restocks").count()
    per_layout = {}
    for r in got:
        per_layout.setdefault(r.layout, []).append(r.row_count)
    assert set(per_layout) == set(layouts.LAYOUTS)
    assert all(sum(v) == total for v in per_layout.values())
    assert len(per_layout["round_robin_15"]) == 15


def test_profile_job_writes_json_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "p")
    profiles.profile_image_metadata(spark, sf001, out=out)
    assert glob.glob(f"{out}/part-*.json")


def test_nested_profiles_round_trip_exactly(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_root, "sf0.01")
    back = formats.json_nested_roundtrip(spark, root, out=str(tmp_path / "n"))
    src = profiles.profiles(spark, root)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_glob_scan_reads_only_matching_folders(spark, sf001, tmp_path):
    out = str(tmp_path / "g")
    got = formats.jsonl_glob_scan(spark, sf001, pattern="order_month=2017-0[1-3]*", out=out)
    months = {r.m for r in got.selectExpr("month(timestamp) AS m").distinct().collect()}
    assert months <= {1, 2, 3}
    assert glob.glob(f"{out}/order_month=2018-*")


def test_matrix_sink_lines_read_back_to_cells(spark, sf001, tmp_path):
    from tillroll.operators import matrix as mx

    lines = matrices.matrix_text_sink(spark, sf001, name="b", out=str(tmp_path / "b")).collect()
    parsed = {}
    for r in lines:
        i, j, v = r.line[len("MatrixEntry("):-1].split(",")
        parsed[(int(i), int(j))] = float(v)
    cells = mx.non_zero(matrices.stored(spark, sf001, "b")).collect()
    assert parsed == {(c.i, c.j): c.value for c in cells}


def test_landing_from_json_lines_equals_landing_from_the_table(spark, sf001, tmp_path):
    from tillroll.sources import sinks

    src = landing.read_table(spark, sf001, "purchases")
    sinks.write_jsonl(src, str(tmp_path / "landing"), compression="gzip")
    landed = landing.land_purchases_jsonl(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    want = landing.clean_purchases(src)
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0


def test_matrix_from_plain_text_lines(spark, tmp_path):
    from tillroll.operators import matrix as mx

    path = tmp_path / "m.txt"
    # Made-up matrix lines: row 1 appears twice and its cells add up.
    path.write_text("0,1,2\n1,3,4\n1,1,0\n")
    m = matrices.matrix_from_text(spark, str(path))
    assert m.shape == (2, 2)
    square = {(r.i, r.j): r.value for r in mx.multiply(m, m).cells.collect()}
    assert square == {(0, 0): 9.0, (0, 1): 10.0, (1, 0): 20.0, (1, 1): 24.0}


@pytest.mark.parametrize("kind,n", [("month", 7), ("weekday", 3)])
def test_period_report_parameters(spark, sf001, kind, n):
    from tests import oracle

    got = sales.sql_period_report(spark, sf001, kind=kind, n=n)
    entity = "client_id" if kind == "month" else "product_id"
    field = "month(timezone('UTC', \"timestamp\"))" if kind == "month" else \
        "dayofweek(timezone('UTC', \"timestamp\")) + 1"
    sql = (f"SELECT {entity} AS entity_id, CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS gross_sales, "
           f"COUNT(id) AS orders_count FROM purchases WHERE {field} = {n} GROUP BY 1")
    oracle.assert_same_rows(got, oracle.duck(sf001), sql)
    with pytest.raises(ValueError):
        sales.sql_period_report(spark, sf001, kind="month", n=13)


def test_stored_shapes_count_non_zero_values(spark, sf001):
    from tests import oracle

    shapes = matrices.stored_shapes(spark, sf001, ["a", "b", "c", "zz"])
    con = oracle.duck(sf001)
    for name in ("a", "b", "c"):
        rows, cols, nnz = shapes[name]
        want = con.execute(
            f"SELECT MAX(i) + 1, MAX(j) + 1, COUNT(*) FILTER (WHERE value <> 0) "
            f"FROM ({matrices.MATRIX_TEXT_SCAN_SQL}) WHERE matrix = '{name}'").fetchone()
        assert (rows, cols, nnz) == tuple(want)
    assert shapes["zz"] == (0, 0, 0)
