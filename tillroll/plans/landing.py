"""Landing jobs: validate raw sales and restocks, drop replayed copies, quarantine the rest.

A row is valid when its keys, time, units and amount are present, units are
positive and the amount is not negative. Valid rows are kept once however
often they were replayed; refused rows go to a quarantine folder with the
first rule they break, and each extra copy of a valid row with ``replay``.

Rows are grouped once by all their columns: that yields the distinct rows and
the replay counts together, and the job stores the grouped rows once so the
table and the quarantine are written from one evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.operators.ranking import asc, desc
from tillroll.plans import restocking, shoppers
from tillroll.sources import schemas, sinks
from tillroll.sources.tables import conform, read_csv, read_jsonl, read_landed, read_table


def purchase_rules() -> list[tuple[str, Column]]:
    """Landing rules of sales lines, in the order they are checked."""
    return [
        ("missing_id", F.col("id").isNull()),
        ("missing_client", F.col("client_id").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("missing_timestamp", F.col("timestamp").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("bad_total", F.col("total").isNull() | (F.col("total") < 0)),
    ]


def restock_rules() -> list[tuple[str, Column]]:
    """Landing rules of restocking orders, in the order they are checked."""
    return [
        ("missing_id", F.col("id").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("missing_timestamp", F.col("timestamp").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("bad_total", F.col("total").isNull() | (F.col("total") < 0)),
    ]


def first_broken_rule(rules) -> Column:
    """Name of the first rule a row breaks, or null for a valid row."""
    expr = None
    for name, broken in rules:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def _grouped(rows: DataFrame, rules) -> DataFrame:
    """Distinct rows with their number of copies and their first broken rule."""
    cols = rows.columns
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "reason", first_broken_rule(rules))


def _accepted(grouped: DataFrame, cols: list[str]) -> DataFrame:
    return grouped.where(F.col("reason").isNull()).select(*cols)


# Copies of one row are re-emitted in chunks of this many rows, one task each.
COPY_CHUNK = 100_000


def _refused(grouped: DataFrame, cols: list[str]) -> DataFrame:
    """Invalid rows once per copy; valid rows once per extra copy, as replays.

    A row replayed millions of times is not expanded by one task: its count
    is cut into chunks, the chunk rows are spread over tasks, and each task
    emits the copies of its chunks.
    """
    copies = F.when(F.col("reason").isNull(), F.col("_copies") - 1).otherwise(F.col("_copies"))
    reason = F.coalesce(F.col("reason"), F.lit("replay"))
    kept = grouped.where(copies > 0).select(*cols, reason.alias("reason"), copies.alias("_n"))
    last_chunk = ((F.col("_n") - 1) / F.lit(COPY_CHUNK)).cast("long")
    chunks = kept.select(*cols, "reason", "_n", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_c"))
    sized = chunks.select(*cols, "reason", F.least(
        F.lit(COPY_CHUNK).cast("long"), F.col("_n") - F.col("_c") * F.lit(COPY_CHUNK)).alias("_m"))
    # A numbered round-robin shuffle: adaptive execution would merge the tiny
    # chunk rows by bytes, ignoring how many rows each one emits.
    spread = sized.repartition(int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.select(*cols, "reason", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_m"))).alias("_k")) \
        .drop("_k")


def clean_purchases(rows: DataFrame) -> DataFrame:
    """Distinct valid sales lines."""
    return _accepted(_grouped(rows, purchase_rules()), rows.columns)


def refused_purchases(rows: DataFrame) -> DataFrame:
    """Sales lines refused by the landing rules, with the first rule broken."""
    return _refused(_grouped(rows, purchase_rules()), rows.columns)


def purchases_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return refused_purchases(read_table(spark, root, "purchases"))


PURCHASES_QUARANTINE_SQL = """
WITH r AS (
  SELECT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN client_id IS NULL THEN 'missing_client'
    WHEN product_id IS NULL THEN 'missing_product' WHEN "timestamp" IS NULL THEN 'missing_timestamp'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' WHEN total IS NULL OR total < 0 THEN 'bad_total'
    END AS reason FROM purchases),
g AS (SELECT id, client_id, "timestamp", product_id, quantity, total, received_at, reason, COUNT(*) AS c
      FROM r GROUP BY ALL)
SELECT id, client_id, "timestamp", product_id, quantity, total, received_at, coalesce(reason, 'replay') AS reason
FROM g, range(CASE WHEN reason IS NULL THEN c - 1 ELSE c END)
"""


def land(spark: SparkSession, rows: DataFrame, rules, table: str, quarantine: str,
         partition_by_month: bool) -> DataFrame:
    """Write distinct valid rows to ``table`` and refused rows to ``quarantine``.

    Both are replaced on every run, so a rerun over the same landing files
    leaves them unchanged. Returns the landed rows read back from ``table``.
    """
    cols = rows.columns
    grouped = workspace.cut_lineage(_grouped(rows, rules))
    accepted = _accepted(grouped, cols)
    if partition_by_month:
        dated = accepted.withColumn("order_month", cal.month_start(spark, "timestamp"))
        sinks.write_parquet(dated.hint("rebalance", "order_month"), table, partition_by=["order_month"])
    else:
        sinks.write_parquet(accepted, table)
    sinks.write_jsonl(_refused(grouped, cols), quarantine)
    workspace.release(grouped)
    return spark.read.parquet(table).select(*cols)


def purchases_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land sales lines: ``out/table`` partitioned by UTC order month, ``out/quarantine``."""
    out = out or workspace.output_dir(spark, "purchases_ingest")
    rows = read_table(spark, root, "purchases")
    return land(spark, rows, purchase_rules(), f"{out}/table", f"{out}/quarantine", True)


def land_purchases_jsonl(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Land sales lines from JSON-lines files read with the declared types."""
    rows = read_jsonl(spark, path, schemas.PURCHASES)
    return land(spark, rows, purchase_rules(), f"{out}/table", f"{out}/quarantine", True)


PURCHASES_INGEST_SQL = """
SELECT DISTINCT * FROM purchases
WHERE id IS NOT NULL AND client_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND quantity > 0 AND total >= 0
"""


def restocks_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land restocking orders: ``out/table`` and ``out/quarantine``."""
    out = out or workspace.output_dir(spark, "restocks_ingest")
    rows = read_table(spark, root, "restocks")
    return land(spark, rows, restock_rules(), f"{out}/table", f"{out}/quarantine", False)


RESTOCKS_INGEST_SQL = """
SELECT DISTINCT * FROM restocks
WHERE id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL AND quantity > 0 AND total >= 0
"""


# ---------------------------------------------------------------- JSON lines round trip

ROUNDTRIP_RESTOCKS = (
    "id string, product_id string, quantity bigint, timestamp timestamp, total double, received_at timestamp")

TIME_FORMAT = sinks.TEXT_TIME_FORMAT


def restocks_jsonl_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write restocks as gzip JSON lines, read them back with inferred types, restore times.

    The reader infers whole numbers as bigint and times as text; the text is
    turned back into timestamps, anything that is not a time becoming null.
    """
    out = out or workspace.output_dir(spark, "restocks_jsonl_roundtrip")
    stock = read_table(spark, root, "restocks")
    sinks.write_jsonl(stock, out, compression="gzip")
    inferred = read_jsonl(spark, out)
    restored = inferred.select(*[
        (F.try_to_timestamp(F.col(c)) if c in ("timestamp", "received_at") else F.col(c)).alias(c)
        for c in inferred.columns])
    # A column that is null on every row is absent from the inferred schema.
    return conform(restored, ROUNDTRIP_RESTOCKS)


RESTOCKS_JSONL_ROUNDTRIP_SQL = """
SELECT id, product_id, CAST(quantity AS BIGINT) AS quantity, "timestamp", total, received_at FROM restocks
"""


# ---------------------------------------------------------------- reports over landed files

def landed_reports(spark: SparkSession, landed: str, out: str | None = None) -> DataFrame:
    """Best-shopper and weekly category reports straight from landed JSON lines.

    ``landed`` holds the folders ``purchases``, ``shoppers`` and ``restocks``.
    Writes ``out/best_clients`` as CSV with header and the weekly reports
    under ``out/weekly``, replacing earlier output, and returns the rows of all
    four reports in one form, read back from the files.
    """
    out = out or workspace.output_dir(spark, "landed_reports")
    orders, clients, stock = (read_landed(spark, f"{landed}/{name}", name) for name in ("purchases", "shoppers", "restocks"))
    best = shoppers.best_clients_of(orders, clients)
    sinks.write_csv(best, f"{out}/best_clients", single_file=True,
                    sort_by=[desc("total_transactions"), desc("total_amount"), asc("client_id")])
    best = read_csv(spark, f"{out}/best_clients", best.schema)
    weekly = restocking.write_weekly_reports(stock, f"{out}/weekly")
    none = F.lit(None).cast("int")
    return best.select(F.lit("best_clients").alias("report"), none.alias("year"), none.alias("week"), F.col("client_id").alias("entity_id"),
                       F.col("total_products").alias("units"), F.col("total_amount").alias("spend")).unionByName(
        weekly.select("report", "year", "week", F.col("category").alias("entity_id"), F.col("total_qty").alias("units"),
                      F.col("total_spent").alias("spend")))
