"""Exchange formats of the shop: JSON lines and CSV, written and read back.

Sales and restocks arrive as (gzipped) JSON lines and reports leave as CSV.
Each job here writes a stored table in one of those layouts with the library's
writers and reads it back with its readers, returning the rows as read. The
rows must equal the source rows, which makes every job a check of the
format's round trip as well as a conversion a data team runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.plans.restocking import WEEKLY_TOP5_TOTALS_SQL, weekly_top5_totals
from tillroll.plans.sales import order_calendar
from tillroll.sources import schemas, sinks
from tillroll.sources.tables import conform, read_csv, read_jsonl, read_table

PURCHASE_TIMES = ("timestamp", "received_at")


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or workspace.output_dir(spark, job)


def land_jsonl(df: DataFrame, path: str, by_month: bool = False) -> None:
    """Write rows as gzip JSON lines, optionally one folder per UTC order month."""
    if by_month:
        dated = df.withColumn("order_month", cal.month_start(df.sparkSession, "timestamp"))
        dated.hint("rebalance", "order_month").write.mode("overwrite") \
            .option("compression", "gzip").option("timestampFormat", sinks.TEXT_TIME_FORMAT) \
            .partitionBy("order_month").json(path)
    else:
        sinks.write_jsonl(df, path, compression="gzip")


def jsonl_typed_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales lines landed as gzip JSON lines, scanned with the declared column types.

    A field of the wrong type would read as null; the stored rows come back
    unchanged.
    """
    path = _out(spark, "jsonl_typed_scan", out)
    land_jsonl(read_table(spark, root, "purchases"), path)
    return read_jsonl(spark, path, schemas.PURCHASES)


def jsonl_inferred_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales lines landed as gzip JSON lines, scanned with inferred types.

    Inference reads times as text and whole numbers as bigint; times are
    turned back into timestamps (text that is not a time becomes null) and
    columns are put back in the declared order.
    """
    path = _out(spark, "jsonl_inferred_scan", out)
    land_jsonl(read_table(spark, root, "purchases"), path)
    inferred = read_jsonl(spark, path)
    restored = inferred.select(*[
        (F.try_to_timestamp(F.col(c)) if c in PURCHASE_TIMES else F.col(c)).alias(c)
        for c in inferred.columns])
    return conform(restored, schemas.PURCHASES.replace("quantity int", "quantity bigint"))


def jsonl_glob_scan(spark: SparkSession, root: str, pattern: str = "order_month=2018-*",
                    out: str | None = None) -> DataFrame:
    """Sales lines landed in monthly folders, scanning only the folders matching ``pattern``.

    The default pattern selects the months of 2018; files outside it are not
    listed or read.
    """
    path = _out(spark, "jsonl_glob_scan", out)
    land_jsonl(read_table(spark, root, "purchases"), path, by_month=True)
    return read_jsonl(spark, f"{path}/{pattern}", schemas.PURCHASES)


JSONL_TYPED_SCAN_SQL = "SELECT * FROM purchases"
JSONL_INFERRED_SCAN_SQL = """
SELECT id, client_id, "timestamp", product_id, CAST(quantity AS BIGINT) AS quantity, total, received_at
FROM purchases
"""
JSONL_GLOB_SCAN_SQL = """
SELECT * FROM purchases WHERE year(timezone('UTC', "timestamp")) = 2018
"""


def csv_header_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sales lines written as CSV with a header and read back with declared types."""
    path = _out(spark, "csv_header_roundtrip", out)
    sinks.write_csv(read_table(spark, root, "purchases"), path, header=True)
    return read_csv(spark, path, schemas.PURCHASES, header=True)


def csv_plain_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Restocks written as CSV without a header and read back with declared types."""
    path = _out(spark, "csv_plain_roundtrip", out)
    sinks.write_csv(read_table(spark, root, "restocks"), path, header=False)
    return read_csv(spark, path, schemas.RESTOCKS, header=False)


def csv_gzip_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weekly top-five totals written as one gzip CSV file and read back.

    One file suits this report: it has one row per week and category, however
    many restocks there are.
    """
    path = _out(spark, "csv_gzip_roundtrip", out)
    sinks.write_csv(weekly_top5_totals(spark, root), path, header=False, single_file=True, compression="gzip")
    return read_csv(spark, path, "year int, week_num int, prod_cat string, total_qty_top5 bigint, "
                                 "total_spent_top5 double", header=False)


def csv_per_period_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order-calendar rows written as CSV folders, one per weekday, and read back."""
    path = _out(spark, "csv_per_period_roundtrip", out)
    rows = order_calendar(read_table(spark, root, "purchases"))
    sinks.write_csv(rows.hint("rebalance", "day_of_week"), path, header=True, partition_by=["day_of_week"])
    back = read_csv(spark, path, "month int, client_id string, product_id string, total double, day_of_week int")
    return back.select("day_of_week", "month", "client_id", "product_id", "total")


CSV_HEADER_ROUNDTRIP_SQL = "SELECT * FROM purchases"
CSV_PLAIN_ROUNDTRIP_SQL = "SELECT * FROM restocks"
CSV_GZIP_ROUNDTRIP_SQL = WEEKLY_TOP5_TOTALS_SQL
CSV_PER_PERIOD_ROUNDTRIP_SQL = """
SELECT CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS day_of_week,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month, client_id, product_id, total
FROM purchases
"""


def json_nested_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nested profiles written as JSON lines and read back with the declared nested schema."""
    path = _out(spark, "json_nested_roundtrip", out)
    sinks.write_jsonl(read_table(spark, root, "profiles"), path)
    return read_jsonl(spark, path, schemas.PROFILES)
