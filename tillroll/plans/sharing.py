"""Sales lines for outside analysts, with nothing in them that identifies a shopper.

Shopper ids become keyed hashes (HMAC-SHA-256): whoever lacks the secret can neither
compute the key of an id nor test guesses. Country and gender stay only where
enough shoppers share both.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.plans import landing, shoppers
from tillroll.sources import sinks
from tillroll.sources.tables import read_csv, read_table

SHARED = "shopper_key string, country string, gender string, order_date date, product_id string, quantity int, total double"
BLOCK_BYTES = 64


def keyed_hash(column: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text column as 64 hexadecimal digits."""
    key = secret.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))), 256)


def shared_sales(orders: DataFrame, registrations: DataFrame, secret: bytes, min_shoppers: int = 10) -> DataFrame:
    """Distinct valid sales lines with hashed shoppers.

    Where fewer than ``min_shoppers`` of the shoppers share a country and gender, both are null. They
    are also null for shoppers who never registered.
    """
    if not 16 <= len(secret) <= BLOCK_BYTES:
        raise ValueError(f"the secret needs 16 to {BLOCK_BYTES} bytes")
    lines = landing.clean_purchases(orders)
    trimmed = F.regexp_replace("country", r"(?U)^\s+|\s+\z", "")
    current = shoppers.current_registrations(registrations).select(F.col("id").alias("client_id"), trimmed.alias("country"), "gender")
    buyers = lines.select("client_id").distinct().join(current, "client_id", "left")
    groups = buyers.groupBy(F.col("country").alias("c"), F.col("gender").alias("g")).agg(F.count("*").alias("shoppers")).where(F.col("shoppers") >= min_shoppers)
    known = buyers.join(groups, F.col("country").eqNullSafe(F.col("c")) & F.col("gender").eqNullSafe(F.col("g"))).select("client_id", "country", "gender")
    return lines.join(known, "client_id", "left").select(
        keyed_hash("client_id", secret).alias("shopper_key"), "country", "gender", cal.utc_date(orders.sparkSession, "timestamp").alias("order_date"),
        "product_id", "quantity", "total")


def shared_sales_export(spark: SparkSession, root: str, out: str | None = None, secret: bytes | None = None, min_shoppers: int = 10) -> DataFrame:
    """Write the shared sales lines as CSV with header, replacing earlier output, and return the rows written.

    Exports with the same ``secret`` use the same keys. Without one a new secret is drawn and forgotten.
    """
    out = out or workspace.output_dir(spark, "shared_sales_export")
    rows = shared_sales(read_table(spark, root, "purchases"), read_table(spark, root, "shoppers"), secret or secrets.token_bytes(32), min_shoppers)
    sinks.write_csv(rows, out)
    return read_csv(spark, out, SHARED)
