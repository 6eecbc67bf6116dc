"""Visits of shoppers, kept current while sales lines arrive in any order.

A visit is a run of a shopper's lines with at most ``gap`` between neighbours. A line that
arrives late may join two visits, so none is ever final. Each micro-batch reads only the
stored visits of its shoppers that lie near its times, merges its own lines with them,
and writes the visits that changed. A visit that was joined into an earlier one is
written once more without lines, which removes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import workspace
from tillroll.functions import money
from tillroll.streaming import jobs

KEYS = ["client_id", "started_at"]
GAP = dt.timedelta(hours=6)
SPEND = "decimal(28,2)"


def joined(pieces: DataFrame, gap: dt.timedelta, *within: str) -> DataFrame:
    """Pieces of visits joined where at most ``gap`` lies between them, per shopper and ``within`` further columns."""
    by = Window.partitionBy("client_id", *within).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(by.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("started_at") - F.unix_micros(reached) > gap // dt.timedelta(microseconds=1), F.lit(True))
    numbered = pieces.withColumn("_new", apart.cast("int")).withColumn("_visit", F.sum("_new").over(by.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("client_id", *within, "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.sum("spend").cast(SPEND).alias("spend"), F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
        F.flatten(F.collect_list("stored")).alias("stored"), F.bool_or("arrived").alias("arrived")).drop("_visit")


def daily_visits(lines: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Visits within each day of some distinct sales lines; ``stored`` is empty and ``arrived`` true.

    Lines are joined per shopper and day first, so a busy shopper's lines are
    sorted by many tasks and only a few pieces of each day meet when days are joined.
    """
    known = lines.where("client_id IS NOT NULL AND timestamp IS NOT NULL")
    pieces = known.select(
        "client_id", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"), F.lit(1).cast("bigint").alias("lines"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("units"), F.coalesce(money.cents("total"), F.lit(0)).cast(SPEND).alias("spend"),
        F.array_compact(F.array("product_id")).alias("products"), F.array().cast("array<timestamp>").alias("stored"), F.lit(True).alias("arrived"),
        F.floor(F.unix_micros("timestamp") / 86_400_000_000).alias("day"))
    return joined(pieces, gap, "day").drop("day")


def maintain_visits(stream: DataFrame, table: str, checkpoint: str, gap: dt.timedelta = GAP, available_now: bool = True,
                    compact_every: int | None = 100) -> StreamingQuery:
    """Keep the visits in the change table ``table`` current; repeated lines count once, however late.

    A stopped query resumes from ``checkpoint``. A micro-batch that runs again reads the visits as
    they were before it and replaces its own output.
    """
    write = jobs.change_writer(table, KEYS, compact_every)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with workspace.temporary_tables():
            fresh = workspace.cut_lineage(daily_visits(batch, gap))
            first, last = fresh.agg(F.min("started_at") - F.lit(gap), F.max("ended_at") + F.lit(gap)).first()
            if first is None:
                return
            known = fresh
            if jobs.exists(spark, f"{table}/changes"):
                near = jobs.read_changes(spark, table, KEYS, upto=batch_id - 1).where(
                    (F.col("lines") > 0) & (F.col("ended_at") >= F.lit(first)) & (F.col("started_at") <= F.lit(last)))
                near = near.join(fresh.select("client_id").distinct(), "client_id", "left_semi")
                known = fresh.unionByName(near.withColumns({"stored": F.array("started_at"), "arrived": F.lit(False)}))
            changed = joined(known, gap).where("arrived").withColumn("_start", F.explode(F.array_union(F.array("started_at"), "stored")))
            # a start other than the visit's own is that of a visit which was joined into it
            lines = F.when(F.col("_start") == F.col("started_at"), F.col("lines")).otherwise(0)
            write(changed.withColumns({"lines": lines, "started_at": F.col("_start")}).drop("_start", "stored", "arrived"), batch_id)

    rows = stream.dropDuplicates(stream.columns)
    return jobs.run(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), available_now)


def current_visits(spark: SparkSession, table: str) -> DataFrame:
    """One row per visit, with its number of lines and different products, units and spend."""
    found = jobs.read_changes(spark, table, KEYS).where("lines > 0")
    return found.select("client_id", "started_at", "ended_at", "lines", F.size("products").cast("bigint").alias("products"), "units",
                        F.col("spend").cast("double").alias("spend"))


SHOPPER_VISITS_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchases WHERE client_id IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, "timestamp" - lag("timestamp") OVER w <= INTERVAL 6 HOUR AS follows FROM l WINDOW w AS (PARTITION BY client_id ORDER BY "timestamp")),
v AS (SELECT *, COUNT(*) FILTER (WHERE follows IS NOT TRUE) OVER (PARTITION BY client_id ORDER BY "timestamp", follows NULLS FIRST
                                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT client_id, MIN("timestamp") AS started_at, MAX("timestamp") AS ended_at, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products,
       CAST(coalesce(SUM(quantity), 0) AS BIGINT) AS units, CAST(coalesce(SUM(CAST(total AS DECIMAL(18,2))), 0) AS DOUBLE) AS spend
FROM v GROUP BY client_id, visit
"""
