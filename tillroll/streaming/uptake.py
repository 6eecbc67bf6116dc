"""What sold after each restock, kept current while restocks and sales arrive.

Each micro-batch adds the units it brings, per product and instant, to a table of its own
folders. It then computes anew only the restocks whose window holds something that
has just arrived, from the stored instants around them. Rows that arrive
too long after their time go to a side table and count nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import workspace
from tillroll.plans import stock
from tillroll.streaming import jobs

KEYS = ["product_id", "restocked_at"]


def _days(column: str, days: int):
    return F.timestamp_add("DAY", F.lit(days), F.col(column))


def maintain_uptake(restocks: DataFrame, purchases: DataFrame, table: str, checkpoint: str, allowance_days: int = 31, window_days: int = 30,
                    available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Keep, per product and restock time, the units sold in the following ``window_days`` current.

    Writes the change table ``table``, the counted instants ``table/instants`` and the rows received
    more than ``allowance_days`` after their time in ``table/late``. Repeated rows count once.
    A stopped query resumes from ``checkpoint``; a micro-batch that runs again replaces its own output.
    """
    write = jobs.change_writer(table, KEYS, compact_every)
    both = restocks.withColumn("kind", F.lit("restock")).unionByName(purchases.withColumn("kind", F.lit("sale")), allowMissingColumns=True)
    rows = both.dropDuplicates(both.columns).where("product_id IS NOT NULL AND timestamp IS NOT NULL AND quantity IS NOT NULL")

    def units(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("quantity").cast("bigint"))).alias(kind)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with workspace.temporary_tables():
            late = F.col("received_at") > _days("timestamp", allowance_days)
            # only late rows are needed whole
            arrived = workspace.cut_lineage(batch.select("kind", "product_id", "timestamp", "quantity", late.alias("is_late"), F.when(late, F.struct("*")).alias("late")))
            arrived.where("is_late").select("late.*").write.mode("overwrite").parquet(f"{table}/late/batch_id={batch_id}")
            arrived.where("NOT is_late").groupBy("product_id", "timestamp").agg(units("restock"), units("sale")).write.mode("overwrite").parquet(
                f"{table}/instants/batch_id={batch_id}")
            instants = spark.read.parquet(f"{table}/instants").where(F.col("batch_id") <= batch_id)
            arrived = instants.where(F.col("batch_id") == batch_id)
            spans = arrived.groupBy("product_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            first, last = spans.agg(F.min(_days("first", -window_days)), F.max(_days("last", window_days))).first()
            if first is None:
                return
            near = instants.where(F.col("timestamp").between(F.lit(first), F.lit(last))).join(spans, "product_id").where(
                F.col("timestamp").between(_days("first", -window_days), _days("last", window_days)))
            near = workspace.cut_lineage(near.groupBy("product_id", "timestamp").agg(
                F.sum("restock").alias("restock"), F.sum("sale").alias("sale"), (F.col("timestamp") <= F.first("last")).alias("touched")))
            restocked, sold = (near.where(F.col(kind).isNotNull() & wanted).select("product_id", "timestamp", F.col(kind).alias("units"))
                               for kind, wanted in (("restock", F.col("touched")), ("sale", F.lit(True))))
            write(stock.uptake(restocked, sold, window_days), batch_id)

    return jobs.run(rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), available_now)


def current_uptake(spark: SparkSession, table: str) -> DataFrame:
    """One row per product and restock time."""
    return jobs.read_changes(spark, table, KEYS).select(*KEYS, "units_stocked", "units_sold", "first_sale_at")
