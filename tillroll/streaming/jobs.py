"""Structured Streaming jobs over landing folders of sales and restock files.

Sources are folders where files land over time; each job reads them with the
declared schema, keeps its progress in a checkpoint folder, and can be stopped
and restarted at any point without losing or doubling output:

* Landing appends to a Parquet file sink, whose commit log makes each micro-
  batch visible exactly once. Replayed rows are dropped by streaming
  deduplication over all columns, so copies that arrive far apart still count
  once; the state holds one entry per distinct valid row.
* Running aggregates run in update mode. Each micro-batch's changed groups are
  written to their own ``changes/batch_id=N`` folder of a change table,
  overwriting that folder, so a replayed batch replaces its own output. Every
  ``compact_every`` batches the current rows are written as a snapshot
  ``snapshots/upto=N``. ``read_changes`` takes the latest snapshot plus the
  change folders after it (pruned by folder), keeping the latest version of
  every key, so reads stay bounded however long the stream runs.
* Event-time windows use a watermark in append mode: a window is written once
  when the watermark passes its end, and rows later than that are dropped.

``run`` starts a query with an ``availableNow`` trigger (process what has
landed, then stop) or a processing-time trigger for a long-running job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions import calendar as cal
from tillroll.functions import money
from tillroll.plans.landing import first_broken_rule, purchase_rules
from tillroll.plans.restocking import order_category
from tillroll.sources import schemas


def landing_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files landing in ``path``, oldest first, read with ``schema``.

    Only the declared columns are returned, even when files land in
    ``key=value`` subfolders (whose keys the file source would add).
    """
    declared = schemas.struct(schema)
    reader = spark.readStream.schema(declared).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path).select(*declared.fieldNames())


def run(writer, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``; with ``available_now`` wait until it stops."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval or "1 minute").start()


# ---------------------------------------------------------------- landing

def ingest_purchases(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True,
                     replay_horizon: str | None = None) -> list[StreamingQuery]:
    """Land valid distinct sales lines into ``table`` and invalid ones into ``quarantine``.

    Two queries share the source, each with its own checkpoint under
    ``checkpoint``. Returns the started (or finished) queries.

    By default a replayed line is dropped however late it arrives, which keeps
    one state entry per distinct line for good. When replays are known to
    arrive within ``replay_horizon`` (for example ``"2 days"``) of the first
    copy, deduplication is bounded by a watermark on ``received_at`` and state
    older than the horizon is dropped.
    """
    stream = landing_stream(spark, source, schemas.PURCHASES, files_per_batch=files_per_batch)
    cols = stream.columns
    checked = stream.withColumn("reason", first_broken_rule(purchase_rules()))
    valid = checked.where(F.col("reason").isNull()).select(*cols)
    if replay_horizon:
        valid = valid.withWatermark("received_at", replay_horizon).dropDuplicatesWithinWatermark(cols)
    else:
        valid = valid.dropDuplicates(cols)
    invalid = checked.where(F.col("reason").isNotNull())
    landed = (valid.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", f"{checkpoint}/table").outputMode("append"))
    refused = (invalid.writeStream.format("json").option("path", quarantine)
               .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"))
    return [run(landed, available_now), run(refused, available_now)]


# ---------------------------------------------------------------- change tables

def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def change_writer(table: str, keys: Sequence[str], compact_every: int | None) -> Callable[[DataFrame, int], None]:
    """Writes the rows that a micro-batch changed as its own folder, and now and then a snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/changes/batch_id={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_changes(batch.sparkSession, table, keys, upto=batch_id)
    return write


def upsert_changes(aggregated: DataFrame, table: str, checkpoint: str, keys: Sequence[str] | None = None,
                   available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Write the changed groups of every micro-batch into the change table ``table``.

    ``keys`` are the grouping columns; with them, a snapshot of the current
    rows is written every ``compact_every`` batches.
    """
    every = compact_every if keys else None
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(change_writer(table, list(keys or []), every))
              .option("checkpointLocation", checkpoint))
    return run(writer, available_now)


def _latest(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != order]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _rows(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """Rows that decide the state after batch ``upto`` (default: the last batch).

    The latest snapshot before that point, then only the change folders after
    it; the batch folder is a partition column, so older folders are pruned.
    """
    changes = spark.read.parquet(f"{table}/changes")
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= F.lit(upto))
    if not exists(spark, f"{table}/snapshots"):
        return changes
    snapshots = spark.read.parquet(f"{table}/snapshots")
    if upto is not None:
        snapshots = snapshots.where(F.col("upto") < F.lit(upto))
    base_upto = snapshots.agg(F.max("upto")).first()[0]
    if base_upto is None:
        return changes
    base = snapshots.where(F.col("upto") == F.lit(base_upto)).withColumnRenamed("upto", "batch_id")
    return base.unionByName(changes.where(F.col("batch_id") > F.lit(base_upto)))


def read_changes(spark: SparkSession, table: str, keys: Sequence[str], schema: StructType | str | None = None,
                 upto: int | None = None) -> DataFrame:
    """The current rows of a change table, or those after batch ``upto``: per key, the row of the latest batch.

    Reads the latest snapshot, if any, and only the change folders written
    after it. Null keys are grouped like any value. One aggregate with
    ``max_by``; no window, so a key updated by every batch costs one row per
    batch since the snapshot.
    """
    out = _latest(_rows(spark, table, upto), keys, "batch_id")
    if schema is not None:
        out = out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.struct(schema).fields])
    return out


def compact_changes(spark: SparkSession, table: str, keys: Sequence[str], upto: int | None = None) -> None:
    """Write the current rows after batch ``upto`` as the snapshot ``snapshots/upto=N``.

    Nothing is deleted: later reads simply skip the change folders up to N.
    Rewriting the same snapshot (a replayed batch) gives the same rows.
    """
    if upto is None:
        upto = spark.read.parquet(f"{table}/changes").agg(F.max("batch_id")).first()[0]
    current = _latest(_rows(spark, table, upto), keys, "batch_id")
    current.write.mode("overwrite").parquet(f"{table}/snapshots/upto={upto}")


# ---------------------------------------------------------------- running aggregates

def product_order_counts_changes(stream: DataFrame) -> DataFrame:
    """Running lines-with-id count per product."""
    return stream.groupBy("product_id").agg(F.count("id").alias("orders_count"))


def hourly_spending_changes(stream: DataFrame) -> DataFrame:
    """Running exact sum, count, min and max of amounts per UTC hour (no watermark: nothing is late)."""
    spark = stream.sparkSession
    return stream.groupBy(cal.hour(spark, "timestamp").alias("hour")).agg(
        money.exact_sum("total").alias("cents_sum"), F.count("total").alias("amounts"),
        F.min("total").alias("min_spending"), F.max("total").alias("max_spending"))


def hourly_spending_current(changes: DataFrame) -> DataFrame:
    """Hourly spending report from the current rows of ``hourly_spending_changes``."""
    mean = money.round_half_even(F.col("cents_sum") / F.col("amounts"), 2).cast("double")
    return changes.select("hour", F.when(F.col("amounts") > 0, mean).alias("average_spending"),
                          "min_spending", "max_spending")


def weekly_totals_changes(stream: DataFrame) -> DataFrame:
    """Running restock spend and units per (year, ISO week, category, product).

    No watermark bounds lateness, so rows arriving weeks late still update
    their week; state holds one small entry per group.
    """
    spark = stream.sparkSession
    return stream.groupBy(
        cal.year(spark, "timestamp").alias("year"), cal.iso_week(spark, "timestamp").alias("week"),
        order_category("id").alias("category"), F.col("product_id"),
    ).agg(money.exact_sum("total").alias("total"), F.sum("quantity").alias("quantity"))


def arrival_changes(stream: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Running per-arrival-day lines, late lines and largest delay."""
    spark = stream.sparkSession
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    late = delay > F.lit(int(threshold_hours * 3_600_000_000))
    return stream.groupBy(cal.utc_date(spark, "received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.max(delay / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


# ---------------------------------------------------------------- event-time windows

def windowed_sales(stream: DataFrame, window: str = "1 hour", lateness: str = "2 hours") -> DataFrame:
    """Lines and exact sales per event-time window, closed after ``lateness``.

    Rows without a time have no window and are left out; rows older than the
    watermark when they arrive are dropped by the engine.
    """
    w = F.window("timestamp", window)
    return (
        stream.where(F.col("timestamp").isNotNull())
        .withWatermark("timestamp", lateness)
        .groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), money.money_sum("total").alias("sales"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "sales")
    )


def write_windows(windows: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows to a Parquet file sink, exactly once."""
    writer = (windows.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run(writer, available_now)


def stream_of(spark: SparkSession, source: str, kind: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing stream of ``purchases`` or ``restocks`` files."""
    schema = schemas.PURCHASES if kind == "purchases" else schemas.RESTOCKS
    return landing_stream(spark, source, schema, files_per_batch=files_per_batch)


def money_of(col: str | Column) -> Column:
    """A decimal sum from a change table as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
