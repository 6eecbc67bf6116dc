"""Values carried along the timeline of each key.

A popular key may hold a third of all rows, and one sorted window over its
whole timeline would be one task. So rows are windowed per key and hour, and
what earlier hours leave behind comes from a second window over one row per
key and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import workspace

HOUR_MICROS = 3_600_000_000


def _hour(time: str) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(HOUR_MICROS))


def _earlier_hours(key: str):
    return Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)


def running_totals(changes: DataFrame, key: str, time: str, **totals: str) -> DataFrame:
    """``changes`` with the key's sums of some columns up to and including each row's time.

    ``totals`` names each new column and the column it adds up. Takes one row
    per key and time, none of them null.
    """
    rows = workspace.cut_lineage(changes.withColumn("_hour", _hour(time)))  # read twice
    hours = rows.groupBy(key, "_hour").agg(*(F.sum(change).alias(f"_net_{total}") for total, change in totals.items()))
    before = hours.select(key, "_hour", *(
        F.coalesce(F.sum(f"_net_{total}").over(_earlier_hours(key)), F.lit(0)).alias(f"_before_{total}") for total in totals))
    within = Window.partitionBy(key, "_hour").orderBy(time)
    return rows.join(before, [key, "_hour"]).select(*changes.columns, *(
        (F.col(f"_before_{total}") + F.sum(change).over(within)).alias(total) for total, change in totals.items()))


def with_latest(rows: DataFrame, events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` of the key's latest event at or before each row's time.

    Rows without such an event get null. ``events`` holds one non-null value
    per key and time; keys and times are never null.
    """
    both = rows.withColumn("_row", F.lit(True)).unionByName(events.select(key, time, value), allowMissingColumns=True)
    both = workspace.cut_lineage(both.withColumn("_hour", _hour(time)))  # read twice
    hours = both.groupBy(key, "_hour").agg(F.max(F.when(F.col(value).isNotNull(), F.struct(time, value))).alias("_last"))
    before = hours.select(key, "_hour", F.last(F.col("_last")[value], ignorenulls=True).over(_earlier_hours(key)).alias("_before"))
    # at equal times the event comes first, so it already counts
    within = Window.partitionBy(key, "_hour").orderBy(F.col(time), F.col(value).asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("_before"))
    return both.join(before, [key, "_hour"]).withColumn(value, found).where("_row").select(*rows.columns, value)
