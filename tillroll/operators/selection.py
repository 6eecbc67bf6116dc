"""Exact medians per key without sorting a key's rows.

A popular key may hold a third of all rows. So equal values are counted first, and the
middle ranks are then looked up digit by digit: counts per range of values
tell which range holds a rank, and only that range is looked at more closely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import workspace

#: Each look splits a range into 2**DIGIT_BITS smaller ones.
DIGIT_BITS = 12


def medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key`` the number of ``rows`` and the exact ``median`` of a whole-number column.

    Rows with a null value do not count. With an even number of rows the median is the mean of the
    two in the middle. A null key has no median.
    """
    counted = workspace.cut_lineage(rows.dropna(subset=[key, value]).groupBy(key, F.col(value).cast("bigint").alias("value"))
                                    .agg(F.count("*").alias("n")))  # read at every digit
    largest = counted.agg(F.max(F.abs("value"))).first()[0] or 0
    digits = max(-(-largest.bit_length() // DIGIT_BITS), 1)

    sizes = counted.groupBy(key).agg(F.sum("n").alias("rows"))
    middle = F.array_distinct(F.array(F.expr("(rows + 1) div 2"), F.expr("rows div 2 + 1")))
    # where each middle rank lies: a range, and the rank within it
    sought = sizes.select(key, F.lit(0).cast("bigint").alias("range"), F.explode(middle).alias("rank"))
    for digit in reversed(range(digits)):
        part = F.shiftright("value", digit * DIGIT_BITS)
        # the first ranges of all values, also those below 0, lie side by side
        whole = F.lit(0).cast("bigint") if digit == digits - 1 else F.shiftright("value", (digit + 1) * DIGIT_BITS)
        parts = counted.select(key, whole.alias("range"), part.alias("part"), "n").join(sought.select(key, "range").distinct(), [key, "range"], "left_semi")
        upto = F.sum("n").over(Window.partitionBy(key, "range").orderBy("part"))
        sums = parts.groupBy(key, "range", "part").agg(F.sum("n").alias("n")).withColumn("upto", upto)
        found = sought.join(sums, [key, "range"]).where("rank > upto - n AND rank <= upto")
        sought = workspace.cut_lineage(found.select(key, F.col("part").alias("range"), (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
    return sizes.join(sought.groupBy(key).agg(F.avg("range").alias("median")), key)
