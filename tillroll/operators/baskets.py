"""Products bought together.

Within one order, each distinct (quantity, name) tuple pairs once with every
other distinct tuple, weighing the product of the two quantities, and a tuple
seen on two or more lines also pairs once with itself. Names are ordered by
code point so each unordered pair has one form.

Pairs come from a self-join on the order id with an ordering condition, never
from collecting an order into one list, so a large order spills like any sort
instead of having to fit in memory. Lines are first reduced to distinct
(order, quantity, name) tuples with map-side combining, so even an order
holding a third of all lines reaches the self-join as at most one row per
distinct tuple (bounded by catalogue names times quantities), not per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_tuples(lines: DataFrame, order: str = "order_id", quantity: str = "quantity",
                 name: str = "product_name", keep: Sequence[str] = ()) -> DataFrame:
    """Distinct (order, quantity, name) tuples with the number of lines holding each.

    Columns named in ``keep`` become part of the tuple.
    """
    clean = lines.where(F.col(quantity).isNotNull() & F.col(name).isNotNull()).select(
        F.col(order).alias("order_id"), F.col(quantity).cast("bigint").alias("q"), F.col(name).alias("n"), *keep)
    return clean.groupBy("order_id", "q", "n", *keep).agg(F.count(F.lit(1)).alias("c"))


def pairs_of_groups(tuples: DataFrame, group: str, a: str, b: str) -> DataFrame:
    """Per order and unordered pair of groups of its tuples, the summed pair weight.

    The products of all quantities of two groups add up to the product of
    their sums, so each group enters the self-join once per order. A group
    meets itself there too. Both sides then use the same measures, which lets
    Spark compute and shuffle the groups once.
    """
    squares = F.col("q") * F.col("q")
    groups = tuples.groupBy("order_id", group).agg(
        F.sum("q").alias("s"), F.sum("c").alias("lines"), F.sum(F.when(F.col("c") >= 2, squares).otherwise(-squares)).alias("squares"))
    left = groups.select("order_id", F.col(group).alias(a), *(F.col(name).alias(f"{name}1") for name in ("s", "lines", "squares")))
    right = groups.select(F.col("order_id").alias("o2"), F.col(group).alias(b), *(F.col(name).alias(f"{name}2") for name in ("s", "lines", "squares")))
    several = (F.col("lines1") >= 2) & (F.col("lines2") >= 2)
    pairs = left.join(right, (left["order_id"] == right["o2"]) & ((F.col(a) < F.col(b)) | ((F.col(a) == F.col(b)) & several)))
    # within a group: (s * s + squares) / 2, taking each measure from both sides
    within = F.expr("(2 * s1 * s2 + squares1 + squares2) div 4")
    return pairs.select("order_id", a, b, F.when(F.col(a) < F.col(b), F.col("s1") * F.col("s2")).otherwise(within).alias("weight"))


def basket_pairs_of(lines: DataFrame, order: str = "order_id", quantity: str = "quantity",
                    name: str = "product_name") -> DataFrame:
    """Per order and unordered name pair, the summed pair weight."""
    return pairs_of_groups(order_tuples(lines, order, quantity, name), "n", "product_a", "product_b")


def pair_weights(pairs: DataFrame, a: str = "product_a", b: str = "product_b") -> DataFrame:
    """Total weight and number of contributing orders per pair."""
    return pairs.groupBy(a, b).agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("orders"))


def basket_sizes(items: DataFrame, order: str = "order_item_order_id") -> DataFrame:
    """How many orders have each number of lines, with the largest such order id."""
    per_order = items.groupBy(F.col(order).alias("order_id")).agg(F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_id").alias("max_order_id"))
