"""Weekly restocking reports over ``restocks``.

Spend and units per (calendar year, ISO week, category, product), the five
products of highest and lowest spend in each week and category, their
totals, and a per-category summary. The category is the first two characters
of the restock's order id, as the shop's buyers file them.

One aggregate, the weekly product totals, feeds every report; within one plan
Spark reuses its shuffle, and the file-to-file job stores it once for its
three outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.functions import money
from tillroll.operators.ranking import asc, desc, top_k_per_group
from tillroll.sources import sinks
from tillroll.sources.tables import read_csv, read_table

WEEK_KEYS = ["year", "week", "category"]
RANKS = [1, 2, 3, 4, 5]


def restocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "restocks")


def order_category(id_col: str | Column = "id") -> Column:
    """First two characters of the order id; null when the id is null."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.substring(c, 1, 2)


# ---------------------------------------------------------------- weekly totals

def weekly_totals(stock: DataFrame, category: Column | None = None) -> DataFrame:
    """Exact spend and units per (year, ISO week, category, product).

    ``year`` is the calendar year and ``week`` the ISO week, both in UTC, so
    2018-12-31 falls in (2018, 1). Null keys form their own groups.
    """
    spark = stock.sparkSession
    cat = category if category is not None else order_category("id")
    return stock.groupBy(
        cal.year(spark, "timestamp").alias("year"),
        cal.iso_week(spark, "timestamp").alias("week"),
        cat.alias("category"),
        F.col("product_id"),
    ).agg(
        money.money_sum("total").alias("total"),
        F.sum("quantity").alias("quantity"),
    )


def weekly_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return weekly_totals(restocks(spark, root))


WEEKLY_PRODUCT_TOTALS_SQL = """
SELECT CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(weekofyear(timezone('UTC', "timestamp")) AS INTEGER) AS week,
       substring(id, 1, 2) AS category, product_id,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total,
       CAST(SUM(quantity) AS BIGINT) AS quantity
FROM restocks GROUP BY ALL
"""


# ---------------------------------------------------------------- weekly ranks

def rank_weekly(totals: DataFrame, highest: bool = True, k: int = 5) -> DataFrame:
    """The k products of highest (or lowest) spend per (year, week, category).

    Highest first puts null spend last; lowest first puts it first. Ties go
    to the smaller product id, null first.
    """
    order = [desc("total") if highest else asc("total"), asc("product_id")]
    ranked = top_k_per_group(totals, WEEK_KEYS, order, k)
    return ranked.select("year", "week", "category", "rank", "product_id", "total", "quantity")


def weekly_top_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return rank_weekly(weekly_totals(restocks(spark, root)), True, k)


def weekly_bottom_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return rank_weekly(weekly_totals(restocks(spark, root)), False, k)


def _rank_sql(direction: str, k: int = 5) -> str:
    nulls = "NULLS LAST" if direction == "DESC" else "NULLS FIRST"
    return f"""
WITH t AS ({WEEKLY_PRODUCT_TOTALS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, week, category
        ORDER BY total {direction} {nulls}, product_id ASC NULLS FIRST) AS INTEGER) AS rank FROM t)
SELECT year, week, category, rank, product_id, total, quantity FROM r WHERE rank <= {k}
"""


WEEKLY_TOP_PRODUCTS_SQL = _rank_sql("DESC")
WEEKLY_BOTTOM_PRODUCTS_SQL = _rank_sql("ASC")


def ranked_totals(ranked: DataFrame, suffix: str) -> DataFrame:
    """Units and exact spend of the ranked products of each week and category."""
    return ranked.groupBy(
        F.col("year"), F.col("week").alias("week_num"), F.col("category").alias("prod_cat")
    ).agg(
        F.sum("quantity").alias(f"total_qty_{suffix}"),
        money.money_sum("total").alias(f"total_spent_{suffix}"),
    )


def weekly_top5_totals(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ranked_totals(rank_weekly(weekly_totals(restocks(spark, root)), True, k), "top5")


def weekly_bottom5_totals(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ranked_totals(rank_weekly(weekly_totals(restocks(spark, root)), False, k), "bottom5")


def _totals_sql(rank_sql: str, suffix: str) -> str:
    return f"""
SELECT year, week AS week_num, category AS prod_cat, CAST(SUM(quantity) AS BIGINT) AS total_qty_{suffix},
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total_spent_{suffix}
FROM ({rank_sql}) GROUP BY ALL
"""


WEEKLY_TOP5_TOTALS_SQL = _totals_sql(WEEKLY_TOP_PRODUCTS_SQL, "top5")
WEEKLY_BOTTOM5_TOTALS_SQL = _totals_sql(WEEKLY_BOTTOM_PRODUCTS_SQL, "bottom5")


# ---------------------------------------------------------------- category slots

def rank_slots(ranked: DataFrame, prefix: str = "rank_") -> DataFrame:
    """Per category, the product holding each rank in the earliest week having it.

    Weeks compare by year then week, null last. The pivot values are listed,
    so no extra job discovers them; each slot is a ``min_by`` over one
    (year, week) order key, which is unique per category and rank.
    """
    earliest = F.struct(
        F.col("year").isNull(), F.col("year"), F.col("week").isNull(), F.col("week"))
    slots = (
        ranked.where(F.col("category").isNotNull())
        .groupBy("category").pivot("rank", RANKS)
        .agg(F.min_by("product_id", earliest))
    )
    return slots.select("category", *[F.col(str(r)).alias(f"{prefix}{r}") for r in RANKS])


def category_rank_pivot(spark: SparkSession, root: str) -> DataFrame:
    return rank_slots(rank_weekly(weekly_totals(restocks(spark, root)), True, len(RANKS)))


def _slots_sql(rank_sql: str) -> str:
    cols = ",\n  ".join(
        f"arg_min_null(product_id, (year IS NULL, year, week IS NULL, week)) FILTER (WHERE rank = {r}) AS rank_{r}"
        for r in RANKS)
    return f"SELECT category,\n  {cols}\nFROM ({rank_sql}) WHERE category IS NOT NULL GROUP BY category"


CATEGORY_RANK_PIVOT_SQL = _slots_sql(WEEKLY_TOP_PRODUCTS_SQL)


def summaries_from_totals(totals: DataFrame) -> DataFrame:
    """Category summaries from weekly totals (see ``category_summaries``)."""
    # One filter for all three parts keeps their plans identical, so Spark
    # computes and shuffles the weekly totals once and reuses the exchange.
    named = totals.where(F.col("category").isNotNull())
    most = rank_slots(rank_weekly(named, True, len(RANKS)), "m")
    least = rank_slots(rank_weekly(named, False, len(RANKS)), "l")
    per_cat = named.groupBy("category").agg(
        F.sum("quantity").alias("total_qty_cat"), money.money_sum("total").alias("total_spent"))
    return (
        per_cat.join(most, "category").join(least, "category")
        .select(
            "category",
            F.concat_ws(";", *[F.col(f"m{r}") for r in RANKS]).alias("top5_most"),
            F.concat_ws(";", *[F.col(f"l{r}") for r in RANKS]).alias("top5_least"),
            "total_qty_cat", "total_spent",
        )
    )


def category_summaries(stock: DataFrame, category: Column | None = None) -> DataFrame:
    """Per category: ';'-joined top and bottom slots, and units and spend of all its restocks.

    Category totals roll up from the weekly totals, so the restocks are read
    and shuffled once for all three parts.
    """
    return summaries_from_totals(weekly_totals(stock, category))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return category_summaries(restocks(spark, root))


CATEGORY_SUMMARY_SQL = f"""
WITH m AS ({_slots_sql(WEEKLY_TOP_PRODUCTS_SQL)}),
l AS ({_slots_sql(WEEKLY_BOTTOM_PRODUCTS_SQL)}),
c AS (SELECT substring(id, 1, 2) AS category, CAST(SUM(quantity) AS BIGINT) AS total_qty_cat,
             CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
      FROM restocks WHERE id IS NOT NULL GROUP BY 1)
SELECT c.category,
       concat_ws(';', m.rank_1, m.rank_2, m.rank_3, m.rank_4, m.rank_5) AS top5_most,
       concat_ws(';', l.rank_1, l.rank_2, l.rank_3, l.rank_4, l.rank_5) AS top5_least,
       total_qty_cat, total_spent
FROM c JOIN m USING (category) JOIN l USING (category)
"""


# ---------------------------------------------------------------- whole weekly job

WEEK_TOTALS = "year int, week int, category string, total_qty bigint, total_spent double"
CATEGORY_TOTALS = "category string, top5_most string, top5_least string, total_qty bigint, total_spent double"


def write_weekly_reports(stock: DataFrame, out: str) -> DataFrame:
    """Top-five totals, bottom-five totals and category summary, each one gzip CSV file.

    The weekly totals are stored once in the shared folder until the three
    small reports are written. Each report is a single headerless gzip CSV under
    ``out/top_5_most``, ``out/top_5_least`` and ``out/categories``.
    Returns the rows of these files as one table with a ``report`` column.
    """
    totals = workspace.cut_lineage(weekly_totals(stock))

    def weekly(highest: bool, suffix: str) -> DataFrame:
        return ranked_totals(rank_weekly(totals, highest), suffix).select(
            "year", F.col("week_num").alias("week"), F.col("prod_cat").alias("category"),
            F.col(f"total_qty_{suffix}").alias("total_qty"), F.col(f"total_spent_{suffix}").alias("total_spent"))

    categories = summaries_from_totals(totals).select("category", "top5_most", "top5_least", F.col("total_qty_cat").alias("total_qty"), "total_spent")
    reports = {"top_5_most": (weekly(True, "top5"), WEEK_TOTALS), "top_5_least": (weekly(False, "bottom5"), WEEK_TOTALS),
               "categories": (categories, CATEGORY_TOTALS)}
    written = []
    for name, (report, schema) in reports.items():
        sinks.write_csv(report, f"{out}/{name}", header=False, single_file=True, compression="gzip")
        written.append(read_csv(stock.sparkSession, f"{out}/{name}", schema, header=False).withColumn("report", F.lit(name)))
    workspace.release(totals)
    most, least, by_category = written
    return by_category.unionByName(most, allowMissingColumns=True).unionByName(least, allowMissingColumns=True).select(
        "report", "year", "week", "category", "top5_most", "top5_least", "total_qty", "total_spent")


def weekly_category_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole weekly job over the stored restocks."""
    return write_weekly_reports(restocks(spark, root), out or workspace.output_dir(spark, "weekly_category_reports"))


WEEKLY_CATEGORY_REPORTS_SQL = f"""
SELECT 'top_5_most' AS report, year, week_num AS week, prod_cat AS category, NULL::VARCHAR AS top5_most,
       NULL::VARCHAR AS top5_least, total_qty_top5 AS total_qty, total_spent_top5 AS total_spent
FROM ({WEEKLY_TOP5_TOTALS_SQL})
UNION ALL
SELECT 'top_5_least', year, week_num, prod_cat, NULL, NULL, total_qty_bottom5, total_spent_bottom5
FROM ({WEEKLY_BOTTOM5_TOTALS_SQL})
UNION ALL
SELECT 'categories', NULL::INTEGER, NULL::INTEGER, category, top5_most, top5_least, total_qty_cat, total_spent
FROM ({CATEGORY_SUMMARY_SQL})
"""


# ---------------------------------------------------------------- row reductions

def stock_month(stock: DataFrame) -> DataFrame:
    """Each restock reduced to id, product, units, UTC month of the order and amount."""
    spark = stock.sparkSession
    return stock.select("id", "product_id", "quantity",
                        cal.month(spark, "timestamp").alias("month"), "total")


def stock_by_month(spark: SparkSession, root: str) -> DataFrame:
    return stock_month(restocks(spark, root))


STOCK_BY_MONTH_SQL = """
SELECT id, product_id, quantity, CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month, total
FROM restocks
"""


def sample_rows(df: DataFrame, fraction: float = 0.25, seed: int | None = 17) -> DataFrame:
    """Bernoulli sample without replacement; each row kept with probability ``fraction``.

    The same seed on the same input and partitioning keeps the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def restock_sample(spark: SparkSession, root: str, fraction: float = 0.25, seed: int | None = 17) -> DataFrame:
    return sample_rows(restocks(spark, root), fraction, seed)
