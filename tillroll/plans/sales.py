"""Sales reports over ``purchases``.

Leaderboards per weekday and per month, order counts per product, hourly
spending, the discount list and the units histogram, plus the file-to-file
jobs that write them. Money is summed exactly (see ``functions.money``) and
every calendar field is taken in UTC (see ``functions.calendar``).

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored
tables; the tests run both and compare.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import workspace
from tillroll.functions import calendar as cal
from tillroll.functions import money
from tillroll.operators.ranking import asc, desc, top_k, top_k_per_group
from tillroll.sources import sinks
from tillroll.sources.tables import read_csv, read_table

# Reporting date of the bundled sample data; pass ``as_of=None`` for today.
DEFAULT_AS_OF = "2018-12-15"


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


# ---------------------------------------------------------------- order calendar

def order_calendar(orders: DataFrame) -> DataFrame:
    """Reduce each sales line to weekday, month, shopper, product and amount."""
    spark = orders.sparkSession
    return orders.select(
        cal.weekday(spark, "timestamp").alias("day_of_week"),
        cal.month(spark, "timestamp").alias("month"),
        "client_id", "product_id", "total",
    )


def order_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return order_calendar(purchases(spark, root))


ORDER_CALENDAR_SQL = """
SELECT CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS day_of_week,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       client_id, product_id, total
FROM purchases
"""


# ---------------------------------------------------------------- leaderboards

# Output column of each leaderboard measure.
_MEASURES = {"sales": "gross_sales", "spending": "gross_spending", "orders": "orders_count"}


def period_entity_totals(orders: DataFrame, period: str, entity: str) -> DataFrame:
    """Per (period, entity): exact sales and the count of lines with an id.

    ``period`` is ``day_of_week`` or ``month`` (UTC); lines without a timestamp
    are left out. Both measures come from one aggregate, so several rankings
    share one shuffle.
    """
    spark = orders.sparkSession
    field = cal.weekday if period == "day_of_week" else cal.month
    return (
        orders.where(F.col("timestamp").isNotNull())
        .groupBy(field(spark, "timestamp").alias(period), F.col(entity))
        .agg(money.money_sum("total").alias("_sales"), F.count("id").alias("_orders"))
    )


def rank_period_entities(totals: DataFrame, period: str, entity: str, measure: str, k: int = 10,
                         both: bool = False) -> DataFrame:
    """Top k entities per period by one measure, ties by entity id (null first).

    With ``both`` the other measure is returned too (sales or spend next to
    the line count), as a report that shows both figures for the same ranks.
    """
    source = "_orders" if measure == "orders" else "_sales"
    out = _MEASURES[measure]
    ranked = top_k_per_group(totals, [period], [desc(source), asc(entity)], k)
    cols = [period, "rank", entity, F.col(source).alias(out)]
    if both:
        other = "_sales" if source == "_orders" else "_orders"
        name = ("gross_spending" if period == "month" else "gross_sales") if other == "_sales" else "orders_count"
        cols.append(F.col(other).alias(name))
    return ranked.select(*cols)


def top_products_by_weekday(orders: DataFrame, measure: str = "sales", k: int = 10,
                            both: bool = False) -> DataFrame:
    totals = period_entity_totals(orders, "day_of_week", "product_id")
    return rank_period_entities(totals, "day_of_week", "product_id", measure, k, both)


def top_clients_by_month(orders: DataFrame, measure: str = "spending", k: int = 10,
                         both: bool = False) -> DataFrame:
    totals = period_entity_totals(orders, "month", "client_id")
    return rank_period_entities(totals, "month", "client_id", measure, k, both)


def weekday_products_by_sales(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_products_by_weekday(purchases(spark, root), "sales", k)


def weekday_products_by_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_products_by_weekday(purchases(spark, root), "orders", k)


def monthly_clients_by_spending(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_clients_by_month(purchases(spark, root), "spending", k)


def monthly_clients_by_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_clients_by_month(purchases(spark, root), "orders", k)


def _ranked_sql(period_expr: str, period: str, entity: str, measure_expr: str, measure: str,
                measure_type: str, k: int = 10) -> str:
    return f"""
WITH g AS (
  SELECT CAST({period_expr} AS INTEGER) AS {period}, {entity},
         CAST({measure_expr} AS {measure_type}) AS {measure}
  FROM purchases WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY {period}
         ORDER BY {measure} DESC NULLS LAST, {entity} ASC NULLS FIRST) AS INTEGER) AS rank
  FROM g)
SELECT {period}, rank, {entity}, {measure} FROM r WHERE rank <= {k}
"""


_WEEKDAY = "dayofweek(timezone('UTC', \"timestamp\")) + 1"
_MONTH = "month(timezone('UTC', \"timestamp\"))"
_SALES = "SUM(CAST(total AS DECIMAL(18,2)))"

WEEKDAY_PRODUCTS_BY_SALES_SQL = _ranked_sql(_WEEKDAY, "day_of_week", "product_id", _SALES, "gross_sales", "DOUBLE")
WEEKDAY_PRODUCTS_BY_ORDERS_SQL = _ranked_sql(_WEEKDAY, "day_of_week", "product_id", "COUNT(id)", "orders_count", "BIGINT")
MONTHLY_CLIENTS_BY_SPENDING_SQL = _ranked_sql(_MONTH, "month", "client_id", _SALES, "gross_spending", "DOUBLE")
MONTHLY_CLIENTS_BY_ORDERS_SQL = _ranked_sql(_MONTH, "month", "client_id", "COUNT(id)", "orders_count", "BIGINT")


CALENDAR_REPORTS = (
    # report name, period, entity, measure
    ("products_by_sales", "day_of_week", "product_id", "sales"),
    ("products_by_orders", "day_of_week", "product_id", "orders"),
    ("clients_by_spending", "month", "client_id", "spending"),
    ("clients_by_orders", "month", "client_id", "orders"),
)

CALENDAR_LONG = (
    "report string, period int, rank int, entity_id string, measure double"
)


def calendar_top10(by_weekday: DataFrame, by_month: DataFrame, k: int = 10) -> DataFrame:
    """The four calendar leaderboards in long form, from weekday x product and month x shopper totals."""
    parts = []
    for report, period, entity, measure in CALENDAR_REPORTS:
        totals = by_weekday if period == "day_of_week" else by_month
        ranked = rank_period_entities(totals, period, entity, measure, k)
        parts.append(ranked.select(
            F.lit(report).alias("report"), F.col(period).alias("period"), "rank",
            F.col(entity).alias("entity_id"),
            F.col(_MEASURES[measure]).cast("double").alias("measure"),
        ))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def calendar_top10_reports(spark: SparkSession, root: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Write the four leaderboards as CSV with header, one folder per report and period.

    Layout: ``out/report=<name>/period=<n>/part-*.csv``; a period without rows
    gets no folder and earlier output is replaced. Returns the rows as written.
    """
    out = out or workspace.output_dir(spark, "calendar_top10_reports")
    orders = purchases(spark, root)
    # Two rankings read each table of totals; stored, they cost one scan and one shuffle of the sales each.
    totals = [workspace.cut_lineage(period_entity_totals(orders, period, entity))
              for period, entity in (("day_of_week", "product_id"), ("month", "client_id"))]
    sinks.write_csv(calendar_top10(*totals, k).repartition("report", "period"), out, header=True,
                    partition_by=["report", "period"])
    workspace.release(*totals)
    back = read_csv(spark, out, (
        "rank int, entity_id string, measure double, report string, period int"))
    return back.select("report", "period", "rank", "entity_id", "measure")


CALENDAR_TOP10_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {period} AS period, rank, {entity} AS entity_id, CAST({col} AS DOUBLE) AS measure FROM ({sql})"
    for name, sql, period, entity, col in (
        ("products_by_sales", WEEKDAY_PRODUCTS_BY_SALES_SQL, "day_of_week", "product_id", "gross_sales"),
        ("products_by_orders", WEEKDAY_PRODUCTS_BY_ORDERS_SQL, "day_of_week", "product_id", "orders_count"),
        ("clients_by_spending", MONTHLY_CLIENTS_BY_SPENDING_SQL, "month", "client_id", "gross_spending"),
        ("clients_by_orders", MONTHLY_CLIENTS_BY_ORDERS_SQL, "month", "client_id", "orders_count"),
    )
)


# ---------------------------------------------------------------- order counts

def order_counts_per_product(orders: DataFrame) -> DataFrame:
    """Lines with an id per product, most ordered first, ties by id (null first)."""
    return (
        orders.groupBy("product_id").agg(F.count("id").alias("orders_count"))
        .orderBy(desc("orders_count"), asc("product_id"))
    )


def product_order_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count lines per product and write the sorted list as headerless CSV.

    The sort is a range-partitioned global sort, so the part files, taken in
    name order, hold the rows in order. Returns the rows read back with their
    declared types, in the same order.
    """
    out = out or workspace.output_dir(spark, "product_order_counts")
    counts = order_counts_per_product(purchases(spark, root))
    sinks.write_csv(counts, out, header=False)
    back = read_csv(spark, out, "product_id string, orders_count bigint", header=False)
    # Reading splits files by size, not name, so the order is restored here.
    return back.orderBy(desc("orders_count"), asc("product_id"))


PRODUCT_ORDER_COUNTS_SQL = """
SELECT product_id, COUNT(id) AS orders_count FROM purchases GROUP BY product_id
ORDER BY orders_count DESC, product_id ASC NULLS FIRST
"""


# ---------------------------------------------------------------- hourly spending

def hourly_spending_stats(orders: DataFrame) -> DataFrame:
    """Mean (exact, rounded half-even to cents), min and max line amount per UTC hour."""
    spark = orders.sparkSession
    return (
        orders.groupBy(cal.hour(spark, "timestamp").alias("hour"))
        .agg(
            money.round_half_even(money.exact_mean("total"), 2).cast("double").alias("average_spending"),
            F.min("total").alias("min_spending"),
            F.max("total").alias("max_spending"),
        )
        .orderBy(asc("average_spending"), asc("hour"))
    )


def hourly_spending(spark: SparkSession, root: str) -> DataFrame:
    return hourly_spending_stats(purchases(spark, root))


# Half-even rounding of the exact mean, done on whole cents: q, r = divmod(sum, n).
HOURLY_SPENDING_SQL = """
WITH g AS (
  SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
         CAST(SUM(CAST(round(total * 100) AS HUGEINT)) AS HUGEINT) AS c, COUNT(total) AS n,
         MIN(total) AS min_spending, MAX(total) AS max_spending
  FROM purchases GROUP BY 1),
q AS (SELECT *, CAST(floor(c / n) AS HUGEINT) AS d FROM g)
SELECT hour,
  CASE WHEN n = 0 THEN NULL ELSE CAST(
    d + CASE WHEN 2 * (c - d * n) > n THEN 1
             WHEN 2 * (c - d * n) = n THEN d % 2
             ELSE 0 END AS DOUBLE) / 100 END AS average_spending,
  min_spending, max_spending
FROM q ORDER BY average_spending ASC NULLS FIRST, hour ASC NULLS FIRST
"""


# ---------------------------------------------------------------- recency and discounts

def recent(orders: DataFrame, as_of=DEFAULT_AS_OF, months: float = 6.0) -> DataFrame:
    """Lines at most ``months`` fractional months before ``as_of`` midnight UTC.

    Later lines, future ones included, are kept; lines without a time are not.
    """
    return orders.where(cal.within_months_before(orders.sparkSession, "timestamp", as_of, months))


def recent_purchases(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: float = 6.0) -> DataFrame:
    return recent(purchases(spark, root), as_of, months)


def discounts(orders: DataFrame, as_of=DEFAULT_AS_OF, months: float = 6.0, k: int = 10,
              factor: float = 0.9) -> DataFrame:
    """The k products with most units in the recent window, priced and discounted.

    Unit price is the exact sales sum over units, rounded half-even to cents in
    double arithmetic; the new price is that times ``factor``, rounded again.
    """
    per_product = recent(orders, as_of, months).groupBy("product_id").agg(
        F.sum("quantity").alias("total_products_sold"),
        money.money_sum("total").alias("total_registered_sales"),
    )
    best = top_k(per_product, [desc("total_products_sold"), asc("product_id")], k)
    unit = F.bround(F.try_divide(F.col("total_registered_sales"), F.col("total_products_sold").cast("double")), 2)
    return best.select(
        "product_id", "total_products_sold", "total_registered_sales",
        unit.alias("unit_product_price"),
        F.bround(unit * F.lit(factor), 2).alias("new_unit_product_price"),
    )


def discount_list(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: float = 6.0,
                  k: int = 10) -> DataFrame:
    return discounts(purchases(spark, root), as_of, months, k)


# DuckDB rounds doubles to even on their binary value; Spark rounds their
# shortest decimal text. This rounds that text, as Spark does.
def _bround2_sql(x: str) -> str:
    y = f"(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)) * 100)"
    return (f"(CASE WHEN {y} - floor({y}) = 0.5 THEN floor({y}) + floor({y}) % 2 "
            f"ELSE round({y}) END)::DOUBLE / 100")


def _discount_sql(as_of: str = DEFAULT_AS_OF, months: int = 6) -> str:
    d = _dt.date.fromisoformat(as_of)
    m = d.month - months
    y = d.year
    while m < 1:
        m += 12
        y -= 1
    start = _dt.date(y, m, d.day)
    unit = "CASE WHEN s = 0 THEN NULL ELSE total_registered_sales / s END"
    return f"""
WITH g AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_products_sold,
         CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS total_registered_sales
  FROM purchases WHERE timezone('UTC', "timestamp") >= TIMESTAMP '{start}'
  GROUP BY product_id),
t AS (SELECT *, CAST(total_products_sold AS DOUBLE) AS s FROM g
      ORDER BY total_products_sold DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10),
u AS (SELECT *, {_bround2_sql(unit)} AS unit_product_price FROM t)
SELECT product_id, total_products_sold, total_registered_sales, unit_product_price,
       {_bround2_sql('unit_product_price * 0.9')} AS new_unit_product_price
FROM u
"""


# Valid because 2018-06-15 and 2018-12-15 share the day of month: the fractional
# month rule then reduces to a plain date bound.
DISCOUNT_LIST_SQL = _discount_sql()

RECENT_PURCHASES_SQL = """
SELECT * FROM purchases WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2018-06-15'
"""


# ---------------------------------------------------------------- units histogram

def units_histogram(orders: DataFrame) -> DataFrame:
    """How many shoppers bought each total number of units, rarest total first."""
    per_client = orders.groupBy("client_id").agg(F.sum("quantity").alias("products_count"))
    return (
        per_client.groupBy("products_count").agg(F.count(F.lit(1)).alias("clients_count"))
        .orderBy(asc("clients_count"), asc("products_count"))
    )


def client_volume_histogram(spark: SparkSession, root: str) -> DataFrame:
    return units_histogram(purchases(spark, root))


CLIENT_VOLUME_HISTOGRAM_SQL = """
WITH c AS (SELECT client_id, CAST(SUM(quantity) AS BIGINT) AS products_count FROM purchases GROUP BY client_id)
SELECT products_count, COUNT(*) AS clients_count FROM c GROUP BY products_count
ORDER BY clients_count ASC, products_count ASC NULLS FIRST
"""


# ---------------------------------------------------------------- spending job

SPENDING_LONG = ("report string, group_key string, metric string, value double")


def _long(df: DataFrame, report: str, key: str, metrics: list[str]) -> DataFrame:
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return df.select(
        F.lit(report).alias("report"), F.col(key).cast("string").alias("group_key"),
        F.expr(f"stack({len(metrics)}, {stack}) AS (metric, value)"),
    )


def spending_reports(spark: SparkSession, root: str, out: str | None = None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly spending, discount list and units histogram, each as a CSV folder with header.

    The first two have 24 and k rows and are one ordered file each. The
    histogram grows with the distinct unit totals, so it is sorted by range: its
    part files, taken in name order, hold the rows in order. Returns the three reports
    in long form: one row per report, group key and metric.
    """
    out = out or workspace.output_dir(spark, "spending_reports")
    orders = purchases(spark, root)
    hourly = hourly_spending_stats(orders)
    disc = discounts(orders, as_of)
    hist = units_histogram(orders)
    sinks.write_csv(hourly, f"{out}/hourly_spending", single_file=True,
                    sort_by=[asc("average_spending"), asc("hour")])
    sinks.write_csv(disc, f"{out}/discount_list", single_file=True,
                    sort_by=[desc("total_products_sold"), asc("product_id")])
    sinks.write_csv(hist.orderBy(asc("clients_count"), asc("products_count")), f"{out}/client_volume_histogram")
    h = read_csv(spark, f"{out}/hourly_spending", (
        "hour int, average_spending double, min_spending double, max_spending double"))
    d = read_csv(spark, f"{out}/discount_list", (
        "product_id string, total_products_sold bigint, total_registered_sales double, "
        "unit_product_price double, new_unit_product_price double"))
    c = read_csv(spark, f"{out}/client_volume_histogram", (
        "products_count bigint, clients_count bigint"))
    return (
        _long(h, "hourly_spending", "hour", ["average_spending", "min_spending", "max_spending"])
        .unionByName(_long(d, "discount_list", "product_id",
                           ["total_products_sold", "total_registered_sales", "unit_product_price",
                            "new_unit_product_price"]))
        .unionByName(_long(c, "client_volume_histogram", "products_count", ["clients_count"]))
    )


def _spending_long_sql() -> str:
    parts = []
    for report, source, key, metrics in (
        ("hourly_spending", HOURLY_SPENDING_SQL, "hour", ["average_spending", "min_spending", "max_spending"]),
        ("discount_list", DISCOUNT_LIST_SQL, "product_id",
         ["total_products_sold", "total_registered_sales", "unit_product_price", "new_unit_product_price"]),
        ("client_volume_histogram", CLIENT_VOLUME_HISTOGRAM_SQL, "products_count", ["clients_count"]),
    ):
        for m in metrics:
            parts.append(f"SELECT '{report}' AS report, CAST({key} AS VARCHAR) AS group_key, '{m}' AS metric, "
                         f"CAST({m} AS DOUBLE) AS value FROM ({source})")
    return "\nUNION ALL\n".join(parts)


SPENDING_REPORTS_SQL = _spending_long_sql()


# ---------------------------------------------------------------- SQL period report

PERIOD_REPORT_STATEMENT = """
SELECT {entity} AS entity_id,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS gross_sales,
       COUNT(id) AS orders_count
FROM {{orders}}
WHERE {field}(`timestamp`) = :n
GROUP BY {entity}
"""


def period_report_sql(spark: SparkSession, orders: DataFrame, kind: str = "weekday", n: int = 1) -> DataFrame:
    """Sales and line count per product on weekday ``n`` or per shopper in month ``n``.

    Runs a SQL statement with a named parameter; the table is passed as a
    DataFrame argument, so no global view is registered. Fields are taken in
    UTC by converting the instants first when the session is elsewhere.
    """
    if kind not in ("weekday", "month"):
        raise ValueError("kind must be 'weekday' or 'month'")
    limit = 7 if kind == "weekday" else 12
    if not 1 <= int(n) <= limit:
        raise ValueError(f"n must lie in 1..{limit}")
    entity = "product_id" if kind == "weekday" else "client_id"
    field = "dayofweek" if kind == "weekday" else "month"
    source = orders.withColumn("timestamp", cal.utc_wall(spark, "timestamp"))
    text = PERIOD_REPORT_STATEMENT.format(entity=entity, field=field)
    return spark.sql(text, args={"n": int(n)}, orders=source)


def sql_period_report(spark: SparkSession, root: str, kind: str = "weekday", n: int = 1) -> DataFrame:
    return period_report_sql(spark, purchases(spark, root), kind, n)


SQL_PERIOD_REPORT_SQL = """
SELECT product_id AS entity_id, CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS gross_sales,
       COUNT(id) AS orders_count
FROM purchases WHERE dayofweek(timezone('UTC', "timestamp")) + 1 = 1 GROUP BY product_id
"""


# ---------------------------------------------------------------- monthly export

def monthly_purchases_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every line as CSV with header into one folder per UTC order month.

    Rows are rebalanced by month before the write: each month folder gets few
    files, and adaptive execution splits a hot month over several tasks
    instead of one. Returns the row count and exact sales of each folder,
    read back from the written files.
    """
    out = out or workspace.output_dir(spark, "monthly_purchases_export")
    orders = purchases(spark, root)
    dated = orders.withColumn("order_month", cal.month_start(spark, "timestamp"))
    sinks.write_csv(dated.hint("rebalance", "order_month"), out, header=True, partition_by=["order_month"])
    back = read_csv(spark, out, (
        "id string, client_id string, timestamp timestamp, product_id string, quantity int, "
        "total double, received_at timestamp, order_month date"))
    return back.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("rows"), money.money_sum("total").alias("sales"))


MONTHLY_PURCHASES_EXPORT_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', "timestamp")) AS DATE) AS order_month,
       COUNT(*) AS rows, CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) AS sales
FROM purchases GROUP BY 1
"""


# ---------------------------------------------------------------- arrival delays

def arrival_delays(orders: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per UTC arrival day: lines, lines later than the threshold, largest delay in hours."""
    spark = orders.sparkSession
    delay_s = F.unix_micros("received_at") - F.unix_micros("timestamp")
    late = delay_s > F.lit(int(threshold_hours * 3600 * 1_000_000))
    return orders.groupBy(cal.utc_date(spark, "received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(delay_s / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def late_arrival_report(spark: SparkSession, root: str, threshold_hours: float = 24.0) -> DataFrame:
    return arrival_delays(purchases(spark, root), threshold_hours)


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us("timestamp") > 86400000000) AS late_rows,
       MAX((epoch_us(received_at) - epoch_us("timestamp")) / 3600000000.0) AS max_delay_hours
FROM purchases GROUP BY 1
"""
