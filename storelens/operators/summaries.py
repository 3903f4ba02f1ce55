"""Summaries and comparisons built on the per-product and per-customer results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.timefns import local_wall_time
from storelens.model import Period, ShopTables
from storelens.operators.kpis import KPI_COLUMNS
from storelens.operators.sales import sales_lines
from storelens.session import materialize


def abc_class_summary(abc: DataFrame) -> DataFrame:
    """Per shop and ABC class: products, units, exact revenue and revenue share."""
    total = abc.groupBy("shop_id").agg(F.sum("revenue").alias("_total"))
    per_class = abc.groupBy("shop_id", "segment").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return per_class.join(total, "shop_id", "left").select(
        "shop_id", "segment", "products", "units", "revenue",
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
        .alias("revenue_share"),
    )


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Per shop and class combination: customers, orders and spend."""
    return rfm.groupBy("shop_id", "recency_segment", "frequency_segment", "monetary_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("long").alias("orders"),
        # Each spend is an exact cent amount held in a double: add them exactly, in any order.
        F.sum(F.col("spend").cast("decimal(38,2)")).cast("double").alias("spend"),
    )


def rfm_segment_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers moving between class triples from one period to the next."""
    prev = previous.select(
        "shop_id", "customer_id",
        F.col("recency_segment").alias("prev_recency"),
        F.col("frequency_segment").alias("prev_frequency"),
        F.col("monetary_segment").alias("prev_monetary"),
    )
    cur = current.select(
        "shop_id", "customer_id",
        F.col("recency_segment").alias("recency"),
        F.col("frequency_segment").alias("frequency"),
        F.col("monetary_segment").alias("monetary"),
    )
    return (
        prev.join(cur, ["shop_id", "customer_id"], "full_outer")
        .groupBy("shop_id", "prev_recency", "prev_frequency", "prev_monetary", "recency", "frequency", "monetary")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def abc_class_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Products moving between ABC classes from one period to the next."""
    prev = previous.select("shop_id", "product_id", F.col("segment").alias("prev_segment"))
    cur = current.select("shop_id", "product_id", "segment")
    return (
        prev.join(cur, ["shop_id", "product_id"], "full_outer")
        .groupBy("shop_id", "prev_segment", "segment")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def period_over_period(current: DataFrame, previous: DataFrame) -> DataFrame:
    """One row per KPI and shop: current, previous, change and ratio, as doubles."""

    def longform(df: DataFrame, name: str) -> DataFrame:
        return df.select("shop_id", *[F.col(c).cast("double").alias(c) for c in KPI_COLUMNS]).unpivot(
            ["shop_id"], KPI_COLUMNS, "kpi", name
        )

    both = longform(current, "current").join(longform(previous, "previous"), ["shop_id", "kpi"], "inner")
    return both.select(
        "shop_id", "kpi", "current", "previous",
        (F.col("current") - F.col("previous")).alias("change"),
        F.when(F.col("previous") != 0, F.col("current") / F.col("previous")).alias("ratio"),
    )


def true_order_means(sales: DataFrame) -> DataFrame:
    """Per shop: orders and the per-order means of value, distinct products and units."""
    per_order = sales.groupBy("shop_id", "order_id").agg(
        F.sum("line_value").alias("_value"),
        F.countDistinct("product_id").alias("_products"),
        F.sum("quantity").alias("_units"),
    )
    return per_order.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("_value").cast("double") / F.count("_value")).alias("mean_order_value"),
        F.avg(F.col("_products").cast("double")).alias("mean_order_products"),
        F.avg(F.col("_units").cast("double")).alias("mean_order_units"),
    )


def monthly_kpis(tables: ShopTables, shops: DataFrame, first_month: dt.date, last_month: dt.date, tz: str) -> DataFrame:
    """Per shop and local calendar month: the period KPIs of that month.

    A month's period runs from its first day 00:00:00 to its last day
    23:59:59 local time, both inclusive; the month grid is generated per shop,
    so months without sales get zero counts.
    """
    whole = Period(
        first_month.strftime("%Y-%m-%d 00:00:00"),
        (_month_after(last_month) - dt.timedelta(days=1)).strftime("%Y-%m-%d 23:59:59"),
        tz,
    )
    wall = local_wall_time("purchase_timestamp", tz)
    month = F.trunc(F.to_date(wall), "MONTH")
    # Customers and orders are counted, so their lines come together. Lines take their month along, not their time.
    lines = sales_lines(tables, whole, by_customer=True, month=month)
    month_end = F.add_months(month, 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    monthly = (
        lines.where(wall <= month_end)
        .groupBy("shop_id", "month")
        .agg(
            F.countDistinct("customer_id").alias("active_customer_count"),
            F.countDistinct("order_id").alias("period_order_count"),
            F.sum("quantity").alias("_units"),
            F.sum("line_value").alias("_revenue"),
            F.count("line_value").alias("_priced"),
        )
    )
    grid = shops.select(
        "shop_id",
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    zero = F.lit(0).cast("long")
    return grid.join(monthly, ["shop_id", "month"], "left").select(
        "shop_id", "month",
        F.coalesce("active_customer_count", zero).alias("active_customer_count"),
        F.coalesce("period_order_count", zero).alias("period_order_count"),
        F.coalesce(F.col("_units").cast("long"), zero).alias("units"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.when(F.col("_priced") > 0, F.col("_revenue").cast("double") / F.col("_priced")).alias("avg_line_value"),
    )


def monthly_new_customers(items: DataFrame, shops: DataFrame, first_month: dt.date | None, last_month: dt.date | None,
                          tz: str) -> DataFrame:
    """Per shop and local calendar month: customers whose first purchase falls in it, and the running total.

    A customer's first purchase is its earliest line of the shop, any time and
    whatever the line's product, as the RFM first purchase. Lines without a
    timestamp do not count. The running total includes customers from before
    the first month. By default the months run from the first shop's opening
    (``shops`` has ``opened_at``) to the last month before today that brought
    a new customer, so that wrong clocks don't stretch them.
    """
    wall = local_wall_time("_first", tz)
    first = materialize(
        items.where(F.col("purchase_timestamp").isNotNull())
        .groupBy("shop_id", "customer_id")
        .agg(F.min("purchase_timestamp").alias("_first"))
        .groupBy("shop_id", F.trunc(F.to_date(wall), "MONTH").alias("month"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    opened = F.min(F.trunc(F.to_date(local_wall_time("opened_at", tz)), "MONTH"))
    last_month = last_month or first.where(F.col("month") <= F.current_date()).agg(F.max("month")).first()[0]
    first_month = first_month or shops.agg(opened).first()[0] or last_month
    if last_month is None or first_month > last_month:
        last_month = first_month = first_month or dt.date(1970, 1, 1)
    # Customers from before the first month join the running total there.
    early = first.where(F.col("month") < F.lit(first_month)).groupBy("shop_id").agg(F.sum("_new").alias("_early"))
    counted = first.where(F.col("month").between(F.lit(first_month), F.lit(last_month)))
    grid = shops.select(
        "shop_id",
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    running = Window.partitionBy("shop_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(counted, ["shop_id", "month"], "left")
        .join(early, "shop_id", "left")
        .withColumn("new_customers", F.coalesce(F.col("_new"), F.lit(0)).cast("long"))
        .withColumn("customers_to_date",
                    (F.sum("new_customers").over(running) + F.coalesce("_early", F.lit(0))).cast("long"))
        .select("shop_id", "month", "new_customers", "customers_to_date")
    )


def _month_after(month: dt.date) -> dt.date:
    return dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as independent checks.


def _abc(shop_filter: str, period: Period) -> str:
    from storelens.operators.products import abc_sql

    return abc_sql(shop_filter, period)


def _rfm(shop_filter: str, period: Period) -> str:
    from storelens.operators.customers import rfm_sql

    return rfm_sql(shop_filter, period)


_P = Period()
_PREV = _P.previous_year()

ABC_CLASS_SUMMARY_SQL = f"""WITH abc AS ({_abc("p.shop_id = 1", _P)}),
total AS (SELECT sum(revenue) AS t FROM abc)
SELECT segment, CAST(count(*) AS BIGINT) AS products, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN (SELECT t FROM total) <> 0
            THEN CAST(sum(revenue) AS DOUBLE) / CAST((SELECT t FROM total) AS DOUBLE) END AS revenue_share
FROM abc GROUP BY segment"""

RFM_SEGMENT_COUNTS_SQL = f"""WITH rfm AS ({_rfm("p.shop_id = 1", _P)})
SELECT recency_segment, frequency_segment, monetary_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(CAST(spend AS DECIMAL(38,2))) AS DOUBLE) AS spend
FROM rfm GROUP BY ALL"""

RFM_SEGMENT_TRANSITIONS_SQL = f"""WITH cur AS ({_rfm("p.shop_id = 1", _P)}),
prev AS ({_rfm("p.shop_id = 1", _PREV)})
SELECT prev.recency_segment AS prev_recency, prev.frequency_segment AS prev_frequency,
       prev.monetary_segment AS prev_monetary, cur.recency_segment AS recency,
       cur.frequency_segment AS frequency, cur.monetary_segment AS monetary, CAST(count(*) AS BIGINT) AS customers
FROM prev FULL OUTER JOIN cur ON prev.customer_id = cur.customer_id
GROUP BY ALL"""

ABC_CLASS_TRANSITIONS_SQL = f"""WITH cur AS ({_abc("p.shop_id = 1", _P)}),
prev AS ({_abc("p.shop_id = 1", _PREV)})
SELECT prev.segment AS prev_segment, cur.segment AS segment, CAST(count(*) AS BIGINT) AS products
FROM prev FULL OUTER JOIN cur ON prev.product_id = cur.product_id
GROUP BY ALL"""


def _kpi_row(period: Period) -> str:
    from storelens.operators.kpis import kpis_sql

    return kpis_sql("SELECT CAST(1 AS BIGINT) AS shop_id", "p.shop_id = 1", period)


PERIOD_OVER_PERIOD_KPIS_SQL = f"""WITH cur AS (UNPIVOT (SELECT * EXCLUDE (shop_id) REPLACE (
    {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in KPI_COLUMNS)}) FROM ({_kpi_row(_P)}))
  ON COLUMNS(*) INTO NAME kpi VALUE current),
prev AS (UNPIVOT (SELECT * EXCLUDE (shop_id) REPLACE (
    {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in KPI_COLUMNS)}) FROM ({_kpi_row(_PREV)}))
  ON COLUMNS(*) INTO NAME kpi VALUE previous)
SELECT kpi, current, previous, current - previous AS change,
       CASE WHEN previous <> 0 THEN current / previous END AS ratio
FROM cur JOIN prev USING (kpi)"""

TRAILING_YEAR_REPORT_SQL = f"""SELECT timezone('Europe/Helsinki', TIMESTAMP '2024-01-01 00:00:00') AS period_start,
       timezone('Europe/Helsinki', TIMESTAMP '2025-01-01 00:00:00') AS period_end, * EXCLUDE (shop_id)
FROM ({_kpi_row(Period("2024-01-01 00:00:00", "2025-01-01 00:00:00"))})"""


def _true_order_means_sql() -> str:
    from storelens.operators.sales import sales_cte

    return f"""WITH {sales_cte()},
per_order AS (
  SELECT order_id, sum(line_value) AS v, count(DISTINCT product_id) AS np, sum(quantity) AS u
  FROM sales GROUP BY order_id
)
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(sum(v) AS DOUBLE) / nullif(count(v), 0) AS mean_order_value,
       avg(CAST(np AS DOUBLE)) AS mean_order_products, avg(CAST(u AS DOUBLE)) AS mean_order_units
FROM per_order"""


TRUE_ORDER_MEANS_SQL = _true_order_means_sql()

KPIS_BY_MONTH_SQL = """WITH lines AS (
  SELECT p.*, CAST(p.price * p.quantity AS DECIMAL(31,2)) AS line_value,
         timezone('Europe/Helsinki', p.purchase_timestamp) AS wall
  FROM purchase_item p
  WHERE EXISTS (SELECT 1 FROM shop_customer c WHERE c.shop_id = p.shop_id AND c.id = p.customer_id)
    AND EXISTS (SELECT 1 FROM shop_product d WHERE d.shop_id = p.shop_id AND d.id = p.product_id)
),
monthly AS (
  SELECT shop_id, CAST(date_trunc('month', wall) AS DATE) AS month,
         count(DISTINCT customer_id) AS a, count(DISTINCT order_id) AS o, sum(quantity) AS u,
         sum(line_value) AS r, count(line_value) AS priced
  FROM lines
  WHERE wall >= TIMESTAMP '2022-01-01 00:00:00'
    AND wall <= date_trunc('month', wall) + INTERVAL 1 MONTH - INTERVAL 1 SECOND
    AND CAST(date_trunc('month', wall) AS DATE) <= DATE '2024-12-01'
  GROUP BY ALL
),
grid AS (
  SELECT s.shop_id, CAST(m.m AS DATE) AS month
  FROM (SELECT DISTINCT shop_id FROM shop_info) s,
       range(DATE '2022-01-01', DATE '2024-12-02', INTERVAL 1 MONTH) m(m)
)
SELECT g.shop_id, g.month, CAST(coalesce(a, 0) AS BIGINT) AS active_customer_count,
       CAST(coalesce(o, 0) AS BIGINT) AS period_order_count, CAST(coalesce(u, 0) AS BIGINT) AS units,
       coalesce(CAST(r AS DOUBLE), 0.0) AS revenue,
       CASE WHEN priced > 0 THEN CAST(r AS DOUBLE) / priced END AS avg_line_value
FROM grid g LEFT JOIN monthly USING (shop_id, month)"""

MONTHLY_NEW_CUSTOMERS_SQL = """WITH firsts AS (
  SELECT shop_id, customer_id,
         CAST(date_trunc('month', timezone('Europe/Helsinki', min(purchase_timestamp))) AS DATE) AS month
  FROM purchase_item WHERE purchase_timestamp IS NOT NULL GROUP BY shop_id, customer_id
),
bounds AS (
  SELECT (SELECT CAST(date_trunc('month', timezone('Europe/Helsinki', min(opened_at))) AS DATE) FROM shop_info) AS low,
         (SELECT max(month) FROM firsts WHERE month <= current_date) AS high
),
grid AS (
  SELECT s.shop_id, CAST(m.m AS DATE) AS month
  FROM (SELECT DISTINCT shop_id FROM shop_info) s,
       (SELECT unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS m FROM bounds) m
)
SELECT g.shop_id, g.month,
       CAST((SELECT count(*) FROM firsts f WHERE f.shop_id = g.shop_id AND f.month = g.month) AS BIGINT) AS new_customers,
       CAST((SELECT count(*) FROM firsts f WHERE f.shop_id = g.shop_id AND f.month <= g.month) AS BIGINT) AS customers_to_date
FROM grid g"""
