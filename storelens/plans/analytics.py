"""Period analytics jobs over the stored tables in a folder.

Every job takes ``(spark, folder)`` plus keyword parameters with the defaults
a shop analyst uses: shop 1 and the calendar year 2024 in Europe/Helsinki.
The single-shop jobs filter on ``shop_id`` at the scan; the all-shop jobs run
the same operators grouped by shop, so each shop is ranked and fitted on its
own without any shop's rows touching another's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.timefns import local_day
from storelens.model import DEFAULT_TZ, Period, read_shop_tables, read_table
from storelens.operators import (
    approx, backtest, baskets, customers, demand, forecast, kpis, monthly, products, repurchase, sales, summaries,
)
from storelens.session import dealt, materialize, tasks_for
from storelens.sources.store import write_side_output

DEFAULT_SHOP = 1
DEFAULT_PERIOD = Period()
HISTORY_FIRST_MONTH = dt.date(2022, 1, 1)
HISTORY_LAST_MONTH = dt.date(2024, 12, 1)


def _shops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_info").select("shop_id")


def period_sales_lines(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                       period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One shop's sales lines in the period, with their exact line value."""
    tables = read_shop_tables(spark, folder).for_shop(shop_id)
    return sales.sales_lines(tables, period).drop("shop_id")


def orphan_purchase_lines(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                          period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Period lines dropped from the sales view for an unknown customer and/or product.

    The list is also written as a data-quality side output under the shared
    work folder, and returned read back from there.
    """
    tables = read_shop_tables(spark, folder).for_shop(shop_id)
    orphans = sales.orphan_lines(tables, period).drop("shop_id")
    return spark.read.parquet(write_side_output(spark, "orphan-purchase-lines", orphans)).select(*orphans.columns)


def shop_kpis(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
              period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The eleven KPIs of one shop and period."""
    return kpis.shop_kpis(read_shop_tables(spark, folder), period, shop_id)


def all_shops_kpis(spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The eleven KPIs of every shop in shop_info, in one job."""
    return kpis.kpis(read_shop_tables(spark, folder), period, _shops(spark, folder))


def trailing_year_report(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                         as_of: str = "2025-01-01 00:00:00", tz: str = DEFAULT_PERIOD.tz) -> DataFrame:
    """KPIs over the calendar year ending at ``as_of`` (local time in ``tz``)."""
    period = Period.trailing_year(as_of, tz)
    row = kpis.shop_kpis(read_shop_tables(spark, folder), period, shop_id)
    return row.select(
        F.lit(period.start_instant).alias("period_start"),
        F.lit(period.end_instant).alias("period_end"),
        *kpis.KPI_COLUMNS,
    )


def product_abc(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                period: Period = DEFAULT_PERIOD) -> DataFrame:
    """ABC classes of one shop's products sold in the period."""
    return products.product_abc(read_shop_tables(spark, folder), period, shop_id).drop("shop_id")


def all_shops_product_abc(spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """ABC classes of every shop, ranked within each shop."""
    return products.product_abc(read_shop_tables(spark, folder), period)


def customer_rfm(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                 period: Period = DEFAULT_PERIOD) -> DataFrame:
    """RFM classes of one shop's active customers."""
    return customers.customer_rfm(read_shop_tables(spark, folder), period, shop_id).drop("shop_id")


def all_shops_customer_rfm(spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """RFM classes of every shop's active customers, ranked within each shop."""
    return customers.customer_rfm(read_shop_tables(spark, folder), period)


def _daily(spark: SparkSession, folder: str, shop_id: int | None, period: Period) -> DataFrame:
    tables = read_shop_tables(spark, folder).for_shop(shop_id)
    return forecast.daily_revenue(sales.sales_lines(tables, period), period.tz)


def daily_revenue(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                  period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue, lines and units per local day with sales."""
    return _daily(spark, folder, shop_id, period).drop("shop_id")


def calendar_daily_revenue(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                           period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue and lines for every calendar day of the period, zero on days without sales."""
    daily = _daily(spark, folder, shop_id, period)
    return forecast.calendar_daily_revenue(daily, kpis.shop_list(spark, shop_id), period).drop("shop_id")


def revenue_trend(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                  period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The least-squares line of daily revenue on the day ordinal, as one row."""
    trend = forecast.revenue_trend(_daily(spark, folder, shop_id, period))
    return kpis.shop_list(spark, shop_id).join(trend, "shop_id", "left").select(
        F.coalesce("days", F.lit(0).cast("long")).alias("days"),
        F.coalesce("fitted_days", F.lit(0).cast("long")).alias("fitted_days"),
        "slope", "intercept", "last_date",
    )


def revenue_chart(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                  period: Period = DEFAULT_PERIOD, x_step: int = 2) -> DataFrame:
    """Daily revenue and 60 forecast days, with the published two-steps-per-day forecast."""
    return forecast.revenue_chart(_daily(spark, folder, shop_id, period), x_step=x_step).drop("shop_id")


def revenue_chart_step_one(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                           period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Daily revenue and 60 forecast days, advancing the fitted line one step per day."""
    return revenue_chart(spark, folder, shop_id, period, x_step=1)


def all_shops_revenue_chart(spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each shop's daily revenue and its own 60-day forecast."""
    return forecast.revenue_chart(_daily(spark, folder, None, period), x_step=2)


def true_order_means(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                     period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Orders and the per-order means of value, distinct products and units."""
    tables = read_shop_tables(spark, folder).for_shop(shop_id)
    sold = dealt(sales.sales_lines(tables, period), tasks_for(tables.items), "shop_id", "order_id")
    means = summaries.true_order_means(sold)
    return kpis.shop_list(spark, shop_id).join(means, "shop_id", "left").select(
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        "mean_order_value", "mean_order_products", "mean_order_units",
    )


def abc_class_summary(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                      period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Products, units and revenue per ABC class."""
    abc = products.product_abc(read_shop_tables(spark, folder), period, shop_id)
    return summaries.abc_class_summary(abc).drop("shop_id")


def rfm_segment_counts(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                       period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Customers, orders and spend per RFM class combination."""
    rfm = customers.customer_rfm(read_shop_tables(spark, folder), period, shop_id)
    return summaries.rfm_segment_counts(rfm).drop("shop_id")


def rfm_segment_transitions(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                            period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Customers moving between RFM classes since the same period a year earlier."""
    tables = read_shop_tables(spark, folder)
    previous = customers.customer_rfm(tables, period.previous_year(), shop_id)
    current = customers.customer_rfm(tables, period, shop_id)
    return summaries.rfm_segment_transitions(previous, current).drop("shop_id")


def abc_class_transitions(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                          period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Products moving between ABC classes since the same period a year earlier."""
    tables = read_shop_tables(spark, folder)
    previous = products.product_abc(tables, period.previous_year(), shop_id)
    current = products.product_abc(tables, period, shop_id)
    return summaries.abc_class_transitions(previous, current).drop("shop_id")


def period_over_period_kpis(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                            period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each KPI for the period and the same period a year earlier, with change and ratio."""
    tables = read_shop_tables(spark, folder)
    shops = kpis.shop_list(spark, shop_id)
    scoped = tables.for_shop(shop_id)
    current = kpis.kpis(scoped, period, shops)
    previous = kpis.kpis(scoped, period.previous_year(), shops)
    return summaries.period_over_period(current, previous).drop("shop_id")


def kpis_by_month(spark: SparkSession, folder: str, tz: str = DEFAULT_PERIOD.tz) -> DataFrame:
    """Monthly period KPIs of every shop over the three years of history."""
    return summaries.monthly_kpis(
        read_shop_tables(spark, folder), _shops(spark, folder), HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH, tz
    )


def approx_period_distinct_counts(spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per shop with sales: approximate distinct buyers, products and orders of the period."""
    return approx.distinct_counts(sales.sales_lines(read_shop_tables(spark, folder), period))


def approx_daily_active_buyers(spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per shop and local day with sales: approximate distinct buyers."""
    return approx.daily_buyers(sales.sales_lines(read_shop_tables(spark, folder), period), period.tz)


def approx_spend_quantiles(spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per shop: approximate customer-spend cut points at the 0.33 and 0.67 ranks."""
    measures = customers.customer_measures(read_shop_tables(spark, folder), period)
    return approx.spend_quantiles(measures)


def approx_customer_rfm(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                        period: Period = DEFAULT_PERIOD) -> DataFrame:
    """RFM classes of one shop's active customers from approximate ranks."""
    tables = read_shop_tables(spark, folder).for_shop(shop_id)
    return approx.approx_rfm(customers.customer_measures(tables, period), tables.customers).drop("shop_id")


def monthly_new_customers(spark: SparkSession, folder: str, tz: str = DEFAULT_PERIOD.tz,
                          first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """New customers (by first purchase) per shop and month, with running totals; by default over the whole history."""
    shops = read_table(spark, folder, "shop_info").select("shop_id", "opened_at")
    return summaries.monthly_new_customers(
        read_table(spark, folder, "purchase_item"), shops, first_month, last_month, tz
    )


def forecast_backtest(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """How far the 60-day forecasts made at each month end would have missed, for every shop."""
    sold = sales.dated_sales(read_shop_tables(spark, folder))
    return backtest.forecast_backtest(materialize(forecast.daily_revenue(sold, tz)))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products that share an order, with its lift, over each shop's whole history."""
    tables = read_shop_tables(spark, folder)
    return baskets.bought_together(sales.known_lines(tables.items, tables), tasks=tasks_for(tables.items))


def customer_cohort_retention(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """How many customers of each first-purchase month buy in later months, and for how much."""
    tables = read_shop_tables(spark, folder)
    return monthly.cohort_retention(sales.dated_sales(tables), tables.items, tz)


def product_revenue_concentration(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The share of each shop's monthly revenue that its top products take."""
    return monthly.revenue_concentration(sales.dated_sales(read_shop_tables(spark, folder)), tz)


def rfm_segments_by_month(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """RFM classes of every shop's customers for each month with sales."""
    tables = read_shop_tables(spark, folder)
    return monthly.rfm_by_month(sales.dated_sales(tables), tables.items, tz)


def repeat_purchase_scores(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 1, 1), tz: str = DEFAULT_TZ) -> DataFrame:
    """How likely each customer of every shop is to buy again within 60 days of ``day``."""
    # Both years that are looked at, with a day to spare on either side.
    period = Period(f"{day - dt.timedelta(days=repurchase.DAYS + 367)} 00:00:00", f"{day} 23:59:59", tz)
    sold = sales.sales_lines(read_shop_tables(spark, folder), period).withColumn("date", local_day("purchase_timestamp", tz))
    return repurchase.repurchase_scores(materialize(sold.select("shop_id", "customer_id", "order_id", "date", "line_value")), day)


def product_demand_forecast(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 11, 2), tz: str = DEFAULT_TZ) -> DataFrame:
    """Units that each product of every shop will sell in the 60 days from ``day`` on, for restocking."""
    sold = sales.dated_sales(read_shop_tables(spark, folder))
    return demand.product_demand(sold.withColumn("date", local_day("purchase_timestamp", tz)), day)
