"""The sales view: period lines whose customer and product are both stored.

Every period analysis starts here. The period filter compares the bare
timestamp column with two literal instants, so it reaches the Parquet scan;
the shop filter, when given, does too. The dimension tables are used as
left-semi joins: a line is kept once whatever the dimension holds. A guest
account can have a tenth of all lines, so each customer's lines are dealt by
order to several tasks before they are matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.model import PURCHASE_COLUMNS, Period, ShopTables
from storelens.session import dealt, tasks_for

# Tasks that one customer's lines are dealt to.
SPREAD = 8

SALES_COLUMNS = ["shop_id", *[c for c in PURCHASE_COLUMNS if c != "shop_id"], "line_value"]


def in_period(items: DataFrame, period: Period) -> DataFrame:
    """Lines with start <= purchase_timestamp <= end; null timestamps drop out."""
    return items.where(
        F.col("purchase_timestamp").between(F.lit(period.start_instant), F.lit(period.end_instant))
    )


def customer_keys(customers: DataFrame) -> DataFrame:
    return customers.select("shop_id", F.col("id").alias("customer_id"))


def product_keys(products: DataFrame) -> DataFrame:
    return products.select("shop_id", F.col("id").alias("product_id"))


def with_line_value(lines: DataFrame) -> DataFrame:
    """Unit price times quantity, exact: decimal(10,2) × bigint is decimal(31,2)."""
    return lines.withColumn("line_value", F.col("price") * F.col("quantity"))


def sales_lines(tables: ShopTables, period: Period, by_customer: bool = False, **added: Column) -> DataFrame:
    """Period lines with a stored customer and product, plus ``line_value``.

    Columns: shop_id, id, order_id, customer_id, product_id, quantity, price,
    purchase_timestamp, line_value. Zero and negative quantities stay.
    ``added`` columns follow them. They are worked out before the lines are
    moved, so that columns which only they need stay behind.
    """
    return known_lines(in_period(tables.items, period).withColumns(added), tables, by_customer, [*added])


def known_lines(lines: DataFrame, tables: ShopTables, by_customer: bool = False, others: Sequence[str] = ()) -> DataFrame:
    """The lines with a stored customer and product, plus ``line_value`` and the ``others`` of their columns.

    They come grouped by product or, with ``by_customer``, by customer and
    order, so that counting those moves fewer rows.

    Customers and products are the hashed sides, so that no task has to sort
    its lines. What a task holds of the customers is bounded by dealing many
    lines to more tasks than the session's usual number.
    """
    key = ["shop_id", "customer_id", "_share"]
    customers = customer_keys(tables.customers).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    share = F.pmod(F.hash("order_id"), F.lit(SPREAD))
    # The lines follow the customers to as many tasks.
    customers = dealt(customers, tasks_for(tables.items), *key)

    def of_customers(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_share", share).join(customers.hint("shuffle_hash"), key, "left_semi")

    def of_products(rows: DataFrame) -> DataFrame:
        return rows.join(product_keys(tables.products).hint("shuffle_hash"), ["shop_id", "product_id"], "left_semi")

    lines = of_customers(of_products(lines)) if by_customer else of_products(of_customers(lines))
    return with_line_value(lines).select(*SALES_COLUMNS, *others)


def dated_sales(tables: ShopTables) -> DataFrame:
    """Sales of the whole history; lines without a time drop out."""
    return known_lines(tables.items.where(F.col("purchase_timestamp").isNotNull()), tables)


def orphan_lines(tables: ShopTables, period: Period) -> DataFrame:
    """Period lines that the sales view drops, with the reason.

    ``reason`` is 'customer', 'product' or 'both'. Together with
    :func:`sales_lines` these are exactly the period's lines.
    """
    lines = in_period(tables.items, period).select(
        "shop_id", "id", "customer_id", "product_id", "purchase_timestamp"
    )
    known_c = customer_keys(tables.customers).distinct().withColumn("_c", F.lit(True))
    known_p = product_keys(tables.products).distinct().withColumn("_p", F.lit(True))
    flagged = (
        lines.join(known_c, ["shop_id", "customer_id"], "left")
        .join(known_p, ["shop_id", "product_id"], "left")
    )
    reason = (
        F.when(F.col("_c").isNull() & F.col("_p").isNull(), "both")
        .when(F.col("_c").isNull(), "customer")
        .when(F.col("_p").isNull(), "product")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("shop_id", "id", "customer_id", "product_id", "purchase_timestamp", "reason")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as independent checks.
# Tables are registered as views under their own names.


def sales_cte(shop_filter: str = "p.shop_id = 1", period: Period | None = None) -> str:
    """A ``sales`` CTE in DuckDB SQL for a shop predicate and a period."""
    period = period or Period()
    return f"""sales AS (
  SELECT p.shop_id, p.id, p.order_id, p.customer_id, p.product_id, p.quantity, p.price,
         p.purchase_timestamp, CAST(p.price * p.quantity AS DECIMAL(31,2)) AS line_value
  FROM purchase_item p
  WHERE {shop_filter}
    AND p.purchase_timestamp BETWEEN timezone('{period.tz}', TIMESTAMP '{period.start}')
                                 AND timezone('{period.tz}', TIMESTAMP '{period.end}')
    AND EXISTS (SELECT 1 FROM shop_customer c WHERE c.shop_id = p.shop_id AND c.id = p.customer_id)
    AND EXISTS (SELECT 1 FROM shop_product d WHERE d.shop_id = p.shop_id AND d.id = p.product_id)
)"""


PERIOD_SALES_LINES_SQL = f"""WITH {sales_cte()}
SELECT id, order_id, customer_id, product_id, quantity, price, purchase_timestamp, line_value FROM sales"""

ORPHAN_PURCHASE_LINES_SQL = f"""WITH lines AS (
  SELECT p.*,
         EXISTS (SELECT 1 FROM shop_customer c WHERE c.shop_id = p.shop_id AND c.id = p.customer_id) AS c_ok,
         EXISTS (SELECT 1 FROM shop_product d WHERE d.shop_id = p.shop_id AND d.id = p.product_id) AS p_ok
  FROM purchase_item p
  WHERE p.shop_id = 1
    AND p.purchase_timestamp BETWEEN timezone('Europe/Helsinki', TIMESTAMP '2024-01-01 00:00:00')
                                 AND timezone('Europe/Helsinki', TIMESTAMP '2024-12-31 23:59:59')
)
SELECT id, customer_id, product_id, purchase_timestamp,
       CASE WHEN NOT c_ok AND NOT p_ok THEN 'both' WHEN NOT c_ok THEN 'customer' ELSE 'product' END AS reason
FROM lines WHERE NOT (c_ok AND p_ok)"""
