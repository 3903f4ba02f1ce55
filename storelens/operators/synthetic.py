"""Reproducible synthetic order history, following the connector's mock rules.

For each customer: a recency draw places the end of its active window at
``as_of`` or 4, 8 or 12 months before it, and a span draw of 2 to 21 months
(at most two years back from ``as_of``) places its start. The number of orders
is ``floor(1.5 × m) + 1`` for the months part ``m`` of that span. Order ``i`` is
dated ``floor(i / 2)`` months and 0 to 19 days before the end of the window and
has 1 to 5 lines of 1 to 3 units of a product picked with probability
proportional to its catalogue priority, at its catalogue price.

Every draw is ``draw(n) = (first 15 hex digits of md5(seed:purpose:key)) mod n``
for a key made of the row's identity, so the same seed gives the same rows
under any partitioning, on any number of executors, and on recomputation of a
lost task. Rows multiply per customer by explode (at most 17 orders of 5
lines), so no customer, shop or product ever gathers in one task.

The weighted pick is a range lookup ``lo <= u < hi`` over cumulative
priorities. It runs as an equi-join: both the draws and the intervals get a
bucket number ``floor(x / width)``, each interval is listed under every bucket
it touches, and the join on ``(shop_id, bucket)`` is followed by the range
test, so no draw meets more than a few intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.timefns import from_utc_wall_time, utc_wall_time
from storelens.operators.ranking import chunked_positions
from storelens.operators.upsert import cents
from storelens.session import materialize

DEFAULT_AS_OF = "2025-01-01 00:00:00"
DEFAULT_SEED = 42
MAX_LINES = 5
MAX_QUANTITY = 3
# Lines that one task makes, about.
LINES_PER_TASK = 150_000
# Catalogue ids per numbering chunk of the cumulative weights.
CATALOGUE_CHUNK = 100_000


def as_of_instant(as_of: str | dt.datetime) -> dt.datetime:
    """``as_of`` (text or naive datetime) read as UTC."""
    if isinstance(as_of, str):
        as_of = dt.datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


def draw(n: Column | int, seed: int, purpose: str, *key: Column) -> Column:
    """A reproducible whole number, uniform in ``0 .. n - 1``, for the row identified by ``key``."""
    n = F.lit(n) if isinstance(n, int) else n
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in key])
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long"), n.cast("long"))


def _customer_key() -> list[Column]:
    # The customer id enters the key as its md5, so ids holding separators cannot collide.
    return [F.col("shop_id"), F.md5(F.col("customer_id"))]


def months_part(start: Column, end: Column) -> Column:
    """The months part (0..11) of the years-months-days span between two dates."""
    months = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    months = months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)
    return F.pmod(months, F.lit(12))


def activity_windows(customers: DataFrame, as_of: str | dt.datetime, seed: int) -> DataFrame:
    """Per customer (``shop_id``, ``customer_id``): start, last_active and the order budget."""
    wall = utc_wall_time(F.lit(as_of_instant(as_of)))
    key = _customer_key()
    r = draw(10, seed, "recency", *key)
    d = draw(20, seed, "span", *key)
    last = F.when(r >= 4, wall).otherwise(F.timestamp_add("MONTH", -4 * r, wall))
    start = F.greatest(F.timestamp_add("MONTH", -(d + 2), last), F.timestamp_add("MONTH", F.lit(-24), wall))
    m = months_part(F.to_date(start), F.to_date(last))
    return customers.select(
        "shop_id", "customer_id",
        from_utc_wall_time(start).alias("start"),
        from_utc_wall_time(last).alias("last_active"),
        (F.floor(F.lit(1.5) * m) + 1).cast("long").alias("orders"),
    )


def weight_intervals(catalogue: DataFrame) -> DataFrame:
    """Per shop, products with priority > 0 in numeric id order with ``[lo, hi)`` of cumulative priority."""
    positive = catalogue.where(F.col("priority") > 0).select(
        "shop_id", F.col("id").alias("product_id"), "priority", "price", F.col("id").cast("long").alias("_n")
    )
    running = chunked_positions(
        positive, ["shop_id"], ["_n", "product_id"], F.floor(F.col("_n") / CATALOGUE_CHUNK),
        weight=F.col("priority").cast("long"), running_col="hi", position_col="_pos",
    )
    return running.select(
        "shop_id", "product_id", "priority", "price",
        (F.col("hi") - F.col("priority")).cast("long").alias("lo"), F.col("hi").cast("long").alias("hi"),
    )


def pick_table(intervals: DataFrame) -> DataFrame:
    """Intervals listed under every lookup bucket they touch, with each shop's total weight and bucket width.

    The width is the shop's mean priority, so the table has about two rows
    per product and each bucket holds a few intervals.
    """
    totals = intervals.groupBy("shop_id").agg(
        F.max("hi").alias("total_weight"),
        F.greatest(F.lit(1), F.ceil(F.max("hi") / F.count(F.lit(1)))).cast("long").alias("width"),
    )
    return intervals.join(totals, "shop_id", "inner").withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("lo") / F.col("width")), F.floor((F.col("hi") - 1) / F.col("width")))),
    )


def pick(draws: DataFrame, table: DataFrame) -> DataFrame:
    """Attach to each draw (``shop_id``, ``u``) the product whose ``[lo, hi)`` holds ``u``."""
    widths = table.select("shop_id", "width").distinct()
    keyed = draws.join(widths, "shop_id", "inner").withColumn("bucket", F.floor(F.col("u") / F.col("width")))
    cand = table.select("shop_id", "bucket", "product_id", "price", "lo", "hi")
    return (
        keyed.join(cand, ["shop_id", "bucket"], "inner")
        .where((F.col("lo") <= F.col("u")) & (F.col("u") < F.col("hi")))
        .drop("bucket", "width", "lo", "hi")
    )


def weighted_draws(intervals: DataFrame, shop_id: int, n: int, seed: int) -> DataFrame:
    """``n`` draws with replacement from one shop's catalogue: draw_id, u, product_id."""
    table = materialize(pick_table(intervals.where(F.col("shop_id") == shop_id)))
    spark = intervals.sparkSession
    total = table.select("shop_id", "total_weight").distinct()
    draws = (
        spark.range(n).withColumnRenamed("id", "draw_id")
        .withColumn("shop_id", F.lit(shop_id).cast("long"))
        .join(F.broadcast(total), "shop_id", "inner")
        .withColumn("u", draw(F.col("total_weight"), seed, "draw", F.col("draw_id")))
    )
    return pick(draws, table).select("draw_id", "u", "product_id")


def purchase_lines(customers: DataFrame, catalogue: DataFrame, as_of: str | dt.datetime, seed: int) -> DataFrame:
    """Synthetic lines for every customer (``shop_id``, ``customer_id``) from its own shop's catalogue.

    Shops without customers or without a product of positive priority give
    no rows. Columns: shop_id, id, order_id, customer_id, product_id,
    quantity, price, purchase_timestamp.
    """
    # The pick table is small (about two rows per product) and read three times: compute it once.
    table = materialize(pick_table(weight_intervals(catalogue)))
    weights = table.select("shop_id", "total_weight").distinct()
    # Each customer turns into up to 85 lines, so customers are spread by the lines to come before the explode.
    orders = activity_windows(customers, as_of, seed).agg(F.sum("orders")).first()[0] or 0
    spread = customers.repartition(1 + orders * (1 + MAX_LINES) // 2 // LINES_PER_TASK, "shop_id", "customer_id")
    windows = activity_windows(spread, as_of, seed)
    key = _customer_key()
    orders = (
        windows.join(weights, "shop_id", "inner")
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("orders") - 1)))
        .withColumn(
            "purchase_timestamp",
            from_utc_wall_time(
                F.timestamp_add(
                    "DAY", -draw(20, seed, "day", *key, F.col("i")),
                    F.timestamp_add("MONTH", -F.floor(F.col("i") / 2), utc_wall_time("last_active")),
                )
            ),
        )
        .withColumn("_lines", 1 + draw(MAX_LINES, seed, "lines", *key, F.col("i")))
    )
    lines = orders.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("_lines") - 1))).select(
        "shop_id", "customer_id", "i", "j", "purchase_timestamp", "total_weight",
        (1 + draw(MAX_QUANTITY, seed, "quantity", *key, F.col("i"), F.col("j"))).cast("long").alias("quantity"),
        draw(F.col("total_weight"), seed, "product", *key, F.col("i"), F.col("j")).alias("u"),
    )
    picked = pick(lines, table)
    order_id = F.concat_ws("-", F.col("shop_id"), F.col("customer_id"), F.col("i"))
    return picked.select(
        "shop_id",
        F.concat_ws("-", order_id, F.col("j")).alias("id"),
        order_id.alias("order_id"),
        "customer_id", "product_id", "quantity",
        cents(F.col("price")).alias("price"),
        "purchase_timestamp",
    )
