"""Many rows are dealt to more tasks, so that what one task holds in memory stays the same."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from storelens import session
from storelens.model import ShopTables
from storelens.operators import  summaries, upsert
from storelens.operators.sales import known_lines


@pytest.fixture
def twenty_rows_a_task(monkeypatch):
    monkeypatch.setattr(session, "ROWS_AT_ONCE", 20)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark):
    # Made up for the test: 1,000 lines in orders of four.
    return spark.range(1000).select(
        F.lit(1).cast("long").alias("shop_id"), F.col("id").cast("string").alias("id"), F.expr("id div 4").cast("string").alias("order_id"),
        F.expr("id % 50").cast("string").alias("customer_id"), F.expr("id % 9").cast("string").alias("product_id"),
        F.lit(2).cast("long").alias("quantity"), F.lit(1.5).cast("decimal(10,2)").alias("price"),
        F.lit("2024-05-01").cast("timestamp").alias("purchase_timestamp"))


def test_known_lines_are_dealt_by_their_number_and_not_sorted(spark, twenty_rows_a_task):
    lines = _lines(spark)
    tables = ShopTables(lines.select("shop_id", F.col("customer_id").alias("id")).distinct(),
                        lines.select("shop_id", F.col("product_id").alias("id")).distinct(), lines)
    known = known_lines(lines, tables)
    plan = _plan(known)
    assert "SortMergeJoin" not in plan
    assert "_share" in plan and ", 51), REPARTITION_BY_NUM" in plan
    assert known.count() == 1000


def test_merged_rows_come_in_ranges_of_shops(spark, twenty_rows_a_task):
    # Made up for the test: five shops with 40 products each, and one row without a shop.
    stored = spark.range(200).select(
        F.col("id").cast("string").alias("id"), F.expr("id % 5").alias("shop_id"), F.lit("old").alias("title"), F.lit("u").alias("url"))
    stored = stored.unionByName(spark.createDataFrame([("0", None, "old", "u")], stored.schema))
    page = spark.createDataFrame([("0", 0, "new", "u", 1, 1), ("0", None, "new", "u", 1, 2), ("x", 3, "new", "u", 1, 3)],
                                 "id string, shop_id long, title string, url string, page long, position long")
    merged = upsert.merge(stored, page, upsert.PRODUCTS).withColumn("task", F.spark_partition_id())
    rows = merged.collect()
    assert len(rows) == 203 and sum(row["title"] == "new" for row in rows) == 3
    assert len({row["task"] for row in rows}) > 5
    assert len({(row["task"], row["shop_id"]) for row in rows}) <= 11 + 6


def test_monthly_kpis_move_few_columns_and_count_orders_where_they_meet(spark):
    # Made up for the test: an order of two customers, a line between two months, and lines without a customer, order or known product.
    rows = [("o1", "c1", "p1", 2, 5, "2024-01-10 00:00:00"), ("o1", "c2", "p1", 1, None, "2024-01-31 23:59:59"), ("o2", "c1", "p1", 1, 5, "2024-01-31 23:59:59.5"),
            ("o3", None, "p1", 1, 5, "2024-01-11 00:00:00"), ("o4", "c1", "p9", 1, 5, "2024-01-11 00:00:00"), (None, "c1", "p1", 3, 1, "2024-02-01 00:00:00")]
    lines = spark.createDataFrame(
        [(str(i), 1, order, customer, product, quantity, price, time) for i, (order, customer, product, quantity, price, time) in enumerate(rows)],
        "id string, shop_id long, order_id string, customer_id string, product_id string, quantity long, price int, purchase_timestamp string")
    lines = lines.withColumn("price", F.col("price").cast("decimal(10,2)")).withColumn("purchase_timestamp", F.to_timestamp("purchase_timestamp"))
    keys = "id string, shop_id long"
    tables = ShopTables(spark.createDataFrame([("c1", 1), ("c1", 1), ("c2", 1), (None, 1)], keys), spark.createDataFrame([("p1", 1), ("p1", 1)], keys), lines)
    found = summaries.monthly_kpis(tables, spark.createDataFrame([(1,)], "shop_id long"), dt.date(2024, 1, 1), dt.date(2024, 2, 1), "UTC")
    plan = _plan(found)
    moved = re.search(r"Exchange hashpartitioning\(shop_id#\d+L, customer_id.*?Exchange hashpartitioning\(shop_id#\d+L, product_id", plan, re.DOTALL)
    assert moved and "purchase_timestamp" not in plan[:moved.end()]
    assert sorted(tuple(row)[1:] for row in found.collect()) == [(dt.date(2024, 1, 1), 2, 1, 3, 10.0, 10.0), (dt.date(2024, 2, 1), 1, 0, 3, 3.0, 3.0)]
