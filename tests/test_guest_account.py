"""One customer with very many lines, as a shop's guest account, is dealt to several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.model import ShopTables
from storelens.operators.sales import known_lines


@pytest.fixture
def as_if_large(spark):
    """Small tables are shuffled like large ones, so that a few lines show where many would go."""
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_guest_lines_are_dealt_to_several_tasks(spark, as_if_large):
    # Made up for the test: a guest account with 400 orders, and a customer that is not stored.
    lines = spark.range(401).select(
        F.lit(1).cast("long").alias("shop_id"), F.col("id").cast("string").alias("id"), F.concat(F.lit("o"), "id").alias("order_id"),
        F.when(F.col("id") < 400, "guest").otherwise("unknown").alias("customer_id"), F.lit("p").alias("product_id"),
        F.lit(2).cast("long").alias("quantity"), F.lit(1.5).cast("decimal(10,2)").alias("price"),
        F.lit("2024-05-01").cast("timestamp").alias("purchase_timestamp"))
    tables = ShopTables(spark.createDataFrame([(1, "guest")], "shop_id long, id string"),
                        F.broadcast(spark.createDataFrame([(1, "p")], "shop_id long, id string")), lines)
    tasks = known_lines(lines, tables).groupBy(F.spark_partition_id()).count().collect()
    assert sum(task["count"] for task in tasks) == 400
    assert len(tasks) > 1 and max(task["count"] for task in tasks) < 300, tasks
