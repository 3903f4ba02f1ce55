"""Streaming upserts end equal to the batch upserts, whatever the batches and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from storelens.operators import upsert
from storelens.plans import streaming
from storelens.streaming.upserts import (
    UpsertStream, apply_daily_delta, daily_delta, line_contributions, merge_versioned, upsert_stream,
)
from tests.compare import assert_same


def _split_pages(source: str, table: str, parts: int) -> str:
    """Copy a page table into ``parts`` files in delivery order, in a new folder."""
    folder = tempfile.mkdtemp(prefix="pages-")
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    order = pc.sort_indices(rows, sort_keys=[("page", "ascending"), ("position", "ascending")])
    rows = rows.take(order)
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), os.path.join(folder, f"{table}-{i:04d}.parquet"))
    return folder


def test_customer_stream_equals_batch_upsert(spark, mid_dir, duck_mid):
    assert_same(streaming.stream_customer_upsert(spark, mid_dir), duck_mid, upsert.UPSERT_CUSTOMERS_SQL,
                sort_by=["shop_id", "id"])


def test_product_stream_equals_batch_upsert(spark, mid_dir, duck_mid):
    assert_same(streaming.stream_product_upsert(spark, mid_dir), duck_mid, upsert.UPSERT_PRODUCTS_SQL,
                sort_by=["shop_id", "id"])


def _in_part_files(spark, source: str, *tables: str) -> str:
    """Copy tables into a new folder, each as a folder of part files, as Spark writes them."""
    folder = tempfile.mkdtemp(prefix="shop-")
    for table in tables:
        spark.read.parquet(os.path.join(source, f"{table}.parquet")).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_customer_pages_in_part_files(spark, mid_dir, duck_mid):
    folder = _in_part_files(spark, mid_dir, "shop_customer", "customer_page")
    assert_same(streaming.stream_customer_upsert(spark, folder), duck_mid, upsert.UPSERT_CUSTOMERS_SQL, sort_by=["shop_id", "id"])


def test_daily_revenue_of_pages_in_part_files(spark, mid_dir, duck_mid):
    folder = _in_part_files(spark, mid_dir, "purchase_item", "purchase_page")
    assert_same(streaming.stream_daily_revenue(spark, folder), duck_mid, streaming.STREAM_DAILY_REVENUE_SQL, sort_by=["shop_id", "date"])


def test_product_pages_in_part_files(spark, mid_dir, duck_mid):
    folder = _in_part_files(spark, mid_dir, "shop_product", "product_page")
    assert_same(streaming.stream_product_upsert(spark, folder), duck_mid, upsert.UPSERT_PRODUCTS_SQL, sort_by=["shop_id", "id"])


def test_purchase_pages_in_part_files(spark, mid_dir, duck_mid):
    folder = _in_part_files(spark, mid_dir, "purchase_item", "purchase_page")
    assert_same(streaming.stream_purchase_upsert(spark, folder), duck_mid, upsert.UPSERT_PURCHASES_SQL, sort_by=["shop_id", "id"])


def test_purchase_stream_in_many_batches_with_a_restart(spark, mid_dir, duck_mid):
    pages = _split_pages(mid_dir, "purchase_page", 4)
    initial = os.path.join(mid_dir, "purchase_item.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    early = tempfile.mkdtemp(prefix="pages-early-")
    names = sorted(os.listdir(pages))
    for name in names[:2]:
        os.link(os.path.join(pages, name), os.path.join(early, name))
    # First run sees only the early files, one per batch, then stops.
    first = upsert_stream(spark, early, "purchase_item", initial, root=root, daily_tz="Europe/Helsinki",
                          max_files_per_trigger=1)
    assert first.log.latest("lines") is not None
    for name in names[2:]:
        os.link(os.path.join(pages, name), os.path.join(early, name))
    # The restart resumes from the checkpoint and only takes the new files.
    target = upsert_stream(spark, early, "purchase_item", initial, root=root, daily_tz="Europe/Helsinki",
                           max_files_per_trigger=1)
    assert_same(target.result(), duck_mid, upsert.UPSERT_PURCHASES_SQL, sort_by=["shop_id", "id"])
    assert_same(target.daily_result(), duck_mid, streaming.STREAM_DAILY_REVENUE_SQL, sort_by=["shop_id", "date"])


def test_job_resumes_under_its_root(spark, mid_dir, duck_mid):
    pages = _split_pages(mid_dir, "customer_page", 2)
    folder, root = tempfile.mkdtemp(prefix="shop-"), tempfile.mkdtemp(prefix="stream-")
    stored = pq.read_table(os.path.join(mid_dir, "shop_customer.parquet"))
    for name in sorted(os.listdir(pages)):
        pq.write_table(stored, os.path.join(folder, "shop_customer.parquet"))
        os.link(os.path.join(pages, name), os.path.join(folder, name))
        result = streaming.stream_customer_upsert(spark, folder, root)
        stored = stored.slice(0, 0)  # the second run has only the first one's table to build on
    assert_same(result, duck_mid, upsert.UPSERT_CUSTOMERS_SQL, sort_by=["shop_id", "id"])


def test_replayed_batch_is_applied_once(spark, mid_dir, duck_mid):
    pages = _split_pages(mid_dir, "purchase_page", 2)
    files = sorted(os.listdir(pages))
    initial = os.path.join(mid_dir, "purchase_item.parquet")
    target = UpsertStream(spark, upsert.PURCHASES, initial, tempfile.mkdtemp(prefix="stream-"), "Europe/Helsinki")
    batches = [spark.read.parquet(os.path.join(pages, f)) for f in files]
    target.process(batches[0], 0)
    target.process(batches[0], 0)
    target.process(batches[1], 1)
    target.process(batches[1], 1)
    assert_same(target.result(), duck_mid, upsert.UPSERT_PURCHASES_SQL, sort_by=["shop_id", "id"])
    assert_same(target.daily_result(), duck_mid, streaming.STREAM_DAILY_REVENUE_SQL, sort_by=["shop_id", "date"])


def test_batches_out_of_order_give_the_same_table(spark, mid_dir, duck_mid):
    pages = _split_pages(mid_dir, "customer_page", 3)
    files = sorted(os.listdir(pages))
    initial = os.path.join(mid_dir, "shop_customer.parquet")
    target = UpsertStream(spark, upsert.CUSTOMERS, initial, tempfile.mkdtemp(prefix="stream-"))
    for batch_id, name in enumerate(reversed(files)):
        target.process(spark.read.parquet(os.path.join(pages, name)), batch_id)
    assert_same(target.result(), duck_mid, upsert.UPSERT_CUSTOMERS_SQL, sort_by=["shop_id", "id"])


# Made up for the test: stored lines (one of them twice, one without a shop) and a page of deliveries.
LINE = "id string, shop_id long, order_id string, customer_id string, product_id string, quantity long"
STORED = [("old", 1, 2, None, None), ("twice", 1, 2, None, None), ("twice", 1, 2, None, None), ("late", 1, 2, 9, 1), ("lost", None, 2, None, None)]
PAGE = [("old", 1, 3, 5, 1), ("twice", 1, 3, 5, 2), ("late", 1, 3, 5, 3), ("lost", None, 3, 5, 4), ("new", 1, 3, 5, 5), ("new", 1, 4, 6, 1),
        ("astray", 1, 3, 5, None)]


def _versions(spark, rows, price: str):
    lines = [(key, shop, "o", "c", "p", 1, float(day), dt.datetime(2024, 5, day, 12), page, position) for key, shop, day, page, position in rows]
    made = spark.createDataFrame(lines, f"{LINE}, price double, purchase_timestamp timestamp, page long, position int")
    return made.withColumn("price", made.price.cast(price))


def test_days_follow_the_newest_lines(spark):
    stored, page = _versions(spark, STORED, "decimal(10,2)"), _versions(spark, PAGE, "double")
    delta = daily_delta(stored, page, upsert.PURCHASES, "UTC")
    days = apply_daily_delta(line_contributions(stored, "UTC", 1), delta).collect()
    # The late delivery changes nothing, and neither do lines without a shop or a position.
    assert sorted((r.shop_id or 0, r.date.day, int(r._sum), r._lines) for r in days) == [(0, 2, 2, 1), (1, 2, 2, 1), (1, 3, 6, 2), (1, 4, 4, 1)]


def test_stored_lines_are_moved_before_they_are_sorted(spark):
    stored, page = _versions(spark, STORED, "decimal(10,2)"), _versions(spark, PAGE, "double")
    merged = merge_versioned(stored, page, upsert.PURCHASES)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max_by") < plan.index("REPARTITION_BY_COL")
    assert sorted((r.id, r.purchase_timestamp.day) for r in merged.collect()) == [
        ("astray", 3), ("late", 2), ("lost", 3), ("new", 4), ("old", 3), ("twice", 3)]
    delta = daily_delta(stored, page, upsert.PURCHASES, "UTC")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in delta
