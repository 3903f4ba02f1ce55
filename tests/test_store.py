"""Later jobs read what earlier jobs stored, and a job on one shop writes only its rows."""

from __future__ import annotations

import glob
import os

import pytest

from storelens.model import  read_table
from storelens.plans import ingest
from storelens.session import fresh_location
from storelens.sources.store import StoreConflict, TableStore


def _local(root):
    return root.removeprefix("file:")


def test_one_shops_sync_writes_only_its_rows(spark, small_dir):
    root = fresh_location(spark, "store")
    ingest.sync_shop(spark, small_dir, 2, root)
    for name in ("shop_customer", "shop_product", "purchase_item"):
        assert {os.path.basename(p) for p in glob.glob(f"{_local(root)}/{name}/*/shop_id=*")} == {"shop_id=2"}
        before, after = (read_table(spark, folder, name).where("shop_id <> 2") for folder in (small_dir, root))
        assert before.exceptAll(after.select(*before.columns)).isEmpty() and before.count() == after.count()
    ingest.sync_shop(spark, root, 3, root)
    both = TableStore(spark, small_dir)
    for shop in (2, 3):
        ingest.syncing.sync(ingest.syncing.PageConnector(spark, small_dir), both, shop)
    want = both.read("purchase_item")
    got = read_table(spark, root, "purchase_item")
    assert want.exceptAll(got).isEmpty() and want.count() == got.count()


HISTORY_KPIS = ["customer_count", "active_customer_count", "product_count", "sold_product_count", "units", "order_count",
                "period_order_count", "revenue", "avg_line_value", "avg_line_quantity", "active_customer_pct"]


def test_two_jobs_cannot_overwrite_each_other(spark, small_dir):
    root = fresh_location(spark, "store")
    first, second = TableStore(spark, small_dir, root), TableStore(spark, small_dir, root)
    for store in (first, second):
        store.commit("shop_product", store.read("shop_product").limit(0))
    first.save()
    with pytest.raises(StoreConflict):
        second.save()
    assert read_table(spark, root, "shop_product").count() == 0
