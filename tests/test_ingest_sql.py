"""Ingest jobs equal independent DuckDB statements of them, at two scales."""

from __future__ import annotations

import pytest

from storelens.operators import upsert
from storelens.plans import ingest
from storelens.sources import text
from tests.compare import assert_same

CASES = [
    (ingest.load_customer_text, text.LOAD_CUSTOMER_TEXT_SQL, ["id"]),
    (ingest.load_catalogue_text, text.LOAD_CATALOGUE_TEXT_SQL, ["id"]),
    (ingest.text_line_rejects, text.TEXT_LINE_REJECTS_SQL, ["source", "file", "line_no"]),
    (ingest.upsert_customers, upsert.UPSERT_CUSTOMERS_SQL, ["shop_id", "id"]),
    (ingest.upsert_products, upsert.UPSERT_PRODUCTS_SQL, ["shop_id", "id"]),
    (ingest.upsert_purchases, upsert.UPSERT_PURCHASES_SQL, ["shop_id", "id"]),
    (ingest.constraint_violations, upsert.CONSTRAINT_VIOLATIONS_SQL, ["source", "page", "position", "rule"]),
    (ingest.stored_key_violations, upsert.STORED_KEY_VIOLATIONS_SQL, None),
    (ingest.sync_shop, upsert.SYNC_SHOP_SQL, ["table"]),
    (ingest.sync_all_shops, upsert.SYNC_ALL_SHOPS_SQL, ["shop_id", "table"]),
    (ingest.paged_sync_replay, upsert.PAGED_SYNC_REPLAY_SQL, ["page"]),
    (ingest.shop_partitioned_write, upsert.SHOP_PARTITIONED_WRITE_SQL, ["table", "shop_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_scale(spark, small_dir, duck_small, job, sql, keys):
    assert_same(job(spark, small_dir), duck_small, sql, sort_by=keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_mid_scale(spark, mid_dir, duck_mid, job, sql, keys):
    assert_same(job(spark, mid_dir), duck_mid, sql, sort_by=keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, job, sql, keys):
    assert_same(job(spark, odd_dir), duck_odd, sql, sort_by=keys)


# The largest scale is the first with malformed text lines; the text jobs are cheap enough to run on it.
@pytest.mark.parametrize("job,sql,keys", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_text_jobs_large_scale(spark, large_dir, duck_large, job, sql, keys):
    assert_same(job(spark, large_dir), duck_large, sql, sort_by=keys)
