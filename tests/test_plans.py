"""Physical plans: filters reach the scan, no Python UDFs, no shop-wide window, shop partitions prune."""

from __future__ import annotations

import pytest

from storelens.model import Period, read_shop_tables
from storelens.operators.sales import orphan_lines, sales_lines
from storelens.plans import analytics, ingest
from storelens.sources.store import TableStore

PERIOD_JOBS = [
    analytics.period_sales_lines, analytics.shop_kpis, analytics.product_abc, analytics.customer_rfm,
    analytics.daily_revenue, analytics.revenue_chart, analytics.all_shops_product_abc,
    analytics.all_shops_customer_rfm, analytics.all_shops_revenue_chart,
]


def _plan(df) -> str:
    """The formatted physical plan, scan details in full."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _orphan_lines(spark, folder):
    return orphan_lines(read_shop_tables(spark, folder).for_shop(1), Period())


@pytest.mark.parametrize("job", PERIOD_JOBS, ids=[j.__name__ for j in PERIOD_JOBS])
def test_no_python_udf_and_no_single_partition_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    assert "SinglePartition" not in plan


def test_single_shop_jobs_prune_the_shop_at_the_scan(spark, small_dir):
    plan = _plan(analytics.daily_revenue(spark, small_dir, shop_id=2))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and all("EqualTo(shop_id,2)" in p for p in pushed), pushed


def test_shop_partitions_prune(spark, small_dir):
    store = TableStore(spark, small_dir)
    df = spark.read.parquet(f"{small_dir}/purchase_item.parquet")
    stored = store.commit("purchase_item", df, df.columns)
    one = stored.where("shop_id = 3")
    plan = _plan(one)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert filters and all("(shop_id#" in f and "= 3)" in f for f in filters), filters
    assert one.count() == df.where("shop_id = 3").count()
    rows = {r["shop_id"]: r["rows"] for r in ingest.shop_partitioned_write(spark, small_dir)
            .where("table = 'purchase_item'").collect()}
    assert rows[3] == one.count()
