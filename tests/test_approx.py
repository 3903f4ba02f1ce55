"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import defaultdict
from storelens.plans import analytics
from tests.compare import spark_rows

CUTS = (0.33, 0.67)


def test_distinct_counts_within_five_percent(spark, mid_dir):
    exact = {r[0]: r for r in spark_rows(analytics.all_shops_kpis(spark, mid_dir))}
    approx = spark_rows(analytics.approx_period_distinct_counts(spark, mid_dir))
    assert approx
    for shop_id, customers, products, orders in approx:
        e = exact[shop_id]
        for estimate, truth in ((customers, e[4]), (products, e[5]), (orders, e[6])):
            assert abs(estimate - truth) <= 0.05 * truth


def test_daily_buyers_within_five_percent(spark, mid_dir, duck_mid):
    from storelens.operators.sales import sales_cte

    exact_sql = f"""WITH {sales_cte("TRUE")}
SELECT shop_id, CAST(timezone('Europe/Helsinki', purchase_timestamp) AS DATE) AS d, count(DISTINCT customer_id)
FROM sales GROUP BY ALL"""
    exact = {(s, d): n for s, d, n in duck_mid.execute(exact_sql).fetchall()}
    approx = spark_rows(analytics.approx_daily_active_buyers(spark, mid_dir))
    assert len(approx) == len(exact)
    for shop_id, day, buyers in approx:
        truth = exact[(shop_id, day)]
        assert abs(buyers - truth) <= 0.05 * truth


def _ranks(values: list) -> list[float]:
    """Exact percent ranks: nulls smallest, ties share the lowest rank."""
    n = len(values)
    if n == 1:
        return [0.0]
    key = [(v is not None, v) for v in values]
    return [sum(1 for other in key if other < k) / (n - 1) for k in key]


def test_spend_quantiles_hit_their_ranks(spark, mid_dir):
    rfm = spark_rows(analytics.all_shops_customer_rfm(spark, mid_dir))
    spend = defaultdict(list)
    for r in rfm:
        if r[9] is not None:
            spend[r[0]].append(r[9])
    rows = spark_rows(analytics.approx_spend_quantiles(spark, mid_dir))
    assert sorted(r[0] for r in rows) == sorted(spend)
    for shop_id, customers, q33, q67 in rows:
        values = spend[shop_id]
        assert customers == len(values)
        for q, target in ((q33, 0.33), (q67, 0.67)):
            assert min(values) <= q <= max(values)
            _assert_rank(values, q, target)


def _assert_rank(values, q, target):
    assert sum(v < q for v in values) / len(values) <= target + 0.01, (target, q)
    assert sum(v <= q for v in values) / len(values) >= target - 0.01, (target, q)


def test_approx_rfm_differs_only_near_cuts(spark, mid_dir):
    exact = spark_rows(analytics.customer_rfm(spark, mid_dir))
    approx = {r[0]: r for r in spark_rows(analytics.approx_customer_rfm(spark, mid_dir))}
    assert len(approx) == len(exact)
    measures = {"recency": 6, "frequency": 9, "monetary": 8}
    segment_at = {"recency": 10, "frequency": 11, "monetary": 12}
    for name, col in measures.items():
        ranks = _ranks([r[col] for r in exact])
        for r, rank in zip(exact, ranks):
            got = approx[r[1]][segment_at[name] - 1]
            if all(abs(rank - c) > 0.01 for c in CUTS):
                assert got == r[segment_at[name]], (name, r[1], rank)
    by_value = defaultdict(set)
    for r in approx.values():
        by_value[("monetary", r[7])].add(r[11])
    assert all(len(s) == 1 for s in by_value.values())
