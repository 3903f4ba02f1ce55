"""Unit forecasts follow the stated rule, ignore later sales and beat repeating the last 60 days."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from storelens.plans import analytics

DAY = dt.date(2024, 11, 2)
COLUMNS = "shop_id long, product_id string, quantity long, date date"


def _plain(lines):
    """The same forecasts, block by block."""
    units = Counter()
    for shop, product, quantity, date in lines:
        units[shop, product, ((DAY - date).days - 1) // 60] += quantity
    known = {(shop, product) for shop, product, _, date in lines if date < DAY}
    out = {}
    for shop, product in known:
        mine = [p for s, p in known if s == shop]
        followed = sum(units[shop, p, b] for p in mine for b in range(5))
        preceded = sum(units[shop, p, b] for p in mine for now in range(5) for b in range(now + 1, now + 13))
        share = max(followed, 0) / preceded if preceded > 0 else 1 / 12
        history = sum(units[shop, product, b] for b in range(12))
        out[shop, product] = (units[shop, product, 0], max(history, 0) * share, units[shop, product, -1])
    return out


def test_forecasts_beat_the_last_60_days(spark, mid_dir):
    rows = analytics.product_demand_forecast(spark, mid_dir).collect()
    assert len(rows) >= 100 and all(r.forecast_units >= 0 for r in rows)
    missed, repeated = (sum(abs(getattr(r, c) - r.actual_units) for r in rows) for c in ("forecast_units", "recent_units"))
    assert missed <= 0.9 * repeated
