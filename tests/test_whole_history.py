"""Jobs over the whole history agree with plain SQL, or with the one-period jobs run for each of their periods."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.model import Period
from storelens.plans import analytics
from tests.compare import spark_rows


def _months_to(month: dt.date, months: int) -> Period:
    first = month.year * 12 + month.month - months
    last = calendar.monthrange(month.year, month.month)[1]
    return Period(f"{first // 12:04}-{first % 12 + 1:02}-01 00:00:00", f"{month.year:04}-{month.month:02}-{last} 23:59:59")


def test_monthly_segments_equal_each_months_own(spark, small_dir):
    found = analytics.rfm_segments_by_month(spark, small_dir).cache()
    columns = ["shop_id", *found.columns[2:]]
    for month in (dt.date(2022, 1, 1), dt.date(2024, 10, 1)):
        want = analytics.all_shops_customer_rfm(spark, small_dir, _months_to(month, 1)).select(*columns)
        got = found.where(F.col("month") == month).select(*columns)
        assert sorted(map(repr, spark_rows(got))) == sorted(map(repr, spark_rows(want))) and got.count() > 0
