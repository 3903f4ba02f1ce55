"""A twelve-line shop built in the test, with every edge the analytics must get right.

All names, ids and amounts are made up for the test. The lines cover both
period bounds, a line one second late, a null price, a null timestamp, an
unknown customer, an unknown product, recency ties and a zero divisor.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storelens.model import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, PURCHASE_SCHEMA, Period, ShopTables
from storelens.operators import  sales
from tests.compare import spark_rows

UTC = dt.timezone.utc
PERIOD = Period("2024-01-01 00:00:00", "2024-01-31 00:00:00", "UTC")


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


LINES = [
    ("i01", "o1", "c1", "p1", 1, "100.00", "2023-12-15 10:00:00"),
    ("i02", "o2", "c1", "p1", 5, "100.00", "2024-01-01 00:00:00"),
    ("i03", "o2", "c1", "p2", 2, "50.00", "2024-01-01 00:00:00"),
    ("i04", "o3", "c2", "p2", 4, "50.00", "2024-01-16 00:00:00"),
    ("i05", "o4", "c3", "p3", 2, "50.00", "2024-01-21 00:00:00"),
    ("i06", "o5", "c2", "p3", 1, "50.00", "2024-01-21 00:00:00"),
    ("i07", "o6", "c4", "p4", 2, "25.00", "2024-01-31 00:00:00"),
    ("i08", "o7", "c3", "pX", 1, "10.00", "2024-01-11 00:00:00"),
    ("i09", "o8", "cX", "p1", 1, "100.00", "2024-01-12 00:00:00"),
    ("i10", "o4", "c3", "p4", 3, None, "2024-01-21 00:00:00"),
    ("i11", "o9", "c5", "p1", 1, "100.00", None),
    ("i12", "o10", "c1", "p1", 1, "100.00", "2024-01-31 00:00:01"),
]


def shop(spark, lines=LINES) -> ShopTables:
    people = [(f"c{i}", 1, f"First{i}", None if i == 2 else f"Last{i}", f"c{i}@example.test") for i in range(1, 6)]
    items = [(f"p{i}", 1, f"Product {i}", None if i == 2 else f"https://shop.example/p{i}") for i in range(1, 6)]
    rows = [
        (i, 1, o, c, p, q, None if price is None else Decimal(price), ts(t))
        for i, o, c, p, q, price, t in lines
    ]
    return ShopTables(
        spark.createDataFrame(people, CUSTOMER_SCHEMA),
        spark.createDataFrame(items, PRODUCT_SCHEMA),
        spark.createDataFrame(rows, PURCHASE_SCHEMA),
    )


def test_orphans_and_sales_split_the_period_lines(spark):
    tables = shop(spark)
    sold = {r[1] for r in spark_rows(sales.sales_lines(tables, PERIOD))}
    orphans = {r[1]: r[5] for r in spark_rows(sales.orphan_lines(tables, PERIOD))}
    assert sold == {"i02", "i03", "i04", "i05", "i06", "i07", "i10"}
    assert orphans == {"i08": "product", "i09": "customer"}
