"""Lapsed customers lose their names and addresses everywhere, and nothing else changes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from storelens.model import read_table
from storelens.operators import erasure
from tests.compare import spark_rows

UTC = dt.timezone.utc


def test_only_the_named_fields_of_a_document_change():
    # People and figures are made up for this test.
    text = ('{ "totalValue" : 1.50, "note":"\\u0041, ]}", "customersWithStats":[{"id":"1","firstName":"A","lastName":"B","email":"a@x.example","n":1e3},'
            '\n {"email" : "b@x.example","id":"2", "extra":{"email":"kept"}} , null, {"id":"3","firstName":"C"}],"after":[1.0]}')
    want = ('{ "totalValue" : 1.50, "note":"\\u0041, ]}", "customersWithStats":[{"id":"1","firstName":"","lastName":null,"email":"","n":1e3},'
            '\n {"email" : "","id":"2", "extra":{"email":"kept"},"firstName":""} , null, {"id":"3","firstName":"C"}],"after":[1.0]}')
    assert erasure.blank_customers(text, [2, 1]) == want
    assert erasure.blank_customers(want, [1, 2]) == want
    assert erasure.blank_customers(text, []) == text
    assert erasure.blank_customers('{"customersWithStats":null}', [1]) == '{"customersWithStats":null}'
    assert erasure.blank_customers('{"customersWithStats":[{"id"', [1]) is None


def test_a_year_without_purchases_counts_from_the_last_dated_one(spark):
    rows = [(1, "edge", dt.datetime(2024, 1, 1, tzinfo=UTC)), (1, "old", dt.datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC)),
            (1, "back", dt.datetime(2020, 1, 1, tzinfo=UTC)), (1, "back", dt.datetime(2025, 6, 1, tzinfo=UTC)), (1, "undated", None),
            (1, "half", None), (1, "half", dt.datetime(2022, 1, 1, tzinfo=UTC)), (2, "edge", dt.datetime(2021, 1, 1, tzinfo=UTC))]
    items = spark.createDataFrame(rows, "shop_id long, customer_id string, purchase_timestamp timestamp")
    found = erasure.lapsed_customers(items, dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert sorted(spark_rows(found)) == [(1, "half"), (1, "old"), (2, "edge")]
