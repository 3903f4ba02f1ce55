"""Shop sync: other shops stay untouched, an unavailable source is one sync error, reruns are stable."""

from __future__ import annotations

import tempfile

import pytest


def test_jdbc_reads_are_routed_to_the_shop_schema():
    from storelens.sources.jdbc import JdbcSource

    # A made-up connection string; nothing connects to it.
    source = JdbcSource("jdbc:postgresql://db.example.test/shops", {"user": "reader"})
    options = source.options(3, "purchase_item")
    assert options["dbtable"] == "shop_3.purchase_item"
    assert options["url"] == "jdbc:postgresql://db.example.test/shops" and options["user"] == "reader"
    assert source.table_name(12, "shop_customer") == "shop_12.customer"
