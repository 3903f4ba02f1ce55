"""Rules for single values and rows, each on a few rows invented for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions.timefns import from_utc_wall_time, utc_wall_time
from storelens.operators import summaries, upsert
from storelens.sources import text


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


def test_trailing_commas_end_at_the_last_character(spark):
    assert _one(spark, "A,B,,", text.split_fields) == ["A", "B"]
    assert _one(spark, "A,B,\r", text.split_fields) == ["A", "B", "\r"]


@pytest.mark.parametrize("value,whole,decimal", [("7", True, True), ("7\r", False, False), ("7\n", False, False), ("-1.5", False, True), ("1.", False, False)])
def test_numbers_allow_nothing_behind_them(spark, value, whole, decimal):
    assert _one(spark, value, lambda v: v.rlike(text.WHOLE_PATTERN)) is whole
    assert _one(spark, value, lambda v: v.rlike(text.DECIMAL_PATTERN)) is decimal


@pytest.mark.parametrize("zone", ["UTC", "Europe/Helsinki", "America/New_York"])
def test_wall_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Clocks go back in Helsinki at 01:00 UTC on this day and forward at 01:00 UTC on the last two.
        seconds = [1729990800 + 1800 * i for i in range(6)] + [1711846800 + 1800 * i for i in range(6)] + [-1]
        rows = spark.createDataFrame([(s,) for s in seconds], "s long").withColumn("t", F.timestamp_seconds("s"))
        rows = rows.select("s", utc_wall_time("t").cast("string").alias("wall"), from_utc_wall_time(utc_wall_time("t")).alias("back"))
        for r in rows.withColumn("back", F.unix_seconds("back")).collect():
            assert r.wall == str(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.s)) and r.back == r.s
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customers_from_before_the_first_month_count_in_the_total(spark):
    day = lambda text: dt.datetime.fromisoformat(text + "T12:00:00+00:00")
    items = [(1, "a", day("1970-03-01")), (1, "a", day("2024-02-03")), (1, "b", day("2024-02-01")), (1, "c", None),
             (2, "a", day("2024-03-01")), (2, "b", day("2100-01-01"))]
    items = spark.createDataFrame(items, "shop_id long, customer_id string, purchase_timestamp timestamp")
    shops = spark.createDataFrame([(1, day("2024-01-05")), (2, day("2024-02-01"))], "shop_id long, opened_at timestamp")
    got = {(r.shop_id, r.month.isoformat()): (r.new_customers, r.customers_to_date)
           for r in summaries.monthly_new_customers(items, shops, None, None, "UTC").collect()}
    assert got == {(1, "2024-01-01"): (0, 1), (1, "2024-02-01"): (1, 2), (1, "2024-03-01"): (0, 2),
                   (2, "2024-01-01"): (0, 0), (2, "2024-02-01"): (0, 0), (2, "2024-03-01"): (1, 1)}


def test_stored_rows_that_break_a_key_are_named_per_shop(spark):
    stored = spark.createDataFrame([(1, "7", "x"), (1, "7", "y"), (2, "7", "z"), (2, "8", None), (2, None, "z")],
                                   "shop_id long, id string, title string")
    got = {(r.shop_id, r.id, r.rule) for r in upsert.stored_violations(stored, "product", ["id", "title"]).collect()}
    assert got == {(1, "7", "duplicate_key"), (2, "8", "title_null"), (2, None, "id_null")}
