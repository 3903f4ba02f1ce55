"""Data model: the stored tables, the reporting period and table loading.

Keys are strings and unique per shop only, so every join and grouping uses
``(shop_id, id)``. Times are instants (``TimestampType``); a period is given
as local wall-clock bounds in the shop's reporting zone and turned into
instants once, on the driver, so the filter reaches the Parquet scan as a
literal range.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.sources.store import TableStore, is_store

DEFAULT_TZ = "Europe/Helsinki"
LOCAL_FORMAT = "%Y-%m-%d %H:%M:%S"

# Stored tables, one row per (shop_id, id).
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
])
PURCHASE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("purchase_timestamp", T.TimestampType()),
])

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]


def parse_local(text: str | dt.datetime) -> dt.datetime:
    if isinstance(text, dt.datetime):
        return text.replace(tzinfo=None)
    return dt.datetime.strptime(text, LOCAL_FORMAT)


def minus_years(local: dt.datetime, years: int = 1) -> dt.datetime:
    """Calendar-year shift of a wall-clock time; February 29 becomes February 28."""
    year = local.year - years
    try:
        return local.replace(year=year)
    except ValueError:
        return local.replace(year=year, day=28)


def to_instant(local: dt.datetime, tz: str) -> dt.datetime:
    """A wall-clock time in ``tz`` as an aware UTC datetime (a Spark timestamp literal)."""
    return local.replace(tzinfo=ZoneInfo(tz)).astimezone(dt.timezone.utc)


@dataclass(frozen=True)
class Period:
    """A reporting period: inclusive local bounds read in zone ``tz``."""

    start: str = "2024-01-01 00:00:00"
    end: str = "2024-12-31 23:59:59"
    tz: str = DEFAULT_TZ

    @property
    def start_local(self) -> dt.datetime:
        return parse_local(self.start)

    @property
    def end_local(self) -> dt.datetime:
        return parse_local(self.end)

    @property
    def start_instant(self) -> dt.datetime:
        return to_instant(self.start_local, self.tz)

    @property
    def end_instant(self) -> dt.datetime:
        return to_instant(self.end_local, self.tz)

    def previous_year(self) -> "Period":
        """The same local bounds one calendar year earlier."""
        return replace(
            self,
            start=minus_years(self.start_local).strftime(LOCAL_FORMAT),
            end=minus_years(self.end_local).strftime(LOCAL_FORMAT),
        )

    @classmethod
    def trailing_year(cls, as_of: str = "2025-01-01 00:00:00", tz: str = DEFAULT_TZ) -> "Period":
        """The default period: one calendar year up to ``as_of``, both ends inclusive."""
        end = parse_local(as_of)
        return cls(minus_years(end).strftime(LOCAL_FORMAT), end.strftime(LOCAL_FORMAT), tz)


@dataclass(frozen=True)
class ShopTables:
    """The three stored tables of one or many shops."""

    customers: DataFrame
    products: DataFrame
    items: DataFrame

    def for_shop(self, shop_id: int | None) -> "ShopTables":
        """Restrict to one shop; the predicate reaches the scans of all three tables."""
        if shop_id is None:
            return self
        return ShopTables(
            self.customers.where(self.customers.shop_id == shop_id),
            self.products.where(self.products.shop_id == shop_id),
            self.items.where(self.items.shop_id == shop_id),
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder (``<folder>/<name>.parquet``) or of a store's root, as it is now."""
    if is_store(spark, folder):
        return TableStore(spark, folder, folder).read(name)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_shop_tables(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(
        read_table(spark, folder, "shop_customer"),
        read_table(spark, folder, "shop_product"),
        read_table(spark, folder, "purchase_item"),
    )
