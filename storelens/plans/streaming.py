"""Streaming jobs: connector pages arrive as a stream and the stored tables follow.

Each job consumes everything available in its page table in micro-batches
and returns the resulting table, read back from the last committed version.
Progress and versions are kept under ``root``, a folder in shared storage: a
job started again with the same ``root`` goes on where the last one stopped.
Without it, each call starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.model import DEFAULT_TZ
from storelens.operators import upsert
from storelens.streaming.upserts import upsert_stream


def _initial(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{upsert.TABLES[table].stored}.parquet"


def stream_customer_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored customers kept current from the stream of customer pages."""
    return upsert_stream(spark, folder, "customer", _initial(folder, "customer"), root).result()


def stream_product_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored products kept current from the stream of catalogue pages."""
    return upsert_stream(spark, folder, "product", _initial(folder, "product"), root).result()


def stream_purchase_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored purchase lines kept current from the stream of purchase pages."""
    return upsert_stream(spark, folder, "purchase_item", _initial(folder, "purchase_item"), root).result()


def stream_daily_revenue(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ, root: str | None = None) -> DataFrame:
    """Revenue and lines per shop and local day over the current lines, maintained as pages stream in."""
    target = upsert_stream(spark, folder, "purchase_item", _initial(folder, "purchase_item"), root, daily_tz=tz)
    return target.daily_result()


STREAM_DAILY_REVENUE_SQL = f"""WITH lines AS ({upsert.UPSERT_PURCHASES_SQL})
SELECT shop_id, CAST(timezone('{DEFAULT_TZ}', purchase_timestamp) AS DATE) AS date,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM lines WHERE purchase_timestamp IS NOT NULL GROUP BY ALL"""
