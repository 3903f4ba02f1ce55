"""Synthetic order history jobs and the connector's demo ingest.

``generate_purchases`` invents a reproducible order history for a shop's
stored customers from its catalogue feed; ``mock_shop_sync`` is the demo
ingest: load the raw customer and catalogue files, invent their history and
upsert all three stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.model import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, PURCHASE_COLUMNS, read_table
from storelens.operators import synthetic, upsert
from storelens.sources import text
from storelens.sources.store import TableStore

DEFAULT_SHOP = 1
DEFAULT_DRAWS = 1_000_000


def _stored_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_customer").select("shop_id", F.col("id").alias("customer_id")).distinct()


def _catalogue(spark: SparkSession, folder: str, base: int = text.DEFAULT_ID_BASE) -> DataFrame:
    return text.catalogue_records(read_table(spark, folder, "catalogue_text"), base)


def customer_activity_windows(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                              as_of: str = synthetic.DEFAULT_AS_OF, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Each stored customer's active window and order budget, drawn reproducibly."""
    customers = _stored_customers(spark, folder).where(F.col("shop_id") == shop_id)
    return synthetic.activity_windows(customers, as_of, seed).drop("shop_id")


def catalogue_weight_intervals(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """Cumulative pick-weight interval of each catalogue product of a shop, in catalogue order."""
    intervals = synthetic.weight_intervals(_catalogue(spark, folder).where(F.col("shop_id") == shop_id))
    return intervals.select("product_id", "priority", "lo", "hi")


def weighted_product_draws(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP, n: int = DEFAULT_DRAWS,
                           seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """``n`` products drawn with replacement, each with probability proportional to its weight."""
    intervals = synthetic.weight_intervals(_catalogue(spark, folder).where(F.col("shop_id") == shop_id))
    return synthetic.weighted_draws(intervals, shop_id, n, seed)


def generate_purchases(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP,
                       as_of: str = synthetic.DEFAULT_AS_OF, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """A reproducible synthetic order history for one shop's stored customers and catalogue."""
    customers = _stored_customers(spark, folder).where(F.col("shop_id") == shop_id)
    catalogue = _catalogue(spark, folder).where(F.col("shop_id") == shop_id)
    return synthetic.purchase_lines(customers, catalogue, as_of, seed).drop("shop_id")


def generate_purchases_all_shops(spark: SparkSession, folder: str, as_of: str = synthetic.DEFAULT_AS_OF,
                                 seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """Synthetic order histories for every shop at once, each from its own customers and catalogue."""
    shops = read_table(spark, folder, "shop_info").select("shop_id")
    customers = _stored_customers(spark, folder).join(shops, "shop_id", "left_semi")
    return synthetic.purchase_lines(customers, _catalogue(spark, folder), as_of, seed)


def mock_shop_sync(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP, base: int = text.DEFAULT_ID_BASE,
                   as_of: str = synthetic.DEFAULT_AS_OF, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """The demo ingest of one shop: load its text files, invent their history, upsert the three tables.

    Returns per table the records delivered and the shop's stored rows
    afterwards. The same parameters give the same stored rows on a rerun.
    """
    customers = text.customer_records(read_table(spark, folder, "customer_text"), base).where(
        F.col("shop_id") == shop_id
    )
    catalogue = _catalogue(spark, folder, base).where(F.col("shop_id") == shop_id)
    purchases = synthetic.purchase_lines(
        customers.select("shop_id", F.col("id").alias("customer_id")), catalogue, as_of, seed
    )
    store = TableStore(spark, folder)
    batches = [
        ("customer", "shop_customer", customers.select(*CUSTOMER_COLUMNS), CUSTOMER_COLUMNS),
        ("product", "shop_product", catalogue.select(*PRODUCT_COLUMNS), PRODUCT_COLUMNS),
        ("purchase_item", "purchase_item", purchases.select(*PURCHASE_COLUMNS), PURCHASE_COLUMNS),
    ]
    counts = []
    for label, name, batch, columns in batches:
        merged = store.commit(name, upsert.replace_rows(store.read(name).where(F.col("shop_id") == shop_id), batch, columns), columns, shop_id)
        loaded = batch.agg(F.count(F.lit(1)).alias("loaded"))
        after = merged.agg(F.count(F.lit(1)).alias("rows_after"))
        counts.append(loaded.crossJoin(after).select(F.lit(label).alias("table"), "loaded", "rows_after"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
