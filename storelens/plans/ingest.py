"""Ingest jobs over a folder of stored tables and connector feeds.

Loading raw customer and catalogue files, upserting connector pages into the
stored tables, synchronising shops and checking the stored data against the
database's rules. Jobs that change a stored table write the merged table to a
new location under the shared work folder and return it read back; the
tables in ``folder`` are only ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.model import read_table
from storelens.operators import sync as syncing
from storelens.operators import upsert
from storelens.sources import text
from storelens.sources.store import TableStore, write_side_output

DEFAULT_SHOP = 1


def load_customer_text(spark: SparkSession, folder: str, base: int = text.DEFAULT_ID_BASE) -> DataFrame:
    """Customer records of the raw customer files, ids from ``base``; files with malformed lines are refused.

    The refused files are listed in a side output under the shared work folder.
    """
    lines = read_table(spark, folder, "customer_text")
    parsed = text.parse_lines(lines, text.CUSTOMER_FIELDS, numeric=False)
    write_side_output(spark, "rejected-customer-files", text.rejected_files(parsed))
    return text.customer_records(lines, base, parsed)


def load_catalogue_text(spark: SparkSession, folder: str, base: int = text.DEFAULT_ID_BASE) -> DataFrame:
    """Catalogue records with price and pick weight, ids from ``base``; files with malformed lines are refused.

    The refused files are listed in a side output under the shared work folder.
    """
    lines = read_table(spark, folder, "catalogue_text")
    parsed = text.parse_lines(lines, text.CATALOGUE_FIELDS, numeric=True)
    write_side_output(spark, "rejected-catalogue-files", text.rejected_files(parsed))
    return text.catalogue_records(lines, base, parsed)


def rejected_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The customer and catalogue files refused whole, with their number of malformed lines."""
    customers = text.parse_lines(read_table(spark, folder, "customer_text"), text.CUSTOMER_FIELDS, numeric=False)
    catalogue = text.parse_lines(read_table(spark, folder, "catalogue_text"), text.CATALOGUE_FIELDS, numeric=True)
    return text.rejected_files(customers).withColumn("source", F.lit("customer_text")).unionByName(
        text.rejected_files(catalogue).withColumn("source", F.lit("catalogue_text"))
    )


def text_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines of the raw customer and catalogue files, with the reason."""
    customers = text.line_rejects(
        read_table(spark, folder, "customer_text"), "customer_text", text.CUSTOMER_FIELDS, numeric=False
    )
    catalogue = text.line_rejects(
        read_table(spark, folder, "catalogue_text"), "catalogue_text", text.CATALOGUE_FIELDS, numeric=True
    )
    return customers.unionByName(catalogue)


def _upsert(spark: SparkSession, folder: str, table: str, root: str | None) -> DataFrame:
    rules = upsert.TABLES[table]
    store = TableStore(spark, folder, root)
    batch = read_table(spark, folder, rules.pages)
    write_side_output(spark, f"quarantine-{rules.stored}", upsert.quarantine(batch, rules))
    merged = store.commit(rules.stored, upsert.merge(store.read(rules.stored), batch, rules), rules.columns, by_range=True)
    store.save()
    return merged


def upsert_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored customers after merging all customer pages; the latest valid delivery of a key wins."""
    return _upsert(spark, folder, "customer", root)


def upsert_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored products (id, shop_id, title, url) after merging all catalogue pages."""
    return _upsert(spark, folder, "product", root)


def upsert_purchases(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored purchase lines after merging all purchase pages, prices narrowed to cents."""
    return _upsert(spark, folder, "purchase_item", root)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Connector rows that the stored tables would refuse, one row per broken rule."""
    parts = [upsert.violations(read_table(spark, folder, r.pages), r) for r in upsert.TABLES.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stored_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows breaking the primary key or a NOT NULL rule."""
    parts = [
        upsert.stored_violations(read_table(spark, folder, r.stored), r.stored, r.required)
        for r in upsert.TABLES.values()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sync_shop(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP, root: str | None = None) -> DataFrame:
    """Synchronise one shop from its connector pages; counts per table.

    With ``root``, the merged tables are kept in that store for later jobs.
    """
    store = TableStore(spark, folder, root)
    counts = syncing.sync(syncing.PageConnector(spark, folder), store, shop_id)
    store.save()
    return counts.drop("shop_id")


def sync_all_shops(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Synchronise every shop in one job; counts per shop and table.

    With ``root``, the merged tables are kept in that store for later jobs.
    """
    store = TableStore(spark, folder, root)
    counts = syncing.sync(syncing.PageConnector(spark, folder), store, None)
    store.save()
    return counts


def paged_sync_replay(spark: SparkSession, folder: str, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """What each customer page of a shop changes when pages are applied one by one in page order."""
    rules = upsert.CUSTOMERS
    target = read_table(spark, folder, rules.stored).where(F.col("shop_id") == shop_id)
    batch = read_table(spark, folder, rules.pages).where(F.col("shop_id") == shop_id)
    return upsert.page_replay(target, batch, rules)


SHOP_TABLES = ["shop_customer", "shop_product", "purchase_item"]


def shop_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three stored tables partitioned by shop and count each shop's rows read back."""
    counts = []
    for name in SHOP_TABLES:
        df = read_table(spark, folder, name)
        written = TableStore(spark, folder).commit(name, df, df.columns)
        counts.append(
            written.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "shop_id", "rows"
            )
        )
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
