"""Reading one shop's stored tables from a relational database over JDBC.

Each shop's tables live in the database schema ``shop_<id>``, so routing a
read to a shop is choosing the schema. The three tables are read with their
stored column names and types; a parallel read splits the table on a numeric
column (``partition_column`` with bounds and a partition count) or on a list
of predicates, one task per predicate, instead of one task for the whole
table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from storelens.model import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, PURCHASE_COLUMNS

# Stored table name -> database table name and columns (without the shop, which the schema gives).
DATABASE_TABLES = {
    "shop_customer": ("customer", [c for c in CUSTOMER_COLUMNS if c != "shop_id"]),
    "shop_product": ("product", [c for c in PRODUCT_COLUMNS if c != "shop_id"]),
    "purchase_item": ("purchase_item", [c for c in PURCHASE_COLUMNS if c != "shop_id"]),
}


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of the shops' database."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000

    def table_name(self, shop_id: int, table: str) -> str:
        """The qualified database table of one shop's stored table."""
        return f"shop_{int(shop_id)}.{DATABASE_TABLES[table][0]}"

    def options(self, shop_id: int, table: str) -> dict[str, str]:
        return {"url": self.url, "dbtable": self.table_name(shop_id, table), "fetchsize": str(self.fetch_size),
                **self.properties}


def jdbc_scan(spark: SparkSession, source: JdbcSource, shop_id: int, table: str,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, predicates: list[str] | None = None) -> DataFrame:
    """One shop's stored table from the database, with ``shop_id`` added as a column.

    Pass ``partition_column`` with bounds and ``num_partitions`` (a numeric
    column) or ``predicates`` (any WHERE clauses that together cover the table
    once) to read in parallel.
    """
    from pyspark.sql import functions as F

    options = source.options(shop_id, table)
    if predicates:
        props = {k: v for k, v in options.items() if k not in ("url", "dbtable")}
        df = spark.read.jdbc(options["url"], options["dbtable"], predicates=predicates, properties=props)
    else:
        reader = spark.read.format("jdbc").options(**options)
        if partition_column:
            reader = reader.options(
                partitionColumn=partition_column, lowerBound=str(lower_bound), upperBound=str(upper_bound),
                numPartitions=str(num_partitions),
            )
        df = reader.load()
    columns = DATABASE_TABLES[table][1]
    return df.select(*columns).withColumn("shop_id", F.lit(int(shop_id)).cast("long"))
