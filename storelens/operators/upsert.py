"""Upserts of connector pages into the stored tables, and the checks around them.

The stored tables have a primary key ``(shop_id, id)`` and a few NOT NULL
columns. Connector pages deliver records in ``(page, position)`` order; a
later delivery of a key replaces the stored row whole (nulls included), a new
key is inserted, nothing is deleted. Rows the database would refuse are kept
out of the merge and listed with the rule they break.

The latest valid row per key is a ``max`` over a struct that starts with
``(page, position)``, a partial (map-side) aggregate that also collapses a hot
key before it moves. Stored rows are moved once: they are laid out together
with the new ones in ranges of the key, where each new row replaces the stored
ones beside it. A range holds one shop or a few, as the stored table is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.model import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, PURCHASE_COLUMNS
from storelens.session import tasks_for

KEY = ["shop_id", "id"]
ORDER = ["page", "position"]
PRICE_LIMIT = 10 ** 8


@dataclass(frozen=True)
class TableRules:
    """How one stored table is fed from its connector pages."""

    stored: str
    pages: str
    columns: list[str]
    required: list[str]
    price_rule: bool = False

    def rules(self) -> list[tuple[str, Column]]:
        """(rule name, broken-when predicate) pairs over page rows."""
        out = [(f"{c}_null", F.col(c).isNull()) for c in self.required]
        if self.price_rule:
            out.append(("price_range", F.col("price").isNotNull() & ~price_in_range(F.col("price"))))
        return out

    def valid(self) -> Column:
        broken = [pred for _, pred in self.rules()]
        ok = ~broken[0]
        for pred in broken[1:]:
            ok = ok & ~pred
        return ok

    def stored_values(self, batch: DataFrame) -> DataFrame:
        """Page rows in the stored column layout (prices narrowed to cents)."""
        if self.price_rule:
            batch = batch.withColumn("price", cents(F.col("price")))
        return batch.select(*self.columns, *ORDER)


def cents(price: Column) -> Column:
    """A price rounded to two decimals, half away from zero, as decimal(10,2)."""
    return F.round(price, 2).cast("decimal(10,2)")


def price_in_range(price: Column) -> Column:
    return F.abs(F.round(price, 2)) < F.lit(float(PRICE_LIMIT))


CUSTOMERS = TableRules("shop_customer", "customer_page", CUSTOMER_COLUMNS, ["id", "first_name", "email"])
PRODUCTS = TableRules("shop_product", "product_page", PRODUCT_COLUMNS, ["id", "title"])
PURCHASES = TableRules(
    "purchase_item", "purchase_page", PURCHASE_COLUMNS,
    ["id", "order_id", "customer_id", "product_id", "quantity"], price_rule=True,
)
TABLES = {"customer": CUSTOMERS, "product": PRODUCTS, "purchase_item": PURCHASES}


def latest_valid(batch: DataFrame, rules: TableRules) -> DataFrame:
    """Per key, the valid batch row with the greatest (page, position), in stored layout.

    Keeps ``page`` and ``position`` so that later merges can tell which
    version is newer.
    """
    values = [c for c in rules.columns if c not in KEY]
    rows = rules.stored_values(batch.where(rules.valid()))
    newest = F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in values])).alias("_v")
    return rows.groupBy(*KEY).agg(newest).select(
        *KEY, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.page").alias("page"),
        F.col("_v.position").alias("position"),
    ).select(*rules.columns, *ORDER)


def stored_unique(target: DataFrame, rules: TableRules) -> DataFrame:
    """Stored rows in table order; the stored tables hold one row per key."""
    return target.select(*rules.columns)


def merge(target: DataFrame, batch: DataFrame, rules: TableRules) -> DataFrame:
    """The stored table after upserting ``batch``: one row per key, newest version wins.

    The rows come in ranges of the key, so that few tasks hold rows of the same shop.
    """
    newest = latest_valid(batch, rules).select(*rules.columns).withColumn("_new", F.lit(True))
    rows = stored_unique(target, rules).withColumn("_new", F.lit(False)).unionByName(newest)
    # A missing shop or id equals no other, so such a stored row is never replaced.
    replaced = F.max("_new").over(Window.partitionBy(*KEY)) & F.col("shop_id").isNotNull() & F.col("id").isNotNull()
    return (rows.repartitionByRange(tasks_for(target), *KEY).withColumn("_replaced", replaced)
            .where(F.col("_new") | ~F.col("_replaced")).select(*rules.columns))


def violations(batch: DataFrame, rules: TableRules) -> DataFrame:
    """One row per distinct page row and broken rule: source, page, position, shop_id, id, rule."""
    distinct = batch.dropDuplicates(ORDER)
    broken = F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.rules()])
    return (
        distinct.select(*ORDER, "shop_id", "id", F.explode(F.array_compact(broken)).alias("rule"))
        .select(F.lit(rules.pages).alias("source"), *ORDER, "shop_id", "id", "rule")
    )


def quarantine(batch: DataFrame, rules: TableRules) -> DataFrame:
    """Invalid page rows with every rule they break, for a side output."""
    broken = F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.rules()])
    return batch.where(~rules.valid()).withColumn("rules", F.array_compact(broken))


def stored_violations(stored: DataFrame, source: str, required: list[str]) -> DataFrame:
    """Stored rows that break the key or a NOT NULL rule: source, shop_id, id, rule."""
    dup = (
        stored.where(F.col("id").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*KEY, F.lit("duplicate_key").alias("rule"))
    )
    broken = F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c}_null")) for c in required])
    nulls = (
        stored.select(*KEY, F.explode(F.array_compact(broken)).alias("rule"))
        .distinct()
    )
    return dup.unionByName(nulls).select(F.lit(source).alias("source"), *KEY, "rule")


def sync_counts(target: DataFrame, batch: DataFrame, merged: DataFrame, rules: TableRules) -> DataFrame:
    """Per shop: batch rows, rejected rows, applied keys, inserted keys and stored rows after.

    Shops present in the batch or in either version of the table all appear.
    """
    batch_stats = batch.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count(F.when(~rules.valid(), F.lit(1))).alias("rejected"),
    )
    keys = batch.where(rules.valid()).select(*KEY).distinct()
    # Only stored keys that the batch has are told apart, not those of the whole table.
    before = target.select(*KEY).join(keys.hint("shuffle_hash"), KEY, "left_semi").distinct().withColumn("_stored", F.lit(True))
    applied = keys.join(before, KEY, "left").groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("applied_keys"),
        F.count(F.when(F.col("_stored").isNull(), F.lit(1))).alias("inserted"),
    )
    after = merged.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows_after"))
    shops = (
        batch.select("shop_id").unionByName(target.select("shop_id")).unionByName(merged.select("shop_id"))
        .distinct()
    )
    zero = F.lit(0).cast("long")
    return (
        shops.join(batch_stats, "shop_id", "left")
        .join(applied, "shop_id", "left")
        .join(after, "shop_id", "left")
        .select(
            "shop_id",
            *[F.coalesce(c, zero).alias(c) for c in ["batch_rows", "rejected", "applied_keys", "inserted", "rows_after"]],
        )
    )


def page_replay(target: DataFrame, batch: DataFrame, rules: TableRules) -> DataFrame:
    """What each page changes when pages are applied one at a time in page order.

    Per page: distinct valid rows, keys inserted (not stored before the page),
    keys replaced, and stored rows after the page. A key is inserted by the
    first page that holds a valid row of it, unless it was stored at the start;
    every later page replaces it. The running row count is a prefix sum over
    pages, so no page waits on a driver-side loop. One shop at a time (the
    caller filters ``shop_id``).
    """
    from storelens.operators.ranking import sorted_positions

    valid = batch.where(rules.valid())
    pages = batch.groupBy("page").agg(
        F.count_distinct(F.when(rules.valid(), F.struct(*ORDER))).alias("valid_rows")
    )
    page_keys = valid.select("page", *KEY).distinct()
    first_page = page_keys.groupBy(*KEY).agg(F.min("page").alias("_first"))
    stored = stored_unique(target, rules).select(*KEY).withColumn("_stored", F.lit(True))
    flagged = (
        page_keys.join(first_page, KEY, "inner")
        .join(stored, KEY, "left")
        .withColumn("_insert", (F.col("page") == F.col("_first")) & F.col("_stored").isNull())
    )
    changes = flagged.groupBy("page").agg(
        F.count(F.when(F.col("_insert"), F.lit(1))).alias("inserted"),
        F.count(F.when(~F.col("_insert"), F.lit(1))).alias("replaced"),
    )
    initial = stored.agg(F.count(F.lit(1)).alias("_initial"))
    zero = F.lit(0).cast("long")
    per_page = pages.join(changes, "page", "left").select(
        "page", "valid_rows",
        F.coalesce("inserted", zero).alias("inserted"),
        F.coalesce("replaced", zero).alias("replaced"),
        F.lit(0).alias("_all"),
    )
    running = sorted_positions(
        per_page, ["_all"], [F.col("page").asc()], weight=F.col("inserted"), running_col="_inserted_so_far",
    )
    return running.join(F.broadcast(initial.withColumn("_all", F.lit(0))), "_all", "inner").select(
        "page", "valid_rows", "inserted", "replaced",
        (F.col("_initial") + F.col("_inserted_so_far")).cast("long").alias("rows_after"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as independent checks.


def _valid_sql(rules: TableRules) -> str:
    conds = [f"{c} IS NOT NULL" for c in rules.required]
    if rules.price_rule:
        conds.append(f"(price IS NULL OR abs(round(price, 2)) < {PRICE_LIMIT})")
    return " AND ".join(conds)


def _stored_value(rules: TableRules, column: str) -> str:
    if rules.price_rule and column == "price":
        return "CAST(round(price, 2) AS DECIMAL(10,2)) AS price"
    return column


def merge_sql(rules: TableRules, shop_filter: str = "TRUE") -> str:
    """The merged table: stored rows without a newer valid delivery, plus the newest deliveries."""
    cols = ", ".join(rules.columns)
    values = ", ".join(_stored_value(rules, c) for c in rules.columns)
    return f"""WITH latest AS (
  SELECT {values} FROM {rules.pages}
  WHERE {_valid_sql(rules)} AND {shop_filter}
  QUALIFY row_number() OVER (PARTITION BY shop_id, id ORDER BY page DESC, position DESC) = 1
),
stored AS (SELECT DISTINCT {cols} FROM {rules.stored})
SELECT {cols} FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.shop_id = s.shop_id AND l.id = s.id)
UNION ALL
SELECT {cols} FROM latest"""


UPSERT_CUSTOMERS_SQL = merge_sql(CUSTOMERS)
UPSERT_PRODUCTS_SQL = merge_sql(PRODUCTS)
UPSERT_PURCHASES_SQL = merge_sql(PURCHASES)


def _violations_sql(rules: TableRules) -> str:
    parts = [
        f"SELECT '{rules.pages}' AS source, page, position, shop_id, id, '{c}_null' AS rule FROM d WHERE {c} IS NULL"
        for c in rules.required
    ]
    if rules.price_rule:
        parts.append(
            f"SELECT '{rules.pages}', page, position, shop_id, id, 'price_range' FROM d "
            f"WHERE price IS NOT NULL AND NOT abs(round(price, 2)) < {PRICE_LIMIT}"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT * FROM (WITH d AS (SELECT DISTINCT ON (page, position) * FROM {rules.pages})\n{body})"


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(_violations_sql(r) for r in TABLES.values())


def _stored_violations_sql(rules: TableRules) -> str:
    nulls = "\nUNION\n".join(
        f"SELECT '{rules.stored}' AS source, shop_id, id, '{c}_null' AS rule FROM {rules.stored} WHERE {c} IS NULL"
        for c in rules.required
    )
    return f"""SELECT * FROM (
SELECT '{rules.stored}' AS source, shop_id, id, 'duplicate_key' AS rule FROM {rules.stored}
WHERE id IS NOT NULL GROUP BY shop_id, id HAVING count(*) > 1
UNION ALL
SELECT * FROM ({nulls}))"""


STORED_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_stored_violations_sql(r) for r in TABLES.values())


def _sync_counts_sql(table: str, rules: TableRules, shop_filter: str) -> str:
    return f"""SELECT * FROM (WITH batch AS (SELECT * FROM {rules.pages} WHERE {shop_filter}),
merged AS ({merge_sql(rules, shop_filter)}),
stored_keys AS (SELECT DISTINCT shop_id, id FROM {rules.stored}),
keys AS (SELECT DISTINCT shop_id, id FROM batch WHERE {_valid_sql(rules)}),
shops AS (SELECT shop_id FROM batch UNION SELECT shop_id FROM {rules.stored} UNION SELECT shop_id FROM merged)
SELECT s.shop_id, '{table}' AS "table",
  CAST((SELECT count(*) FROM batch b WHERE b.shop_id = s.shop_id) AS BIGINT) AS batch_rows,
  CAST((SELECT count(*) FROM batch b WHERE b.shop_id = s.shop_id AND NOT ({_valid_sql(rules)})) AS BIGINT)
    AS rejected,
  CAST((SELECT count(*) FROM keys k WHERE k.shop_id = s.shop_id) AS BIGINT) AS applied_keys,
  CAST((SELECT count(*) FROM keys k WHERE k.shop_id = s.shop_id
        AND NOT EXISTS (SELECT 1 FROM stored_keys t WHERE t.shop_id = k.shop_id AND t.id = k.id)) AS BIGINT)
    AS inserted,
  CAST((SELECT count(*) FROM merged m WHERE m.shop_id = s.shop_id) AS BIGINT) AS rows_after
FROM shops s)"""


def _sync_sql(shop_filter: str) -> str:
    per_table = "\nUNION ALL\n".join(_sync_counts_sql(t, r, shop_filter) for t, r in TABLES.items())
    return f"""WITH counts AS ({per_table}),
shops AS (SELECT DISTINCT shop_id FROM counts),
tables AS (SELECT * FROM (VALUES ('customer'), ('product'), ('purchase_item')) t("table"))
SELECT s.shop_id, t."table",
       CAST(coalesce(c.batch_rows, 0) AS BIGINT) AS batch_rows, CAST(coalesce(c.rejected, 0) AS BIGINT) AS rejected,
       CAST(coalesce(c.applied_keys, 0) AS BIGINT) AS applied_keys, CAST(coalesce(c.inserted, 0) AS BIGINT) AS inserted,
       CAST(coalesce(c.rows_after, 0) AS BIGINT) AS rows_after
FROM shops s CROSS JOIN tables t LEFT JOIN counts c ON c.shop_id = s.shop_id AND c."table" = t."table"
"""


SYNC_ALL_SHOPS_SQL = _sync_sql("TRUE")
SYNC_SHOP_SQL = "SELECT * EXCLUDE (shop_id) FROM (" + _sync_sql("shop_id = 1") + ") WHERE shop_id = 1"

PAGED_SYNC_REPLAY_SQL = f"""WITH batch AS (SELECT * FROM customer_page WHERE shop_id = 1),
valid AS (SELECT * FROM batch WHERE {_valid_sql(CUSTOMERS)}),
stored AS (SELECT DISTINCT id FROM shop_customer WHERE shop_id = 1),
page_keys AS (SELECT DISTINCT page, id FROM valid),
firsts AS (SELECT id, min(page) AS first_page FROM page_keys GROUP BY id),
flags AS (
  SELECT k.page, (k.page = f.first_page AND k.id NOT IN (SELECT id FROM stored)) AS ins
  FROM page_keys k JOIN firsts f USING (id)
),
pages AS (
  SELECT page, count(DISTINCT CASE WHEN {_valid_sql(CUSTOMERS)} THEN (page, position) END) AS valid_rows
  FROM batch GROUP BY page
),
per_page AS (
  SELECT p.page, CAST(p.valid_rows AS BIGINT) AS valid_rows,
         CAST(coalesce(sum(CASE WHEN f.ins THEN 1 ELSE 0 END), 0) AS BIGINT) AS inserted,
         CAST(coalesce(sum(CASE WHEN f.ins THEN 0 ELSE 1 END), 0) AS BIGINT) AS replaced
  FROM pages p LEFT JOIN flags f USING (page) GROUP BY p.page, p.valid_rows
)
SELECT page, valid_rows, inserted, replaced,
       CAST((SELECT count(*) FROM stored) + sum(inserted) OVER (ORDER BY page) AS BIGINT) AS rows_after
FROM per_page"""


SHOP_PARTITIONED_WRITE_SQL = """SELECT 'shop_customer' AS "table", shop_id, count(*) AS rows FROM shop_customer GROUP BY shop_id
UNION ALL SELECT 'shop_product', shop_id, count(*) FROM shop_product GROUP BY shop_id
UNION ALL SELECT 'purchase_item', shop_id, count(*) FROM purchase_item GROUP BY shop_id"""


def replace_rows(target: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Insert ``batch`` rows (one per key) into ``target``, each replacing a stored row with its key."""
    kept = target.select(*columns).join(batch.select(*KEY), KEY, "left_anti")
    return kept.unionByName(batch.select(*columns)).select(*columns)
