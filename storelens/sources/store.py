"""Stored tables whose every change is written as a new version that later jobs read.

A store lives in a folder of its own, ``root``, in shared storage. It starts
from the tables of a data folder, which it never changes. Merged rows are
written beside what they were read from, partitioned by ``shop_id`` so that one
shop's jobs read only its own files. A small file then names where each table
is now: a folder for the whole table and, for shops changed since, one folder
each. A job on one shop thus writes only that shop's rows.

Pass ``root`` as the data folder of any later job, and it reads these tables.
The pointer file is replaced in one step once all of a job's tables are
written, so other jobs see all of its changes or none.

A report lists all customers of a shop, which can be too much text for one
task. So reports can also be stored in pieces, which are put together when the
history is read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.session import fresh_location

# Columns each stored table is sorted on within a written file, after the shop.
CLUSTER_BY = {"purchase_item": ("purchase_timestamp",)}
POINTERS = "_current"
# Tables with a long text column, and where they keep rows whose text is in pieces: the other columns, part, chunk and text.
IN_PIECES = {"report_history": ("report", "report_pieces")}


class StoreConflict(RuntimeError):
    """Another job changed the store since this one read it."""


def _pointers(spark: SparkSession, root: str):
    """File system, folder and greatest number of a store's pointer files; 0 where there are none."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{POINTERS}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return files, folder, 0
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return files, folder, max((int(name) for name in names if name.isdigit()), default=0)


def joined_pieces() -> Column:
    """The text of a group's ``part, chunk, text`` rows."""
    pieces = F.array_sort(F.collect_list(F.struct("part", "chunk", "text")))
    # concat_ws takes exactly the room the whole text needs; array_join would grow a buffer several times.
    return F.concat_ws("", F.transform(pieces, lambda e: e["text"]))


class TableStore:
    """Current place of each stored table; ``commit`` moves a table or some shops of it, ``save`` tells later jobs."""

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark, self.source = spark, folder.rstrip("/")
        self.root = (root or fresh_location(spark, "shop-store")).rstrip("/")
        self.tables: dict[str, dict] = {}
        _, pointers, self.version = _pointers(spark, self.root)
        if self.version:
            current = json.loads(spark.read.text(f"{pointers}/{self.version}", wholetext=True).first()[0])
            self.source, self.tables = current["source"], current["tables"]

    def read(self, name: str) -> DataFrame:
        """The table as it is now."""
        rows = self.read_rows(name)
        text, pieces = IN_PIECES.get(name, (None, None))
        if pieces not in self.tables:
            return rows
        others = [c for c in rows.columns if c != text]
        return rows.unionByName(self.read_rows(pieces).groupBy(*others).agg(joined_pieces().alias(text)))

    def read_rows(self, name: str) -> DataFrame:
        """The table without rows whose text is stored in pieces."""
        now = self.tables.get(name)
        if now is None:
            return self.spark.read.parquet(f"{self.source}/{name}.parquet")
        # The written schema also covers a version without rows, which has no files to take one from.
        schema = StructType.fromJson(now["schema"])
        columns = schema.fieldNames()
        whole = self.spark.read.parquet(now["whole"]) if now["given"] else self.spark.read.schema(schema).parquet(now["whole"])
        whole = whole.select(*columns)
        if now["shops"]:
            changed = [int(shop) for shop in now["shops"]]
            whole = whole.where(F.col("shop_id").isNull() | ~F.col("shop_id").isin(changed))
            for path in now["shops"].values():
                whole = whole.unionByName(self.spark.read.schema(schema).parquet(path).select(*columns))
        return whole

    def commit(self, name: str, df: DataFrame, columns: list[str] | None = None, shop_id: int | None = None,
               by_range: bool = False) -> DataFrame:
        """Write ``df`` as the new version of ``name``, or of one shop's rows in it, and return it read back.

        ``by_range`` says that the rows already come in ranges of the shop and
        need not be moved again.

        Purchase lines are sorted by time inside each file, so the Parquet
        row-group statistics let a period filter skip most of a shop's files.
        """
        out = df.select(*(columns or df.columns))
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        schema, by_shop = out.schema, "shop_id" in out.columns
        if by_shop and not by_range:
            # Group each shop's rows into few files; adaptive execution splits a shop too large
            # for one task and merges small ones, so a hot shop never lands in a single task.
            out = out.hint("rebalance", "shop_id")
        order = [c for c in ("shop_id", *CLUSTER_BY.get(name, ())) if c in out.columns]
        if len(order) > 1:
            out = out.sortWithinPartitions(*order)
        writer = out.write.mode("errorifexists")
        (writer.partitionBy("shop_id") if by_shop else writer).parquet(path)
        if shop_id is None:
            # The new version also has the rows that were in pieces.
            self.tables.pop(IN_PIECES.get(name, (None, None))[1], None)
            self.tables[name] = {"whole": path, "given": False, "shops": {}, "schema": schema.jsonValue()}
        else:
            before = self.tables.get(name) or {"whole": f"{self.source}/{name}.parquet", "given": True, "shops": {}}
            shops = before["shops"] | {str(shop_id): path}
            self.tables[name] = before | {"shops": shops, "schema": schema.jsonValue()}
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def save(self) -> None:
        """Let later jobs read what was committed."""
        jvm = self.spark.sparkContext._jvm
        files, folder, _ = _pointers(self.spark, self.root)
        draft = jvm.org.apache.hadoop.fs.Path(folder, f"draft-{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps({"source": self.source, "tables": self.tables}).encode()))
        out.close()
        following = jvm.org.apache.hadoop.fs.Path(folder, str(self.version + 1))
        if files.exists(following) or not files.rename(draft, following):
            raise StoreConflict(f"{self.root} was changed by another job")
        self.version += 1


def is_store(spark: SparkSession, folder: str) -> bool:
    """Whether the folder is a store's root."""
    return _pointers(spark, folder)[2] > 0


def write_side_output(spark: SparkSession, purpose: str, df: DataFrame) -> str:
    """Write a side output (such as quarantined rows) to a new location and return it."""
    path = fresh_location(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return path
