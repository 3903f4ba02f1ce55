"""Keeping stored tables current from streams of connector pages.

Each micro-batch of page rows is merged into the current version of the
stored table with the upsert rules, and the result is written as a new
version; nothing is ever written over a version that may be read. Versions
keep the ``(page, position)`` of the delivery that made each row, so a row is
only replaced by a newer delivery: the final table is the same whatever the
batch boundaries and whatever order the batches' rows arrive in.

Surviving restarts: Structured Streaming's checkpoint records which input
each batch id covers and replays an unfinished batch with the same rows. A
batch's outputs are written under names carrying the batch id, and a version
counts only once its writer has finished (Parquet's ``_SUCCESS`` marker). On a
replay, outputs already committed for that batch are reused, so no row is
lost or applied twice; the next batch always starts from the newest
committed version before it.

The daily revenue of the current lines is maintained the same way, by
deltas: each delivered line enters its day, and where its key is stored
already, the older of the two lines leaves its day, so late lines update
exactly the days they reach.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.timefns import local_day
from storelens.operators import upsert
from storelens.session import dealt, fresh_location, tasks_for

VERSION_NAME = re.compile(r"^b(\d{12})-[0-9a-f]{32}$")


@dataclass
class VersionLog:
    """Committed versions of named tables under ``root``, one folder per batch and attempt."""

    spark: SparkSession
    root: str

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _committed(self, name: str) -> dict[int, str]:
        fs, jvm = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not fs.exists(folder):
            return {}
        found: dict[int, str] = {}
        for status in fs.listStatus(folder):
            child = status.getPath()
            match = VERSION_NAME.match(child.getName())
            if match and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                found.setdefault(int(match.group(1)), child.toString())
        return found

    def at(self, name: str, batch: int) -> str | None:
        """The committed version written by ``batch``, if any."""
        return self._committed(name).get(batch)

    def before(self, name: str, batch: int) -> str | None:
        """The newest committed version written by a batch before ``batch``."""
        earlier = {b: p for b, p in self._committed(name).items() if b < batch}
        return earlier[max(earlier)] if earlier else None

    def latest(self, name: str) -> str | None:
        found = self._committed(name)
        return found[max(found)] if found else None

    def write(self, name: str, batch: int, df: DataFrame) -> str:
        path = f"{self.root}/{name}/b{batch:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path


def _versioned(stored: DataFrame, rules: upsert.TableRules) -> DataFrame:
    """Stored rows with an empty delivery stamp: any delivery replaces them."""
    return upsert.stored_unique(stored, rules).select(
        *rules.columns, F.lit(None).cast("long").alias("page"), F.lit(None).cast("int").alias("position")
    )


def _stamp() -> Column:
    # Nulls (rows stored before any delivery) sort before every delivery.
    return F.struct(F.coalesce(F.col("page"), F.lit(-(2 ** 62))), F.coalesce(F.col("position"), F.lit(-(2 ** 30))))


def merge_versioned(current: DataFrame, batch: DataFrame, rules: upsert.TableRules) -> DataFrame:
    """The next version: per key, the row with the newest delivery stamp among the current row and the batch."""
    incoming = upsert.latest_valid(batch, rules)
    both = current.select(*rules.columns, "page", "position").unionByName(incoming)
    values = [c for c in rules.columns if c not in upsert.KEY]
    newest = F.max_by(F.struct(*values, "page", "position"), _stamp()).alias("_v")
    # Hardly a key comes twice here, so rows are not grouped where they are read: that would sort whole files in memory.
    return both.repartition(*upsert.KEY).groupBy(*upsert.KEY).agg(newest).select(
        *upsert.KEY, *[F.col(f"_v.{c}").alias(c) for c in values], "_v.page", "_v.position"
    ).select(*rules.columns, "page", "position")


def line_contributions(lines: DataFrame, tz: str, sign: int) -> DataFrame:
    """Per (shop, local day): signed revenue, priced lines and lines of ``lines`` with a timestamp."""
    value = F.col("price") * F.col("quantity")
    return (
        lines.where(F.col("purchase_timestamp").isNotNull())
        .groupBy("shop_id", local_day("purchase_timestamp", tz).alias("date"))
        .agg(
            (F.lit(sign) * F.coalesce(F.sum(value), F.lit(0))).cast("decimal(38,2)").alias("_sum"),
            (F.lit(sign) * F.count(value)).cast("long").alias("_priced"),
            (F.lit(sign) * F.count(F.lit(1))).cast("long").alias("_lines"),
        )
    )


def daily_delta(current: DataFrame, batch: DataFrame, rules: upsert.TableRules, tz: str) -> DataFrame:
    """What the lines of ``batch`` add to their days, and what the lines that give way to others take from theirs."""
    line = F.struct("purchase_timestamp", "price", "quantity")
    # A line without a shop or a place in the pages changes no day.
    placed = F.col("shop_id").isNotNull() & F.col("id").isNotNull() & F.col("page").isNotNull() & F.col("position").isNotNull()
    delivered = upsert.latest_valid(batch, rules).where(placed)
    # The delivered lines are the hashed side, so that the stored ones need no sorting. Many are dealt to more tasks.
    hashed = dealt(delivered, tasks_for(batch), *upsert.KEY)
    pairs = current.select(*upsert.KEY, line.alias("stored"), _stamp().alias("stored_at")).join(
        hashed.select(*upsert.KEY, line.alias("new"), _stamp().alias("new_at")).hint("shuffle_hash"), upsert.KEY)
    older = pairs.withColumn("older", F.when(F.col("stored_at") > F.col("new_at"), F.col("new")).otherwise(F.col("stored")))
    return line_contributions(delivered, tz, 1).unionByName(line_contributions(older.select("shop_id", "older.*"), tz, -1))


def apply_daily_delta(daily: DataFrame, delta: DataFrame) -> DataFrame:
    """Add signed contributions to the per-day state; days left without lines disappear."""
    state = daily.select("shop_id", "date", "_sum", "_priced", "_lines")
    return (
        state.unionByName(delta)
        .groupBy("shop_id", "date")
        .agg(
            F.sum("_sum").cast("decimal(38,2)").alias("_sum"),
            F.sum("_priced").cast("long").alias("_priced"),
            F.sum("_lines").cast("long").alias("_lines"),
        )
        .where(F.col("_lines") > 0)
    )


def daily_view(state: DataFrame) -> DataFrame:
    """The published daily table: revenue null on days without a priced line."""
    return state.select(
        "shop_id", "date",
        F.when(F.col("_priced") > 0, F.col("_sum")).cast("decimal(38,2)").alias("revenue"),
        F.col("_lines").alias("lines"),
    )


@dataclass
class UpsertStream:
    """Merges page batches into versions of one stored table (and, optionally, its daily revenue)."""

    spark: SparkSession
    rules: upsert.TableRules
    initial: str
    root: str
    daily_tz: str | None = None

    @property
    def log(self) -> VersionLog:
        return VersionLog(self.spark, self.root)

    def _current(self, batch_id: int) -> DataFrame:
        path = self.log.before("lines", batch_id)
        if path is None:
            return _versioned(self.spark.read.parquet(self.initial), self.rules)
        return self.spark.read.parquet(path)

    def _daily(self, batch_id: int, current: DataFrame) -> DataFrame:
        path = self.log.before("daily", batch_id)
        if path is None:
            return line_contributions(current, self.daily_tz, 1)
        return self.spark.read.parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to call again for the same batch id."""
        log = self.log
        current = self._current(batch_id)
        if log.at("quarantine", batch_id) is None:
            log.write("quarantine", batch_id, upsert.quarantine(batch, self.rules))
        if log.at("lines", batch_id) is None:
            log.write("lines", batch_id, merge_versioned(current, batch, self.rules))
        if self.daily_tz is not None and log.at("daily", batch_id) is None:
            delta = daily_delta(current, batch, self.rules, self.daily_tz)
            log.write("daily", batch_id, apply_daily_delta(self._daily(batch_id, current), delta))

    def result(self) -> DataFrame:
        """The stored table after the last committed batch."""
        path = self.log.latest("lines")
        current = self.spark.read.parquet(path) if path else _versioned(self.spark.read.parquet(self.initial), self.rules)
        return current.select(*self.rules.columns)

    def daily_result(self) -> DataFrame:
        path = self.log.latest("daily")
        if path is None:
            lines = self.result()
            return daily_view(line_contributions(lines, self.daily_tz, 1))
        return daily_view(self.spark.read.parquet(path))


def page_files(folder: str, table: str) -> str:
    """The files of a page table: ``<table>.parquet``, one file or a folder of part files, and any ``<table>-*.parquet``."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def page_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the page table's files in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(page_files(folder, table))


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_stream(spark: SparkSession, pages_folder: str, table: str, initial: str, root: str | None = None,
                  daily_tz: str | None = None, max_files_per_trigger: int | None = None) -> UpsertStream:
    """Run the page stream of ``table`` into versions under ``root`` until the input is consumed.

    Calling it again with the same ``root`` resumes from its checkpoint.
    """
    rules = upsert.TABLES[table]
    root = root or fresh_location(spark, f"stream-{rules.stored}")
    target = UpsertStream(spark, rules, initial, root, daily_tz)
    schema = spark.read.parquet(page_files(pages_folder, rules.pages)).schema
    stream = page_stream(spark, pages_folder, rules.pages, schema, max_files_per_trigger)
    run_to_end(stream, target.process, f"{root}/_checkpoint")
    return target
