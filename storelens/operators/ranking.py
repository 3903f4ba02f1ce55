"""Exact ordered operations that never put a whole group into one task.

A window ordered over all customers (or products) of a shop runs in a single
task, and one shop may hold a third of all rows. Instead, rows are cut into
ordered slices (range partitions of a total order, or chunks known up front),
each slice is numbered by its own window, and a small table of per-slice
totals gives every slice its offset. Percent-rank classes need only a few
thresholds per group, found over the group's distinct values, so a value
shared by many rows is one row there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rank_thresholds(df: DataFrame, by: Sequence[str], value: str, cuts: Sequence[float]) -> DataFrame:
    """Per group, the smallest value whose percent rank reaches each cut.

    The percent rank of v is (rows with a smaller value) ÷ (rows − 1), 0 for a
    single row; nulls are smaller than every value and equal values share a
    rank. Ties collapse before ranking, so a hot value is one row. Returns
    ``by`` columns, ``_rows`` and one column ``_cut<i>`` per cut (null when no
    value reaches it, and then the cut is met by no row).
    """
    by = list(by)
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col(value).isNull(), F.lit(1))).alias("_nulls"),
    )
    distinct = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    prefixed = sorted_positions(
        distinct, by, [F.col(value).asc()], weight=F.col("_cnt"), position_col="_dpos", running_col="_run",
    )
    ranked = prefixed.join(stats, by, "inner").withColumn(
        "_rank",
        F.when(
            F.col("_rows") > 1,
            (F.col("_nulls") + F.col("_run") - F.col("_cnt")).cast("double") / (F.col("_rows") - 1).cast("double"),
        ).otherwise(F.lit(0.0)),
    )
    aggs = [F.min(F.when(F.col("_rank") >= F.lit(float(c)), F.col(value))).alias(f"_cut{i}") for i, c in enumerate(cuts)]
    found = ranked.groupBy(*by).agg(*aggs)
    return stats.select(*by, "_rows").join(found, by, "left")


def class_by_thresholds(value: Column, a_min: Column, b_min: Column) -> Column:
    """'A' at or above the A threshold, 'B' at or above the B threshold, else 'C'."""
    return (
        F.when(value.isNotNull() & a_min.isNotNull() & (value >= a_min), "A")
        .when(value.isNotNull() & b_min.isNotNull() & (value >= b_min), "B")
        .otherwise("C")
    )


def chunked_positions(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column,
                      weight: Column | None = None, position_col: str = "position",
                      running_col: str | None = None) -> DataFrame:
    """Number rows within each ``by`` group in ``order`` when a chunk key is known up front.

    ``chunk`` must be non-decreasing along ``order`` (for example ``line_no``
    divided by a fixed chunk size), so it bounds every window to one chunk.
    Each chunk is numbered by its own window; a small table of per-chunk
    counts (and weight sums) gives every chunk its offset. ``running_col``,
    if given, is the running sum of ``weight`` up to and including the row.
    """
    by = list(by)
    w = weight if weight is not None else F.lit(1)
    keyed = df.withColumn("_chunk", chunk).withColumn("_w", w)
    local = Window.partitionBy(*by, "_chunk").orderBy(*[F.col(c).asc() for c in order])
    numbered = keyed.withColumn("_lpos", F.row_number().over(local))
    if running_col:
        numbered = numbered.withColumn(
            "_lrun", F.sum("_w").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    totals = keyed.groupBy(*by, "_chunk").agg(F.count(F.lit(1)).alias("_cn"), F.sum("_w").alias("_cw"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_chunk",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_cw").over(before), F.lit(0)).alias("_ow"),
    )
    out = numbered.join(offsets, [*by, "_chunk"], "inner").withColumn(
        position_col, (F.col("_on") + F.col("_lpos")).cast("long")
    )
    if running_col:
        out = out.withColumn(running_col, F.col("_ow") + F.col("_lrun"))
    return out.drop("_chunk", "_w", "_lpos", "_lrun", "_on", "_ow")


def sorted_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], weight: Column | None = None,
                     position_col: str = "position", running_col: str | None = None) -> DataFrame:
    """Number rows within each ``by`` group in ``order`` (which must be total within a group).

    Uses Spark's own distributed sort: rows are range-partitioned on
    ``(by, order)`` with sampled split points, so a group, and even a value
    that a third of the rows share, is cut across many partitions (the order
    is total, so split points can fall inside a run of equal values). Each
    partition is sorted and its rows numbered in place; the layout is
    materialized so that the numbering and the per-partition counts read the
    same rows. A small table of counts per partition and group gives every
    partition its offset. ``running_col``, if given, is the running sum of
    ``weight`` (nulls skipped, null while nothing has been summed).
    """
    from storelens.session import materialize

    by = list(by)
    keys = [F.col(c).asc() for c in by] + list(order)
    laid = materialize(
        df.withColumn("_w", weight if weight is not None else F.lit(1))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    local = Window.partitionBy("_part", *by).orderBy("_seq")
    numbered = laid.withColumn("_lpos", F.row_number().over(local))
    if running_col:
        numbered = numbered.withColumn(
            "_lrun", F.sum("_w").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    totals = laid.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_cn"), F.sum("_w").alias("_cw"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_part",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_on"),
        F.sum("_cw").over(before).alias("_ow"),
    )
    out = numbered.join(offsets, [*by, "_part"], "inner").withColumn(
        position_col, (F.col("_on") + F.col("_lpos")).cast("long")
    )
    if running_col:
        wtype = laid.schema["_w"].dataType
        if isinstance(wtype, T.DecimalType):
            rtype = T.DecimalType(38, wtype.scale)
        elif isinstance(wtype, T.IntegralType):
            rtype = T.LongType()
        else:
            rtype = T.DoubleType()
        run = F.coalesce(F.col("_ow"), F.lit(0)) + F.coalesce(F.col("_lrun"), F.lit(0))
        out = out.withColumn(
            running_col,
            F.when(F.col("_ow").isNull() & F.col("_lrun").isNull(), F.lit(None)).otherwise(run).cast(rtype),
        )
    return out.drop("_w", "_part", "_seq", "_lpos", "_lrun", "_on", "_ow")
