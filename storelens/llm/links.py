"""Groups of linked ids, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.staging import join_facts, stage


def _are_stars(links: DataFrame) -> bool:
    """Whether every id hangs on one lower id only, and none hangs on that."""
    several = links.groupBy("a").count().where("count > 1").select("a")
    inner = links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")
    return several.union(inner).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``; a component is named by its least id.

    Each round hangs all of an id's neighbours on the least of them, first
    those above it, then those below, until the links form stars. A group of n
    ids needs about log n rounds, and no group meets in one row.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("rows")).select("a", F.least("a", "m").alias("m"), "rows")
        large = join_facts(both.where("b > a"), stage(least, "least-neighbours"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = stage(small.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots.select("id", F.col("id")))
