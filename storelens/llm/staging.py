"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import fresh_location


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under ``spark.checkpoint.dir`` and continue from it.

    Several later steps can then read the rows without computing them again,
    and a lost executor costs no more than reading its part of the table.
    """
    path = fresh_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_ids(docs: DataFrame, ids: DataFrame, inside: bool = True) -> DataFrame:
    """The documents whose id is (or is not) in ``ids``."""
    return docs.join(ids.toDF("doc_id"), "doc_id", "left_semi" if inside else "left_anti").select(*docs.columns)


def folded(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, with all others in one column ``others``, where names of new columns can't clash."""
    rest = [F.col(c) for c in docs.columns if c not in used]
    return docs.select(*used, *([F.struct(*rest).alias("others")] if rest else []))


def unfolded(docs: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """Undo :func:`folded`: the original ``columns`` in their order."""
    return docs.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in columns))


# A key with more than this share of all rows is common; there are at most 1,000 of them.
COMMON = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` with the ``facts`` about their key; every key has one fact, and ``facts.rows`` counts its rows.

    Rows of common keys look their fact up in a table of at most 1,000 entries
    that every task holds, so that no key's rows have to meet in one task. The
    other facts grow with the rows and never pass through the driver.
    """
    total = facts.agg(F.sum("rows")).first()[0] or 0
    common = F.col("rows") * COMMON > total
    few = F.broadcast(facts.where(common).drop("rows"))
    others = rows.join(few.select(key), key, "left_anti").join(facts.where(~common).drop("rows").hint("merge"), key)
    return rows.join(few, key).unionByName(others)
