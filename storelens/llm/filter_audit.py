"""What each quality filter removes in every order that the filters could run in.

The states of a run are the sets of filters already applied. An edge leads
from a state to the one with a further filter, and an order is a path along
such edges. A document is lost on an edge if it fails that filter and none of
the state it leaves, so documents are counted once, by the set of filters they
fail. All orders read their steps from the same edges. The number of paths
that reach an edge's start, times the number that lead on from its end, is the
number of orders that use it; these weights give each filter's Shapley value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.staging import stage

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
# A: few words, B: few distinct words, C: many capitals, D: symbols, E: text of an earlier document.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")


def failed_by_text(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2
            | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed, digest``; ``digest`` is the same for equal texts only."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                failed.append(failed_by_text(text))
                digests.append(hashlib.sha256(text.encode()).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), "text")
    return rows.mapInArrow(judge, "doc_id long, part string, failed int, digest binary")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, docs, good, toxic``: documents by language and by the set of filters they fail.

    Of equal texts the one with the least id passes filter E. Rows without an
    id come after all others, and of rows that share an id and a text one
    counts as first. A label's repeated rows count as one that has what any
    of them has.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    # Rows without an id have no label; their text's digest spreads them over the tasks.
    judged = _judged(docs).withColumn("key", F.coalesce("doc_id", F.xxhash64("digest"))).withColumn("known", F.col("doc_id").isNotNull())
    marks = marks.select(F.col("doc_id").alias("key"), F.lit(True).alias("known"), "good", "toxic")
    each = judged.join(marks, ["key", "known"], "left").na.fill(False, ["good", "toxic"])
    kind = ["part", "good", "toxic"]
    alike = stage(each.groupBy("digest", "failed", *kind).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id")).alias("first"), F.count("*").alias("docs")), "equal-texts")

    all_docs = alike.select("failed", *kind, "docs")
    firsts = (alike.groupBy("digest", "failed").agg(F.min(F.struct("first", *kind)).alias("least"))
              .select("failed", *(f"least.{c}" for c in kind)))
    repeated = F.col("failed").bitwiseOR(F.lit(REPEATED)).alias("failed")
    counted = (all_docs.select(repeated, *kind, "docs")
               .union(firsts.select(repeated, *kind, F.lit(-1).cast("long")))
               .union(firsts.select("failed", *kind, F.lit(1).cast("long"))))
    return counted.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), *(F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c) for c in ("good", "toxic")))


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """Per set of ``n`` filters, as bits: the orders that reach it from none, and those that lead on from it to all."""
    states, full = range(1 << n), (1 << n) - 1
    reach, leave = [0] * (full + 1), [0] * (full + 1)
    reach[0] = leave[full] = 1
    for state in states:
        for f in range(n):
            if state >> f & 1:
                reach[state] += reach[state ^ 1 << f]
    for state in reversed(states):
        for f in range(n):
            if not state >> f & 1:
                leave[state] += leave[state | 1 << f]
    return reach, leave


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of ``filters``, for each part of :func:`failure_counts`.

    ``kept`` documents are left after the step and ``removed`` go in it, of
    them ``good_lost`` and ``toxic_lost``. ``redundant`` ones fail its filter
    but went before, and ``unique_fails`` fail no other. ``shapley`` adds up
    what the filter removes over all orders. A table without rows has no parts.
    """
    spark, n = counts.sparkSession, len(filters)
    reach, leave = path_counts(n)
    edges = [(failed, state, f, reach[state] * leave[state | 1 << f], not failed & (state | 1 << f),
              bool(failed >> f & 1) and not failed & state, bool(failed >> f & 1 and failed & state), failed == 1 << f)
             for state in range(1 << n) for f in range(n) if not state >> f & 1 for failed in range(1 << n)]
    edges = spark.createDataFrame(
        edges, "failed int, state int, filter int, orders long, stays boolean, goes boolean, went boolean, only boolean")
    steps = [("".join(filters[f] for f in order), i + 1, sum(1 << f for f in order[:i]), f)
             for order in permutations(range(n)) for i, f in enumerate(order)]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")

    total = lambda which, what: F.sum(F.when(F.col(which), F.col(what)).otherwise(0))
    on_edges = counts.join(F.broadcast(edges), "failed").groupBy("part", "state", "filter", "orders").agg(
        total("stays", "docs").alias("kept"), total("goes", "docs").alias("removed"), total("went", "docs").alias("redundant"),
        total("only", "docs").alias("unique_fails"), total("goes", "good").alias("good_lost"), total("goes", "toxic").alias("toxic_lost"))
    on_edges = stage(on_edges, "filter-edges")
    values = on_edges.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    return (on_edges.join(F.broadcast(steps), ["state", "filter"]).join(values, ["part", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
