"""Distributed positions, running sums and rank thresholds equal brute force, hot values included.

The rows are made up for the test: a third of one group shares one value, and
there are nulls and a group of one.
"""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators.ranking import chunked_positions, rank_thresholds, sorted_positions
from tests.compare import spark_rows


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = 1 if i < 2400 else 2
        if i < 1000:
            value = Decimal("500.00")
        elif i % 97 == 0:
            value = None
        else:
            value = Decimal(rng.randint(0, 50000)) / 100
        rows.append((group, f"k{i:05d}", value))
    rows.append((3, "solo", Decimal("1.00")))
    return rows


def test_sorted_positions_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, k string, v decimal(10,2)")
    got = {
        (r[0], r[1]): (r[3], r[4])
        for r in spark_rows(
            sorted_positions(df, ["g"], [F.col("v").desc_nulls_last(), F.col("k").asc()], weight=F.col("v"),
                             running_col="run")
        )
    }
    for g in (1, 2, 3):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        total = None
        for pos, (_, k, v) in enumerate(members, start=1):
            if v is not None:
                total = v if total is None else total + v
            assert got[(g, k)] == (pos, total), (g, k)


def test_rank_thresholds_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, k string, v decimal(10,2)")
    cuts = spark_rows(rank_thresholds(df, ["g"], "v", [0.67, 0.33]))
    for g, n, a_min, b_min in cuts:
        values = [r[2] for r in rows if r[0] == g]
        assert n == len(values)

        def rank(v):
            smaller = sum(1 for w in values if w is None or (v is not None and w < v)) if v is not None else 0
            return 0.0 if len(values) == 1 else smaller / (len(values) - 1)

        present = sorted({v for v in values if v is not None})
        expect_a = min((v for v in present if rank(v) >= 0.67), default=None)
        expect_b = min((v for v in present if rank(v) >= 0.33), default=None)
        assert (a_min, b_min) == (expect_a, expect_b), g


def test_chunked_positions_follow_the_order(spark):
    df = spark.createDataFrame([("b", n) for n in (5, 1, 300_000)] + [("a", n) for n in (2, 200_001, 7)],
                               "f string, n bigint")
    got = sorted(spark_rows(chunked_positions(df, [], ["f", "n"], F.struct("f", F.floor(F.col("n") / 100_000)))),
                 key=lambda r: r[2])
    assert [(r[0], r[1]) for r in got] == [("a", 2), ("a", 7), ("a", 200_001), ("b", 1), ("b", 5), ("b", 300_000)]
