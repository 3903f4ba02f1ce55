"""Groups of documents whose SimHash fingerprints differ in at most two bits.

A fingerprint has 64 bits. Two runs of 23 of them are each covered by the
binary Golay code: every value of such a run has exactly one code word within
three bits. A pair of code words is an anchor. Each fingerprint is at home at
its nearest anchor and is also sent to every anchor within that radius plus
the threshold, counted per run: about 61 of 16 million. Of two near
fingerprints each therefore reaches the other's home, and they are compared
there, once, where the lower one lives.

Equal fingerprints are merged first, so copies cost nothing. Where more than
``CROWDED`` fingerprints share a home, comparing them all would grow with the
square of their number. Those that reach it meet instead at every value that
is one bit or none away from them: two fingerprints differ in at most two bits
exactly if they have such a value in common, and no value has more than 65
of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.links import components
from storelens.llm.staging import join_facts, stage

SHINGLE = 3
SEED = 42
THRESHOLD = 2
CROWDED = 1000
# Shingles hashed at once, so that a very long text needs no more memory than others.
SHINGLES_AT_ONCE = 50_000

RUN = 23
RADIUS = 3
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
GENERATOR = 0b110001110101
_RUN_MASK = (1 << RUN) - 1
_GAP = re.compile(rb"[\t-\r ]{2,}|[\t-\r]")


def fingerprint(text: str | None) -> int:
    """SimHash of a text's three-word shingles, repeats included; 0 without words.

    Words are taken in lower case (A to Z). A text of fewer than three words is one shingle.
    """
    line = _GAP.sub(b" ", (text or "").encode().lower()).strip(b" ")
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    start, end = np.append(0, gaps + 1), np.append(gaps, len(line))
    width = min(SHINGLE, len(start))
    start, end = start[:len(start) - width + 1], end[width - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(start), SHINGLES_AT_ONCE):
        spans = zip(start[at:at + SHINGLES_AT_ONCE].tolist(), end[at:at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(start), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, print`` of every row; ``print`` holds the fingerprint's 64 bits as a signed long."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look, "doc_id long, print long")


def _remainder(value: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator; it is zero for code words."""
    value = value.copy()
    for bit in range(RUN - 1, 10, -1):
        value ^= np.where(value >> bit & 1, GENERATOR << (bit - 11), 0)
    return value


@cache
def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Per remainder: what to flip to get to each code word in reach, and by how much it lies beyond the radius."""
    flips = [sum(1 << b for b in bits) for n in range(RADIUS + THRESHOLD + 1) for bits in combinations(range(RUN), n)]
    beyond = [max(0, flip.bit_count() - RADIUS) for flip in flips]
    flips, beyond = np.array(flips, dtype=np.int64), np.array(beyond, dtype=np.int8)
    of = _remainder(flips)
    order = np.argsort(of, kind="stable")
    counts = np.bincount(of, minlength=2048)
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    flip, far = np.zeros((2048, counts.max()), dtype=np.int64), np.full((2048, counts.max()), 99, dtype=np.int8)
    flip[of[order], place], far[of[order], place] = flips[order], beyond[order]
    return flip, far


def anchors(prints: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors up to ``beyond`` bits outside the covering radius, and the index of the fingerprint at each."""
    flip, far = _steps()
    low, high = (prints.view(np.uint64) >> np.uint64(at) & np.uint64(_RUN_MASK) for at in (0, RUN))
    low, high = low.astype(np.int64), high.astype(np.int64)
    of_low, of_high = _remainder(low), _remainder(high)
    at, i, j = np.nonzero(far[of_low][:, :, None] + far[of_high][:, None, :] <= beyond)
    return (low[at] ^ flip[of_low[at], i]) | (high[at] ^ flip[of_high[at], j]) << RUN, at


def _placed(prints: DataFrame, beyond: int) -> DataFrame:
    """``anchor, print`` for every anchor in reach."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy()
            for start in range(0, len(values), 2000):
                some = values[start:start + 2000]
                anchor, at = anchors(some, beyond)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(some[at])], ["anchor", "print"])

    return prints.select("print").mapInArrow(place, "anchor long, print long")


def near_fingerprints(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``a, b``: links between different fingerprints that join all those at most two bits apart.

    ``prints`` holds each ``print`` once. Every link is a near pair. Near pairs
    at crowded anchors may be joined through others instead of directly.
    """
    homes = stage(_placed(prints, 0), "fingerprint-homes")
    full = stage(homes.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"), "crowded-anchors")
    reached = _placed(prints, THRESHOLD)
    there = homes.join(full, "anchor", "left_anti").withColumnRenamed("print", "home")
    apart = F.bit_count(F.col("home").bitwiseXOR(F.col("print")))
    # Anchors compress well on disk; copying them to every executor because their files are small would fill the driver's memory.
    pairs = (reached.join(there.hint("merge"), "anchor").where((F.col("home") < F.col("print")) & (apart <= THRESHOLD))
             .select(F.col("print").alias("a"), F.col("home").alias("b")))
    if full.isEmpty():
        return pairs

    around = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit if bit < 63 else -1 << 63).cast("long") for bit in range(64)))
    crowd = reached.join(full, "anchor", "left_semi").select("print").distinct()
    met = crowd.select("print", F.explode(around).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    least = met.groupBy("value").agg(F.min("print").alias("b"), F.collect_list("print").alias("all")).where(F.size("all") > 1)
    through = least.select(F.explode("all").alias("a"), "b").where("a <> b").distinct()
    return pairs.union(through)


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``(doc_id, text)``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the least
    id that a chain of near fingerprints leads to, the row's own included.
    Texts that are null or have no words share the fingerprint zero and are
    linked like others. Rows that repeat an id are judged each. Rows without
    an id get a fingerprint too; their group has no id if all its rows lack one.
    """
    prints = stage(fingerprints(docs), "fingerprints")
    each = stage(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")), "distinct-fingerprints")
    groups = components(near_fingerprints(each)).toDF("print", "group")
    named = each.join(groups.hint("merge"), "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    facts = stage(named.join(least.hint("merge"), "group").select("print", "rows", "component_id"), "fingerprint-groups")
    return join_facts(prints, facts, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
