"""Shards of near-equal size whose documents are alike: a k-d tree over document metadata.

The tree starts with all documents. Each node is split at the weighted median
of its widest dimension, level by level, until a leaf holds the target bytes.
Medians come from counts per key range that Spark sums over all rows; the
driver sees at most ``BINS`` ranges per node.

Equal texts stay together: all take their place from the first document with
the text. Only a text whose copies weigh more than a cut may miss is parted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.staging import join_facts, stage

DIMENSIONS = ("source", "lang", "length")
BINS = 1024
# A key: 16 bits of position along the dimension, 24 of the text's hash, 23 of the document's.
PLACE_BITS, TEXT_BITS, DOC_BITS = 16, 24, 23
KEY_BITS = PLACE_BITS + TEXT_BITS + DOC_BITS
# A cut may miss its share by this part of a shard's bytes, and by that much more to keep a text's copies together.
TOLERANCE, FOR_COPIES = 0.001, 5
ROWS_PER_RUN = 50_000


@dataclass
class _Node:
    """A part of the documents; ``below`` and ``above`` are its halves once ``axis`` is cut at ``cut``."""

    first: int  # shard number of its first leaf
    leaves: int
    size: int = 0
    axis: str = ""
    cut: int = 0
    below: "_Node | None" = None
    above: "_Node | None" = None

    def number(self) -> Column:
        """The part a row falls in, as the number of that part's first shard."""
        if self.below is None:
            return F.lit(self.first)
        return F.when(F.col(f"key_{self.axis}") < self.cut, self.below.number()).otherwise(self.above.number())


def _place(dimension: str) -> Column:
    """Position along a dimension, 0 to 1; equal values share it and null is 0."""
    if dimension == "length":
        return F.log2(F.col("size")) / 48
    value = F.col(dimension).cast("string")
    return F.coalesce(F.crc32(value.cast("binary")) / float(1 << 32), F.lit(0.0))


def _key(place: str) -> Column:
    """Orders rows along a dimension; equal texts stay together within one position."""
    text = F.shiftrightunsigned("text_hash", 64 - TEXT_BITS)
    doc = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - DOC_BITS)
    return F.shiftleft(place, TEXT_BITS + DOC_BITS) + F.shiftleft(text, DOC_BITS) + doc


def _keyed(rows: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """The rows with a key for each dimension; copies of a text take the position of its first document."""
    most = (1 << PLACE_BITS) - 1
    places = [F.least((_place(d) * (most + 1)).cast("long"), F.lit(most)).alias(d) for d in dimensions]
    rows = stage(rows.select("doc_id", "size", "text_crc32", "text_hash", F.struct("doc_id", *places).alias("own")), "document-places")
    texts = rows.groupBy("text_hash").agg(F.min("own").alias("first"), F.count("*").alias("rows"))
    rows = join_facts(rows.drop("own"), stage(texts, "text-places"), "text_hash")
    return stage(rows.select("doc_id", "size", "text_crc32", *(_key(f"first.{d}").alias(f"key_{d}") for d in dimensions)), "shard-keys")


def _widest(rows: DataFrame, dimensions: tuple[str, ...]) -> dict[int, str]:
    """Each node's widest dimension, against the width over all rows."""
    ends = [f(f"key_{d}").alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]
    found = rows.groupBy("node").agg(*ends).collect()
    wide = {r["node"]: {d: r[f"high_{d}"] - r[f"low_{d}"] for d in dimensions} for r in found}
    return {node: max(dimensions, key=lambda d: w[d]) for node, w in wide.items()}


def _cuts(rows: DataFrame, key: Column, goals: dict[int, float], slack: dict[int, float]) -> dict[int, int]:
    """For each node the key below which it has about ``goals[node]`` bytes."""
    low, below = dict.fromkeys(goals, 0), dict.fromkeys(goals, 0)
    cuts, shift = {}, KEY_BITS
    while len(cuts) < len(goals):
        shift = max(0, shift - BINS.bit_length() + 1)
        open_nodes = [n for n in goals if n not in cuts]
        base = F.create_map(*(F.lit(x) for n in open_nodes for x in (n, low[n])))[F.col("node")]
        step = F.shiftright(key - base, shift)
        found = (rows.where(F.col("node").isin(open_nodes)).where((step >= 0) & (step < BINS))
                 .groupBy("node", step.alias("bin")).agg(F.sum("size").alias("size")).collect())
        for n in open_nodes:
            bins = sorted((r["bin"], r["size"]) for r in found if r["node"] == n)
            for place, size in bins:
                if below[n] + size > goals[n]:
                    break
                below[n] += size
            else:
                place, size = BINS, 0
            low[n] += place << shift
            # Ranges of DOC_BITS hold one text, or few.
            if size <= slack[n] * (FOR_COPIES if shift == DOC_BITS else 1) or not shift:
                # The nearer side of the last range.
                cuts[n] = low[n] + ((1 << shift) if size and goals[n] - below[n] > size / 2 else 0)
    return cuts


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    A document's size is its text's UTF-8 bytes plus 8. Give the number of
    shards or their target bytes. Shards are near equal in bytes; alike
    metadata stays together where no cut falls between, and so do equal texts
    unless their copies are too large a part of a shard.
    Slots number a shard's documents from 0 without gaps. Null metadata counts
    as a value of its own; repeated rows each get a slot.
    """
    known = [d for d in dimensions if d == "length" or d in docs.columns]
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", *(d for d in known if d != "length"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = _keyed(rows, tuple(known))
    total = rows.agg(F.sum("size"), F.count("*")).first()
    size, count = total[0] or 0, total[1]
    shards = shards or max(1, math.ceil(size / (target_bytes or 1 << 30)))

    root = _Node(0, shards, size)
    leaves = [root]
    while any(n.leaves > 1 and n.size for n in leaves):
        split = {n.first: n for n in leaves if n.leaves > 1 and n.size}
        now = rows.withColumn("node", root.number()).where(F.col("node").isin(list(split)))
        key = F.lit(None).cast("long")
        for k, axis in _widest(now, tuple(known)).items():
            split[k].axis = axis
            key = F.when(F.col("node") == k, F.col(f"key_{axis}")).otherwise(key)
        goals = {k: n.size * (n.leaves // 2) / n.leaves for k, n in split.items()}
        cuts = _cuts(now, key, goals, {k: n.size / n.leaves * TOLERANCE for k, n in split.items()})
        for k, n in split.items():
            n.cut, half = cuts[k], n.leaves // 2
            n.below, n.above = _Node(k, half), _Node(k + half, n.leaves - half)
        leaves = [x for n in leaves for x in ((n.below, n.above) if n.below else (n,))]
        sizes = dict(rows.groupBy(root.number().alias("node")).agg(F.sum("size")).collect())
        for n in leaves:
            n.size = sizes.get(n.first, 0)

    # Numbering by runs of bounded length keeps a shard's rows from meeting in one task.
    runs = max(1, count // (shards * ROWS_PER_RUN))
    placed = rows.select("doc_id", "size", "text_crc32", root.number().alias("shard"),
                         F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(runs)).alias("run"))
    ahead = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "run").count()
              .select("shard", "run", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("within", F.row_number().over(within) - 1).join(starts, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("ahead") + F.col("within")).alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write the documents as one folder per shard, in slot order within each file."""
    key = ["doc_id"]
    rows = docs.join(placed.select(*key, "shard", "slot"), key)
    (rows.repartition("shard", F.floor(F.col("slot") / ROWS_PER_RUN)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
