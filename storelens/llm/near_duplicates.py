"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

The join is exact. Documents with equal sets count as one. All shingles have
one order, in which those that many documents share come last. Two similar
sets must share a shingle among the first quarter of each set: the prefix. If
both prefixes are lengthened by some shingles, they must share as many more.
Each set's prefix gets the length that promises the least work, estimated from
how many sets its shingles lead to: longer ones read more but leave fewer
candidates. Sizes and a sketch of 512 bits rule out further pairs, and then a
fine sketch that grows with the set, before any text is compared: the bits in
which two sketches differ are at most the shingles that only one of the sets has.

A bucket holds the sets with one prefix shingle. Large groups of near copies
are gathered without forming their pairs: in each of a few rounds, every group
found so far is compared with a few other sets, those heads of its buckets
that look most alike. What is left are pairs of sets in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.links import components
from storelens.llm.staging import join_facts, stage, with_ids
from storelens.llm.words import find_words, mix, pieces, windows

SHINGLE = 5
PERCENT = 75
# A shingle counts as frequent from so many documents of one run on; the most frequent are kept.
FREQUENT_IN_RUN = 6
SHINGLES_IN_RUN = 2_000_000
MAX_FREQUENT = 300_000
# Most shingles that two prefixes can be asked to share beyond what sizes demand.
LEVELS = 4
# Work of counting one candidate further, in buckets read.
CANDIDATE_COST = 5
SKETCH = 8  # words of 64 bits
# Sets that every group is compared with in each round.
TRIES = [1, 16]
# Texts compared with one text in one place; more partners are spread over several.
PARTNERS = 100


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in ascending order, and how many each has.

    Words are taken in lower case (A to Z). A text of fewer than five words is
    one shingle; one without words has none.
    """
    words = find_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts()
    keys, at = windows(hashes, words.first, SHINGLE)
    text = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        whole = [windows(hashes[words.first[i]:words.first[i + 1]], np.array([0, counts[i]]), counts[i])[0] for i in short]
        keys, text = np.concatenate([keys, *whole]), np.concatenate([text, short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (np.diff(text) != 0) | (keys[1:] != keys[:-1])
    return keys[new], np.bincount(text[new], minlength=len(texts))


def _per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, shingles and set sizes of runs of documents."""
    for batch in batches:
        for at, texts in pieces(batch.column("text")):
            yield batch.column("doc_id").slice(at, len(texts)), *shingle_sets(texts)


def _sketches(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per set and sketch bit, whether an odd number of its shingles fall on the bit."""
    bits = np.zeros(len(n) * SKETCH, dtype=np.uint64)
    at = keys >> np.uint64(64 - 6 - SKETCH.bit_length() + 1)
    np.bitwise_xor.at(bits, np.repeat(np.arange(len(n)) * SKETCH, n) + (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return bits.view(np.int64).reshape(-1, SKETCH)


def _fine_sketches(keys: np.ndarray, n: np.ndarray) -> pa.Array:
    """A sketch of two to four bits a shingle for each set; its count of 64-bit words is a power of two."""
    size = 1 << np.ceil(np.log2(np.maximum(n / 32, 1))).astype(np.int64)
    ends = np.cumsum(size)
    bits = np.zeros(size.sum(), dtype=np.uint64)
    word = np.repeat(ends - size, n) + (keys & np.repeat(size - 1, n).astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (keys >> np.uint64(58)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(bits.view(np.int64)))


def _overview(docs: DataFrame) -> DataFrame:
    """Per document its set's size, 128-bit key and sketches; and frequent shingles, with counts, where ``doc_id`` is null."""
    names = ["doc_id", "n", "key", "key2", *(f"s{i}" for i in range(SKETCH)), "fine"]

    def frequent(seen: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(seen or [np.zeros(0, dtype=np.uint64)])
        seen.clear()
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        keys, times = keys[first], np.diff(first, append=len(keys))
        often = times >= FREQUENT_IN_RUN
        none = pa.nulls(int(often.sum()), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, pa.array(times[often], pa.int64()), pa.array(keys[often].view(np.int64)), *[none] * (1 + SKETCH),
             pa.nulls(len(none), pa.list_(pa.int64()))], names)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        for ids, keys, n in _per_batch(batches):
            ends = np.concatenate([[0], np.cumsum(n)])
            sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(k)])[ends]) for k in (mix(keys), mix(~keys))]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums), *map(pa.array, _sketches(keys, n).T),
                 _fine_sketches(keys, n)], names)
            seen.append(keys)
            held += len(keys)
            if held > SHINGLES_IN_RUN:
                yield frequent(seen)
                held = 0
        yield frequent(seen)

    return stage(docs.mapInArrow(look, ", ".join(f"{name} long" for name in names[:-1]) + ", fine array<long>"), "shingle-overview")


def _prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(shingle, id, n, level)`` for the longest prefix of every set.

    ``level`` is 1 in the shortest prefix and counts the shingles after it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for ids, keys, n in _per_batch(batches):
            text = np.repeat(np.arange(len(n)), n)
            late = np.zeros(len(keys), dtype=bool)
            if len(often):
                late = often[np.minimum(np.searchsorted(often, keys), len(often) - 1)] == keys
            order = np.lexsort((late, text))  # stable: ascending within the frequent and within the others
            first = np.cumsum(n) - n
            level = np.maximum(1, np.arange(len(keys)) - first[text] - (n - -(-PERCENT * n // 100))[text] + 1)
            near = level <= LEVELS
            keep, text = order[near], text[near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[keep].view(np.int64)), ids.take(pa.array(text)), pa.array(n[text], pa.int64()),
                 pa.array(level[near], pa.int32())], ["shingle", "id", "n", "level"])

    return docs.mapInArrow(cut, "shingle long, id long, n long, level int")


def _need(n: str, n2: str) -> Column:
    """Shingles that two similar sets have in common, at least."""
    return F.ceil((F.col(n) + F.col(n2)) * PERCENT / (100 + PERCENT) - 1e-6)


def _enough(n: str, n2: str, shared: Column, level: Column) -> Column:
    """Whether two sets that share so many shingles of their prefixes can be similar.

    What two sets share beyond the prefix that ends first is at most the rest
    of that set: ``PERCENT`` of it, less the level of the prefixes.
    """
    return shared >= _need(n, n2) - F.greatest(F.ceil(F.greatest(n, n2) * PERCENT / 100) - level, F.lit(0))


def _near_sizes(n: str, n2: str) -> Column:
    """Whether sets of such sizes can be similar: the smaller has at least ``PERCENT`` of the larger one's size."""
    return F.least(n, n2) * 100 >= F.greatest(n, n2) * PERCENT


def _levels(buckets: DataFrame) -> DataFrame:
    """``id, wanted``: the prefix level of each set that costs least.

    A level's prefix leads to as many sets as its buckets hold. At most one in
    ``level`` of these can be met ``level`` times and has to be looked at further.
    """
    reads = [F.sum(F.when(F.col("level") <= level, F.col("met") - 1).otherwise(0)) for level in range(1, LEVELS + 1)]
    costs = [F.struct((read * (1 + CANDIDATE_COST / level)).alias("cost"), F.lit(level).alias("level"))
             for level, read in enumerate(reads, 1)]
    return buckets.groupBy("id").agg(F.array_min(F.array(*costs)).alias("best")).select("id", F.col("best.level").alias("wanted"))


def _differ(other: str) -> Column:
    """Sketch bits in which a set differs from another."""
    return sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"{other}s{i}"))) for i in range(SKETCH)), F.lit(0))


def _alike_by_sketch(other: str) -> Column:
    """Whether two sets can be similar, by their sizes and sketches."""
    n = f"{other}n"
    return _near_sizes("n", n) & (_differ(other) <= F.col("n") + F.col(n) - 2 * _need("n", n))


def _alike_by_fine_sketch(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs(a, b)`` of sets of near sizes that can be similar by their fine sketches."""
    def halved(x: Column, y: Column) -> Column:
        """``x`` as short as ``y``: words of its second half fall on those of the first."""
        half = F.size(y)
        folded = F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > half, folded).otherwise(x)

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("fine").alias(f"fine_{side}")), side)
    a, b = F.col("fine_a"), F.col("fine_b")
    differ = F.aggregate(F.zip_with(halved(a, b), halved(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda x, y: x + y)
    return pairs.where(differ <= F.col("n_a") + F.col("n_b") - 2 * _need("n_a", "n_b")).select("a", "b")


def _open_buckets(rows: DataFrame, links: DataFrame) -> DataFrame:
    """The rows with the ``group`` that links make, without buckets of one group only."""
    rows = (rows.drop("group").join(components(links).toDF("id", "group"), "id", "left")
            .withColumn("group", F.coalesce("group", "id")))
    rows = stage(rows, "grouped-prefixes")
    mixed = rows.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return rows.join(mixed.select("shingle"), "shingle", "left_semi")


def _first_tries(rows: DataFrame, turn: int) -> DataFrame:
    """``a, b``: for every group up to ``TRIES`` bucket heads of other groups that look most like its sets.

    A bucket has two heads, of different groups. Of a large group, each bucket and turn picks other sets.
    """
    one = F.struct("group", F.xxhash64("id", "shingle", F.lit(turn)).alias("pick"), "id", "n", *(f"s{i}" for i in range(SKETCH)))
    heads = rows.groupBy("shingle").agg(F.min(one).alias("low"), F.max(one).alias("high")).where("low.group < high.group")
    tries = rows.join(heads.select("shingle", F.explode(F.array("low", "high")).alias("head")), "shingle")
    tries = tries.where((F.col("group") != F.col("head.group")) & _alike_by_sketch("head."))
    best = F.min(F.struct(_differ("head.").alias("differ"), F.col("id").alias("a"), F.col("head.id").alias("b"))).alias("best")
    return tries.groupBy("group", F.pmod(F.xxhash64("head.id"), F.lit(TRIES[turn]))).agg(best).select("best.a", "best.b")


def _open_pairs(rows: DataFrame) -> DataFrame:
    """``a, b``: sets of different groups that share enough of their prefixes."""
    right = rows.select(*(F.col(c).alias(c if c == "shingle" else f"other_{c}") for c in rows.columns))
    level = F.greatest("wanted", "other_wanted")
    met = rows.join(right, "shingle").where(
        (F.col("id") > F.col("other_id")) & (F.col("group") != F.col("other_group"))
        & (F.greatest("level", "other_level") <= level) & _alike_by_sketch("other_"))
    met = met.groupBy("id", "other_id").agg(
        F.count("*").alias("shared"), *(F.first(c).alias(c) for c in ("n", "other_n", "wanted", "other_wanted")))
    return met.where(_enough("n", "other_n", F.col("shared"), level)).select(F.col("id").alias("a"), F.col("other_id").alias("b"))


def _similar(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs(a, b)`` whose whole sets are similar enough.

    Texts meet in one shuffle: that of each ``b`` comes first and is followed
    by those that it is compared with. They are shuffled as text, which
    compresses well where hashes don't. A ``b`` with very many partners stands
    in several parts.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, leads = None, []
        for batch in batches:
            keep, at = np.zeros(len(batch), dtype=bool), 0
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("b", "part", "leads"))))
            for _, keys, n in _per_batch([batch]):
                for one in np.split(keys, np.cumsum(n)[:-1]):
                    if rows[at][:2] != place:
                        place, leads = rows[at][:2], []
                    if rows[at][2]:
                        leads.append(one)
                    else:
                        keep[at] = any(_alike(one, lead) for lead in leads)
                    at += 1
            kept = batch.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("b")], ["a", "b"])

    pairs = stage(_alike_by_fine_sketch(pairs.select("a", "b"), sets), "candidate-pairs")
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    first = parts.select(F.col("b").alias("doc_id"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         F.lit(True).alias("leads"))
    others = pairs.join(parts, "b").select(F.col("a").alias("doc_id"), "b", F.pmod(F.xxhash64("a"), "parts").alias("part"),
                                           F.lit(False).alias("leads"))
    places = stage(first.union(others), "meeting-places")
    texts = with_ids(docs, places.select("doc_id").distinct()).join(places, "doc_id")
    met = texts.repartition("b", "part").sortWithinPartitions("b", "part", F.desc("leads"))
    return stage(met.mapInArrow(compare, "a long, b long"), "similar-pairs")


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets share enough of their shingles."""
    if PERCENT * max(len(x), len(y)) > 100 * min(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    same = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * same >= PERCENT * (len(both) - same)


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, n, component_id`` for ``(doc_id, text)`` with an id of its own in every row."""
    overview = _overview(docs)
    often = overview.where("doc_id is null").groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(MAX_FREQUENT)
    frequent = np.sort(often.toPandas()["key"].to_numpy(dtype=np.int64).view(np.uint64))

    # One document stands for all with its set.
    each = overview.where("doc_id is not null")
    full = each.where("n > 0")
    sketch = [f"s{i}" for i in range(SKETCH)]
    first = full.groupBy("key", "key2", "n").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("rows"), *(F.first(s).alias(s) for s in sketch))
    first = stage(first, "distinct-sets")
    facts = first.where("rows > 1").select(F.struct("key", "key2", "n").alias("set"), "id", "rows")
    copies = (join_facts(full.select(F.struct("key", "key2", "n").alias("set"), "doc_id"), facts, "set")
              .where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    copies = stage(copies, "equal-sets")
    docs = with_ids(docs, copies.select("a"), inside=False)

    buckets = _prefixes(docs, frequent).withColumn("met", F.count("*").over(Window.partitionBy("shingle"))).where("met > 1")
    buckets = stage(buckets, "shared-prefixes")
    rows = (buckets.drop("met").withColumn("group", F.col("id")).join(_levels(buckets), "id").join(first.select("id", *sketch), "id"))
    rows = stage(rows, "sketched-prefixes")
    links = _similar(_first_tries(rows, 0), docs, each)
    for turn in range(1, len(TRIES)):
        rows = _open_buckets(rows, links)
        links = links.union(_similar(_first_tries(rows, turn), docs, each))
    more = _similar(_open_pairs(_open_buckets(rows, links)), docs, each)

    groups = components(links.union(more)).toDF("id", "near")
    sets = first.join(groups, "id", "left").select(F.struct("key", "key2", "n").alias("set"), F.coalesce("near", "id").alias("component_id"), "rows")
    named = join_facts(full.select(F.struct("key", "key2", "n").alias("set"), "doc_id"), stage(sets, "set-groups"), "set")
    alone = each.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return named.select("doc_id", "set.n", "component_id").union(alone)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents, stored once with a number of their own in ``row``, as ids can be missing or repeated."""
    return stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-documents")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``(doc_id, text)``.

    ``component_id`` is the least id that a chain of similar documents leads
    to, the document itself included. Null texts and texts without words have
    no shingles and stay alone. Rows that repeat an id are judged each. Rows
    without an id are judged, too; a group has no id if all its rows lack one.
    """
    rows = _numbered(docs.select(F.col("doc_id").cast("long"), "text"))
    found = _grouped(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    found = stage(found.join(rows.select("row", "doc.doc_id"), "row"), "near-duplicates")
    names = found.groupBy("component_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    return join_facts(found, stage(names, "group-names"), "component_id").select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("least").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates; documents without words all stay."""
    rows = _numbered(docs)
    found = _grouped(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    gone = stage(found.where("doc_id <> component_id").select("doc_id"), "near-copies")
    return rows.join(gone.toDF("row"), "row", "left_anti").select("doc.*")
