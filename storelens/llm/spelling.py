"""Spelling variants: words one letter apart, each led to its most frequent form.

The vocabulary is cut into blocks. Of two words that are one inserted,
deleted or replaced letter apart, the shorter one's first half starts both or
its second half ends both. So each word stands in the blocks of its own length
and of the next shorter one, once by that first half and once by that second
half, and no pair is looked for twice.

Each block has an index with one bit per word: for every position and letter
it names the words that have the letter there. A query word reads it letter by
letter and keeps four sets of up to 64 words at a time: those equal so far, and
those one error away with their letters in place, one behind or one ahead. Words
stand in the order of their frequency, so the first bit left is the best form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.staging import stage

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
# A form must be this many times as frequent as the word that it stands for.
FORM_RATIO = 2
# Words of a block that one task looks up; all its words are in the index of each task.
QUERIES = 8192
# Different words that a task counts before it hands the counts on.
WORDS_HELD = 200_000
PAIRS_AT_ONCE = 300_000
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, in lower case (A to Z)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            lower = Counter()
            for word, n in seen.items():
                lower[word.translate(_LOWER)] += n
            return pa.RecordBatch.from_arrays(
                [pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(WORD.findall(text.as_py() or ""))
                if len(seen) > WORDS_HELD:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame, min_letters: int, queries: int) -> DataFrame:
    """Each word in each of its blocks: ``block, short, head, word, n, asks``.

    ``short`` is the length of the block's shorter words, and ``head`` says
    that they share their first half. A block of many words stands in several
    parts. In one of them a word ``asks`` for others; in the rest it is only found.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).where(F.col("short") >= min_letters)
    half = F.floor(F.col("short") / 2).cast("int")
    keys = F.array(F.struct(F.lit(True).alias("head"), F.substring("word", F.lit(1), half).alias("half")),
                   F.struct(F.lit(False).alias("head"), F.substring("word", size - F.col("short") + half + 1, F.col("short") - half).alias("half")))
    rows = rows.withColumn("key", F.explode(keys)).select("short", "key.head", "key.half", "word", "n")
    block = ["short", "head", "half"]
    large = rows.groupBy(*block).count().where(F.col("count") > queries)
    parts = F.coalesce(F.ceil(F.col("count") / queries), F.lit(1)).cast("int")
    rows = (rows.join(large, block, "left").withColumn("parts", parts)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return rows.select(F.concat_ws(" ", F.lpad(F.col("short").cast("string"), 9, "0"), "head", "half", "part").alias("block"), "short", "head",
                       "word", "n", (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("asks"))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut only between blocks."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        rows, block = pa.Table.from_batches([batch]), batch.column("block")
        new = np.flatnonzero(pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)) + 1
        if last is not None and last != block[0]:
            new = np.append(0, new)
        if len(new):
            if held or new[-1]:
                yield pa.concat_tables([*held, rows.slice(0, new[-1])]).combine_chunks()
            held = []
        held.append(rows.slice(new[-1] if len(new) else 0))
        last = block[-1]
    if held:
        yield pa.concat_tables(held).combine_chunks()


class _Index:
    """Bitsets over the words of whole blocks; each block starts a new lane of 64 bits."""

    def __init__(self, words: list[str], first: np.ndarray, short: np.ndarray):
        letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
        self.used, self.letters = np.unique(letters, return_inverse=True)
        self.size = np.array([len(word) for word in words], dtype=np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.first, members = first, np.diff(first, append=len(words))
        self.lanes = -(-members // 64)
        self.lane = np.cumsum(self.lanes) - self.lanes
        self.block = np.repeat(np.arange(len(first)), members)
        place = np.arange(len(words)) - first[self.block]
        self.own = self.lane[self.block] + place // 64
        self.bit = np.uint64(1) << (place % 64).astype(np.uint64)
        self.all = self._gather(np.arange(len(words)))
        self.longer = self._gather(np.flatnonzero(self.size > short))

    def _gather(self, which: np.ndarray) -> np.ndarray:
        bits = np.zeros(int(self.lanes.sum()), dtype=np.uint64)
        np.bitwise_or.at(bits, self.own[which], self.bit[which])
        return bits

    def having(self, position: int) -> np.ndarray:
        """Per lane and letter, the words with the letter at this position."""
        bits = np.zeros(int(self.lanes.sum()) * len(self.used), dtype=np.uint64)
        if position >= 0:
            which = np.flatnonzero(self.size > position)
            np.bitwise_or.at(bits, self.own[which] * len(self.used) + self.letters[self.at[which] + position], self.bit[which])
        return bits

    def near(self, ask: np.ndarray, short: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the words ``ask``, longest first: how many are one letter away in their block, and which comes first."""
        lanes = self.lanes[self.block[ask]]
        start = np.cumsum(lanes) - lanes
        word = np.repeat(ask, lanes)
        lane = self.lane[self.block[word]] + np.arange(len(word)) - np.repeat(start, lanes)
        size, half = self.size[word], short[word] // 2
        same = self.all[lane]
        begins = same.copy()
        placed, behind, ahead = (np.zeros(len(word), dtype=np.uint64) for _ in range(3))
        before, here, after = self.having(-1), self.having(0), self.having(1)
        for i in range(int(size.max(initial=0))):
            n = int(np.searchsorted(-size, -i))  # words with a letter here
            key = lane[:n] * len(self.used) + self.letters[self.at[word[:n]] + i]
            equal, match = same[:n], here[key]
            ahead[:n] = (ahead[:n] | equal) & after[key]
            behind[:n] = behind[:n] & before[key] | equal
            placed[:n] = placed[:n] & match | equal & ~match
            same[:n] = equal & match
            begins[:n] = np.where(i < half[:n], same[:n], begins[:n])
            before, here, after = here, after, self.having(i + 2)
        longer = self.longer[lane]
        found = np.where(size > short[word], behind & ~longer, placed & ~longer | (ahead | same) & longer)
        # Words that also share their first half are found in the block of that half.
        found = np.where(head[word], found, found & ~begins)
        count = np.add.reduceat(np.bitwise_count(found).astype(np.int64), start)
        lowest = np.bitwise_count((found & (~found + np.uint64(1))) - np.uint64(1)).astype(np.int64)
        block = self.block[word]
        best = np.where(found > 0, self.first[block] + (lane - self.lane[block]) * 64 + lowest, len(self.size))
        return count, np.minimum.reduceat(best, start)


def _near_words(blocks: DataFrame) -> DataFrame:
    """Per word and block: ``word, n, n_near, form, form_n``, also without near words in the first of its blocks."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            block = rows.column("block").chunk(0)
            first = np.append(0, np.flatnonzero(pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)) + 1)
            short, head, asks, n = (rows.column(c).to_numpy() for c in ("short", "head", "asks", "n"))
            word = rows.column("word").chunk(0)
            index = _Index(word.to_pylist(), first, short)
            ask = np.flatnonzero(asks)
            ask = ask[np.argsort(-index.size[ask], kind="stable")]
            pairs = np.cumsum(index.lanes[index.block[ask]])
            for some in np.split(ask, np.flatnonzero(np.diff(pairs // PAIRS_AT_ONCE)) + 1):
                if not len(some):
                    continue
                count, best = index.near(some, short, head)
                keep = (count > 0) | (head[some] & (index.size[some] == short[some]))
                some, count, best = some[keep], count[keep], best[keep]
                none = count == 0
                form = pa.array(np.where(none, 0, best), mask=none)
                yield pa.RecordBatch.from_arrays(
                    [word.take(pa.array(some)), pa.array(n[some]), pa.array(count), word.take(form), pa.array(n).take(form)],
                    ["word", "n", "n_near", "form", "form_n"])

    met = blocks.repartition("block").sortWithinPartitions("block", F.desc("n"), "word")
    return met.mapInArrow(look, "word string, n long, n_near long, form string, form_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``(word, form)``, following forms to the last; each round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, queries: int = QUERIES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``min_letters`` and ``min_count`` occurrences or more.

    ``n_near`` words are one letter away. The most frequent of them, of equals
    the first by code point, is the ``form`` if it occurs ``FORM_RATIO`` times
    as often as the word; else ``form`` and ``form_n`` are null. ``root`` is
    where forms lead in the end, or the word itself. Null and empty texts have
    no words; repeated rows count each.
    """
    words = word_counts(docs).where((F.col("n") >= min_count) & (F.length("word") >= min_letters))
    near = _near_words(_blocks(stage(words, "vocabulary"), min_letters, queries))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    found = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    often = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = stage(found.select("word", "n", "n_near", F.when(often, F.col("best.form")).alias("form"),
                               F.when(often, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
