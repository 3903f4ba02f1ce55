"""Documents that contain test items, found by ranked retrieval over an index of the items.

Items are indexed for BM25, each weight divided by what its item asks for, so
a passage retrieves an item where the weights of their common words reach 1.
Every passage of every document is a query. Its words' greatest weights in each
block of items bound what it can reach there, and most passages fall short in
every block. For the rest, block-max WAND walks the posting lists and skips
items that can't reach the threshold. A retrieved item counts as contained if its
question and its answer both occur in the passage, in their word order.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.staging import stage
from storelens.llm.tokens import gather
from storelens.llm.words import Words, find_words, pieces, windows

K1, B = 1.2, 0.75
# Share of the score an item has against itself that a passage must reach.
MIN_SCORE = 0.6
# Share of the question's and of the answer's short phrases that must occur in the passage.
MIN_OVERLAP = 0.6
PHRASE = 3
BLOCK_ITEMS = 64
# Words in more than this share of the items say little about a passage, as long as they
# make up less than MAX_GIVEN of what an item asks for.
SHARED, MAX_GIVEN = 0.03, 0.9
MIN_PASSAGE = 128
# Items that share one bound when passages are ruled out.
BOUND_ITEMS = 4
# Items of one index, which every executor holds; more items are searched in several rounds.
# What their words weigh comes from all items, so the rounds don't change a result.
MAX_INDEX_ITEMS = 50_000
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

_EDGE = np.zeros(256, dtype=bool)
_EDGE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def plain_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words in lower case without punctuation at their ends, and their hashes; bare marks are no words."""
    w = find_words(texts, lower=True)
    start, end = w.start.copy(), w.end.copy()
    todo = np.arange(len(start))
    while len(todo):
        todo = todo[(start[todo] < end[todo]) & _EDGE[w.buffer[np.minimum(start[todo], len(w.buffer) - 1)]]]
        start[todo] += 1
    todo = np.arange(len(start))
    while len(todo):
        todo = todo[(start[todo] < end[todo]) & _EDGE[w.buffer[end[todo] - 1]]]
        end[todo] -= 1
    real = start < end
    kept = np.concatenate([[0], np.cumsum(real)])
    w = Words(w.buffer, w.offsets, start[real], end[real], kept[w.first])
    return w, w.hashes()


def _phrases(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all short phrases; of shorter texts, the whole."""
    width = min(PHRASE, len(hashes))
    return np.unique(windows(hashes, np.array([0, len(hashes)]), width)[0]) if width else np.zeros(0, dtype=np.uint64)


@dataclass
class Postings:
    """One word's items in ascending order, with the greatest weight of each block of them."""

    items: list[int]
    weights: list[float]
    block_last: list[int]
    block_max: list[float]
    most: float


@dataclass
class ItemCounts:
    """What BM25 has to know of all items: their number, words in all and in the longest, and how many have each word."""

    items: int
    total_words: int
    most_words: int
    words: np.ndarray  # ascending
    having: np.ndarray


def count_items(texts: list[str | None]) -> ItemCounts:
    """The counts of items that are all at hand."""
    w, hashes = plain_words(pa.array([t or "" for t in texts], pa.string()))
    length = w.counts()
    item = np.repeat(np.arange(len(length), dtype=np.uint64), length)
    words, having = np.unique(np.unique(np.stack([hashes, item]), axis=1)[0], return_counts=True) if len(hashes) else (hashes, hashes)
    return ItemCounts(len(texts), int(length.sum()), int(length.max(initial=0)), words, having)


class ItemIndex:
    """BM25 index of test items; an item's answer is its last line, or its last sentence.

    ``counts`` tells of all items where these are only some of them.
    """

    def __init__(self, item_ids: list[int], texts: list[str | None], counts: ItemCounts | None = None) -> None:
        counts = counts or count_items(texts)
        self.item_ids = item_ids
        w, hashes = plain_words(pa.array([t or "" for t in texts], pa.string()))
        per_item = [hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:])]
        self.passage = max(MIN_PASSAGE, 2 * counts.most_words)
        self.parts = [self._split(t or "") for t in texts]
        length = w.counts()
        mean = max(1.0, counts.total_words / max(1, counts.items))
        item = np.repeat(np.arange(len(per_item)), length)
        pairs, times = np.unique(np.stack([hashes, item.astype(np.uint64)]), axis=1, return_counts=True) if len(hashes) else (np.zeros((2, 0), np.uint64), np.zeros(0))
        word, item = pairs[0], pairs[1].astype(np.int64)
        self.words, first, df = np.unique(word, return_index=True, return_counts=True)
        having = counts.having[np.searchsorted(counts.words, self.words)]
        idf = np.log(1 + (counts.items - having + 0.5) / (having + 0.5))
        weight = np.repeat(idf, df) * times * (K1 + 1) / (times + K1 * (1 - B + B * length[item] / mean))
        full = np.bincount(item, weights=weight, minlength=len(per_item))
        weight = weight / np.maximum(MIN_SCORE * full[item], 1e-12)
        self.postings = [self._posting(item[a:a + n], weight[a:a + n]) for a, n in zip(first, df)]
        self._bound_blocks(np.repeat(np.arange(len(df)), df), item, weight, having > max(1, SHARED * counts.items))

    def _bound_blocks(self, word: np.ndarray, item: np.ndarray, weight: np.ndarray, widely: np.ndarray) -> None:
        """For each word, the blocks of items that have it, with a bound of its part in what they need.

        If an item's widely shared words alone can't lift it over the
        threshold, a passage needs the remainder from its other words. Taking
        the shared words off both sides leaves nothing for most words of a text.
        """
        shared = widely[word]
        given = np.bincount(item, weights=weight * shared, minlength=len(self.parts))
        narrow = given[item] < MAX_GIVEN
        need = np.where(narrow, np.where(shared, 0.0, weight / np.where(narrow, 1 - given[item], 1.0)), weight)
        self.n_blocks = len(self.parts) // BOUND_ITEMS + 1
        key, place = np.unique((word * self.n_blocks + item // BOUND_ITEMS)[need > 0], return_inverse=True)
        bound = np.zeros(len(key))
        np.maximum.at(bound, place, need[need > 0])
        self.bound, self.bound_block = bound, key % self.n_blocks
        self.bound_first = np.searchsorted(key, np.arange(len(widely) + 1) * self.n_blocks)

    def _open_passages(self, w: Words, at: np.ndarray, known: np.ndarray, step: int) -> list[tuple[int, int, int]]:
        """``(text, first word, last word)`` of the passages that some block of items can't rule out."""
        counts = w.counts()
        chunks = np.concatenate([[0], np.cumsum(counts // step + 1)])
        size = np.diff(self.bound_first)
        use = np.flatnonzero(known)
        use = use[size[at[use]] > 0]
        if not len(use):
            return []
        text = np.searchsorted(w.first, use, side="right") - 1
        chunk = chunks[text] + (use - w.first[text]) // step
        # A word counts once in a chunk.
        chunk, word = np.divmod(pd.unique(chunk * len(size) + at[use]), len(size))
        entry = gather(np.arange(len(self.bound)), self.bound_first[word], size[word])
        chunk = np.repeat(chunk, size[word])
        # A passage is a chunk and the next one, so keys of one block follow each other.
        key, place = np.unique(self.bound_block[entry] * (chunks[-1] + 1) + chunk, return_inverse=True)
        total = np.bincount(place, weights=self.bound[entry])
        both = total + np.append(np.where(np.diff(key) == 1, total[1:], 0.0), 0.0)
        found = np.unique(key[both >= 1 - 1e-9] % (chunks[-1] + 1))
        # An item may begin in a chunk of widely shared words only, which has no key, and reach its bound in the next.
        late = np.unique(key[total >= 1 - 1e-9] % (chunks[-1] + 1))
        found = np.union1d(found, late[~np.isin(late, chunks)] - 1)
        text = np.searchsorted(chunks, found, side="right") - 1
        low = w.first[text] + (found - chunks[text]) * step
        return list(zip(text.tolist(), low.tolist(), np.minimum(low + 2 * step, w.first[text + 1]).tolist()))

    @staticmethod
    def _split(text: str) -> tuple[np.ndarray, np.ndarray]:
        body = text.rstrip()
        cut = body.rfind("\n") + 1 or body.rstrip(".!?").rfind(". ") + 1
        return tuple(_phrases(plain_words(pa.array([part]))[1]) for part in (body[:cut], body[cut:]))

    @staticmethod
    def _posting(items: np.ndarray, weights: np.ndarray) -> Postings:
        at = np.arange(0, len(items), BLOCK_ITEMS)
        last = items[np.minimum(at + BLOCK_ITEMS, len(items)) - 1]
        return Postings(items.tolist(), weights.tolist(), last.tolist(), np.maximum.reduceat(weights, at).tolist(),
                        float(weights.max()))

    def search(self, words: np.ndarray) -> list[tuple[int, float]]:
        """Items whose summed weights over the distinct ``words`` (numbers in the index) reach 1."""
        lists = [self.postings[i] for i in words]
        heap = [(p.items[0], k, 0) for k, p in enumerate(lists)]
        heapq.heapify(heap)
        found = []
        while heap:
            # The pivot is the first item that the lists up to it could lift over the threshold.
            front, bound = [], 0.0
            while heap and bound < 1:
                front.append(heapq.heappop(heap))
                bound += lists[front[-1][1]].most
            if bound < 1:
                break
            pivot = front[-1][0]
            while heap and heap[0][0] == pivot:
                front.append(heapq.heappop(heap))
            blocks = [bisect_left(lists[k].block_last, pivot) for _, k, _ in front]
            reach = sum(lists[k].block_max[b] for (_, k, _), b in zip(front, blocks) if b < len(lists[k].block_max))
            if reach >= 1:
                after, score = pivot + 1, 0.0
                for _, k, at in front:
                    p = lists[k]
                    at = bisect_left(p.items, pivot, at)
                    if at < len(p.items) and p.items[at] == pivot:
                        score += p.weights[at]
                if score >= 1:
                    found.append((pivot, score))
            else:  # no item up to the nearest block end can reach it
                ends = [lists[k].block_last[b] for (_, k, _), b in zip(front, blocks) if b < len(lists[k].block_last)]
                after = max(pivot, min([*ends, heap[0][0] - 1 if heap else ends[0] if ends else pivot])) + 1
            for _, k, at in front:
                p = lists[k]
                at = bisect_left(p.items, after, at)
                if at < len(p.items):
                    heapq.heappush(heap, (p.items[at], k, at))
        return found

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """``(text, item, score, question overlap, answer overlap)`` of every item that a text contains."""
        w, hashes = plain_words(texts)
        if not len(self.words) or not len(hashes):
            return
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, low, high in self._open_passages(w, at, known, self.passage // 2):
            phrases = None
            for item, score in self.search(np.unique(at[low:high][known[low:high]])):
                phrases = _all_phrases(hashes[low:high]) if phrases is None else phrases
                overlap = [float(np.isin(p, phrases).mean()) if len(p) else 1.0 for p in self.parts[item]]
                if min(overlap) >= MIN_OVERLAP:
                    best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score * MIN_SCORE, *overlap))
        for (text, item), got in best.items():
            yield text, self.item_ids[item], *got


def _all_phrases(hashes: np.ndarray) -> np.ndarray:
    """Phrases of every length that an item's part may have."""
    bounds = np.array([0, len(hashes)])
    return np.concatenate([windows(hashes, bounds, n)[0] for n in range(1, PHRASE + 1)])


def _words_by_round(items: DataFrame) -> DataFrame:
    """``round, word, n`` for ``(round, text)``: each item's distinct words, and its length where ``word`` is null."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w, hashes = plain_words(batch.column("text"))
            length = w.counts()
            pairs = np.stack([np.repeat(np.arange(len(length), dtype=np.uint64), length), hashes])
            item, word = np.unique(pairs, axis=1) if len(hashes) else pairs
            rounds = batch.column("round")
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([rounds, rounds.take(pa.array(item.astype(np.int64)))]),
                 pa.concat_arrays([pa.nulls(len(length), pa.int64()), pa.array(word.view(np.int64))]),
                 pa.array(np.concatenate([length, np.ones(len(word), dtype=np.int64)]), pa.int64())], ["round", "word", "n"])

    return items.select("round", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(look, "round long, word long, n long")


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """One index after the other, each of a bounded number of items, with word weights from all of them."""
    rounds = max(1, -(-items.count() // MAX_INDEX_ITEMS))
    items = items.withColumn("round", F.pmod(F.xxhash64("item_id"), F.lit(rounds)))
    seen = stage(_words_by_round(items), "item-words")
    count, total, most = seen.where("word is null").agg(F.count("*"), F.sum("n"), F.max("n")).first()
    words = seen.where("word is not null")
    having = words.groupBy("word").agg(F.sum("n").alias("having"))
    for k in range(rounds):
        own = items.where(F.col("round") == k).orderBy("item_id", "text").collect()
        known = having.join(words.where(F.col("round") == k), "word", "left_semi").toPandas()
        word = known["word"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(word)
        counts = ItemCounts(count, total or 0, most or 0, word[order], known["having"].to_numpy(dtype=np.int64)[order])
        yield ItemIndex([r["item_id"] for r in own], [r["text"] for r in own], counts)


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item in it, with the best passage's figures (``SCHEMA``).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Texts without words contain nothing and are contained nowhere.
    ``score`` is the share of the item's score against itself. Repeated rows
    give repeated results.
    """
    found = None
    for built in _indexes(items.select(F.col("item_id").cast("long"), "text")):
        index = docs.sparkSession.sparkContext.broadcast(built)

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, texts in pieces(batch.column("text")):
                    rows = [(batch.column("doc_id")[at + r[0]].as_py(), *r[1:]) for r in index.value.matches(texts)]
                    if rows:
                        names = [c.split()[0] for c in SCHEMA.split(", ")]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.int64() if i < 2 else pa.float64()) for i, c in enumerate(zip(*rows))], names)

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)
        found = part if found is None else found.union(part)
    return found
