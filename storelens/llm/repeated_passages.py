"""Removes passages that an earlier document already has.

A passage recurs where a window of 13 words also starts in a document with a
smaller id. Documents are dealt into blocks of neighbouring ids and the work
has three steps:

1. confirm: each block sends the hashes of its windows, dealt by hash, and
   learns which of them an earlier block has, too;
2. compile: windows that always follow each other are joined to one phrase, and
   a block's recurring phrases become Aho-Corasick automata over words, in
   shards of bounded size;
3. locate: all documents of the block stream through its automata, and every
   word of a window whose first document is another one is cut out.

So no automaton holds more than one block's phrases, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from storelens.llm.staging import folded, unfolded
from storelens.llm.words import Words, find_words, pieces, windows

WINDOW = 13
BLOCK_BYTES = 6_000_000
# Words of all phrases in one automaton; a block with more gets several.
SHARD_WORDS = 1_500_000
# Quantiles of the ids that are looked up; between two of them blocks have equal widths.
MAX_QUANTILES = 1_000
_LAST = (1 << 63) - 1
_BLOCK, _SHARD, _HASHES = "passage_block", "passage_shard", "passage_hashes"


def _planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte plane by byte plane, which compresses their equal high bytes."""
    return np.sort(hashes).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)


def _deal_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add the number of each document's block: rising with ``doc_id``, about ``BLOCK_BYTES`` of text each."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    blocks = max(1, int((size[0] or 0) // BLOCK_BYTES))
    cells = min(blocks, MAX_QUANTILES)
    per_cell = -(-blocks // cells)
    shares = [i / cells for i in range(cells + 1)]
    bounds = docs.agg(F.percentile_approx(key, shares, 20 * MAX_QUANTILES)).first()[0] or [0]
    bounds = np.unique(np.array(bounds, dtype=np.int64))

    @F.pandas_udf("long")
    def block(ids: pd.Series) -> pd.Series:
        ids = ids.to_numpy()
        cell = np.clip(np.searchsorted(bounds, ids, side="right") - 1, 0, max(0, len(bounds) - 2))
        low, high = bounds[cell], bounds[np.minimum(cell + 1, len(bounds) - 1)]
        part = (ids - low).astype(float) / np.maximum(high - low, 1).astype(float) * per_cell
        return pd.Series(cell * per_cell + np.clip(part.astype(np.int64), 0, per_cell - 1))

    return docs.withColumn(_BLOCK, block(key)).repartition(blocks * 2, _BLOCK), blocks


def _window_hashes(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(texts)
    hashes = words.hashes()
    return words, hashes, *windows(hashes, words.first, WINDOW)


def _earlier(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block, the hashes of its windows that an earlier block has."""
    schema = f"{_BLOCK} long, {_SHARD} long, {_HASHES} binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                found = _window_hashes(texts)[2]
                numbers = np.asarray(batch.column(_BLOCK).slice(at, len(texts)))
                if len(np.unique(numbers)) == 1:
                    groups = [(int(numbers[0]), found)]
                else:
                    groups = []
                    for number in np.unique(numbers):
                        own = texts.filter(pa.array(numbers == number))
                        groups.append((int(number), _window_hashes(own)[2]))
                for number, own in groups:
                    own = pd.unique(own)
                    shard = (own >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
                    order = np.argsort(shard, kind="stable")
                    names, first = np.unique(shard[order], return_index=True)
                    parts = np.split(own[order], first[1:])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(names), pa.int64()), pa.array(names.astype(np.int64)),
                         pa.array([_planes(p) for p in parts], pa.binary())] if len(names) else
                        [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.binary())],
                        [_BLOCK, _SHARD, _HASHES])

    def answer(sent: pa.Table) -> pa.Table:
        parts = [_from_planes(x) for x in sent.column(_HASHES).to_pylist()]
        block = np.repeat(sent.column(_BLOCK).to_numpy(), [len(p) for p in parts])
        codes, keys = pd.factorize(np.concatenate(parts))
        first = np.full(len(keys), _LAST)
        np.minimum.at(first, codes, block)
        late = block > first[codes]
        numbers = np.unique(block[late])
        out = [_planes(pd.unique(keys[codes[late & (block == n)]])) for n in numbers]
        return pa.table({_BLOCK: pa.array(numbers, pa.int64()), _HASHES: pa.array(out, pa.binary())})

    sent = blocks.mapInArrow(send, schema)
    return sent.groupBy(_SHARD).applyInArrow(answer, f"{_BLOCK} long, {_HASHES} binary")


def _phrases(codes: np.ndarray, at: np.ndarray, first: np.ndarray, recurs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Recurring phrases: first word and length of one occurrence each, and the first document.

    Two windows belong to one phrase if every occurrence of one stands next to
    an occurrence of the other, so a phrase occurs exactly where its windows do.
    """
    near = np.diff(at) == 1
    follow, lead = np.full(len(codes), -1), np.full(len(codes), -1)
    follow[:-1][near] = codes[1:][near]
    lead[1:][near] = codes[:-1][near]
    only = []
    for other in (follow, lead):
        low, high = np.full(len(first), len(first)), np.full(len(first), -1)
        np.minimum.at(low, codes, other)
        np.maximum.at(high, codes, other)
        only.append(low == high)
    a, b = codes[:-1], codes[1:]
    joined = near & only[0][a] & only[1][b] & recurs[a] & recurs[b] & (first[a] == first[b])
    joined = np.append(joined, False)
    one = np.empty(len(first), dtype=np.int64)
    one[codes] = np.arange(len(codes))
    heads = np.flatnonzero(recurs)
    heads = heads[(one[heads] == 0) | ~joined[one[heads] - 1]]
    stops = np.flatnonzero(~joined)
    length = stops[np.searchsorted(stops, one[heads])] - one[heads] + WINDOW
    return at[one[heads]], length, first[heads]


def _cover(words: Words, symbols: np.ndarray, doc_ids: np.ndarray, start: np.ndarray, length: np.ndarray,
           first: np.ndarray) -> np.ndarray:
    """Marks the words of every phrase that an earlier document has."""
    covered = np.zeros(len(symbols) + 1, dtype=np.int64)
    text = symbols.tolist()
    shard = np.cumsum(length) // SHARD_WORDS
    for number in np.unique(shard):
        own = [x[shard == number].tolist() for x in (start, length, first)]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for i, (at, size) in enumerate(zip(own[0], own[1])):
            automaton.add_word(tuple(text[at:at + size]), i)
        automaton.make_automaton()
        for i, doc_id in enumerate(doc_ids.tolist()):
            low = int(words.first[i])
            for end, phrase in automaton.iter(tuple(text[low:int(words.first[i + 1])])):
                if own[2][phrase] < doc_id:
                    covered[low + end - own[1][phrase] + 1] += 1
                    covered[low + end + 1] -= 1
    return np.cumsum(covered)[:-1] > 0


def _without(words: Words, covered: np.ndarray, i: int) -> str:
    """Text ``i`` without its covered words; each takes the white space after it along."""
    low, high = int(words.first[i]), int(words.first[i + 1])
    begin = np.append(words.start[low:high], words.offsets[i + 1])
    begin[0] = words.offsets[i]
    gone = covered[low:high]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    return b"".join(words.buffer[begin[a]:begin[b]].tobytes() for a, b in edge.reshape(-1, 2)).decode("utf-8")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, the text without recurring passages, and ``n_words`` and ``n_removed``.

    Windows are judged on the input, not on what is left. ``n_words`` counts
    the words before. A null text stays null. A null ``doc_id`` counts as the
    greatest, and rows with equal ids don't cut each other. Columns of
    ``docs`` named like the two counts are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    cut = _without_repeats(folded(docs.select(*columns), "doc_id", "text"))
    return unfolded(cut, [*columns, "n_words", "n_removed"], "doc_id", "text", "n_words", "n_removed")


def _without_repeats(docs: DataFrame) -> DataFrame:
    """:func:`remove_repeats` for columns without clashing names."""
    names = docs.columns
    blocks, shards = _deal_blocks(docs)
    schema = StructType(list(docs.schema.fields)).add("n_words", LongType()).add("n_removed", LongType())

    def cut(block: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = pa.concat_arrays(block.column("text").chunks)
        ids = block.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy()
        words, hashes, keys, at = _window_hashes(texts)
        counts = words.counts()
        out, removed = texts.to_pylist(), np.zeros(len(texts), dtype=np.int64)
        if len(keys):
            codes, keys = pd.factorize(keys)
            doc = ids[np.searchsorted(words.first, at, side="right") - 1]
            first = np.full(len(keys), _LAST)
            np.minimum.at(first, codes, doc)
            late = np.zeros(len(keys), dtype=bool)
            late[codes[doc > first[codes]]] = True
            sent = [_from_planes(x) for x in earlier.column(_HASHES).to_pylist()]
            before = np.isin(keys, np.concatenate(sent)) if sent else np.zeros(len(keys), dtype=bool)
            first[before] = -_LAST
            if (late | before).any():
                found = _phrases(codes, at, first, late | before)
                covered = _cover(words, pd.factorize(hashes)[0], ids, *found)
                total = np.concatenate([[0], np.cumsum(covered)])
                removed = np.diff(total[words.first])
                for i in np.flatnonzero(removed):
                    out[i] = _without(words, covered, i)
        columns = {name: block.column(name) for name in names}
        columns["text"] = pa.array(out, pa.string())
        return pa.table(columns | {"n_words": pa.array(counts), "n_removed": pa.array(removed)})

    earlier = _earlier(blocks, shards)
    return blocks.groupBy(_BLOCK).cogroup(earlier.groupBy(_BLOCK)).applyInArrow(cut, schema)
