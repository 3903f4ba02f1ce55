"""Language of a text from n-gram filters that answer for all languages at once.

A Bloom filter says whether a language uses an n-gram. The filters of all
languages are sliced bit by bit: a table slot holds one bit per language, so
combining a few slots gives the set of languages that use an n-gram. The
n-grams of a text are counted per language, the filters' known share of false
answers is taken off, and the language with most n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from storelens.llm.staging import folded, unfolded
from storelens.llm.words import pieces, text_bytes

GRAM = 4
SLOT_BITS, HASHES = 20, 3
MAX_BITS = 64
# The most frequent n-grams of each language enter its filter.
GRAMS_PER_LANGUAGE = 20_000
# Bound of the labelled documents that each language's filter learns from.
TRAIN_DOCS = 20_000
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
# Letters in lower case and all bytes of non-ASCII characters; everything else counts as a space.
_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_BLANK = np.uint32(0x20202020)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams of all texts, and where each text's begin; none lies across two texts."""
    buffer, offsets = text_bytes(texts)
    spaced = np.full(len(buffer) + len(offsets) * GRAM, 32, dtype=np.uint8)
    starts = offsets + GRAM * np.arange(len(offsets))
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    spaced[np.arange(len(buffer)) + GRAM * text_of] = _FOLD[buffer]
    all_grams = np.ndarray((len(spaced) - GRAM + 1,), dtype="<u4", buffer=spaced.data, strides=(1,))
    keep = np.flatnonzero(all_grams != _BLANK)
    return all_grams[keep], np.searchsorted(keep, starts)


def _slots(found: np.ndarray) -> Iterator[np.ndarray]:
    for factor in _FACTORS[:HASHES]:
        yield ((found.astype(np.uint64) + np.uint64(1)) * factor) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageFilters:
    """Bit ``i`` of a table slot belongs to ``languages[i]``; more than 64 languages take further tables."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def build(cls, by_language: dict[str, np.ndarray]) -> "LanguageFilters":
        languages = sorted(by_language)
        bits = min(len(languages), MAX_BITS)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= bits)
        table = np.zeros((max(1, -(-len(languages) // MAX_BITS)), 1 << SLOT_BITS), dtype=kind)
        for i, language in enumerate(languages):
            for slot in _slots(by_language[language]):
                table[i // MAX_BITS, slot] |= kind(1 << i % MAX_BITS)
        return cls(languages, table)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the share of the text's n-grams that the language uses."""
        found, starts = grams(texts)
        mask = None
        for slot in _slots(found):
            here = self.table[:, slot]
            mask = here if mask is None else mask & here
        count = np.diff(starts)
        out = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            row, bit = i // MAX_BITS, self.table.dtype.type(1 << i % MAX_BITS)
            total = np.concatenate([[0], np.cumsum((mask[row] & bit) != 0)])
            false = np.mean((self.table[row] & bit) != 0) ** HASHES
            share = np.diff(total[starts]) / np.maximum(count, 1)
            out[:, i] = np.clip((share - false) / max(1 - false, 1e-9), 0, 1)
        return out


def learn_filters(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageFilters:
    """Filters from ``(text, lang)``.

    Of a language with more than ``train_docs`` labelled rows, a share chosen
    by text hash is read; rarer languages are learned from all their rows.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", F.col("lang").cast("string"))
    for language, n in rows.groupBy("lang").count().where(F.col("count") > train_docs).collect():
        chosen = F.pmod(F.xxhash64("text"), F.lit(n)) < train_docs
        rows = rows.where((F.col("lang") != language) | chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), language))
                for _, part in pieces(texts):
                    found, times = np.unique(grams(part)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(found)), pa.array(found.astype(np.int64)), pa.array(times)],
                        ["lang", "gram", "times"])

    seen = rows.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    best = seen.withColumn("rank", rank).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
    found = best.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilters.build({r["lang"]: np.array(r["grams"], dtype=np.uint32) for r in found})


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, judged on the whole ``text``.

    ``score`` is the share of the text's n-grams that the predicted language
    uses. A null text, or one without a letter, is ``und`` with score 0. Of
    languages with equal shares the first by name wins. Columns of ``docs``
    with the names of the two new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                shares = shared.value.shares(texts)
                shares = np.column_stack([shares, np.zeros(len(shares))])
                letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
                best = np.where(letters, shares[:, :-1].argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, pa.array(names[best], pa.string()),
                     pa.array(shares[np.arange(len(best)), best])], [*batch.schema.names, "lang_pred", "score"])

    schema = StructType(list(docs.schema.fields)).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.mapInArrow(judge, schema)


def keep_identified(docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5) -> DataFrame:
    """Documents in one of the learned languages, with the columns of ``docs``."""
    judged = identify_language(folded(docs, "text"), filters)
    return unfolded(judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)), docs.columns, "text")
