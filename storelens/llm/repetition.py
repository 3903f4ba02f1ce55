"""How much of a text repeats: characters inside n-grams and lines that occur more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm.words import Words, find_words, hash_runs, mix, pieces, windows

# The greatest share of a text's word characters that may lie in repeated n-grams, by n.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# The same for lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20
BASE_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ngram_share double, line_share double, base_failed boolean, kept boolean")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[bounds])


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    codes, found = pd.factorize(keys)
    first = np.empty(len(found), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return np.bincount(codes, minlength=len(found))[codes] > 1, first[codes] != np.arange(len(codes))


def repeated_words(words: Words, hashes: np.ndarray, n: int, with_first: bool) -> np.ndarray:
    """Marks the words inside n-grams that occur more than once in their text.

    ``with_first`` marks an n-gram's first occurrence too.
    """
    keys, at = windows(hashes, words.first, n)
    if not len(keys):
        return np.zeros(len(hashes), dtype=bool)
    text = np.searchsorted(words.first, at, side="right").astype(np.uint64)
    both, later = _again(keys ^ mix(text))
    hit = at[both if with_first else later]
    steps = np.bincount(hit, minlength=len(hashes) + n) - np.bincount(hit + n, minlength=len(hashes) + n)
    return np.cumsum(steps)[:len(hashes)] > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures in ``SCHEMA`` of each text."""
    words = find_words(texts)
    hashes, counts = words.hashes(), words.counts()
    points = np.concatenate([[0], np.cumsum((words.buffer & 0xC0) != 0x80)])
    chars = points[words.end] - points[words.start]
    word_chars = _per_text(chars, words.first)
    out = {"n_words": counts, "word_chars": word_chars,
           "n_symbols": _per_text(_SYMBOL[words.buffer], words.offsets)}

    breaks = np.flatnonzero(words.buffer == 10)
    start = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    start = start[start < len(words.buffer)]
    end = np.append(start[1:], len(words.buffer))
    end -= (words.buffer[end - 1] == 10) & (end > start) if len(end) else 0
    bounds = np.searchsorted(words.start, np.stack([start, end]))
    filled = bounds[1] > bounds[0]
    start, end, (low, high) = start[filled], end[filled], bounds[:, filled]
    text = np.searchsorted(words.first, low, side="right").astype(np.uint64)
    _, later = _again(hash_runs(words.buffer, start, end) ^ mix(text))
    total = np.concatenate([[0], np.cumsum(chars)])
    lines = np.searchsorted(start, words.offsets)
    out["n_dup_lines"] = _per_text(later, lines)
    whole = np.maximum(word_chars, 1)
    out["line_share"] = _per_text((total[high] - total[low]) * later, lines) / whole

    out["n_repeat_words"] = _per_text(repeated_words(words, hashes, BASE_WINDOW, True), words.first)
    out["base_failed"] = (counts < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * counts)
    out["ngram_share"], kept = np.zeros(len(words)), ~out["base_failed"] & (out["line_share"] <= MAX_LINE_SHARE)
    for n, most in MAX_NGRAM_SHARE.items():
        share = _per_text(chars * repeated_words(words, hashes, n, False), words.first) / whole
        out["ngram_share"] = np.maximum(out["ngram_share"], share)
        kept &= share <= most
    return out | {"kept": kept}


def judge_repetition(docs: DataFrame) -> DataFrame:
    """Repetition measures and the verdict for every row of ``(doc_id, text)``.

    ``ngram_share`` is the greatest share, over the n-gram lengths, of word
    characters inside n-grams that repeat an earlier one of the same text;
    ``line_share`` is the same for whole lines. A null text has no words and
    fails. Repeated rows are judged one by one.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                got = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *(pa.array(got[n]) for n in names[1:])], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)
