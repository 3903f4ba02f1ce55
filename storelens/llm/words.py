"""Words of many texts at once, as numpy arrays over Arrow's own text buffer.

A word is a run of characters other than space and the control characters 9
to 13. Texts are UTF-8 in the Arrow buffer, where those separators are single
bytes, so words are found and hashed without building Python strings. Word
and window hashes are 64-bit and depend only on the words themselves, never
on the task, batch or position that they were read in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text bytes handled at once; one longer text is handled alone.
PIECE_BYTES = 2_000_000
# Words longer than this are hashed one by one, so that one huge word doesn't slow the rest.
LONG_WORD = 64

# Bytes that part words: the space and control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Keeps the lowest n bytes of a little-endian 8-byte value.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD_A, _ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD_A
    x = (x ^ (x >> np.uint64(29))) * _ODD_B
    return x ^ (x >> np.uint64(32))


def hash_runs(buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One 64-bit hash for the bytes from each start to its end."""
    size = end - start
    padded = np.concatenate([buffer, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray((len(buffer) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    out = mix(size.astype(np.uint64) + _ODD_A)
    todo, at = np.flatnonzero(size <= LONG_WORD), 0
    while len(todo):
        left = size[todo] - at
        part = eight[start[todo] + at] & _KEEP[np.minimum(left, 8)]
        out[todo] = mix(out[todo] * _ODD_B + part)
        todo, at = todo[left > 8], at + 8
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(buffer[start[i]:end[i]].tobytes())
    return out


@dataclass
class Words:
    """Words of a few texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    buffer: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # byte bounds of each text
    start: np.ndarray  # byte bounds of each word
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return hash_runs(self.buffer, self.start, self.end)

    def text(self, i: int) -> list[bytes]:
        """The words of text ``i`` as UTF-8."""
        return self.buffer[self.offsets[i]:self.offsets[i + 1]].tobytes().split()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow array of strings and each text's bounds in them; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        buffer = np.zeros(0, dtype=np.uint8)
    else:
        buffer = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return buffer, offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an Arrow array of strings; a null text has none. ``lower`` lower-cases A to Z."""
    buffer, offsets = text_bytes(texts)
    if lower:
        buffer = _LOWER[buffer]
    # A text's end closes its last word, also where the next text follows without a separator.
    inside = ~SPACE[buffer]
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    before[offsets[:-1][offsets[:-1] < len(buffer)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    ends = offsets[1:][offsets[1:] > 0] - 1
    after[ends] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(buffer, offsets, start, end, np.searchsorted(start, offsets))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of about ``limit`` bytes, with the row each run starts at."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    ends, at = np.cumsum(size), 0
    while at < len(column):
        reach = (ends[at - 1] if at else 0) + limit
        to = max(at + 1, int(np.searchsorted(ends, reach, side="right")))
        yield at, column.slice(at, to - at)
        at = to


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words within one text, and the index of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(width):
        out = (out + hashes[j:j + n]) * _ODD_A
        out ^= out >> np.uint64(31)
    whole = np.ones(n, dtype=bool)
    for bound in first[1:-1]:
        whole[max(0, bound - width + 1):max(0, min(bound, n))] = False
    at = np.flatnonzero(whole)
    return mix(out[at]), at
