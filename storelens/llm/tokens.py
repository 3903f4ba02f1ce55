"""Token ids of many texts at once, each distinct piece of text encoded once per worker.

The tokenizers used here never merge across white space, nor across the step
from a letter to a punctuation mark. So a text's ids are the ids of its pieces
in order, and most pieces of a corpus repeat. Pieces are cut and hashed with
numpy; the tokenizers library encodes each new piece once and a table gives
the ids of the rest. Texts with white space other than space and control
characters 9 to 13 go to the library whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from storelens.llm.words import SPACE, hash_runs, text_bytes

# Pieces kept in a worker's table; a fuller table is started anew.
MAX_PIECES = 3_000_000
_OTHER_SPACE = "[\x1c-\x1f\x85   -     　]"
_PLAIN = re.compile(r" ?[A-Za-z]+")
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
# ASCII marks that end a run of letters; not the apostrophe, which contractions include.
_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_MARK[39] = False

_open: dict[tuple[str, bool], "TextEncoder"] = {}


def encoder(path: str, drops_space: bool) -> "TextEncoder":
    """The worker's encoder of one tokenizer file, kept between batches and tasks."""
    if (path, drops_space) not in _open:
        _open[path, drops_space] = TextEncoder(path, drops_space)
    return _open[path, drops_space]


def gather(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The values of ``ids`` from each ``first`` on, ``size`` of them, one run after the other."""
    ends = np.cumsum(size)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]


class TextEncoder:
    """Ids of texts by one tokenizer file.

    ``drops_space`` says that the tokenizer lower-cases and drops white space;
    otherwise white space belongs to the piece that follows it.
    """

    def __init__(self, path: str, drops_space: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Texts that spell out an added token are encoded whole, as its string can't be cut into pieces.
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_OTHER_SPACE, *added])
        self.drops_space = drops_space
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece. Plain ASCII words need no normalizing, so they go straight to the model."""
        model, out, rest = self.tokenizer.model, [], []
        for piece in pieces:
            if _PLAIN.fullmatch(piece):
                word = piece.lower() if self.drops_space else piece.replace(" ", "Ġ")
                out.append([t.id for t in model.tokenize(word)])
            else:
                out.append(None)
                rest.append(piece)
        whole = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(whole).ids if x is None else x for x in out]

    def _learn(self, keys: np.ndarray, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        data = buffer.tobytes()
        ids = self._piece_ids([data[a:b].decode("utf-8") for a, b in zip(start.tolist(), end.tolist())])
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        first = len(self.ids) + np.cumsum(size) - size
        flat = np.fromiter((x for part in ids for x in part), dtype=np.uint32, count=int(size.sum()))
        self.ids = np.concatenate([self.ids, flat])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.first = np.concatenate([self.first, first])[order]
        self.size = np.concatenate([self.size, size])[order]

    def _pieces(self, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte bounds of the pieces of all texts."""
        space = SPACE[buffer]
        starts = np.zeros(len(buffer) + 1, dtype=bool)
        starts[1:-1] = _MARK[buffer[1:]] & _LETTER[buffer[:-1]]
        if self.drops_space:
            starts[1:-1] |= ~space[1:] & space[:-1]
        else:
            starts[1:-1] |= space[1:] & ~space[:-1]
        starts[offsets] = True
        start = np.flatnonzero(starts[:-1])
        end = np.append(start[1:], len(buffer))
        if self.drops_space:  # white space ends a piece, and a text may begin with some
            blank = np.concatenate([[0], np.cumsum(space)])
            end = end - (blank[end] - blank[start])
            lead = space[start]
            start, end = start[~lead], end[~lead]
        return start, end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        odd = np.asarray(pc.fill_null(pc.match_substring_regex(texts, self.whole), False))
        if odd.any():
            return self._encode_some_whole(texts, odd)
        buffer, offsets = text_bytes(texts)
        if not len(buffer):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        start, end = self._pieces(buffer, offsets)
        which, keys = pd.factorize(hash_runs(buffer, start, end))
        one = np.empty(len(keys), dtype=np.int64)
        one[which] = np.arange(len(which))
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != keys
        if new.any():
            if len(self.keys) + new.sum() > MAX_PIECES:
                self._clear()
                new[:] = True
            self._learn(keys[new], buffer, start[one[new]], end[one[new]])
            at = np.searchsorted(self.keys, keys)
        size = self.size[at][which]
        total = np.concatenate([[0], np.cumsum(size)])
        bounds = total[np.searchsorted(start, offsets)]
        return gather(self.ids, self.first[at][which], size), np.diff(bounds)

    def _encode_some_whole(self, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, size = self.encode(pc.if_else(pa.array(whole), "", texts))
        parts = np.split(ids, np.cumsum(size)[:-1])
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(parts), np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
