"""Training sequences of several context sizes with hardly any padding.

Every document's tokens fill whole windows of the longest context first. What
is left of it goes to the shortest context size that holds it. Tiers are then
packed from the longest down: each leftover opens a window of its tier and the
gap behind it is filled from shorter tiers, cutting a document where the
window ends. Windows are dealt to step groups of one context size and an equal
number of tokens, so that the steps of a training run cost the same.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tokens import encoder
from storelens.llm.words import pieces

CONTEXTS = (128, 256, 512, 1024)
STEP_TOKENS = 65_536
TEXT_BYTES = 4_000_000
# Sequences and step groups of one task are numbered from its number times this.
PER_TASK = 1 << 33
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, context int, step_group long")


class Part:
    """Tokens of one document that still need a place."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, n: int) -> "Part":
        """Take the first ``n`` tokens off."""
        head = Part(self.doc_id, self.start, self.ids[:n], self.doc_tokens)
        self.start, self.ids = self.start + n, self.ids[n:]
        return head


class Packer:
    """Packs the documents of one task; ``rows`` gathers the placed pieces."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS, base: int = 0) -> None:
        self.contexts, self.step_tokens = tuple(sorted(contexts)), step_tokens
        self.tiers: dict[int, deque[Part]] = {c: deque() for c in self.contexts}
        self.next_id, self.next_step = base, base
        self.steps: dict[int, list[int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        part, longest = Part(doc_id, 0, ids, len(ids)), self.contexts[-1]
        while len(part.ids) >= longest:
            self._place([part.cut(longest)], longest)
        if len(part.ids):
            self.tiers[next(c for c in self.contexts if c >= len(part.ids))].append(part)

    def _place(self, parts: list[Part], context: int) -> None:
        step = self.steps.get(context)
        if step is None or step[1] + context > self.step_tokens:
            step = self.steps[context] = [self.next_step, 0]
            self.next_step += 1
        step[1] += context
        offset = 0
        for p in parts:
            self.rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens,
                              self.next_id, offset, context, step[0]))
            offset += len(p.ids)
        self.next_id += 1

    def pack(self) -> None:
        """Place all that fills whole windows. Less than the longest context stays for later documents."""
        loose: list[Part] = []
        for k in range(len(self.contexts) - 1, -1, -1):
            context, own = self.contexts[k], self.tiers[self.contexts[k]]
            # The shortest leftovers fill gaps first; the tier's own come last, when no others are left.
            fillers = [self.tiers[c] for c in self.contexts[:k]] + [own]
            while own:
                window, room = [own.popleft()], context
                room -= len(window[0].ids)
                for tier in fillers:
                    while room and tier:
                        fits = len(tier[0].ids) <= room
                        window.append(tier.popleft() if fits else tier[0].cut(room))
                        room -= len(window[-1].ids)
                if room:
                    loose += window
                else:
                    self._place(window, context)
        for p in loose:
            p.ids = p.ids.copy()  # lets go of the batch's ids
            self.tiers[next(c for c in self.contexts if c >= len(p.ids))].append(p)

    def close(self) -> None:
        """Place the rest; only this last sequence of a task may need padding."""
        self.pack()
        rest = [p for tier in self.tiers.values() for p in tier]
        for tier in self.tiers.values():
            tier.clear()
        for context in reversed(self.contexts):
            while sum(len(p.ids) for p in rest) >= context:
                window, room = [], context
                while room:
                    fits = len(rest[0].ids) <= room
                    window.append(rest.pop(0) if fits else rest[0].cut(room))
                    room -= len(window[-1].ids)
                self._place(window, context)
        if rest:
            self._place(rest, self.contexts[-1])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, contexts: tuple[int, ...] = CONTEXTS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack every document of ``(doc_id, text)``; one row per piece, as in ``SCHEMA``.

    A document is its ids and then ``end_id``; a null or empty text is that id
    alone. Each input partition is packed by itself, without a shuffle.
    ``context`` is the length a sequence is padded to: only the last of a
    partition can be shorter. Repeated ids are packed like any others.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(contexts, step_tokens, TaskContext.get().partitionId() * PER_TASK)
        coder = encoder(tokenizer, drops_space=False)

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int32() if n == "context" else pa.int64()) for n, x in zip(names, columns)], names)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for at, texts in pieces(batch.column("text"), TEXT_BYTES):
                ids, counts = coder.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                ends += np.arange(1, len(ends) + 1)
                for i, (end, n) in enumerate(zip(ends.tolist(), counts.tolist())):
                    packer.add(doc_ids[at + i], ids[end - n - 1:end])
                packer.pack()
                yield placed()
        packer.close()
        yield placed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
