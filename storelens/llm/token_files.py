"""Token ids on disk in the fewest bits that the vocabulary needs.

A file holds the ids of a run of documents in ascending ``doc_id`` order:

- blocks of ``BLOCK_IDS`` ids, each id in ``bits`` bits, lowest bit first;
- the byte offset of every block, and the total length (unsigned 64-bit);
- each document's id (signed 64-bit) and its first token (unsigned 64-bit);
- a closing record: bits, documents, tokens, blocks, and the format's mark.

A reader finds any token from its number: block ``n // BLOCK_IDS`` is unpacked
with numpy in one step, and nothing before it is read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.staging import stage
from storelens.llm.tokens import encoder
from storelens.llm.words import pieces
from storelens.session import fresh_location

BLOCK_IDS = 8192
TEXT_BYTES = 4_000_000
_MARK = b"BITIDS01"
_CLOSING = struct.Struct("<QQQQ8s")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits."""
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(wide[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes | np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    narrow = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=count * bits, bitorder="little")
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :bits] = narrow.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").reshape(-1).view("<u4")


class TokenFileWriter:
    """Writes one file; ``close`` makes it readable."""

    def __init__(self, path: str, bits: int) -> None:
        store, name = fs.FileSystem.from_uri(path)
        self.out, self.bits = store.open_output_stream(name), bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.tokens = self.size = 0
        self.blocks: list[int] = []
        self.docs: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.docs.append(doc_ids)
        self.starts.append(self.tokens + np.cumsum(counts) - counts)
        self.tokens += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, n, BLOCK_IDS):
            data = pack(ids[at:min(n, at + BLOCK_IDS)], self.bits)
            self.blocks.append(self.size)
            self.out.write(data)
            self.size += len(data)
        self.waiting, self.n_waiting = [ids[n:].copy()], len(ids) - n

    def close(self) -> None:
        if self.n_waiting:
            self._flush(self.n_waiting)
        docs = np.concatenate(self.docs)
        self.out.write(np.array([*self.blocks, self.size], dtype="<u8").tobytes())
        self.out.write(docs.astype("<i8").tobytes())
        self.out.write(np.concatenate(self.starts).astype("<u8").tobytes())
        self.out.write(_CLOSING.pack(self.bits, len(docs), self.tokens, len(self.blocks), _MARK))
        self.out.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str) -> None:
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        end = self.file.size()
        tail = self._read(end - _CLOSING.size, end)
        self.bits, docs, self.tokens, blocks, mark = _CLOSING.unpack(tail)
        if mark != _MARK:
            raise ValueError(f"{path} is no complete token file")
        at = end - _CLOSING.size - 8 * (blocks + 1 + 2 * docs)
        index = self._read(at, end - _CLOSING.size)
        self.blocks = np.frombuffer(index, "<u8", blocks + 1).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", docs, 8 * (blocks + 1))
        starts = np.frombuffer(index, "<u8", docs, 8 * (blocks + 1 + docs)).astype(np.int64)
        self.starts = np.append(starts, self.tokens)

    def _read(self, start: int, stop: int) -> bytes:
        self.file.seek(start)
        return self.file.read(stop - start)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop``; only the blocks that hold them are read."""
        if stop <= start:
            return np.zeros(0, dtype=np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
        data = self._read(self.blocks[first], self.blocks[last])
        skip = first * BLOCK_IDS
        count = min(self.tokens, last * BLOCK_IDS) - skip
        return unpack(data, self.bits, count)[start - skip:stop - skip]

    def documents(self, tokens: int = 4_000_000) -> Iterator[tuple[int, int, np.ndarray]]:
        """Each document's id, first token and ids; about ``tokens`` ids are unpacked at once."""
        at = 0
        while at < len(self.doc_ids):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + tokens, side="right")) - 1)
            low = self.starts[at]
            ids = self.ids(low, self.starts[to])
            for i in range(at, to):
                yield int(self.doc_ids[i]), int(self.starts[i]), ids[self.starts[i] - low:self.starts[i + 1] - low]
            at = to


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, drops_space: bool,
                      folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids; returns the list of files, ``(part, path, docs, tokens)``.

    ``docs`` needs ``doc_id`` and ``text``; a null text has only the closing
    ``end_id``. Rows without a ``doc_id`` are left out. Files follow each other
    in ascending ``doc_id``, and equal ids in the order of their texts. A task
    that runs twice leaves a file that the list doesn't name.
    """
    folder = folder or fresh_location(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path = None, f"{folder}/{uuid.uuid4().hex}.ids"
        coder = encoder(tokenizer, drops_space)
        bits = max(1, int(max(coder.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for at, texts in pieces(batch.column("text"), TEXT_BYTES):
                ids, counts = coder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                out = out or TokenFileWriter(path, bits)
                out.add(doc_ids[at:at + len(texts)].astype(np.int64), ids, counts + 1)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [path],
                "docs": pa.array([sum(map(len, out.docs))], pa.int64()), "tokens": pa.array([out.tokens], pa.int64())})

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stage(ordered.mapInArrow(write, "part long, path string, docs long, tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, read back from the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                rows = [(doc, base + start, len(ids), zlib.crc32(ids.tobytes()))
                        for doc, start, ids in TokenFile(path).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return (based.select("path", "base").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
