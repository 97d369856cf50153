"""Packing of documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full windows.  What is left
of each is placed by best fit, longest first: a segment tree over the remaining
capacities finds the tightest open window that still has room.

Every task packs the documents of its own partition, so no text or token is
shuffled.  Only open windows' capacities outlive a pool of pieces, so memory
does not grow with the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardflow.llm.batches import binary_array, text_slices
from wardflow.llm.byte_bpe import SPLIT_PATTERN, read_ranks

# Pieces sorted together; a later pool still fills windows that earlier ones left open.
POOL = 16_384


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


class OpenWindows:
    """Windows with room left, found by their remaining capacity."""

    def __init__(self, length: int, first_id: int):
        self.length = length
        self.next_id = first_id
        self.leaves = 1 << length.bit_length()  # capacities 0 .. length
        self.filled = [0] * (2 * self.leaves)  # windows below each node of the tree
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.filled[node] += by
            node >>= 1

    def _tightest(self, size: int) -> int | None:
        """The smallest capacity of at least ``size`` that some window has."""
        node = self.leaves + size
        if self.filled[node]:
            return size
        while node > 1:
            if not node & 1 and self.filled[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.filled[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def open(self) -> int:
        """The id of a new window."""
        self.next_id += 1
        return self.next_id - 1

    def place(self, size: int) -> tuple[int, int]:
        """Window and offset in it for a piece of ``size`` tokens."""
        room = self._tightest(size)
        if room is None:
            window, room = self.open(), self.length
        else:
            window = self.windows[room].pop()
            self._count(room, -1)
        if room > size:
            self.windows[room - size].append(window)
            self._count(room - size, 1)
        return window, self.length - room


def _pieces(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    doc_id, start, ids, doc_tokens, sequence, offset = zip(*rows)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(doc_id, kind),
        "start": pa.array(start, pa.int64()),
        "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
        "ids": binary_array(ids),
        "doc_tokens": pa.array(doc_tokens, pa.int64()),
        "sequence_id": pa.array(sequence, pa.int64()),
        "offset": pa.array(offset, pa.int64()),
    })


def pack(docs: DataFrame, rank_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Place every token of every document in a sequence of ``length`` tokens.

    A document's tokens are those of its whole text and then ``end_id``, so a
    null or empty text has one.  Returns one row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids`` (packed as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (tokens before it in the sequence).  What a sequence lacks is
    padding.  Rows that repeat are packed each time; other columns are ignored.
    ``rank_path`` names a file of base64 tokens and ranks on the driver.
    """
    saved = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    window_bytes = 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(saved.value)
        # The partition's number in the upper bits keeps ids apart between tasks, and equal when one is run again.
        windows = OpenWindows(length, TaskContext.get().partitionId() << 36)
        pool: list[tuple] = []
        id_type = None

        def placed() -> pa.RecordBatch:
            pool.sort(key=lambda p: -len(p[2]))
            rows = [(*p, *windows.place(len(p[2]) // 4)) for p in pool]
            pool.clear()
            return _pieces(rows, id_type)

        for batch, texts in text_slices(batches):
            full = []
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = np.asarray(encoding.encode_to_numpy(text, disallowed_special=()), "<u4").tobytes() + end
                total = len(ids) // 4
                whole = len(ids) - len(ids) % window_bytes
                for at in range(0, whole, window_bytes):
                    full.append((doc_id, at // 4, ids[at : at + window_bytes], total, windows.open(), 0))
                if whole < len(ids):
                    pool.append((doc_id, whole // 4, ids[whole:], total))
            if full:
                yield _pieces(full, id_type)
            if len(pool) >= POOL:
                yield placed()
        if pool:
            yield placed()

    schema = (
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)
