"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens by the split pattern.  A minimal perfect hash
over the vocabulary answers for pre-tokens that are tokens themselves; the rest
are merged by rank with a heap over a linked list of bytes, which takes
n log n steps however long the pre-token is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from wardflow.llm.batches import binary_array, text_slices

# Contractions, letters, numbers, other signs (each with one leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of a base64 token and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class TokenIndex:
    """Minimal perfect hash from the vocabulary's tokens to their ids.

    Tokens are grouped into buckets; each bucket stores the hash seed that
    sends its tokens to free slots, or the slot itself when it has one token.
    """

    def __init__(self, ids: dict[bytes, int]):
        n = len(ids)
        self.size = n
        self.buckets = max(1, n // 2)
        self.seeds = [0] * self.buckets
        self.tokens: list[bytes | None] = [None] * n
        self.ids = [0] * n
        grouped: list[list[bytes]] = [[] for _ in range(self.buckets)]
        for token in ids:
            grouped[xxhash.xxh3_64_intdigest(token) % self.buckets].append(token)
        order = sorted(range(self.buckets), key=lambda b: -len(grouped[b]))
        free: Iterator[int] | None = None
        for bucket in order:
            members = grouped[bucket]
            if not members:
                break
            if len(members) == 1:
                free = free or iter([s for s, t in enumerate(self.tokens) if t is None])
                slots = [next(free)]
                self.seeds[bucket] = -slots[0] - 1
            else:
                seed = 1
                while True:
                    slots = [xxhash.xxh3_64_intdigest(t, seed) % n for t in members]
                    if len(set(slots)) == len(slots) and all(self.tokens[s] is None for s in slots):
                        break
                    seed += 1
                self.seeds[bucket] = seed
            for slot, token in zip(slots, members):
                self.tokens[slot], self.ids[slot] = token, ids[token]

    def get(self, token: bytes) -> int | None:
        """The token's id, or None when it is not in the vocabulary."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(token) % self.buckets]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(token, seed) % self.size
        return self.ids[slot] if self.tokens[slot] == token else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token after merging neighbours, lowest rank first, leftmost among equals."""
    n = len(piece)
    stop = list(range(1, n + 1))  # where the part that starts here ends; 0 once it was merged away
    before = list(range(-1, n))  # start of the part to the left
    rank_of = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        middle = stop[left]
        if not middle or middle >= n or stop[middle] != end:
            continue  # one of the two parts has changed since
        stop[left], stop[middle] = end, 0
        if end < n:
            before[end] = left
            if (r := rank_of(piece[left : stop[end]])) is not None:
                heappush(heap, (r, left, stop[end]))
        if left and (r := rank_of(piece[before[left] : end])) is not None:
            heappush(heap, (r, before[left], end))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : stop[at]]])
        at = stop[at]
    return ids


class ByteBpe(dict):
    """Encoder and decoder of one vocabulary.

    As a dict it maps a pre-token to its ids, packed as little-endian unsigned
    32-bit integers, and works out those it has not met.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = read_ranks(rank_file)
        self.index = TokenIndex(self.ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall

    def __missing__(self, word: str) -> bytes:
        piece = word.encode()
        known = self.index.get(piece)
        ids = [known] if known is not None else merge_bytes(piece, self.ranks)
        packed = self[word] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def forget(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns one row per input row: ``doc_id``, ``n_tokens`` and ``ids``, packed
    as little-endian unsigned 32-bit integers.  With ``decoded`` the ids are
    turned back into bytes in the same pass.  A null or empty text has no ids.
    Other columns are ignored, and a null ``doc_id`` is carried along.
    ``rank_path`` names a file of base64 tokens and ranks on the driver; its
    content (about a megabyte) is broadcast.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, pattern)
        for batch, texts in text_slices(batches):
            ids = [codec.encode(t) for t in texts]
            codec.forget()
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids": binary_array(ids),
            }
            if decoded:
                columns["decoded"] = binary_array([codec.decode(i) for i in ids])
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {kind}, n_tokens long, ids binary" + ", decoded binary" * decoded
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Bytes of every row's packed ``ids``: ``doc_id``, ``decoded``; null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, SPLIT_PATTERN)
        for batch in batches:
            values = [None if i is None else codec.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "decoded": binary_array(values)})

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, decoded binary")
