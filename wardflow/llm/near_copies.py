"""Groups of near-identical texts by b-bit MinHash, confirmed on full shingle sets.

Each text's set of word shingles gets minima under many hash functions.  Bands of
minima name buckets, in which candidates meet; of the minima themselves only the
low bits are kept, packed side by side.  In a bucket, the number of equal fields
estimates the similarity of two texts, corrected for fields that agree by chance.

Candidates only say where to look: texts connected by them are compared again on
their full sets.  Neither step returns all pairs of a group, but enough links to
connect what belongs together, so the output follows the number of texts.
Identical sets are one node from the start, and groups too large for a task are
compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import binary_array, text_slices
from wardflow.llm.groups import brought_together, components, grouped, in_block_pairs, written

SHINGLE_WORDS = 5
# Two sets are linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 75

# Minima per text, minima per band, and bits kept of each minimum.
MINIMA, BAND, BITS = 128, 4, 4
# Estimated similarity of candidates: four standard errors below the one asked for.
CANDIDATE = 0.59

# Signatures, and shingles of whole texts, that one block of a large group holds.
BLOCK_TEXTS = 4_096
BLOCK_SHINGLES = 1 << 21

# Words whose hashes a task remembers before it starts afresh; none outlive the task.
REMEMBERED = 300_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 31, (MINIMA, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_ADDED = np.random.default_rng(21).integers(0, 1 << 32, (MINIMA, 1), np.uint32)
_FIELD_LOW = np.uint64(0x1111111111111111)


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_words = _Words()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    Words are what stands between ASCII white space, with A to Z in lower case.
    A text with fewer than ``SHINGLE_WORDS`` words is one shingle.
    """
    if len(_words) > REMEMBERED:
        _words.clear()
    words = text.encode().lower().split()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = (found ^ hashes[k : k + len(found)]) * _MIX
        found ^= found >> np.uint64(32)
    return np.unique(found)


def _digest(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def minima(found: np.ndarray) -> np.ndarray:
    """The lowest value of each hash function over a set of shingles."""
    low = found.astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        hashed = (low[None, at : at + 2048] ^ _ADDED) * _MULTIPLIERS
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def packed_bits(least: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each minimum, sixteen fields to an unsigned 64-bit integer."""
    mixed = least * np.uint32(0x9E3779B1)
    fields = (mixed ^ mixed >> np.uint32(15)).astype(np.uint64) & np.uint64((1 << BITS) - 1)
    places = np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(fields.reshape(-1, 64 // BITS) << places, axis=1)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a signature to each row of ``others``."""
    differ = others ^ one
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _FIELD_LOW).sum(axis=1) / MINIMA
    chance = 1 / (1 << BITS)
    return (equal - chance) / (1 - chance)


def _connect(count: int, near) -> list[tuple[int, int]]:
    """Links that connect what is connected, where ``near(one, others)`` tells which of the others one is linked to."""
    links, unseen = [], np.arange(count)
    while len(unseen) > 1:
        waiting, unseen = [unseen[0]], unseen[1:]
        while waiting and len(unseen):
            one = waiting.pop()
            hit = near(one, unseen)
            links += [(one, other) for other in unseen[hit]]
            waiting += list(unseen[hit])
            unseen = unseen[~hit]
    return links


def _signatures(docs: DataFrame) -> DataFrame:
    """For each row its set's size, digest (null: no words), signature and buckets."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    bands = np.arange(MINIMA // BAND, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sizes, digests, signatures, buckets = [], [], [], []
            for text in texts:
                found = shingles(text)
                sizes.append(len(found))
                if not len(found):
                    digests.append(None), signatures.append(None), buckets.append(None)
                    continue
                least = minima(found)
                key = bands
                for column in least.reshape(-1, BAND).T:
                    key = (key ^ column) * _MIX
                    key = key ^ key >> np.uint64(32)
                digests.append(_digest(found))
                signatures.append(packed_bits(least).tobytes())
                buckets.append(key.view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()), "node": binary_array(digests),
                "signature": binary_array(signatures), "buckets": pa.array(buckets, pa.list_(pa.int64())),
            })
        _words.clear()

    schema = f"doc_id {kind}, n_shingles long, node binary, signature binary, buckets array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _link_table(nodes: pa.Array, links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
    return pa.RecordBatch.from_pydict({"a": nodes.take(a), "b": nodes.take(b)})


def _candidates(sets: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` that connect all sets which share a bucket and look similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in grouped(batches, "bucket", "part"):
            raw = b"".join(table.column("signature").to_pylist())
            signatures = np.frombuffer(raw, np.uint64).reshape(table.num_rows, -1)
            links: list[tuple[int, int]] = []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                own = signatures[start:end]
                found = _connect(end - start, lambda one, others: estimate(own[one], own[others]) >= CANDIDATE)
                links += [(start + a, start + b) for a, b in found]
            yield _link_table(table.column("node").combine_chunks(), links)

    members = sets.select("node", F.explode("buckets").alias("bucket"))
    parts = in_block_pairs(members, "bucket", F.col("node"), BLOCK_TEXTS)
    signed = parts.join(sets.select("node", "signature"), "node")
    return brought_together(signed, "bucket", "part").mapInArrow(run, "a binary, b binary")


def _confirmed(texts: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` that connect all similar sets of each ``component``, from their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in grouped(batches, "component", "part"):
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                nodes, sets = [], []
                group = table.slice(start, end - start)
                for node, text in zip(group.column("node").to_pylist(), group.column("text").to_pylist()):
                    found = shingles(text or "")
                    if _digest(found) == node:  # else another text with the same doc_id
                        nodes.append(node), sets.append(found)
                if len(sets) < 2:
                    continue
                sizes = np.array([len(s) for s in sets])
                distinct, values = np.unique(np.concatenate(sets), return_inverse=True)
                firsts = np.concatenate(([0], np.cumsum(sizes)))
                has = np.zeros(len(distinct), bool)

                def near(one: int, others: np.ndarray) -> np.ndarray:
                    mine = values[firsts[one] : firsts[one + 1]]
                    has[mine] = True
                    if len(others) * 4 > len(sizes):
                        common = np.add.reduceat(has[values].astype(np.int64), firsts[:-1])[others]
                    else:
                        common = np.array([has[values[firsts[o] : firsts[o + 1]]].sum() for o in others])
                    has[mine] = False
                    return 100 * common >= SIMILAR * (sizes[one] + sizes[others] - common)

                yield _link_table(binary_array(nodes), _connect(len(sets), near))
        _words.clear()

    return brought_together(texts, "component", "part").mapInArrow(run, "a binary, b binary")


def link_copies(docs: DataFrame) -> DataFrame:
    """Which texts are connected by links between similar shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to, its own included) and ``kept``
    (whether that is its own).  Texts without words, null ones included, are
    linked with nothing.  Links go from text to text: rows that share a doc_id
    with different texts may lie in different components, and repeated rows
    share the answer.  A row without a doc_id gets the smallest one of its
    component, null if there is none, and is kept only in that case; a text that
    only such rows have is linked with equal sets alone.  Other columns are
    ignored.
    """
    rows = written(_signatures(docs), "signatures")
    with_words = rows.where("node is not null")
    sets = with_words.dropDuplicates(["node"])
    near = components(_candidates(sets)).withColumnRenamed("node", "member")
    # One text of each set that has candidates is read again.
    one = with_words.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    chosen = one.join(near, F.col("node") == F.col("member")).drop("member")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    parts = in_block_pairs(texts, "component", F.col("node"), BLOCK_SHINGLES, F.col("n_shingles"))
    linked = components(_confirmed(parts))
    labelled = with_words.select("doc_id", "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    best = labelled.groupBy("node", "component").agg(F.min("doc_id").alias("first_id"))
    smallest = best.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = best.join(smallest, "component").select("node", "component_id")
    return rows.join(answer, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their component, with all columns.

    Of rows that repeat a doc_id, all stay when one does.
    """
    kept = link_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
