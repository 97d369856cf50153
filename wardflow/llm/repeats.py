"""Removal of passages that occurred before, in the same document or another.

A passage is a number of words in a row, in lower case and whatever the white
space, wherever it starts and ends.  The document with the smallest id keeps it;
in all others, every word that lies in a repeated passage is removed.

Passages start at each word, too many to shuffle.  So each is filed under the
lowest digest of the shorter word groups in it, which equal passages share.
Neighbouring passages with the same lowest digest form a stretch, and mostly
whole stretches are repeated.  Single passages are compared only where different
stretches share a lowest digest, as they do at the ends of what is repeated, and
each different stretch is then looked at in one document.

Only digests and ids are compared.  They are counted before the shuffle, so a
passage that most documents share is no hot spot.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.llm.batches import text_slices
from wardflow.llm.groups import written

# Words of the shortest passage that is removed.
MIN_WORDS = 40

# Words whose hashes a task remembers before it starts afresh; none outlive the task.
REMEMBERED = 300_000

_REMOVED = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_id", pa.int64())]))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TURN = np.uint64(29)
_NONE = np.iinfo(np.int64).max


class _Words(dict):
    """A word's hash, the same for upper and lower case."""

    def __missing__(self, word: str) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word.lower())
        return found


_words = _Words()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return x ^ x >> _TURN


def _over(values: np.ndarray, length: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over each ``length`` values in a row, from halves that may overlap."""
    if len(values) < length:
        return values[:0]
    done = 1
    while done < length:
        step = min(done, length - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


class Passages:
    """The passages of ``min_words`` words of a text, by the numbers of their first words, and their stretches.

    ``digests`` has one value per passage; ``first``, ``sizes``, ``lowest`` and ``stretches`` have one per stretch.
    """

    def __init__(self, text: str, min_words: int):
        if len(_words) > REMEMBERED:
            _words.clear()
        words = text.replace("\x00", " ").split()
        hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
        self.min_words, group = min_words, max(min_words * 2 // 5, 1)
        self.groups = min_words - group + 1
        self.digests = _over(hashes, min_words, lambda a, b: _mixed(a) + b)
        if not len(self.digests):
            self.first = self.sizes = np.zeros(0, np.int64)
            self.lowest = self.stretches = self.digests
            return
        lowest = _over(_over(hashes, group, lambda a, b: _mixed(a) + b), self.groups, np.minimum)
        self.first = np.append(0, np.flatnonzero(lowest[1:] != lowest[:-1]) + 1)
        self.sizes = np.diff(np.append(self.first, len(lowest)))
        self.lowest = lowest[self.first]
        place = np.arange(len(lowest)) - np.repeat(self.first, self.sizes)
        self.stretches = _mixed(np.add.reduceat(_mixed(self.digests) * (place * 2 + 1).astype(np.uint64), self.first))

    def of(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Digests of the different passages in these stretches, and the stretch of each."""
        chosen = np.repeat(np.isin(self.stretches, stretches), self.sizes)
        digests, stretch = self.digests[chosen], np.repeat(self.stretches, self.sizes)[chosen]
        at = np.unique(np.stack((digests, stretch)), axis=1) if len(digests) else np.zeros((2, 0), np.uint64)
        return at[0], at[1]

    def _inside(self) -> np.ndarray:
        """Whether each passage stands further up in the text too, without a word in common."""
        again = np.zeros(len(self.digests), bool)
        _, back, count = np.unique(self.lowest, return_inverse=True, return_counts=True)
        # A stretch with more passages than a lowest digest can serve has it twice.
        maybe = (count[back] > 1) | (self.sizes > self.groups)
        if maybe.any():
            at = np.flatnonzero(np.repeat(maybe, self.sizes))
            _, first, back = np.unique(self.digests[at], return_index=True, return_inverse=True)
            again[at] = at >= at[first][back] + self.min_words
        return again

    def repeated(self, known: np.ndarray, first_ids: np.ndarray, own_id: int | None) -> list[list]:
        """First word, last word (exclusive) and smallest ``first_id`` of each run to remove.

        ``known`` are the digests of passages and stretches that earlier
        documents have, and ``first_ids`` the first of those.
        """
        if not len(self.digests):
            return []
        sources = np.full(len(self.digests), _NONE)
        if len(known):
            order = np.argsort(known)
            known, first_ids = known[order], first_ids[order]

            def source(digests: np.ndarray) -> np.ndarray:
                at = np.searchsorted(known, digests).clip(max=len(known) - 1)
                return np.where(known[at] == digests, first_ids[at], _NONE)

            sources = np.minimum(source(self.digests), np.repeat(source(self.stretches), self.sizes))
        at = np.flatnonzero((sources != _NONE) | self._inside())
        if not len(at):
            return []
        starts = np.append(0, np.flatnonzero(np.diff(at) > self.min_words) + 1)
        ends = at[np.append(starts[1:], len(at)) - 1] + self.min_words
        lowest = np.minimum.reduceat(sources[at], starts)
        return [[a, b, own_id if s == _NONE else s] for a, b, s in zip(at[starts].tolist(), ends.tolist(), lowest.tolist())]


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """``lowest``, ``digest`` and ``doc_id`` of every stretch, once for each document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lowest, digests = [], []
            for text in texts:
                own = Passages(text, min_words)
                distinct, at = np.unique(own.stretches, return_index=True)
                digests.append(distinct)
                lowest.append(own.lowest[at])
            rows = np.repeat(np.arange(len(digests)), [len(d) for d in digests])
            yield pa.RecordBatch.from_pydict({
                "lowest": pa.array(np.concatenate(lowest).view(np.int64)),
                "digest": pa.array(np.concatenate(digests).view(np.int64)),
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
            })
        _words.clear()

    named = docs.select("doc_id", "text").where("doc_id is not null")
    return named.mapInArrow(run, f"lowest long, digest long, doc_id {kind}")


def _lists(batch: pa.RecordBatch, column: str) -> tuple[list[int], pa.Array]:
    """Where each row's list starts and ends in the values of all, and these."""
    lists = batch.column(column)
    return (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist(), lists.flatten()


def _single_passages(docs: DataFrame, chosen: DataFrame, min_words: int) -> DataFrame:
    """``digest``, ``stretch`` and ``doc_id`` of every passage in the ``chosen`` stretches (``doc_id``, ``digest``)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            offsets, values = _lists(batch, "chosen")
            wanted = values.to_numpy().view(np.uint64)
            found = [Passages(t, min_words).of(wanted[offsets[k] : offsets[k + 1]]) for k, t in enumerate(texts)]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_pydict({
                "digest": pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                "stretch": pa.array(np.concatenate([f[1] for f in found]).view(np.int64)),
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
            })
        _words.clear()

    lists = chosen.groupBy("doc_id").agg(F.collect_set("digest").alias("chosen"))
    return docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(run, f"digest long, stretch long, doc_id {kind}")


def _known(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``digest`` and ``first_id`` of the stretches and passages that an earlier document has."""
    stretches = written(_stretches(docs, min_words), "stretches")
    ids = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    unlike = stretches.groupBy("lowest").agg(F.min("digest").alias("one"), F.max("digest").alias("other"), *ids)
    unlike = unlike.where("one < other and first_id < last_id").select("lowest")
    firsts = stretches.groupBy("lowest", "digest").agg(*ids)
    chosen = firsts.join(unlike, "lowest").select(F.col("first_id").alias("doc_id"), "digest")
    passages = written(_single_passages(docs, chosen, min_words), "passages")
    shared = passages.groupBy("digest").agg(*ids).where("first_id < last_id").drop("last_id")
    single = written(passages.join(shared, "digest").where("doc_id > first_id"), "repeated_passages")
    # A document before the first with the whole stretch may have part of it.
    part = single.groupBy(F.col("stretch").alias("digest")).agg(F.min("first_id").alias("part_id"))
    whole = firsts.where("first_id < last_id").select("digest", F.col("first_id").alias("whole_id")).join(part, "digest", "left")
    again = stretches.join(whole, "digest").where("doc_id > whole_id")
    return again.select("doc_id", "digest", F.least("whole_id", "part_id").alias("first_id")).unionByName(
        single.select("doc_id", "digest", "first_id")
    )


def _without(text: str, runs: list[list]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the runs of words, and where they stood in it, in characters."""
    words = [m.span() for m in re.finditer(r"[^\s\x00]+", text)]
    spans = [(words[a][0], words[b - 1][1]) for a, b, _ in runs]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least ``min_words`` words that an earlier document has, or the same text further up.

    Documents rank by ``doc_id``.  Returns all rows and columns of ``docs`` with
    ``text`` cut, and ``removed`` (in place of a column of that name): for each passage its ``start`` and ``end`` in
    the original text, in characters, and ``first_id``, the smallest doc_id that
    has part of it.  Rows that share a ``doc_id`` count as one document, so they
    lose nothing to each other; rows without one lose only what repeats inside
    their own text.  Null and empty texts stay as they are.
    """
    plain, earlier = docs.drop("removed"), "earlier"
    while earlier in plain.columns:
        earlier += "_"
    known = _known(docs, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("digest", "first_id")).alias(earlier))
    schema = StructType([*plain.schema, *StructType.fromDDL("removed array<struct<start:int,end:int,first_id:long>>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            offsets, values = _lists(batch, earlier)
            digests, first_ids = values.field("digest").to_numpy().view(np.uint64), values.field("first_id").to_numpy()
            own_ids, empty = batch.column("doc_id").to_pylist(), batch.column("text").is_null().to_pylist()
            cut, removed = [], []
            for k, text in enumerate(texts):
                known = slice(offsets[k], offsets[k + 1])
                runs = Passages(text, min_words).repeated(digests[known], first_ids[known], own_ids[k])
                text, spans = _without(text, runs) if runs else (text, [])
                cut.append(None if empty[k] else text)
                removed.append([{"start": a, "end": b, "first_id": r[2]} for (a, b), r in zip(spans, runs)])
            new = {"text": pa.array(cut, pa.string()), "removed": pa.array(removed, _REMOVED)}
            yield pa.RecordBatch.from_pydict({c: new[c] if c in new else batch.column(c) for c in schema.names})
        _words.clear()

    none = F.array().cast(known.schema[earlier].dataType)
    joined = plain.join(known, "doc_id", "left").withColumn(earlier, F.coalesce(earlier, none))
    return joined.mapInArrow(run, schema)
