"""Groups of words that are spelt nearly alike, each led by its most frequent spelling.

Every word's edits are looked up in Bloom filters of the vocabulary, one for each
length, in which a word sets its bits within one block of 64.  Tasks know the
filters, so only the few edits that they let through are shuffled to the
vocabulary, where an exact join removes what is no word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import text_slices
from wardflow.session import checkpointed

# Runs of letters up to U+00FF, as Latin-1 bytes in which A-Z are lower case.
_WORD = re.compile(rb"[a-z\xc0-\xff]+")
# Distinct words that a task counts before it hands them on.
COUNTED = 500_000
# Filter blocks that are broadcast at once (64 MB); a larger vocabulary is probed in several passes.
BLOCKS_AT_ONCE = 8 << 20
# Edits worked out at once.
EDITS_AT_ONCE = 1 << 20

# Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every distinct run of the letters A-Z, a-z and U+00C0 to U+00FF in all whole texts.

    Only A-Z are put in lower case.  A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            batch = pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
            counts.clear()
            return batch

        for _, texts in text_slices(batches):
            for text in texts:
                # Other characters become question marks, which part words as well.
                counts.update(_WORD.findall(text.encode("latin-1", "replace").lower()))
            if len(counts) > COUNTED:
                yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(length: int) -> np.ndarray:
    factors = np.full(length, _BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _bits(mixed: np.ndarray) -> np.ndarray:
    """Four of 64 bits."""
    one, last = np.uint64(1), np.uint64(63)
    return (one << (mixed & last)) | (one << (mixed >> np.uint64(6) & last)) | (
        one << (mixed >> np.uint64(12) & last)) | (one << (mixed >> np.uint64(18) & last))


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length: the length, their places in ``words``, and a matrix of their Latin-1 codes."""
    raw = [w.encode("latin-1") for w in words]
    sizes = np.array([len(w) for w in raw])
    for length in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == length)
        yield length, at, np.frombuffer(b"".join([raw[i] for i in at.tolist()]), np.uint8).reshape(len(at), length)


class Filters:
    """Where each length's filter lies among all blocks, and which letters its words have."""

    def __init__(self, lengths: dict[int, tuple[int, bytes]]):
        self.start, self.mask, self.letters, total = {}, {}, {}, 0
        for length, (words, letters) in sorted(lengths.items()):
            size = 1 << max(words - 1, 1).bit_length() >> 1  # one or two words to a block
            self.start[length], self.mask[length], self.letters[length] = total, np.uint64(size - 1), np.frombuffer(letters, np.uint8)
            total += size
        self.blocks = total

    def place(self, length: int, mixed: np.ndarray) -> np.ndarray:
        return (mixed >> np.uint64(24) & self.mask[length]).astype(np.int64) + self.start[length]


def near_words(codes: np.ndarray, filters: Filters, first: int, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits that the blocks from ``first`` on let through, for words of one length.

    Each step gives the words' places and the edited words as a matrix.  Edits are
    one character less, or another one that comes later in the alphabet, so of
    two near words exactly one leads to the other.
    """
    count, length = codes.shape
    powers = _powers(length)
    terms = codes.astype(np.uint64) * powers

    def passed(hashes: np.ndarray, target: int) -> np.ndarray:
        mixed = _mixed(hashes)
        place = filters.place(target, mixed) - first
        inside = (place >= 0) & (place < len(bits))
        wanted = _bits(mixed)
        return inside & (bits[np.where(inside, place, 0)] & wanted == wanted)

    if length - 1 in filters.start:
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        hashes = before - terms + (before[:, -1:] - before) * _INVERSE
        # Of a run of equal letters, taking the first away is enough.
        own = np.concatenate((np.ones((count, 1), bool), codes[:, 1:] != codes[:, :-1]), axis=1)
        word, at = np.nonzero(passed(hashes, length - 1) & own)
        kept = np.arange(length - 1)
        yield word, codes[word[:, None], kept + (kept >= at[:, None])]
    if length in filters.start:
        letters, whole = filters.letters[length], terms.sum(axis=1, dtype=np.uint64)
        step = max(1, EDITS_AT_ONCE // (count * len(letters)))
        for start in range(0, length, step):
            part = slice(start, start + step)
            change = (letters.astype(np.uint64) - codes[:, part, None].astype(np.uint64)) * powers[part, None]
            hits = passed(whole[:, None, None] + change, length) & (letters > codes[:, part, None])
            word, at, letter = np.nonzero(hits)
            edited = codes[word]
            edited[np.arange(len(word)), at + start] = letters[letter]
            yield word, edited


def _filters(vocabulary: DataFrame) -> tuple[Filters, DataFrame]:
    """The layout of all filters, and their blocks that are not empty (``block``, ``bits``)."""
    sizes = vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("words")).collect()
    found = vocabulary.select(F.char_length("word").alias("length"), F.explode(F.array_distinct(F.split("word", ""))).alias("letter"))
    letters: dict[int, list[str]] = {}
    for r in found.distinct().collect():
        letters.setdefault(r.length, []).append(r.letter)
    layout = Filters({r.length: (r.words, "".join(sorted(letters[r.length])).encode("latin-1")) for r in sizes})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in by_length(batch.column("word").to_pylist()):
                mixed = _mixed((codes * _powers(length)).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_pydict({"block": pa.array(layout.place(length, mixed)), "bits": pa.array(_bits(mixed).view(np.int64))})

    blocks = vocabulary.select("word").mapInArrow(run, "block long, bits long")
    return layout, blocks.groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _candidates(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``near`` for every edit that is a word, and for some that are none."""
    spark = vocabulary.sparkSession
    layout, blocks = _filters(vocabulary)
    blocks = checkpointed(blocks)
    passes = []
    for first in range(0, max(layout.blocks, 1), BLOCKS_AT_ONCE):
        part = blocks.where(F.col("block").between(first, first + BLOCKS_AT_ONCE - 1)).toArrow()
        bits = np.zeros(min(BLOCKS_AT_ONCE, layout.blocks - first), np.uint64)
        bits[part.column("block").to_numpy() - first] = part.column("bits").to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast((layout, first, bits))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, places, codes in by_length(batch.column("word").to_pylist()):
                    step = max(1, EDITS_AT_ONCE // (256 * length))
                    for start in range(0, len(codes), step):
                        for word, edited in near_words(codes[start : start + step], *shared.value):
                            texts = [e.tobytes().decode("latin-1") for e in edited]
                            own = batch.take(pa.array(places[start + word]))
                            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(texts, pa.string())], ["word", "n", "near"])

        passes.append(checkpointed(vocabulary.mapInArrow(run, "word string, n long, near string")))
        shared.unpersist()
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(roots.join(further, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of all whole texts with the spelling that it is probably a variant of.

    Words are those of ``count_words`` with at least ``least_length`` characters
    and ``least_count`` occurrences.  Two are near if one inserted, deleted or
    replaced character turns one into the other.  Returns ``word``, its ``form``
    (the most frequent near word, of equals the first in code-point order, if it
    occurs ``ratio`` times as often as the word; else null), ``root`` (what
    following forms leads to, or the word itself), ``n`` (occurrences),
    ``n_near`` (near words) and ``form_n``.  Null and empty texts have no words,
    each repeated row counts, and other columns are ignored.  ``ratio`` is above 1.
    """
    frequent = count_words(docs).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    vocabulary = checkpointed(frequent)
    others = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    links = _candidates(vocabulary).join(others, "near").select("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = links.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))
    nearest = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), nearest.alias("best"))
    form_n = -F.col("best.minus_n")
    joined = vocabulary.join(best, "word", "left").withColumn("clear", form_n >= ratio * F.col("n"))
    formed = checkpointed(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("clear"), F.col("best.near")).alias("form"), F.when(F.col("clear"), form_n).alias("form_n"),
    ))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
