"""Text quality by logistic regression on hashed word n-grams.

Features are the words of a text and the pairs of neighbouring words, and the
same for the words' shapes: letter case, the signs at their end, and whether a
word repeats the one before.  They are hashed into a fixed number of weights.
Training is online, with follow-the-regularised-leader updates, which leave most
weights at zero.  The score of a text is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from wardflow.llm.batches import text_slices
from wardflow.llm.samples import labelled_texts

PLACES = 1 << 18
# Labelled texts that the weights are learned from, in one task.
SAMPLE = 12_000
ROUNDS = 3

# Words whose hashes a task remembers before it starts afresh.
REMEMBERED = 500_000
# Labelled texts whose features are worked out together.
TOGETHER = 500

_BIAS = 0
_SAME = np.uint64(0x5A)  # the shape of a word that repeats the one before
_SIGNS = re.compile(r"[^\w\s]+$")
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(10_000)
def _shape(case: str, signs: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{case} {signs}") & 0xFFFFFFFF


class _Words(dict):
    """A word's hash in the upper 32 bits, that of its shape in the lower 32."""

    def __missing__(self, word: str) -> int:
        last = word[-1]
        signs = "" if last.isalnum() or last == "_" else _SIGNS.search(word)[0]
        stem = word[: len(word) - len(signs)]
        case = "none" if not stem else "upper" if stem.isupper() else "title" if stem[0].isupper() else "lower"
        found = self[word] = xxhash.xxh3_64_intdigest(word.lower()) & ~0xFFFFFFFF | _shape(case, signs)
        return found


_words = _Words()


def _places(grams: np.ndarray, kind: int) -> np.ndarray:
    return ((grams ^ np.uint64(kind)) * _MIX >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int32)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the places of its n-grams, and for each its share among the n-grams of its kind.

    Each distinct word is looked up once for all texts.  Null texts have no n-grams.
    """
    if len(_words) > REMEMBERED:
        _words.clear()
    trimmed = pc.utf8_trim_whitespace(texts)
    lists = pc.utf8_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int64)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = np.fromiter(map(_words.__getitem__, distinct), np.uint64, len(distinct))[words.indices.to_numpy()]

    word, shape = found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)
    repeats = np.zeros(len(word), bool)
    repeats[1:] = word[1:] == word[:-1]
    repeats[ends[ends < len(word)]] = False  # the first word of a text repeats none
    shape[repeats] = _SAME
    # A text's last word also has a pair with the next text's first, which is cut off below.
    kinds = [word, shape, word[:-1] * _MIX ^ word[1:], shape[:-1] * _MIX ^ shape[1:]]
    places = [_places(grams, k) for k, grams in enumerate(kinds)]
    start = 0
    for end in ends.tolist():
        n = end - start
        sizes = [n, n, max(n - 1, 0), max(n - 1, 0)]
        shares = np.repeat(np.array([1 / max(size, 1) for size in sizes], np.float32), sizes)
        yield np.concatenate([p[start : start + size] for p, size in zip(places, sizes)]), shares
        start = end


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of one text, as :func:`text_features` has them."""
    return next(text_features(pa.array([text], pa.string())))


def _score(weights: np.ndarray, places: np.ndarray, shares: np.ndarray) -> float:
    total = float(weights[_BIAS] + weights[places] @ shares)
    return 1 / (1 + np.exp(-min(max(total, -30.0), 30.0)))


def learn(rows: list[tuple[str, int]], rounds: int = ROUNDS, rate: float = 2.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights after ``rounds`` passes over texts and their labels, 0 or 1."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)
    examples = []
    for some in batched(rows, TOGETHER):
        for (_, label), (places, shares) in zip(some, text_features(pa.array([text for text, _ in some], pa.string()))):
            distinct, back = np.unique(places, return_inverse=True)
            examples.append((np.append(distinct, _BIAS), np.append(np.bincount(back, shares, len(distinct)), 1.0).astype(np.float32), label))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= l1, 0, (np.sign(zs) * l1 - zs) / ((1 + np.sqrt(ns)) / rate + l2))

    for _ in range(rounds):
        for at, x, label in examples:
            w = weights(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    return weights(z, n).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, label: str = "quality", sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from about ``sample`` rows of ``labels`` for which ``learn_from`` holds.

    Without any labelled document all weights are zero, and every score is a half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())]
        if rows:
            yield pa.RecordBatch.from_pydict({"weights": pa.array([learn(rows).tobytes()], pa.binary())})

    found = labelled_texts(docs, labels, label, learn_from, sample).mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(PLACES, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability of label 1 for every whole text: ``doc_id`` and ``score``, one row per input row.

    Null texts and those without words have no features and get the score that
    the bias alone gives.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in text_slices(batches):
            scores = [_score(shared.value, *found) for found in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")

