"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its character 1- to 3-grams, hashed into a fixed
number of places, weighted by TF-IDF and scaled to length one.  Training groups
each language's vectors into clusters.  A text gets the language of the centroid
with the highest cosine.  It is rejected when it lies far beyond where that
language's training texts lie that are cut to as few different n-grams.  Texts on
other subjects than theirs lie further off too, so the limit leaves them room.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import text_slices
from wardflow.llm.samples import bounded_sample
from wardflow.session import checkpointed

PLACES = 4096
CLUSTERS = 4
# Labelled texts per language that the centroids are learned from.
SAMPLE_PER_LANGUAGE = 1_500
# Characters handled at once; longer texts are counted in steps.
STEP = 1 << 20
# Share of a language's texts that a cluster has at least.
LEAST_MEMBERS = 0.05
# Characters that training texts are cut to, to learn how near short texts come to their centroids.
CUTS = (4, 8, 16, 32, 64, 128)
# Texts are told apart by the power of two of their different n-grams, up to this one (some hundred characters).
# Beyond, the limit stays the same, so that long texts on other subjects than the training texts are kept.
TOP_SIZE = 6
# A text is rejected below this share of the cosine that 99 % of its language's training texts of its size reach.
# Plain sentences on subjects absent from training reach it; most in unrelated languages don't.
REJECT_BELOW = 0.45

UNKNOWN = "und"


@dataclass
class Centroids:
    """A fitted model: one row of ``vectors`` and of ``floors`` per centroid, these being a cosine for each size of text."""

    idf: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    languages: list[str]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def gram_counts(text: str) -> np.ndarray:
    """How often each place is hit by a 1-, 2- or 3-gram of the text's letters; other characters part words."""
    counts = np.zeros(PLACES, np.float32)
    for at in range(0, len(text), STEP):
        points = np.frombuffer(text[at : at + STEP + 2].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[points]
        if not letter.any():
            continue
        c = np.where(letter, points, 32).astype(np.uint32)
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one gap after each word
        c = np.concatenate(([32], c[keep], [32])).astype(np.uint32)
        two = c[:-1] * np.uint32(0x9E3779B1) ^ c[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) ^ c[2:] * np.uint32(0x27D4EB2F)
        one = c[c != 32] * np.uint32(0x165667B1)
        shift = np.uint32(32 - PLACES.bit_length() + 1)
        for grams in (one, two, three):
            counts += np.bincount(grams * np.uint32(0x9E3779B1) >> shift, minlength=PLACES)
    return counts


def _scaled(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of length one; clusters of a few outliers are left out."""
    # Start from texts spread evenly between the least and the most typical one.
    order = np.argsort(vectors @ vectors.mean(axis=0))
    count = min(clusters, len(vectors))
    centroids = vectors[order[(2 * np.arange(count) + 1) * len(order) // (2 * count)]]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(count)])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centroids)
    members = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=count)
    return centroids[members >= LEAST_MEMBERS * len(vectors)].astype(np.float32)


def _sizes(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int).clip(max=TOP_SIZE)


def _floors(texts: list[str], idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each size of text the cosine that nearly all of these texts reach, whole or cut."""
    sizes, cosines = [], []
    for cut in (*CUTS, None):
        counts = np.stack([gram_counts(t[:cut]) for t in texts])
        counts = counts[counts.any(axis=1)]
        sizes.append(_sizes(counts))
        cosines.append((_scaled(counts, idf) @ centroids.T).max(axis=1))
    size, cosine = np.concatenate(sizes), np.concatenate(cosines)
    floors = np.zeros(TOP_SIZE + 1, np.float32)
    for k in range(len(floors)):
        floors[k] = np.quantile(cosine[size == k], 0.01) if (size == k).any() else floors[max(k - 1, 0)]
    return floors


def fit(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, clusters: int = CLUSTERS) -> Centroids:
    """Centroids of every language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    They are learned from about ``sample`` texts of each language, which one
    task holds.  Rows without a language and texts without letters are left out.
    """
    known = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    chosen = checkpointed(bounded_sample(known, sample, "lang").select("lang", "text"))

    def counts_of(table: pa.Table) -> np.ndarray:
        found = np.stack([gram_counts(t) for t in table.column("text").to_pylist()])
        return found[found.any(axis=1)]

    def frequencies(table: pa.Table) -> pa.Table:
        counts = counts_of(table)
        row = {"texts": [len(counts)], "with_gram": [(counts > 0).sum(axis=0).tolist()]}
        return pa.table(row, schema=pa.schema({"texts": pa.int64(), "with_gram": pa.list_(pa.int64())}))

    by_language = chosen.groupBy("lang")
    rows = by_language.applyInArrow(frequencies, "texts long, with_gram array<long>").collect()
    texts = sum(r.texts for r in rows)
    seen = np.sum([r.with_gram for r in rows], axis=0) if rows else np.zeros(PLACES)
    idf = np.log((1 + texts) / (1 + seen)).astype(np.float32) + 1

    def clustered(table: pa.Table) -> pa.Table:
        counts = counts_of(table)
        vectors = _cluster(_scaled(counts, idf), clusters) if len(counts) else np.zeros((0, PLACES), np.float32)
        floors = _floors(table.column("text").to_pylist(), idf, vectors) if len(vectors) else []
        row = {"lang": [table.column("lang")[0].as_py()] * len(vectors), "floors": [floors] * len(vectors), "vector": list(vectors)}
        numbers = pa.list_(pa.float32())
        return pa.table(row, schema=pa.schema({"lang": pa.string(), "floors": numbers, "vector": numbers}))

    found = sorted(by_language.applyInArrow(clustered, "lang string, floors array<float>, vector array<float>").collect())
    return Centroids(
        idf,
        np.array([r.vector for r in found], np.float32).reshape(-1, PLACES),
        np.array([r.floors for r in found], np.float32).reshape(-1, TOP_SIZE + 1),
        [r.lang for r in found],
    )


def nearest(texts: list[str], model: Centroids) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine and rejection of each text; see ``identify``."""
    languages, scores, rejected = [], [np.zeros(0)], [np.zeros(0, bool)]
    for at in range(0, len(texts), 512):
        counts = np.stack([gram_counts(t) for t in texts[at : at + 512]])
        usable = counts.any(axis=1) & bool(model.languages)
        cosines = np.where(usable[:, None], _scaled(counts, model.idf) @ model.vectors.T, 0) if usable.any() else np.zeros((len(counts), 1))
        best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(float)
        languages += [model.languages[k] if u else UNKNOWN for k, u in zip(best, usable)]
        scores.append(score)
        far = score < REJECT_BELOW * model.floors[best, _sizes(counts)] if usable.any() else ~usable
        rejected.append(~usable | far)
    return languages, np.concatenate(scores), np.concatenate(rejected)


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """Language of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (cosine
    to the nearest centroid, 0 to 1) and ``rejected``.  A null text and one
    without a letter have the language ``und``, the score 0 and are rejected; so
    is everything when the model knows no language.  A text that is too far from
    every centroid is rejected too, but keeps its nearest language.  Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            languages, scores, rejected = nearest(texts, shared.value)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(languages, pa.string()),
                "score": pa.array(scores), "rejected": pa.array(rejected),
            })

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_known(docs: DataFrame, model: Centroids) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            rejected = nearest(texts, shared.value)[2]
            yield batch.filter(pa.array(~rejected))

    return docs.mapInArrow(run, docs.schema)
