"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 40


def bounded_sample(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """About ``size`` of the rows, or all when there are fewer, chosen by a hash of ``doc_id``.

    With columns in ``by``, about ``size`` rows for each of their combinations.
    Each call counts the rows first.  The same rows are chosen every time.
    """
    hashed = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_HASH_RANGE))
    if not by:
        return rows.where(hashed < F.lit(size * float(_HASH_RANGE) / max(rows.count(), 1)))
    # One row for each combination of labels.
    shares = rows.groupBy(*by).agg((F.lit(size * float(_HASH_RANGE)) / F.count("*")).alias("up_to"))
    return rows.join(F.broadcast(shares), list(by)).where(hashed < F.col("up_to")).drop("up_to")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, size: int) -> DataFrame:
    """``text`` and integer ``label`` of about ``size`` labelled documents, in one partition and a fixed order.

    Rows without a label or a ``doc_id`` are left out; of a document's labels the
    highest counts, and of texts that share a ``doc_id`` the first in order.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn_from)
    chosen = bounded_sample(usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")), size)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    once = texts.groupBy("doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"), F.max("label").alias("label"))
    return once.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").select("text", "label")
