"""Token ids as Parquet files that allow selective reads.

Documents lie in the files in ascending ``doc_id`` order.  Tokens are a list
column with dictionary encoding (16 bits a token or less); the integers beside
them are delta encoded.  Row groups and pages are small and indexed, so a reader
that wants a range of ids, or only lengths, skips the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.batches import text_slices
from wardflow.llm.vocabulary import word_tokenizer

# Bytes of a row group, bytes and rows of a page, and encodings by column.
LAYOUT = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 1_000,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "compression": "zstd",
}


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of every whole text, then ``end_id``, under ``path``.

    The files hold ``doc_id``, ``part`` (parts follow one another in ``doc_id``
    order), ``part_start`` (tokens before the document in its part),
    ``n_tokens`` and ``tokens``.  A null or empty text has the end id alone.
    Repeated rows are written each time, null ids come first, and other columns
    are ignored.  ``tokenizer_path`` names a saved tokenizer on the driver that
    drops white space.
    """
    saved = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(saved.value)
        part, written = TaskContext.get().partitionId(), 0
        for batch, texts in text_slices(batches):
            ids = [i + end for i in tokenizer.encode(texts)]
            sizes = np.array([len(i) // 4 for i in ids])
            stops = np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "part": pa.array(np.full(len(ids), part, np.int32)),
                "part_start": pa.array(written + stops - sizes),
                "n_tokens": pa.array(sizes),
                "tokens": pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], stops)).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")),
                ),
            })
            written += int(stops[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"doc_id {kind}, part int, part_start long, n_tokens long, tokens array<int>"
    ordered.mapInArrow(run, schema).write.options(**LAYOUT).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``tokens``.

    Columns and ranges of ``doc_id`` that a query does not ask for are not read.
    """
    files = spark.read.parquet(path)
    # One row per written part, so the running total is over a short table that every task can hold.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``read``'s rows with ``ids_crc32``, the CRC-32 of the tokens as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            raw, at = memoryview(np.ascontiguousarray(ids, "<i4")).cast("B"), 4 * (offsets - offsets[0])
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("doc_id", "start", "n_tokens")},
                "ids_crc32": pa.array(sums, pa.int64()),
            })

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
