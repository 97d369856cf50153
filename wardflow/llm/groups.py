"""Work on groups of rows that may be larger than one task should hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import checkpointed, new_output_path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` after a round trip through a new Parquet table in the session's shared folder.

    What is read from it is neither worked out again nor lost with an executor.
    The table stays there, since the result may be read at any time.
    """
    path = new_output_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_block_pairs(rows: DataFrame, key: str, by: Column, limit: int, weight: Column | None = None) -> DataFrame:
    """Rows with a ``part``, so that any two with the same ``key`` meet in some part of bounded size.

    A group whose weight (rows, unless given) exceeds ``limit`` is dealt by a
    hash of ``by`` over blocks of about that weight, and each pair of blocks is
    a part.  Smaller groups are one part.  Groups of a single row are left out.
    """
    weighed = rows.withColumn("weight", F.lit(1) if weight is None else weight)
    sizes = weighed.groupBy(key).agg(F.count("*").alias("rows"), F.sum("weight").alias("total")).where("rows > 1")
    blocks = sizes.select(key, F.ceil(F.col("total") / limit).cast("int").alias("blocks"))
    dealt = weighed.drop("weight").join(blocks, key).withColumn("block", F.pmod(F.xxhash64(by), "blocks").cast("int"))
    # The pair (i, j) with i <= j; a group of one block has the pair (0, 0) alone.
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.transform(others, lambda o: F.least(o, "block") * F.lit(1 << 31) + F.greatest(o, "block"))
    return dealt.withColumn("part", F.explode(pairs)).drop("block", "blocks")


def brought_together(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` next to one another in one partition, as ``grouped`` needs them."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows that are sorted by ``keys``: tables, each with the places where its groups start and end."""
    waiting: list[pa.RecordBatch] = []

    def cuts(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(table.num_rows - 1, 0), bool)
        for k in keys:
            column = table.column(k).combine_chunks()
            changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.flatnonzero(changed) + 1

    for batch in batches:
        if not batch.num_rows:
            continue
        edge = cuts(pa.Table.from_batches([batch]))
        if waiting:
            last = waiting[-1].slice(waiting[-1].num_rows - 1)
            if len(cuts(pa.Table.from_batches([last, batch.slice(0, 1)]))):
                edge = np.append(0, edge)
        if not len(edge):
            waiting.append(batch)
            continue
        # All groups before the last one that starts in this batch are complete.
        done = pa.Table.from_batches([*waiting, batch.slice(0, int(edge[-1]))])
        if done.num_rows:
            yield done, np.concatenate(([0], cuts(done), [done.num_rows]))
        waiting = [batch.slice(int(edge[-1]))]
    if waiting:
        done = pa.Table.from_batches(waiting)
        yield done, np.concatenate(([0], cuts(done), [done.num_rows]))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a`` - ``b``: each node that has a link, with the smallest node it can reach.

    In each round every node first hands its larger neighbours to its smallest
    one, then its smaller neighbours.  Rounds end when nothing changes, after a
    number that grows with the logarithm of the nodes.  Each round is written to
    the session's checkpoint folder.
    """
    tops = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now, before = _written(links.where("a != b").select(*tops).distinct()), None
    while now[1] != before:
        before = now[1]
        both = now[0].unionByName(now[0].select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("to"))
        handed = larger.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        now = _written(handed.unionByName(least.select("a", F.col("to").alias("b"))).distinct())
    stars = now[0]
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links in the checkpoint folder, and figures that tell them from other links."""
    kept = checkpointed(links)
    return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
