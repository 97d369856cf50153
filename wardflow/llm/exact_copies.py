"""Groups of identical texts, found by merging runs of digests in a tree.

Rows are dealt over many runs.  Each run keeps, for every digest in it, the
document that stays and how many there are.  Rounds then merge ``FAN_IN`` runs
at a time until one is left, and the answers go back down the same tree.  Only
digests and ids are shuffled, and a text with billions of copies never has more
than one row per run, or ``FAN_IN`` rows per merge, in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs merged into one in a round.
FAN_IN = 16


def _rounds(docs: DataFrame) -> int:
    """Rounds after which as many runs as there are shuffle partitions have become one."""
    partitions, rounds = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2
    while FAN_IN**rounds < partitions:
        rounds += 1
    return rounds


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` of the whole text in UTF-8 (null: empty), and ``text_bytes``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("text_bytes"))


def group_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Which document of each group of identical texts stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the ``largest`` or
    ``smallest`` doc_id of its group), ``group_size`` (rows), ``kept`` and
    ``text_sha256``.  Texts are equal when they have the same SHA-256 digest and
    the same length; null counts as empty.  Rows that repeat a ``doc_id`` with
    its text share the answer.  A row without an id stays only where its whole
    group has none.  Other columns are ignored.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    rounds = _rounds(docs)
    text = ["text_sha256", "text_bytes"]
    rows = digests(docs).withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(FAN_IN**rounds)))
    levels = [rows.groupBy("run", *text).agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))]
    for _ in range(rounds):
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / FAN_IN))
        levels.append(merged.groupBy("run", *text).agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    found = levels.pop()
    for level in [*reversed(levels[1:]), levels[0]]:
        below = level.select("run", *text, F.floor(F.col("run") / FAN_IN).alias("up"))
        found = below.join(found.withColumnRenamed("run", "up"), ["up", *text]).drop("up")
    return rows.join(found, ["run", *text]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def keep_one(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row of ``docs`` for each distinct text, with all columns: the one that ``group_copies`` keeps.

    Of rows that repeat both doc_id and text, any one stays.
    """
    digest = "text_sha256"
    while digest in docs.columns:
        digest += "_"
    kept = group_copies(docs, keep).where("kept").select("doc_id", "text_sha256").distinct()
    marked = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    same = marked["doc_id"].eqNullSafe(kept["doc_id"]) & (marked[digest] == kept["text_sha256"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
