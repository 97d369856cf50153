"""An incrementally maintained waveform header catalog.

New archive files are read as a stream; headers are parsed with the same
expressions as the batch catalog.  A file delivered again with identical
content is dropped by streaming de-duplication on (path, content digest); one
with changed content adds a newer version, which :func:`current_headers` returns;
data files are skipped; unreadable headers go to a rejects sink with their
path instead of failing the stream.  File sinks and the checkpoint make each
file land once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.waveforms import parse_headers

CATALOG_COLUMNS = ("path", "record_name", "n_seg", "n_sig", "fs", "sig_len")


def catalog_stream(files: DataFrame, catalog: str, rejects: str, checkpoint: str) -> list:
    """Start the catalog and rejects queries over a stream of archive files."""
    heads = (
        files.filter(F.col("path").endswith(".hea"))
        .withColumn("_digest", F.sha2(F.col("content"), 256))
        .dropDuplicates(["path", "_digest"])
    )
    parsed = parse_headers(heads)
    good = parsed.filter("readable").select(*CATALOG_COLUMNS, F.current_timestamp().alias("seen"))
    bad = parsed.filter(~F.col("readable")).select("path")
    q1 = (
        good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/catalog")
        .trigger(availableNow=True).start(catalog)
    )
    q2 = (
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(availableNow=True).start(rejects)
    )
    return [q1, q2]


def current_headers(spark: SparkSession, catalog: str) -> DataFrame:
    """The newest readable version of every header in the catalog, one row per path."""
    rest = [c for c in CATALOG_COLUMNS if c != "path"]
    newest = spark.read.parquet(catalog).groupBy("path").agg(F.max(F.struct("seen", *rest)).alias("header"))
    return newest.select("path", *(f"header.{c}" for c in rest))
