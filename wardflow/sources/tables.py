"""Named Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
