"""Exact global ranks and running totals without a single-partition window.

A window ordered over a whole table runs in one task.  These helpers use a
two-level prefix sum instead: rows are cut into buckets that are ordered with
respect to the ranking key, each bucket is ranked on its own (one window
partition per bucket), and running totals over the bucket sizes, again in two
levels, give every bucket its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the seeded hash used as its bucket: 16**4 = 65,536 buckets.
_HASH_BUCKET_DIGITS = 4
# Consecutive values that share a bucket when ranking by a column of unique integers.
IDS_PER_BUCKET = 1 << 20
# Buckets whose numbers agree above this many bits have their sizes totalled together.
_ZONE_BITS = 16


def seeded_hash(seed: int | str, keys: list[str]) -> Column:
    """Hex MD5 of ``"<seed>:<key>[:<key>...]"``: a seed-dependent order that
    depends only on the key values, never on partitioning or input order."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def _ranked_within_buckets(
    df: DataFrame, groups: list[str], bucket: Column, order: list[Column], weight: Column | None
) -> DataFrame:
    """Add ``_rank`` (0-based, exclusive running total of ``weight`` or of 1)
    in ``order`` within each group, from per-bucket ranks plus bucket offsets."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    tagged = df.withColumns({"_bucket": bucket, "_w": w})
    sizes = tagged.groupBy(*groups, "_bucket").agg(F.sum("_w").alias("_size"))
    sizes = sizes.withColumn("_zone", F.shiftright(F.col("_bucket").cast("long"), _ZONE_BITS))
    before = (Window.unboundedPreceding, -1)
    zones = sizes.groupBy(*groups, "_zone").agg(F.sum("_size").alias("_zone_size"))
    by_zone = Window.partitionBy(*groups).orderBy("_zone").rowsBetween(*before)
    zones = zones.select(
        *groups,
        "_zone",
        F.coalesce(F.sum("_zone_size").over(by_zone), F.lit(0)).alias("_zone_offset"),
        F.sum("_zone_size").over(Window.partitionBy(*groups)).alias("_group_total"),
    )
    by_bucket = Window.partitionBy(*groups, "_zone").orderBy("_bucket").rowsBetween(*before)
    in_zone = sizes.withColumn("_in_zone", F.coalesce(F.sum("_size").over(by_bucket), F.lit(0)))
    offsets = in_zone.join(zones, [*groups, "_zone"]).select(
        *groups, "_bucket", (F.col("_zone_offset") + F.col("_in_zone")).alias("_offset"), "_group_total"
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = tagged.withColumn(
        "_in_bucket",
        F.coalesce(F.sum("_w").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return (
        ranked.join(offsets, [*groups, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.col("_in_bucket"))
        .drop("_bucket", "_w", "_offset", "_in_bucket")
    )


def hash_rank(df: DataFrame, keys: list[str], seed: int | str, groups: list[str] | None = None) -> DataFrame:
    """Add ``_rank`` (0 .. n-1 within each group) in seeded-hash order of
    ``keys`` and ``_group_total`` (rows in the group).

    Keys must be non-null and unique within a group.  Buckets are the leading
    hex digits of the hash, so they are balanced however skewed the keys or
    groups are.
    """
    groups = list(groups or [])
    h = seeded_hash(seed, keys)
    withhash = df.withColumn("_hash", h)
    bucket = F.conv(F.substring("_hash", 1, _HASH_BUCKET_DIGITS), 16, 10).cast("int")
    ranked = _ranked_within_buckets(withhash, groups, bucket, [F.col("_hash"), *[F.col(k) for k in keys]], None)
    return ranked.drop("_hash")


def running_total(df: DataFrame, order_col: str, weight_col: str | None = None, width: int = IDS_PER_BUCKET) -> DataFrame:
    """Add ``_rank``: the sum of ``weight_col`` (or the number of rows) over all
    rows that come before this one in ``order_col`` order; and ``_group_total``.

    ``order_col`` holds unique integers, so a bucket of ``width`` consecutive
    values never has more rows than that, however the values are spread.
    """
    weight = None if weight_col is None else F.col(weight_col)
    bucket = F.floor((F.col(order_col) - F.pmod(F.col(order_col), F.lit(width))) / F.lit(width))
    return _ranked_within_buckets(df, [], bucket, [F.col(order_col)], weight)


def rank_by_time(df: DataFrame, groups: list[str], time: str, *ties: str) -> DataFrame:
    """Add ``_rank`` (0 .. n-1 within each group) in order of ``time``, null first, and then ``ties``; and ``_group_total``.

    Each day of a group is ranked on its own, so a group with very many rows is spread over tasks.
    """
    day = F.coalesce(F.unix_date(F.to_date(time)), F.lit(-(1 << 31)))
    return _ranked_within_buckets(df, groups, day, [F.col(c) for c in (time, *ties)], None)
