"""Labelled series panels: segmentation, statistics, z-scores, padding and nesting.

The canonical form is the long panel ``(series_id, channel, t, value)``.
Statistics are grouped aggregations joined back by key (never a window over
a whole series), so one very long series is reduced by partial aggregation
instead of being buffered in one task.  Nested arrays are built only for
model-sized series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.arrays import pad_with_mean
from wardflow.operators.ranking import running_total

# Channels of the vital-sign panel, in matrix column order.
VITAL_CHANNELS = ("heart_rate", "respiration_rate", "spo2", "blood_pressure", "rr_interval")


def segment_rows(
    rows: DataFrame,
    series: DataFrame,
    channels: tuple[str, ...] = VITAL_CHANNELS,
    row_order: str = "row_pos",
    series_key: str = "series_id",
    length_col: str = "n_steps",
) -> DataFrame:
    """Cut one flat ordered run of rows into series, given series lengths.

    Taking series in ``series_key`` order, each owns the next ``length_col``
    rows in ``row_order`` order.  Both orders become exact 0-based positions
    through two-level prefix sums; each series is expanded into its positions
    and equi-joined to the rows, so no range join and no single-task window is
    needed.  Returns the wide form ``(series_id, t, <channels>)``.  Fails when
    the lengths do not add up to the number of rows.
    """
    totals = series.agg(F.coalesce(F.sum(length_col), F.lit(0)).alias("steps")).first()
    n_rows = rows.count()
    if int(totals["steps"]) != n_rows:
        raise ValueError(f"series lengths add up to {totals['steps']} but there are {n_rows} rows")
    starts = running_total(series.select(series_key, length_col), series_key, length_col)
    steps = starts.select(
        series_key,
        F.posexplode(
            F.when(F.col(length_col) > 0, F.sequence(F.lit(0), F.col(length_col) - 1)).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("t", "_offset"),
        F.col("_rank").alias("_start"),
    ).select(series_key, F.col("t").cast("int").alias("t"), (F.col("_start") + F.col("t")).alias("_pos"))
    positioned = running_total(rows.select(row_order, *channels), row_order).select(
        F.col("_rank").alias("_pos"), *channels
    )
    return steps.join(positioned, "_pos").drop("_pos")


def to_long(wide: DataFrame, channels: tuple[str, ...] = VITAL_CHANNELS, key: str = "series_id") -> DataFrame:
    """Wide ``(series_id, t, <channels>)`` to the long panel ``(series_id, channel, t, value)``."""
    return wide.unpivot([key, "t"], list(channels), "channel", "value").select(key, "channel", "t", "value")


def channel_stats(panel: DataFrame, key: str = "series_id") -> DataFrame:
    """Steps, non-null count, mean and population deviation per series and channel."""
    return panel.groupBy(key, "channel").agg(
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_pop"),
    )


def zscore(panel: DataFrame, key: str = "series_id") -> DataFrame:
    """Standardize each channel of each series by its own mean and population
    deviation over non-null values.  A null value, or a channel whose values
    are all equal or all null, gives null z."""
    stats = panel.groupBy(key, "channel").agg(
        F.avg("value").alias("_mean"),
        F.stddev_pop("value").alias("_std"),
        (F.min("value") == F.max("value")).alias("_flat"),
    )
    z = F.when(~F.col("_flat"), (F.col("value") - F.col("_mean")) / F.col("_std"))
    return panel.join(stats, [key, "channel"]).select(key, "channel", "t", z.alias("z"))


def nest_series(
    panel: DataFrame, value_col: str, channels: tuple[str, ...], key: str = "series_id"
) -> DataFrame:
    """One row per series, one array per channel ordered by ``t``."""
    aggs = []
    for c in channels:
        pairs = F.sort_array(F.collect_list(F.when(F.col("channel") == F.lit(c), F.struct("t", value_col))))
        aggs.append(F.transform(pairs, lambda p: p[value_col]).alias(c))
    return panel.groupBy(key).agg(*aggs)


def pad_channels(nested: DataFrame, channels: tuple[str, ...], target: int | Column) -> DataFrame:
    """Right-pad every channel array to ``target`` with its own mean."""
    return nested.withColumns({c: pad_with_mean(c, target, c) for c in channels})


def stack_steps(wide: DataFrame, channels: tuple[str, ...] = VITAL_CHANNELS, key: str = "series_id") -> DataFrame:
    """One time-major matrix per series: ``steps[t]`` holds the channel values at ``t``."""
    rows = F.sort_array(F.collect_list(F.struct(F.col("t"), F.array(*[F.col(c) for c in channels]).alias("v"))))
    return wide.groupBy(key).agg(F.transform(rows, lambda r: r["v"]).alias("steps"))


def series_length(col: str = "channels") -> Column:
    """Length of a series stored as an array of equally long channel arrays."""
    return F.size(F.col(col)[0])


def pad_nested_channels(df: DataFrame, target: Column | int, col: str = "channels") -> DataFrame:
    """Pad each channel of an array-of-arrays column to ``target`` with its own mean."""
    target = F.lit(target) if isinstance(target, int) else target
    return df.withColumn(col, F.transform(F.col(col), lambda ch: pad_with_mean(ch, target, "channel")))


def long_from_nested(df: DataFrame, key: str = "series_id", col: str = "channels", keep: tuple[str, ...] = ()) -> DataFrame:
    """Array-of-arrays channels to ``(key, *keep, channel, t, value)`` rows."""
    channel = df.select(key, *keep, F.posexplode(col).alias("channel", "_values"))
    return channel.select(
        key, *keep, F.col("channel").cast("int").alias("channel"), F.posexplode("_values").alias("t", "value")
    ).withColumn("t", F.col("t").cast("int"))
