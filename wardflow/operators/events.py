"""Event tables: prescriptions, lab events and chart events, cleaned for joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import has_key, lenient_digits_long, stringify_key, strict_long

# Vital-sign chart items kept for the cohort record (heart rate, blood
# pressure, respiratory rate, temperature and oxygen saturation codes).
VITAL_SIGN_ITEMS = (211, 3494, 220045, 220046, 220047, 227243, 224167, 227242, 224643, 618, 220210, 223762, 228232)


def prescriptions_with_codes(prescriptions: DataFrame) -> DataFrame:
    """Prescriptions counted once per ``row_id`` with the drug code (``gsn``)
    as a 64-bit integer; text that is not only digits becomes null and its row stays."""
    return prescriptions.dropDuplicates(["row_id"]).withColumn("gsn", lenient_digits_long("gsn"))


def labs_with_admission(lab_events: DataFrame) -> DataFrame:
    """Lab events that carry an admission id (neither null nor the ``nan``
    sentinel), the id kept as text."""
    return lab_events.filter(has_key("hadm_id"))


def labs_with_admission_key(lab_events: DataFrame) -> DataFrame:
    """As :func:`labs_with_admission`, with ``hadm_id`` strictly cast to a
    64-bit integer; the sentinel never reaches the cast."""
    return labs_with_admission(lab_events).withColumn("hadm_id", strict_long("hadm_id", "hadm_id"))


def labs_key_as_text(lab_events: DataFrame) -> DataFrame:
    """Lab events with ``hadm_id`` as text and a missing one as ``nan``."""
    return lab_events.withColumn("hadm_id", stringify_key("hadm_id"))


def chart_items(chart_events: DataFrame, items: tuple[int, ...] = VITAL_SIGN_ITEMS) -> DataFrame:
    """Chart events of the listed items, counted once per ``row_id``.

    The item filter runs first so it reaches the Parquet scan and the
    de-duplication only shuffles the kept rows.
    """
    return chart_events.filter(F.col("itemid").isin(list(items))).dropDuplicates(["row_id"])


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact number of distinct values per column, null counting as one value.

    ``count(DISTINCT c)`` skips null, so one is added when a null occurs.
    Spark plans the several distinct counts with one Expand and two-level
    aggregation.
    """
    aggs = []
    for c in columns:
        aggs.append(
            (F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull()).cast("long"), F.lit(0))).alias(c)
        )
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, distinct_values)")
