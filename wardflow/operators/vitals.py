"""Charted vital signs of a cohort as hourly series, and what a classifier reads from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.time import duration, interval_hours
from wardflow.operators.events import VITAL_SIGN_ITEMS

# Length of a series.
FIRST_HOURS = 24

# Listed items by what they measure; two charting systems have their own codes for heart and respiratory rate.
MEASURES = {
    "heart_rate": (211, 220045),
    "respiratory_rate": (618, 220210),
    "temperature_fahrenheit": (3494,),
    "temperature_celsius": (223762,),
    "heart_rate_alarm_high": (220046,),
    "heart_rate_alarm_low": (220047,),
    "systolic_left": (224167,),
    "systolic_right": (227243,),
    "diastolic_left": (224643,),
    "diastolic_right": (227242,),
    "oxygen_saturation": (228232,),
}

# Squared hours added below a trend, so that two readings close together don't make a steep one.
TREND_DAMPING = 20.0


def in_first_hours(cohort: DataFrame, events: DataFrame, hours: int = FIRST_HOURS) -> DataFrame:
    """Events (``row_id``, ``hadm_id``, ``charttime``, ...) of the first ``hours`` of ``cohort``'s admissions, each once.

    Adds ``admittime`` and ``deathtime``.  An admission asks for the calendar days
    that its first hours touch, so events are matched by admission and day: those
    of other days never meet it, and a long stay is spread over tasks.
    """
    until = F.col("admittime") + F.make_dt_interval(hours=F.lit(hours))
    days = cohort.select("hadm_id", "admittime", "deathtime", F.explode(F.sequence(F.to_date("admittime"), F.to_date(until))).alias("day"))
    inside = (F.col("charttime") >= F.col("admittime")) & (F.col("charttime") < until)
    return events.withColumn("day", F.to_date("charttime")).join(days, ["hadm_id", "day"]).where(inside).dropDuplicates(["row_id"])


def first_readings(
    cohort: DataFrame, chart_events: DataFrame, items: tuple[int, ...] = VITAL_SIGN_ITEMS, hours: int = FIRST_HOURS
) -> DataFrame:
    """Numeric readings of the listed items in the first hours, those marked in error left out."""
    usable = F.col("itemid").isin(list(items)) & F.col("valuenum").isNotNull() & (F.coalesce("error", F.lit(0)) == 0)
    charted = chart_events.where(usable).select(
        "row_id", "hadm_id", "itemid", F.col("charttime").cast("timestamp_ntz").alias("charttime"), "valuenum"
    )
    return in_first_hours(cohort, charted, hours)


def hourly_vitals(
    cohort: DataFrame, chart_events: DataFrame, items: tuple[int, ...] = VITAL_SIGN_ITEMS, hours: int = FIRST_HOURS
) -> DataFrame:
    """One row per admission of ``cohort``, item and hour since admission, also where nothing was charted.

    ``readings`` counts the numeric readings charted in that hour, ``value`` is
    their mean (null if there are none), and ``died`` tells whether the admission
    has a death time.  Readings marked in error, and those outside the first
    ``hours``, are left out; one delivered twice counts once.

    Only charted hours are grouped, into one short list per admission.  The other
    hours are added to that list as it is unfolded, so the full grid is never
    shuffled or held by a task.
    """
    died = F.col("deathtime").isNotNull().cast("int").alias("died")
    item_ids = F.array(*[F.lit(i).cast("long") for i in items])
    charted = first_readings(cohort, chart_events, items, hours).select(
        "hadm_id", "itemid", F.floor(interval_hours(duration("admittime", "charttime"))).alias("t"), died, "valuenum"
    ).groupBy("hadm_id", "itemid", "t").agg(
        F.count("valuenum").alias("readings"), F.avg("valuenum").alias("value"), F.max("died").alias("died")
    )
    # A slot is an item and hour as one number, counted through the hours of one item after the other.
    slot = (F.array_position(item_ids, F.col("itemid")) - 1) * hours + F.col("t")
    filled = charted.select("hadm_id", "died", F.struct(slot.alias("slot"), "readings", "value").alias("hour"))
    admissions = filled.unionByName(cohort.select("hadm_id", died), allowMissingColumns=True).groupBy("hadm_id").agg(
        F.max("died").alias("died"), F.collect_list("hour").alias("filled")
    )
    every_slot = F.sequence(F.lit(0).cast("long"), F.lit(len(items) * hours - 1).cast("long"))
    empty = F.transform(
        F.array_except(every_slot, F.col("filled.slot")),
        lambda s: F.struct(s.alias("slot"), F.lit(0).cast("long").alias("readings"), F.lit(None).cast("double").alias("value")),
    )
    return admissions.select("hadm_id", "died", F.inline(F.concat("filled", empty))).select(
        "hadm_id", F.get(item_ids, F.floor(F.col("slot") / hours).cast("int")).alias("itemid"),
        (F.col("slot") % hours).cast("int").alias("t"), "readings", "value", "died",
    )


def _trend(value: Column, t: Column) -> Column:
    """Least-squares change per hour over the hours with a value, damped where they lie close together."""
    return F.regr_sxy(value, t) / (F.regr_sxx(value, t) + TREND_DAMPING)


def series_summary(series: DataFrame, measures: dict[str, tuple[int, ...]] = MEASURES) -> tuple[DataFrame, list[str]]:
    """One row per admission of hourly ``series``, and the names of its feature columns.

    Each measure gives the mean of its hourly values, their trend, the highest
    and lowest, and the number of hours that have one.  What an admission lacks is null.
    """
    features = {}
    for name, items in measures.items():
        value = F.when(F.col("itemid").isin(list(items)), F.col("value"))
        features |= {
            f"{name}_mean": F.avg(value), f"{name}_trend": _trend(value, F.col("t")),
            f"{name}_high": F.max(value), f"{name}_low": F.min(value), f"{name}_hours": F.count(value).cast("double"),
        }
    columns = [column.alias(name) for name, column in features.items()]
    return series.groupBy("hadm_id").agg(F.max("died").alias("died"), *columns), list(features)
