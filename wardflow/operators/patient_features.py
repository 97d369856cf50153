"""One model-ready row per admission, from what was known within its first day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.time import duration, interval_hours, parse_time
from wardflow.operators.events import labs_with_admission_key
from wardflow.operators.profile import DAYS_PER_YEAR
from wardflow.operators.vitals import FIRST_HOURS, first_readings, in_first_hours

NO_VALUES = "array<struct<itemid:bigint,low:double,high:double,last:double>>"


def _per_item(readings: DataFrame, name: str) -> DataFrame:
    """Lowest, highest and last value of every item an admission has, as one list per admission.

    Values are reduced to one row per admission and item first, so a list is no longer than the item dictionary.
    """
    items = readings.groupBy("hadm_id", "itemid").agg(
        F.min("valuenum").alias("low"), F.max("valuenum").alias("high"),
        F.max_by("valuenum", F.struct("charttime", "row_id")).alias("last"),
    )
    return items.groupBy("hadm_id").agg(F.array_sort(F.collect_list(F.struct("itemid", "low", "high", "last"))).alias(name))


def feature_table(
    cohort: DataFrame, patients: DataFrame, prescriptions: DataFrame, lab_events: DataFrame, chart_events: DataFrame,
    hours: int = FIRST_HOURS,
) -> DataFrame:
    """``died``, ``age``, ``gender``, ``vitals``, ``labs`` and ``drugs`` of every admission in ``cohort``.

    ``vitals`` and ``labs`` have the lowest, highest and last value of each item
    charted in the first ``hours``; ``drugs`` are the distinct ones started before
    those are over.  Events sent twice count once.  Without events a list is
    empty, and without a patient row age and gender are null.
    """
    people = patients.select("subject_id", "gender", parse_time("dob").alias("dob")).dropDuplicates(["subject_id"])
    labs = labs_with_admission_key(lab_events).where("valuenum is not null").select(
        "row_id", "hadm_id", "itemid", parse_time("charttime").alias("charttime"), "valuenum"
    )
    until = F.col("admittime") + F.make_dt_interval(hours=F.lit(hours))
    started = prescriptions.select("hadm_id", "drug", parse_time("startdate").alias("startdate")).join(
        cohort.select("hadm_id", "admittime"), "hadm_id"
    ).where(F.col("startdate") < until)
    drugs = started.groupBy("hadm_id").agg(F.sort_array(F.collect_set("drug")).alias("drugs"))
    rows = cohort.select("hadm_id", "subject_id", "admittime", "deathtime").join(people, "subject_id", "left")
    for part in (
        _per_item(first_readings(cohort, chart_events, hours=hours), "vitals"), _per_item(in_first_hours(cohort, labs, hours), "labs"), drugs,
    ):
        rows = rows.join(part, "hadm_id", "left")
    return rows.select(
        "hadm_id", F.col("deathtime").isNotNull().cast("int").alias("died"),
        (interval_hours(duration("dob", "admittime")) / 24 / DAYS_PER_YEAR).alias("age"), "gender",
        *[F.coalesce(c, F.array().cast(NO_VALUES)).alias(c) for c in ("vitals", "labs")],
        F.coalesce("drugs", F.array().cast("array<string>")).alias("drugs"),
    )
