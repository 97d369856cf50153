"""Admission cohorts: stays, first admissions, funnels, mortality and prevalence.

Admissions arrive with text times and may contain rows sent twice; every
operator here counts an admission once (rows equal in ``hadm_id`` are copies).
Distinct counts are planned by Spark as two-level aggregations (first on the
pair of keys, then on the group), so a patient or diagnosis holding a large
share of the rows is split across tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.time import duration, interval_hours, parse_time

DEFAULT_DIAGNOSIS = "CARDIAC ARREST"
DEFAULT_MIN_HOURS = 24.0

# Stage names of the mortality funnel, in funnel order.
STAGE_ALL = "all"
STAGE_FIRST = "first_admission"
STAGE_FIRST_MIN_STAY = "first_admission_24h"


def with_stay(admissions: DataFrame) -> DataFrame:
    """Parse admit and discharge text into zoneless timestamps and add the
    signed stay as an interval (``stay``) and in fractional hours (``stay_hours``)."""
    parsed = admissions.withColumns(
        {"admittime": parse_time("admittime"), "dischtime": parse_time("dischtime")}
    )
    stay = duration("admittime", "dischtime")
    return parsed.withColumns({"stay": stay, "stay_hours": interval_hours(stay)})


def distinct_admissions(admissions: DataFrame) -> DataFrame:
    """One row per ``hadm_id``; copies of a row collapse map-side first."""
    return admissions.dropDuplicates(["hadm_id"])


def stay_hours(admissions: DataFrame) -> DataFrame:
    """Length of stay of every admission as an interval and as hours."""
    return with_stay(distinct_admissions(admissions)).select(
        "hadm_id", "subject_id", "admittime", "dischtime", "stay", "stay_hours"
    )


def filter_min_stay(admissions: DataFrame, min_hours: float = DEFAULT_MIN_HOURS) -> DataFrame:
    """Admissions whose stay is at least ``min_hours`` (inclusive); null and
    negative stays drop out."""
    return (
        with_stay(distinct_admissions(admissions))
        .filter(F.col("stay_hours") >= F.lit(float(min_hours)))
        .select("hadm_id", "subject_id", "stay_hours")
    )


def filter_not_null(admissions: DataFrame, column: str = "deathtime") -> DataFrame:
    """Admissions with a recorded value in ``column`` (any non-null text)."""
    return (
        admissions.filter(F.col(column).isNotNull())
        .dropDuplicates(["hadm_id"])
        .select("hadm_id", "subject_id", column)
    )


def filter_diagnosis(admissions: DataFrame, diagnosis: str = DEFAULT_DIAGNOSIS) -> DataFrame:
    """Admissions whose diagnosis equals ``diagnosis`` byte for byte."""
    return (
        admissions.filter(F.col("diagnosis") == F.lit(diagnosis))
        .dropDuplicates(["hadm_id"])
        .select("hadm_id", "subject_id", "diagnosis")
    )


def _earliest(cols: list[str]) -> Column:
    # Structs compare field by field with nulls first, so the minimum is the
    # earliest admit time and, on ties, the smaller hadm_id.
    return F.min(F.struct(*[F.col(c) for c in cols]))


def first_admissions(admissions: DataFrame) -> DataFrame:
    """Each patient's earliest admission, whole, with its stay in hours.

    A grouped minimum over (admittime, hadm_id, ...) instead of a sorted
    window: partial aggregation keeps a patient with very many rows from being
    buffered in one task, and copies of a row collapse on their own.
    """
    stays = with_stay(admissions)
    rest = [c for c in stays.columns if c not in ("subject_id", "admittime", "hadm_id")]
    first = stays.groupBy("subject_id").agg(_earliest(["admittime", "hadm_id", *rest]).alias("first"))
    return first.select("subject_id", *[F.col(f"first.{c}").alias(c) for c in ["admittime", "hadm_id", *rest]])


def first_admissions_min_stay(admissions: DataFrame, min_hours: float = DEFAULT_MIN_HOURS) -> DataFrame:
    """The cohort: first admissions whose stay is at least ``min_hours``.  A
    patient whose first stay is short leaves even if a later stay is long."""
    return first_admissions(admissions).filter(F.col("stay_hours") >= F.lit(float(min_hours)))


def patient_outcomes(admissions: DataFrame, count: Column) -> DataFrame:
    """Per patient: ``admissions`` (as ``count`` counts them), ``died_any``, and the earliest admission as the struct ``first``."""
    stays = with_stay(admissions).select(
        "subject_id", "hadm_id", "admittime", "stay_hours",
        F.col("deathtime").isNotNull().alias("died"),
    )
    return stays.groupBy("subject_id").agg(
        count.alias("admissions"),
        F.max("died").alias("died_any"),
        _earliest(["admittime", "hadm_id", "stay_hours", "died"]).alias("first"),
    )


def mortality_funnel(admissions: DataFrame, min_hours: float = DEFAULT_MIN_HOURS) -> DataFrame:
    """Admissions, patients, deceased patients and mortality at three stages.

    One pass: a per-patient aggregate (distinct admissions, any death, and the
    earliest admission as a struct) followed by one global aggregate.
    """
    return funnel_stages(patient_outcomes(admissions, F.count_distinct("hadm_id")), min_hours)


def funnel_stages(per_patient: DataFrame, min_hours: float = DEFAULT_MIN_HOURS) -> DataFrame:
    """The funnel's three rows from ``patient_outcomes``, unstacked from a single row of totals."""
    long_enough = F.col("first.stay_hours") >= F.lit(float(min_hours))
    totals = per_patient.agg(
        F.coalesce(F.sum("admissions"), F.lit(0)).alias("all_admissions"),
        F.count(F.lit(1)).alias("all_patients"),
        F.count_if(F.col("died_any")).alias("all_deceased"),
        F.count_if(F.col("first.died")).alias("first_deceased"),
        F.count_if(long_enough).alias("min_stay_patients"),
        F.count_if(long_enough & F.col("first.died")).alias("min_stay_deceased"),
    )
    rows = totals.selectExpr(
        "stack(3, "
        f"'{STAGE_ALL}', all_admissions, all_patients, all_deceased, "
        f"'{STAGE_FIRST}', all_patients, all_patients, first_deceased, "
        f"'{STAGE_FIRST_MIN_STAY}', min_stay_patients, min_stay_patients, min_stay_deceased"
        ") as (stage, admissions, patients, deceased)"
    )
    return rows.select(
        "stage",
        F.col("admissions").cast("long"),
        F.col("patients").cast("long"),
        F.col("deceased").cast("long"),
        percent(F.col("deceased"), F.col("patients")).alias("mortality_pct"),
    )


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def format_percent(pct: Column) -> Column:
    """A percentage as text with two decimals and a percent sign; null stays null."""
    return F.when(pct.isNotNull(), F.format_string("%.2f%%", pct))


def mortality_by_diagnosis(admissions: DataFrame) -> DataFrame:
    """Admissions, patients and mortality per diagnosis text exactly as written.

    A null diagnosis forms its own group; a patient may count in several groups.
    """
    died = F.col("deathtime").isNotNull()
    grouped = admissions.groupBy("diagnosis").agg(
        F.count_distinct("hadm_id").alias("admissions"),
        F.count_distinct("subject_id").alias("patients"),
        F.count_distinct(F.when(died, F.col("subject_id"))).alias("deceased"),
    )
    return grouped.select(
        "diagnosis", "admissions", "patients", "deceased",
        percent(F.col("deceased"), F.col("patients")).alias("mortality_pct"),
    )


def diagnosis_prevalence(admissions: DataFrame, diagnosis: str = DEFAULT_DIAGNOSIS) -> DataFrame:
    """Count and share of admissions and of patients with one exact diagnosis."""
    match = F.col("diagnosis") == F.lit(diagnosis)
    totals = admissions.agg(
        F.count_distinct(F.when(match, F.col("hadm_id"))).alias("matching_admissions"),
        F.count_distinct("hadm_id").alias("all_admissions"),
        F.count_distinct(F.when(match, F.col("subject_id"))).alias("matching_patients"),
        F.count_distinct("subject_id").alias("all_patients"),
    )
    return totals.select(
        "matching_admissions",
        percent(F.col("matching_admissions"), F.col("all_admissions")).alias("pct_admissions"),
        "matching_patients",
        percent(F.col("matching_patients"), F.col("all_patients")).alias("pct_patients"),
    )


def stay_hours_quantiles(
    admissions: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
    group: str = "admission_type",
) -> DataFrame:
    """Approximate quantiles of length of stay per group.

    ``percentile_approx`` keeps a bounded quantile sketch per group and task
    and merges the sketches, so neither a hot group nor the data size changes
    the memory a task needs; relative rank error is 1/accuracy.
    """
    stays = with_stay(distinct_admissions(admissions)).filter(F.col("stay_hours").isNotNull())
    q = stays.groupBy(group).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.percentile_approx("stay_hours", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select(group, "admissions", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def stay_durations(admissions: DataFrame) -> DataFrame:
    """Per admission (counted once): parsed admit and discharge times and the
    signed stay as a day-time interval; a missing time gives a null stay."""
    return with_stay(distinct_admissions(admissions)).select("hadm_id", "admittime", "dischtime", "stay")


def deceased_patients(admissions: DataFrame, column: str = "deathtime") -> DataFrame:
    """The distinct patients with at least one admission that records a death.

    A null patient id is one distinct value, as in every distinct count here.
    The distinct is a partial aggregate, so a patient with many rows is
    reduced to one row per input partition before the shuffle.
    """
    return admissions.filter(F.col(column).isNotNull()).select("subject_id").distinct()


def mortality_rate(admissions: DataFrame, column: str = "deathtime") -> DataFrame:
    """One row: distinct patients, those with any death row, and 100 times
    their ratio (null when there are no patients).

    Two aggregation levels: one row per patient (did any admission record a
    death), then a global count over those rows.
    """
    per_patient = admissions.groupBy("subject_id").agg(F.max(F.col(column).isNotNull()).alias("died"))
    totals = per_patient.agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("died")).alias("deceased"),
    )
    return totals.select(
        F.col("patients").cast("long"),
        F.col("deceased").cast("long"),
        percent(F.col("deceased"), F.col("patients")).alias("mortality_pct"),
    )


def sort_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions ordered by patient, then parsed admit time, nulls first.

    A global sort: Spark samples the keys for range boundaries and sorts each
    range in its own task, so no task holds the whole table.
    """
    parsed = admissions.withColumn("admittime", parse_time("admittime"))
    return parsed.orderBy(F.col("subject_id").asc_nulls_first(), F.col("admittime").asc_nulls_first())
