"""What a cohort looks like: its make-up by outcome, the items that cover it, and the stays behind recordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.time import duration, interval_hours, parse_time
from wardflow.operators.events import labs_with_admission_key

CATEGORIES = ["gender", "admission_type", "insurance"]
DAYS_PER_YEAR = 365.25
# A block has 2 to this power of consecutive row ids.
BLOCK_BITS = 12


def characteristics(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Shares of each category and mean and deviation of age and stay, for those who died and those who survived.

    Null is a level of its own, and so is a missing patient.  Rows are reduced
    to one per outcome and level before anything is set against a total.
    """
    people = patients.select("subject_id", "gender", parse_time("dob").alias("dob")).dropDuplicates(["subject_id"])
    rows = cohort.join(people, "subject_id", "left").select(
        F.col("deathtime").isNotNull().cast("int").alias("died"),
        *CATEGORIES,
        (interval_hours(duration("dob", "admittime")) / 24 / DAYS_PER_YEAR).alias("age"),
        "stay_hours",
    )
    levels = rows.unpivot("died", CATEGORIES, "characteristic", "level").groupBy("died", "characteristic", "level")
    counts = levels.agg(F.count(F.lit(1)).alias("admissions"))
    total = F.sum("admissions").over(Window.partitionBy("died", "characteristic"))
    shares = counts.withColumn("value", 100 * F.col("admissions") / total)

    def measured(name: str, level: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("characteristic"), F.lit(level).alias("level"),
            F.count(name).alias("admissions"), value.alias("value"),
        )

    numbers = [
        measured(name, level, statistic(name))
        for name in ("age", "stay_hours")
        for level, statistic in (("mean", F.avg), ("std_pop", F.stddev_pop))
    ]
    measures = rows.groupBy("died").agg(F.array(*numbers).alias("measures")).select("died", F.inline("measures"))
    return shares.unionByName(measures)


def item_coverage(cohort: DataFrame, items: DataFrame, chart_events: DataFrame, lab_events: DataFrame) -> DataFrame:
    """Per item of the dictionary: its events in the cohort and the share of admissions with a numeric one.

    Events meet the cohort's ids before their copies are dropped, and are
    counted per item and admission first, so a frequent item is spread over tasks.
    Copies are looked for in blocks of consecutive row ids.  An admission's events
    are often recorded close together, so a task then counts many of them itself
    and passes on few rows.
    """
    ids = cohort.select("hadm_id")
    kept = ["row_id", "hadm_id", "itemid", F.col("valuenum").isNotNull().alias("numeric")]
    block = F.shiftright("row_id", BLOCK_BITS)
    in_block = Window.partitionBy("block").orderBy("row_id")

    def counted(events: DataFrame, source: str) -> DataFrame:
        own = events.select(*kept).join(ids, "hadm_id", "left_semi")
        # The block is worked out again after the shuffle, which has no need to carry it.
        dealt = own.repartition(block).withColumn("block", block)
        # Copies share a rank, but only the first has that as its row number.
        once = dealt.withColumn("is_copy", F.row_number().over(in_block) > F.rank().over(in_block)).where("not is_copy")
        return once.groupBy("itemid", "hadm_id").agg(
            F.count(F.lit(1)).alias("events"), F.count_if("numeric").alias("numeric_events")
        ).withColumn("linksto", F.lit(source))

    both = counted(chart_events, "chartevents").unionByName(counted(labs_with_admission_key(lab_events), "labevents"))
    per_item = both.groupBy("linksto", "itemid").agg(
        F.sum("events").alias("events"),
        F.sum("numeric_events").alias("numeric_events"),
        F.count_if(F.col("numeric_events") > 0).alias("admissions"),
    )
    size = F.nullif(ids.agg(F.count(F.lit(1))).scalar(), F.lit(0))
    found = items.select("itemid", "label", "linksto").join(per_item, ["linksto", "itemid"], "left")
    return found.fillna(0, ["events", "numeric_events", "admissions"]).select(
        "itemid", "label", "events", "numeric_events", "admissions", (100 * F.col("admissions") / size).alias("coverage_pct")
    )


def nearest_stays(recordings: DataFrame, icustays: DataFrame) -> DataFrame:
    """Each recording (``path``, ``subject_id``, ``started``) with the patient's ICU stay nearest in time.

    ``hours_apart`` is 0 within a stay, whose ends belong to it; a stay without
    an end counts as its start.  Ties go to the smaller ``icustay_id``, and a
    recording without a candidate stays with nulls.
    """
    stays = icustays.select(
        "subject_id", "icustay_id", "hadm_id", parse_time("intime").alias("intime"), parse_time("outtime").alias("outtime")
    ).where("intime is not null")
    early = interval_hours(duration("started", "intime"))
    late = interval_hours(F.col("started") - F.coalesce("outtime", "intime"))
    pairs = recordings.where("started is not null").join(stays, "subject_id")
    nearest = pairs.groupBy("path").agg(
        F.min(F.struct(F.greatest(early, late, F.lit(0.0)).alias("hours_apart"), "icustay_id", "hadm_id")).alias("stay")
    )
    return recordings.join(nearest, "path", "left").select(
        "path", "subject_id", "started", "stay.icustay_id", "stay.hadm_id", "stay.hours_apart"
    )
