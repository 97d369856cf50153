"""What happens to an admission in the order of time: its events in pieces, and how long patients survive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.time import parse_time
from wardflow.operators.events import chart_items, labs_with_admission_key
from wardflow.operators.ranking import rank_by_time

PIECE_SIZE = 100


def event_sequences(
    cohort: DataFrame, prescriptions: DataFrame, lab_events: DataFrame, chart_events: DataFrame, piece_size: int = PIECE_SIZE
) -> DataFrame:
    """Prescriptions, labs and listed chart events of each admission in one sequence, cut into pieces.

    Returns ``hadm_id``, ``piece`` (from 0) and ``events``: up to ``piece_size``
    structs of ``event_time``, ``source``, ``row_id``, ``code`` and ``value``, in
    that order.  An event sent twice occurs once, and an admission without
    events has one empty piece.

    The sequence adds what the record joins multiply: its rows are the events.
    Places in it come from the days' numbers of events, so the events of one
    admission may be spread over tasks; only a piece must fit one.
    """
    ids = cohort.select("hadm_id")

    def events(rows: DataFrame, source: str, time: Column, code: Column, value: Column) -> DataFrame:
        own = rows.join(ids, "hadm_id", "left_semi").dropDuplicates(["row_id"])
        return own.select(
            "hadm_id", time.cast("timestamp_ntz").alias("event_time"), F.lit(source).alias("source"), "row_id",
            code.cast("string").alias("code"), value.alias("value"),
        )

    measured = F.col("itemid"), F.col("valuenum")
    together = (
        events(prescriptions, "prescription", parse_time("startdate"), F.col("drug"), F.lit(None).cast("double"))
        .unionByName(events(labs_with_admission_key(lab_events), "lab", parse_time("charttime"), *measured))
        .unionByName(events(chart_items(chart_events), "chart", F.col("charttime"), *measured))
    )
    placed = rank_by_time(together, ["hadm_id"], "event_time", "source", "row_id").select(
        "hadm_id", F.floor(F.col("_rank") / piece_size).alias("piece"),
        F.struct("event_time", "source", "row_id", "code", "value").alias("event"),
    )
    # Every admission has a first piece, if only an empty one.
    first = ids.select("hadm_id", F.lit(0).cast("long").alias("piece"))
    return placed.unionByName(first, allowMissingColumns=True).groupBy("hadm_id", "piece").agg(
        F.array_sort(F.collect_list("event")).alias("events")
    )


def survival_curve(cohort: DataFrame, group: str = "admission_type") -> DataFrame:
    """Product-limit estimate of survival since admission, for each value of ``group``.

    An admission is observed until its death or, if it has none, its discharge.
    One row per group and second at which someone died: ``at_risk`` (admissions
    observed for at least that long), ``deaths`` and ``survival``.

    Admissions are counted per second of observation first, so the windows are
    over at most as many rows as the longest stay has seconds, whatever the cohort's size.
    """
    end = F.coalesce(parse_time("deathtime"), "dischtime")
    observed = cohort.select(
        group, (end - F.col("admittime")).cast("decimal(20,6)").cast("long").alias("seconds"),
        F.col("deathtime").isNotNull().alias("died"),
    ).where("seconds is not null")
    counts = observed.groupBy(group, "seconds").agg(F.count(F.lit(1)).alias("ended"), F.count_if("died").alias("deaths"))
    later = Window.partitionBy(group).orderBy(F.col("seconds").desc())
    so_far = Window.partitionBy(group).orderBy("seconds")
    left = counts.withColumn("at_risk", F.sum("ended").over(later)).where("deaths > 0")
    return left.select(
        group, "seconds", "at_risk", "deaths", F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far).alias("survival")
    )
