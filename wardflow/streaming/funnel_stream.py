"""The mortality funnel kept current while admissions arrive in any order.

Each patient's state is small: how many admissions there are, whether one ended
in death, and the earliest one.  An admission that arrives late but began before
it takes its place.  State has no time limit, so none is too late, and copies of
an admission are dropped however far apart they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import cohort
from wardflow.streaming.chart_stream import append_batch

_STATE = ("admissions", "died_any", "first")


def patient_stream(admissions: DataFrame, changes: str, checkpoint: str):
    """Start the stream: every micro-batch appends the new state of the patients it changed to ``changes``.

    A batch that is run again after a stop appends the same rows with the same
    number, which :func:`current_funnel` counts once.
    """
    patients = cohort.patient_outcomes(admissions.dropDuplicates(["hadm_id"]), F.count(F.lit(1)))
    return (
        patients.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batch(changes))
        .trigger(availableNow=True)
        .start()
    )


def current_funnel(spark: SparkSession, changes: str, min_hours: float = cohort.DEFAULT_MIN_HOURS) -> DataFrame:
    """The funnel's three rows from the latest state of every patient."""
    latest = spark.read.parquet(changes).groupBy("subject_id").agg(F.max_by(F.struct(*_STATE), "batch_id").alias("now"))
    return cohort.funnel_stages(latest.select("subject_id", "now.*"), min_hours)
