"""Hourly vital signs of the cohort and the mortality model trained on them."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from wardflow.operators.vitals import hourly_vitals

EVENTS = "row_id long, hadm_id long, itemid long, charttime string, valuenum double, error int"


def _series(spark, events):
    cohort = spark.createDataFrame(
        [(1, "2100-01-01 22:30:00", "2100-01-05 00:00:00"), (2, "2100-01-01 00:00:00", None)],
        "hadm_id long, admittime string, deathtime string",
    ).withColumn("admittime", F.col("admittime").cast("timestamp_ntz"))
    charted = spark.createDataFrame(events, EVENTS).withColumn("charttime", F.col("charttime").cast("timestamp_ntz"))
    return hourly_vitals(cohort, charted, items=(211, 618))


def test_readings_fall_into_full_hours_since_admission(spark):
    # Made-up readings around the edges of hours, days and the series.
    events = [
        (1, 1, 211, "2100-01-01 22:29:59", 1.0, None),  # before admission
        (2, 1, 211, "2100-01-01 22:30:00", 80.0, None),
        (3, 1, 211, "2100-01-01 23:29:59", 90.0, 0),
        (3, 1, 211, "2100-01-01 23:29:59", 90.0, 0),  # delivered twice
        (4, 1, 211, "2100-01-01 23:30:00", 70.0, None),
        (5, 1, 211, "2100-01-02 22:29:59", 60.0, None),
        (6, 1, 211, "2100-01-02 22:30:00", 1.0, None),  # after the first day
        (7, 1, 211, "2100-01-02 00:00:00", 1.0, 1),  # marked in error
        (8, 1, 211, "2100-01-02 00:00:00", None, None),
        (9, 1, 999, "2100-01-02 00:00:00", 1.0, None),  # another item
        (10, 3, 211, "2100-01-02 00:00:00", 1.0, None),  # outside the cohort
        (11, 2, 618, "2100-01-01 23:59:59", 18.0, None),
    ]
    rows = _series(spark, events).collect()
    assert len(rows) == len({(r.hadm_id, r.itemid, r.t) for r in rows}) == 2 * 2 * 24
    assert {(r.hadm_id, r.itemid, r.t): (r.readings, r.value) for r in rows if r.readings} == {
        (1, 211, 0): (2, 85.0), (1, 211, 1): (1, 70.0), (1, 211, 23): (1, 60.0), (2, 618, 23): (1, 18.0),
    }
    assert all(r.value is None for r in rows if not r.readings)
    assert {(r.hadm_id, r.died) for r in rows} == {(1, 1), (2, 0)}
    assert_same_rows(rows_of(_series(spark, events[::-1] + events).collect()), rows_of(rows))


def test_cohort_without_events_has_a_full_grid(spark):
    assert _series(spark, []).where("readings = 0 and value is null").count() == 2 * 2 * 24


def test_full_grid_is_unfolded_after_the_last_grouping(spark):
    # The plan is written from its result down to the tables.
    plan = _series(spark, [])._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate inline") < plan.index("Aggregate")


@pytest.fixture(scope="module")
def rising_rates(spark, data_root):
    """A copy of the tables in which the heart rate of those who died is made to rise by 5 an hour."""
    source, copy = f"{data_root}/sf0.1", tempfile.mkdtemp(prefix="wardflow-rising-")
    os.symlink(f"{source}/admissions.parquet", f"{copy}/admissions.parquet")
    died = spark.read.parquet(f"{source}/admissions.parquet").where("deathtime is not null").select(
        "hadm_id", F.col("admittime").cast("timestamp_ntz").alias("since")
    ).distinct()
    hours = (F.col("charttime") - F.col("since")).cast("decimal(20,6)").cast("double") / 3600
    raised = F.when(F.col("itemid").isin(211, 220045) & F.col("since").isNotNull(), F.col("valuenum") + 5 * hours)
    events = spark.read.parquet(f"{source}/chart_events.parquet").join(died, "hadm_id", "left")
    events.withColumn("valuenum", F.coalesce(raised, "valuenum")).drop("since").write.parquet(f"{copy}/chart_events.parquet")
    return copy
