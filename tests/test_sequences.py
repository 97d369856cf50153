"""Event sequences of admissions and survival curves."""

import pytest

from tests.conftest import assert_same_rows, duckdb_rows, rows_of
from wardflow.operators.sequences import event_sequences, survival_curve
from wardflow.plans import cohort_jobs
from wardflow.plans.sql import sql_text


def _as_text(event):
    return [None if v is None else str(v) for v in event]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sequences_match_reference_sql(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    rows = cohort_jobs.cohort_event_sequences(spark, tables_dir).collect()
    got = rows_of((r.hadm_id, r.piece, [_as_text(e) for e in r.events]) for r in rows)
    _, want = duckdb_rows(tables_dir, sql_text("cohort_event_sequences"))
    assert_same_rows(got, want)


def test_pieces_of_made_up_events(spark):
    cohort = spark.createDataFrame([(1,), (2,)], "hadm_id long")
    drugs = [(7, 1, "2100-01-02 00:00:00", "aspirin"), (7, 1, "2100-01-02 00:00:00", "aspirin"), (8, 3, "2100-01-01 00:00:00", "other")]
    labs = [(7, "1", 50, "2100-01-02 00:00:00", 1.5), (9, "nan", 50, "2100-01-01 00:00:00", 1.0)]
    chart = [(i, 1, 211, f"2100-01-0{1 + i % 3} 12:00:00", float(i)) for i in range(5)] + [(9, 1, 5, "2100-01-01 00:00:00", 0.0)]
    pieces = event_sequences(
        cohort,
        spark.createDataFrame(drugs, "row_id long, hadm_id long, startdate string, drug string"),
        spark.createDataFrame(labs, "row_id long, hadm_id string, itemid long, charttime string, valuenum double"),
        spark.createDataFrame(chart, "row_id long, hadm_id long, itemid long, charttime string, valuenum double"),
        piece_size=3,
    ).collect()
    found = {(r.hadm_id, r.piece): [(e.source, e.row_id, e.code, e.value) for e in r.events] for r in pieces}
    assert found == {
        (1, 0): [("chart", 0, "211", 0.0), ("chart", 3, "211", 3.0), ("lab", 7, "50", 1.5)],
        (1, 1): [("prescription", 7, "aspirin", None), ("chart", 1, "211", 1.0), ("chart", 4, "211", 4.0)],
        (1, 2): [("chart", 2, "211", 2.0)],
        (2, 0): [],
    }


def test_survival_of_a_hand_worked_cohort(spark):
    # Made-up stays in hours: deaths at 1, 3 (two) and 5, discharges at 1, 3 and 4; another type without deaths.
    stays = [("A", 1, True), ("A", 1, False), ("A", 3, True), ("A", 3, True), ("A", 3, False), ("A", 4, False), ("A", 5, True), ("B", 2, False)]
    rows = [(kind, f"2100-01-01 0{h}:00:00", f"2100-01-01 0{h}:00:00" if died else None) for kind, h, died in stays]
    cohort = spark.createDataFrame(rows, "admission_type string, dischtime string, deathtime string").selectExpr(
        "admission_type", "timestamp_ntz'2100-01-01 00:00:00' as admittime", "cast(dischtime as timestamp_ntz) as dischtime", "deathtime"
    )
    got = sorted(tuple(r) for r in survival_curve(cohort).collect())
    assert_same_rows(got, [("A", 3600, 7, 1, 6 / 7), ("A", 10800, 5, 2, 6 / 7 * 3 / 5), ("A", 18000, 1, 1, 0.0)])
