"""Small hand-made cases for cohort, key and join operators.

All rows here are invented for the tests.
"""

import pytest
from wardflow.functions.keys import basename, lenient_digits_long, patient_id_from_path
from wardflow.operators import cohort, events, profile

ADMISSIONS = [
    # hadm_id, subject_id, admittime, dischtime, deathtime, diagnosis
    (10, 1, "2112-01-01 00:00:00", "2112-01-02 00:00:00", None, "CARDIAC ARREST"),
    (11, 1, "2112-03-01 00:00:00", "2112-03-05 00:00:00", "2112-03-05 00:00:00", "CARDIAC ARREST"),
    (20, 2, "2112-01-01 00:00:00", "2112-01-01 23:59:59", None, "SEPSIS"),
    (21, 2, "2112-02-01 00:00:00", "2112-02-10 00:00:00", None, "cardiac arrest"),
    (30, 3, "2112-01-01 00:00:00", "2112-01-03 00:00:00", "2112-01-03 00:00:00", "CARDIAC ARREST;SEPSIS"),
    (40, 4, "2112-01-02 00:00:00", "2112-01-01 12:00:00", "2112-01-01 12:00:00", None),
    (50, 5, "2112-01-01 00:00:00", "2112-01-04 00:00:00", None, "SEPSIS"),
    (51, 5, "2112-01-01 00:00:00", "2112-01-01 01:00:00", None, "SEPSIS"),
]
SCHEMA = "hadm_id long, subject_id long, admittime string, dischtime string, deathtime string, diagnosis string"


@pytest.fixture()
def admissions(spark):
    # Every row twice: copies must count once.
    return spark.createDataFrame(ADMISSIONS + ADMISSIONS, SCHEMA)


def test_funnel_stages(admissions):
    got = {r.stage: (r.admissions, r.patients, r.deceased, round(r.mortality_pct, 2))
           for r in cohort.mortality_funnel(admissions).collect()}
    assert got == {
        "all": (8, 5, 3, 60.0),
        "first_admission": (5, 5, 2, 40.0),
        "first_admission_24h": (3, 3, 1, 33.33),
    }


def test_cohort_members(admissions):
    ids = sorted(r.hadm_id for r in cohort.first_admissions_min_stay(admissions).collect())
    assert ids == [10, 30, 50]


def test_stay_hours_exact_to_the_second(admissions):
    hours = {r.hadm_id: r.stay_hours for r in cohort.stay_hours(admissions).collect()}
    assert hours[10] == 24.0
    assert hours[20] == pytest.approx(23.99972222, abs=1e-8)
    assert hours[40] == -12.0


def test_prevalence_is_exact_match(admissions):
    r = cohort.diagnosis_prevalence(admissions).first()
    assert (r.matching_admissions, r.pct_admissions, r.matching_patients, r.pct_patients) == (2, 25.0, 1, 20.0)


def test_empty_input_gives_null_rates(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows = cohort.mortality_funnel(empty).collect()
    assert [r.mortality_pct for r in rows] == [None, None, None]
    assert cohort.diagnosis_prevalence(empty).first().pct_admissions is None


def test_malformed_time_fails(spark):
    bad = spark.createDataFrame([(1, 1, "2112-13-01 00:00:00", "2112-01-02 00:00:00", None, "X")], SCHEMA)
    with pytest.raises(Exception):
        cohort.mortality_funnel(bad).collect()


def test_distinct_values_counts_null_once(spark):
    df = spark.createDataFrame([(1, "a"), (2, "nan"), (None, None), (None, "A")], "k long, t string")
    got = {r.column_name: r.distinct_values for r in events.distinct_values(df, ["k", "t"]).collect()}
    assert got == {"k": 3, "t": 4}


def test_patient_id_from_path(spark):
    df = spark.createDataFrame([("p04/p044083/seg",), ("p1234567",), ("p04/x",)], "path string")
    got = [tuple(r) for r in df.select(patient_id_from_path("path"), basename("path")).collect()]
    assert got == [(44083, "seg"), (123456, "p1234567"), (None, "x")]


def test_lenient_codes(spark):
    df = spark.createDataFrame([("004490",), ("001 002",), ("",), ("NA",), (None,), ("99999999999999999999",)], "g string")
    assert [r[0] for r in df.select(lenient_digits_long("g")).collect()] == [4490, None, None, None, None, None]


def test_sentinel_and_strict_cast(spark):
    labs = spark.createDataFrame([(1, "10"), (2, "nan"), (3, None), (4, "NaN")], "row_id long, hadm_id string")
    kept = events.labs_with_admission(labs)
    assert sorted(r.row_id for r in kept.collect()) == [1, 4]
    cast = events.labs_with_admission_key(labs.filter("row_id < 4")).collect()
    assert [(r.row_id, r.hadm_id) for r in cast] == [(1, 10)]
    with pytest.raises(Exception):
        events.labs_with_admission_key(labs).collect()


def test_item_coverage_counts_copies_once(spark):
    members = spark.createDataFrame([(10,), (30,), (50,), (60,)], "hadm_id long")
    items = spark.createDataFrame(
        [(1, "Pulse", "chartevents"), (2, "Pressure", "chartevents"), (1, "Sodium", "labevents"), (3, None, "inputevents")],
        "itemid long, label string, linksto string",
    )
    far = 5 << profile.BLOCK_BITS
    charted = [
        # row_id, hadm_id, itemid, valuenum
        (1, 10, 1, 70.0), (2, 10, 1, None), (far - 1, 10, 1, 71.0), (far, 30, 1, 72.0), (far + 1, 30, 1, float("nan")),
        (0, 50, 2, None), (-1, 50, 2, None), (7, 99, 1, 70.0), (8, None, 1, 70.0), (9, 10, None, 70.0), (None, 60, 2, 80.0),
    ]
    taken = [(1, "10", 1, 140.0), (2, "nan", 1, 140.0), (3, None, 1, 140.0), (far, "50", 1, 139.0)]
    charts = spark.createDataFrame(charted * 3, "row_id long, hadm_id long, itemid long, valuenum double").repartition(4)
    labs = spark.createDataFrame(taken * 2, "row_id long, hadm_id string, itemid long, valuenum double").repartition(4)
    got = {r.label: r[2:] for r in profile.item_coverage(members, items, charts, labs).collect()}
    assert got == {"Pulse": (5, 4, 2, 50.0), "Pressure": (3, 1, 1, 25.0), "Sodium": (2, 2, 2, 50.0), None: (0, 0, 0, 0.0)}
    nothing = profile.item_coverage(members.limit(0), items, charts.limit(0), labs.limit(0)).collect()
    assert {r[2:] for r in nothing} == {(0, 0, 0, None)}


def test_item_coverage_deals_events_out_once_by_blocks(spark, data_root):
    folder = f"{data_root}/odd"
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("d_items", "chart_events", "lab_events")]
    members = cohort.first_admissions_min_stay(spark.read.parquet(f"{folder}/admissions.parquet"))
    plan = profile.item_coverage(members, *tables)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("hashpartitioning(shiftright(row_id" in line for line in shuffles) == 2
    assert not any(f"hashpartitioning({key}" in line for line in shuffles for key in ("row_id", "block"))
    assert "first(valuenum" not in plan
