"""Sort order, holdout remainder and head jobs checked against brute force."""

import pytest

from wardflow.plans import cohort_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sorted_admissions_are_in_order(spark, data_root, scale):
    rows = cohort_jobs.sorted_admissions(spark, f"{data_root}/{scale}").collect()

    def key(r):
        # Nulls sort first on both keys.
        return (r.subject_id is not None, r.subject_id or 0, r.admittime is not None, r.admittime or 0)

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
    assert len({r.hadm_id for r in rows}) == len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_test_remainder_is_the_cohort_minus_the_sample(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    n = 20
    remainder = {r.hadm_id for r in cohort_jobs.cohort_test_remainder(spark, tables_dir, n=n, seed=7).collect()}
    split = cohort_jobs.cohort_holdout_split(spark, tables_dir, n=n, seed=7).collect()
    train = {r.hadm_id for r in split if r.split == "train"}
    everything = {r.hadm_id for r in split}
    assert len(train) == n
    assert remainder == everything - train
    assert not remainder & train


def test_test_remainder_fails_when_the_cohort_is_too_small(spark, data_root):
    with pytest.raises(Exception):
        cohort_jobs.cohort_test_remainder(spark, f"{data_root}/sf0.01", n=10_000).collect()


def test_head_is_the_smallest_row_ids(spark, data_root):
    tables_dir = f"{data_root}/odd"
    head = [r.row_id for r in cohort_jobs.lab_events_head(spark, tables_dir).collect()]
    every = sorted(r.row_id for r in cohort_jobs.linked_lab_events_keyed(spark, tables_dir).collect())
    assert head == every[: cohort_jobs.HEAD_ROWS]


def test_mortality_rate_matches_the_funnel_first_stage(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    rate = cohort_jobs.mortality_rate(spark, tables_dir).first()
    stage = [r for r in cohort_jobs.mortality_cohort_funnel(spark, tables_dir).collect() if r.stage == "all"][0]
    assert (rate.patients, rate.deceased) == (stage.patients, stage.deceased)
    assert rate.mortality_pct == pytest.approx(stage.mortality_pct)
