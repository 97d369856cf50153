"""Rows of panel, waveform and model jobs compared with plain calculations."""

import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import assert_same_rows, rows_of
from wardflow.operators import panel
from wardflow.plans import cohort_jobs, model_jobs, panel_jobs, waveform_jobs


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_formatted_funnel(spark, tables_dir):
    for r in cohort_jobs.formatted_mortality_funnel(spark, tables_dir).collect():
        assert r.mortality.endswith("%") and len(r.mortality.split(".")[1]) == 3
        assert float(r.mortality[:-1]) == pytest.approx(r.mortality_pct, abs=0.005001)


def test_stacked_steps(spark, tables_dir):
    steps = defaultdict(dict)
    for r in panel_jobs.segment_by_lengths(spark, tables_dir).collect():
        steps[r.series_id].setdefault(r.t, {})[r.channel] = r.value
    want = [(i, [[s[t][c] for c in panel.VITAL_CHANNELS] for t in range(len(s))]) for i, s in steps.items()]
    assert_same_rows(rows_of(panel_jobs.stack_channels(spark, tables_dir).collect()), rows_of(want))


@pytest.mark.parametrize("job,shared", [(panel_jobs.pad_mean, True), (panel_jobs.pad_mean_by_split, False)])
def test_padded_utterances(spark, tables_dir, job, shared):
    rows = spark.read.parquet(f"{tables_dir}/utterances.parquet").collect()
    longest = defaultdict(int)
    for r in rows:
        longest[shared or r.split] = max(longest[shared or r.split], len(r.channels[0]))

    def padded(values, length):
        known = [v for v in values if v is not None]
        return values + [statistics.fmean(known) if known else None] * (length - len(values))

    want = [(r.series_id, r.split, r.label, [padded(c, longest[shared or r.split]) for c in r.channels]) for r in rows]
    assert_same_rows(rows_of(job(spark, tables_dir).collect()), rows_of(want))


def test_waveform_channel_stats(spark, data_root):
    tables_dir, signals = f"{data_root}/sf0.001", defaultdict(list)
    for r in waveform_jobs.waveform_signal_scan(spark, tables_dir).collect():
        signals[r.path, r.channel_index, r.channel].append(r.value)
    want = []
    for key, values in signals.items():
        known = [v for v in values if v is not None]
        stats = (statistics.fmean(known), statistics.pstdev(known)) if known else (None, None)
        want.append((*key, len(values), len(values) - len(known), *stats))
    assert want
    assert_same_rows(rows_of(waveform_jobs.waveform_channel_stats(spark, tables_dir).collect()), rows_of(want))


def test_fitted_classifier_knows_its_training_series(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    rows = model_jobs.classifier_fit(spark, tables_dir).collect()
    train = {r.series_id: r.label for r in spark.read.parquet(f"{tables_dir}/utterances.parquet").where("split = 'train'").collect()}
    assert {r.series_id: r.label for r in rows} == train
    assert sum(r.prediction == r.label for r in rows) >= 0.9 * len(rows)


def test_counts_are_written_beside_the_holdout_sets(spark, tables_dir, tmp_path):
    rows = cohort_jobs.cohort_holdout_split(spark, tables_dir, n=20, output=f"{tmp_path}/split").collect()
    counts = {r.split: (r.admissions, r.patients) for r in spark.read.parquet(f"{tmp_path}/split/counts").collect()}
    assert counts == {
        name: (len({r.hadm_id for r in rows if r.split == name}), len({r.subject_id for r in rows if r.split == name}))
        for name in ("train", "test")
    }
    assert counts["train"][0] == 20
