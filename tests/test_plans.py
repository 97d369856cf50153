"""Physical plans: no Python stage, and no window that gathers a whole
fact table into one task.

An unpartitioned window may only read a grouped summary (bucket sizes,
per-label counts), or be the in-bucket sum of a value-bucketed running total:
those buckets hold at most a fixed number of rows, and below that size there
is one constant bucket, which the optimizer drops from the partition key.
The many-bucket path is checked in ``test_panel_edges``.
"""

import pytest

from wardflow.plans import cohort_jobs, panel_jobs

JOBS = [
    cohort_jobs.mortality_cohort_funnel, cohort_jobs.first_admission, cohort_jobs.stay_hours,
    cohort_jobs.icu_stay_times, cohort_jobs.min_stay_admissions, cohort_jobs.admissions_with_death,
    cohort_jobs.mortality_by_diagnosis, cohort_jobs.diagnosis_prevalence, cohort_jobs.diagnosis_admissions,
    cohort_jobs.stay_hours_quantiles, cohort_jobs.lab_key_distinct_counts, cohort_jobs.linked_lab_events,
    cohort_jobs.linked_lab_events_keyed, cohort_jobs.lab_keys_as_text, cohort_jobs.vital_sign_chart_rows,
    cohort_jobs.approx_patients_per_item, cohort_jobs.cohort_event_counts, cohort_jobs.stays_patients,
    cohort_jobs.patient_lookup, cohort_jobs.sampled_admissions, cohort_jobs.record_patient_ids,
    cohort_jobs.stay_durations, cohort_jobs.mortality_rate, cohort_jobs.deceased_patients,
    cohort_jobs.sorted_admissions, cohort_jobs.lab_events_head, cohort_jobs.table_row_counts,
    cohort_jobs.cohort_prescriptions, cohort_jobs.wave_file_names,
    panel_jobs.segment_by_lengths, panel_jobs.zscore_series, panel_jobs.channel_stats, panel_jobs.stack_channels,
    panel_jobs.nest_panel, panel_jobs.stratified_split, panel_jobs.kfold_assign, panel_jobs.label_distribution,
    panel_jobs.max_length, panel_jobs.max_length_by_split, panel_jobs.pad_mean, panel_jobs.pad_mean_by_split,
    panel_jobs.panel_scan, panel_jobs.utterance_long_panel, panel_jobs.run_accuracy,
    panel_jobs.run_classification_report, panel_jobs.run_confusion_matrix,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _nodes(plan):
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.inputPlan())
        return
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _feeds_from_summary(window):
    """True when the rows under an unpartitioned window come from a grouped aggregate."""
    node = window
    while True:
        kids = node.children()
        if kids.size() != 1:
            return False
        node = kids.apply(0)
        name = node.getClass().getSimpleName()
        if name in ("HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec", "WindowExec"):
            return name != "WindowExec" or _feeds_from_summary(node)
        if name not in ("SortExec", "ShuffleExchangeExec", "ProjectExec", "FilterExec", "WholeStageCodegenExec",
                        "InputAdapter", "AQEShuffleReadExec"):
            return False


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, data_root, job):
    df = job(spark, f"{data_root}/odd")
    plan = df._jdf.queryExecution().executedPlan()
    nodes = list(_nodes(plan))
    names = [n.getClass().getSimpleName() for n in nodes]
    assert not [n for n in names if n.startswith(PYTHON_NODES)]
    for node, name in zip(nodes, names):
        if name == "WindowExec" and node.partitionSpec().isEmpty():
            # The in-bucket sum is the only exclusive running sum (frame ending one row back).
            in_bucket_sum = "unboundedpreceding$(), -1)" in node.toString()
            assert in_bucket_sum or _feeds_from_summary(node), node.toString()
