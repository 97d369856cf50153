"""Clinical cohort jobs over a dataset folder of Parquet extracts.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; jobs
whose product is a table also write it under the shared folder named by
``spark.checkpoint.dir`` and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.keys import basename, patient_id_from_path
from wardflow.operators import cohort, events, key_audit, linkage, patient_features, profile, sequences, splits, vitals
from wardflow.session import new_output_path
from wardflow.sources.tables import read_table

# Patient looked up by default in the stays-and-demographics table.
DEFAULT_PATIENT = 44083
# Training sample drawn from the cohort, and its seed.
DEFAULT_TRAIN_SIZE = 500
DEFAULT_SEED = 42
# Admissions drawn by the stand-alone exact sample.
DEFAULT_SAMPLE_SIZE = 50


def _admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "admissions")


def mortality_cohort_funnel(spark: SparkSession, tables_dir: str, min_hours: float = cohort.DEFAULT_MIN_HOURS) -> DataFrame:
    """Admissions, patients and deaths at three stages, from all admissions
    to first admissions lasting at least ``min_hours``."""
    return cohort.mortality_funnel(_admissions(spark, tables_dir), min_hours)


def formatted_mortality_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel with its mortality shown as text with two decimals."""
    funnel = mortality_cohort_funnel(spark, tables_dir)
    return funnel.withColumn("mortality", cohort.format_percent(F.col("mortality_pct")))


def first_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    adm = _admissions(spark, tables_dir).select(
        "subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "diagnosis"
    )
    return cohort.first_admissions(adm).select(
        "subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "diagnosis", "stay_hours"
    )


def stay_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.stay_hours(_admissions(spark, tables_dir))


def icu_stay_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU entry and exit times strictly parsed into zoneless timestamps."""
    from wardflow.functions.time import parse_time

    stays = read_table(spark, tables_dir, "icustays")
    return stays.select("icustay_id", parse_time("intime").alias("intime"), parse_time("outtime").alias("outtime"), "los")


def min_stay_admissions(spark: SparkSession, tables_dir: str, min_hours: float = cohort.DEFAULT_MIN_HOURS) -> DataFrame:
    return cohort.filter_min_stay(_admissions(spark, tables_dir), min_hours)


def admissions_with_death(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.filter_not_null(_admissions(spark, tables_dir), "deathtime")


def mortality_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.mortality_by_diagnosis(_admissions(spark, tables_dir))


def diagnosis_prevalence(spark: SparkSession, tables_dir: str, diagnosis: str = cohort.DEFAULT_DIAGNOSIS) -> DataFrame:
    return cohort.diagnosis_prevalence(_admissions(spark, tables_dir), diagnosis)


def diagnosis_admissions(spark: SparkSession, tables_dir: str, diagnosis: str = cohort.DEFAULT_DIAGNOSIS) -> DataFrame:
    return cohort.filter_diagnosis(_admissions(spark, tables_dir), diagnosis)


def stay_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.stay_hours_quantiles(_admissions(spark, tables_dir))


def lab_key_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of the lab event key columns, null counted."""
    return events.distinct_values(read_table(spark, tables_dir, "lab_events"), ["subject_id", "hadm_id", "itemid"])


def linked_lab_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    labs = events.labs_with_admission(read_table(spark, tables_dir, "lab_events"))
    return labs.select("row_id", "hadm_id", "itemid", "valuenum")


def linked_lab_events_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    labs = events.labs_with_admission_key(read_table(spark, tables_dir, "lab_events"))
    return labs.select("row_id", "hadm_id", "itemid", "valuenum")


def lab_keys_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.labs_key_as_text(read_table(spark, tables_dir, "lab_events")).select("row_id", "hadm_id")


def vital_sign_chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    chart = events.chart_items(read_table(spark, tables_dir, "chart_events"))
    return chart.select("row_id", "hadm_id", "itemid", "charttime", "valuenum")


def approx_patients_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows and distinct patients per item, each row_id counted once.

    Distinct pairs of item and patient are counted in two steps, both of them
    aggregated before the shuffle, so the count is exact at little more than the
    cost of an estimate.
    """
    chart = read_table(spark, tables_dir, "chart_events").select("row_id", "itemid", "subject_id")
    rows = chart.dropDuplicates(["row_id"])
    pairs = rows.groupBy("itemid", "subject_id").agg(F.count("*").alias("rows"))
    return pairs.groupBy("itemid").agg(F.sum("rows").alias("chart_rows"), F.count("subject_id").alias("patients_approx"))


def _cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort.first_admissions_min_stay(_admissions(spark, tables_dir))


def cohort_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make-up of the 24-hour first-admission cohort by outcome."""
    return profile.characteristics(_cohort(spark, tables_dir), read_table(spark, tables_dir, "patients"))


def cohort_item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the cohort each chart and lab item covers, to choose the items a model can use."""
    events = [read_table(spark, tables_dir, t) for t in ("d_items", "chart_events", "lab_events")]
    return profile.item_coverage(_cohort(spark, tables_dir), *events)


def cohort_vitals_series(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Hourly vital signs of each cohort admission's first day, written as a Parquet table and read back."""
    series = vitals.hourly_vitals(_cohort(spark, tables_dir), read_table(spark, tables_dir, "chart_events"))
    output = output or new_output_path(spark, "cohort_vitals_series")
    series.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def cohort_event_sequences(
    spark: SparkSession, tables_dir: str, piece_size: int = sequences.PIECE_SIZE, output: str | None = None
) -> DataFrame:
    """Each cohort admission's events of all tables in one time-ordered sequence, written in pieces and read back."""
    tables = [read_table(spark, tables_dir, t) for t in ("prescriptions", "lab_events", "chart_events")]
    pieces = sequences.event_sequences(_cohort(spark, tables_dir), *tables, piece_size=piece_size)
    output = output or new_output_path(spark, "cohort_event_sequences")
    pieces.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def mortality_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival in hospital by time since admission, for each admission type of the cohort."""
    return sequences.survival_curve(_cohort(spark, tables_dir))


def cohort_feature_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One model-ready row per cohort admission from all five clinical tables, written and read back."""
    tables = [read_table(spark, tables_dir, t) for t in ("patients", "prescriptions", "lab_events", "chart_events")]
    output = output or new_output_path(spark, "cohort_features")
    patient_features.feature_table(_cohort(spark, tables_dir), *tables).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def clinical_key_audit(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rows of each link between the clinical tables that a join would lose, repeat or give to another patient.

    The failing rows themselves are written under ``output``, each with its link and finding.
    """
    names = ("admissions", "patients", "icustays", "prescriptions", "lab_events", "chart_events")
    facts, failing = key_audit.table_links(*[read_table(spark, tables_dir, t) for t in names])
    output = output or new_output_path(spark, "key_audit")
    failing.write.mode("errorifexists").parquet(output)
    return key_audit.link_report(facts, spark.read.parquet(output))


def enriched_cohort(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The 24-hour first-admission cohort with every prescription and linked
    lab event attached, written as a Parquet table and read back."""
    record = linkage.cohort_enrichment(
        _cohort(spark, tables_dir),
        read_table(spark, tables_dir, "prescriptions"),
        read_table(spark, tables_dir, "lab_events"),
    ).select("hadm_id", "subject_id", "stay_hours", "rx_row_id", "drug", "gsn", "lab_row_id", "lab_itemid", "lab_valuenum")
    output = output or new_output_path(spark, "cohort_enrichment")
    record.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def full_cohort_record(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The five-table cohort record, written as a Parquet table and read back."""
    return linkage.cohort_full_record(
        _cohort(spark, tables_dir),
        read_table(spark, tables_dir, "prescriptions"),
        read_table(spark, tables_dir, "lab_events"),
        read_table(spark, tables_dir, "chart_events"),
        read_table(spark, tables_dir, "patients"),
        output=output or new_output_path(spark, "cohort_full_record"),
    )


def cohort_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.cohort_event_counts(
        _cohort(spark, tables_dir),
        read_table(spark, tables_dir, "prescriptions"),
        read_table(spark, tables_dir, "lab_events"),
        read_table(spark, tables_dir, "chart_events"),
    )


def stays_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = linkage.stays_with_patients(
        read_table(spark, tables_dir, "icustays"), read_table(spark, tables_dir, "patients")
    )
    return joined.select(
        "row_id", "subject_id", "hadm_id", "icustay_id", "first_careunit", "intime", "row_id_right", "gender", "dob"
    )


def patient_lookup(spark: SparkSession, tables_dir: str, subject_id: int | None = DEFAULT_PATIENT) -> DataFrame:
    return linkage.patient_rows(stays_patients(spark, tables_dir), subject_id)


def cohort_holdout_split(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TRAIN_SIZE, seed: int = DEFAULT_SEED, output: str | None = None
) -> DataFrame:
    """Exactly ``n`` cohort admissions for training, the rest for testing.

    Writes both sets under ``output`` with their admission and patient counts
    beside them, and returns the rows of both.
    """
    rows = splits.holdout_split(_cohort(spark, tables_dir).select("hadm_id", "subject_id"), "hadm_id", n, seed)
    return _written_split(spark, rows, output or new_output_path(spark, "cohort_split"))


def _written_split(spark: SparkSession, rows: DataFrame, output: str) -> DataFrame:
    """The rows of both sets after a round trip through ``sets`` under ``output``, with ``counts`` written beside them."""
    sets = f"{output}/sets"
    rows.write.mode("errorifexists").partitionBy("split").parquet(sets)
    schema = "hadm_id long, subject_id long, split string"
    stored = spark.read.schema(schema).parquet(sets).select("hadm_id", "subject_id", "split")
    splits.split_counts(stored).write.parquet(f"{output}/counts")
    return stored


def cohort_share_split(
    spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED, output: str | None = None
) -> DataFrame:
    """The cohort split into training and test sets whose sizes are a share of it, whatever its size.

    Writes both sets under ``output`` with their admission and patient counts
    beside them, and returns the rows of both.
    """
    cohort_keys = _cohort(spark, tables_dir).select("hadm_id", "subject_id")
    rows = splits.share_split(cohort_keys, "hadm_id", test_fraction, seed)
    return _written_split(spark, rows, output or new_output_path(spark, "cohort_share_split"))


def cohort_split_counts(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TRAIN_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    return splits.split_counts(cohort_holdout_split(spark, tables_dir, n, seed))


def sampled_admissions(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    adm = _admissions(spark, tables_dir).select("hadm_id", "subject_id")
    return splits.sample_exact(adm, "hadm_id", n, seed)


def record_patient_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient id encoded in every waveform file path."""
    files = read_table(spark, tables_dir, "wave_files").select("path")
    return files.select("path", basename("path").alias("file_name"), patient_id_from_path("path").alias("subject_id"))


# Tables counted by the row-count job, in report order.
COUNTED_TABLES = ("admissions", "patients", "icustays", "prescriptions", "lab_events", "chart_events")
# Rows shown by the table head job.
HEAD_ROWS = 5


def stay_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed stay of every admission (counted once) as a day-time interval."""
    return cohort.stay_durations(_admissions(spark, tables_dir))


def mortality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients, those with a death on any admission, and the ratio in percent."""
    return cohort.mortality_rate(_admissions(spark, tables_dir))


def deceased_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct patients with at least one admission that records a death."""
    return cohort.deceased_patients(_admissions(spark, tables_dir))


def sorted_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions (counted once) in patient, then admit time order, nulls first."""
    adm = _admissions(spark, tables_dir).dropDuplicates(["hadm_id"])
    return cohort.sort_admissions(adm.select("subject_id", "admittime", "hadm_id", "admission_type"))


def lab_events_head(spark: SparkSession, tables_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` admission-linked lab events by row id.

    Spark plans an ordered limit as a top-n per partition followed by one
    merge of those few rows, so the table is never sorted as a whole.
    """
    return linked_lab_events_keyed(spark, tables_dir).orderBy("row_id").limit(n)


def table_row_counts(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = COUNTED_TABLES) -> DataFrame:
    """Rows of each clinical table as stored, copies included.

    Each count reads no column, so Spark answers it from Parquet row-group
    metadata; the per-table rows are appended into one small report.
    """
    counts = [
        read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    report = counts[0]
    for more in counts[1:]:
        report = report.unionByName(more)
    return report


def cohort_prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24-hour first-admission cohort left-joined to its prescriptions:
    one row per prescription, or one row with null prescription columns."""
    rx = events.prescriptions_with_codes(read_table(spark, tables_dir, "prescriptions")).select(
        "hadm_id", F.col("row_id").alias("rx_row_id"), "drug", "gsn"
    )
    base = _cohort(spark, tables_dir).select("hadm_id", "subject_id", "stay_hours")
    return linkage.left_join_events(base, rx, "hadm_id").select(
        "hadm_id", "subject_id", "stay_hours", "rx_row_id", "drug", "gsn"
    )


def cohort_test_remainder(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TRAIN_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cohort admissions left after an exact training sample of ``n`` is drawn.

    The sample is :func:`splits.sample_exact` over the cohort and the remainder
    is its anti join; the sample side is one row per admission, so the anti
    join shuffles on ``hadm_id`` (or broadcasts when the planner measures the
    sample as small).  Fails when the cohort has fewer than ``n`` admissions.
    """
    base = _cohort(spark, tables_dir).select("hadm_id", "subject_id")
    train = splits.sample_exact(base, "hadm_id", n, seed)
    return splits.holdout_remainder(base, train, "hadm_id")


def wave_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last path component of every waveform file path."""
    files = read_table(spark, tables_dir, "wave_files").select("path")
    return files.select("path", basename("path").alias("file_name"))
