"""Waveform archive jobs over the archive table ``wave_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.keys import patient_id_from_path
from wardflow.operators import profile, recordings
from wardflow.operators.cohort import first_admissions_min_stay
from wardflow.plans.cohort_jobs import diagnosis_prevalence, stays_patients
from wardflow.session import new_output_path
from wardflow.sources import waveforms
from wardflow.sources.tables import read_table

HEAD_SAMPLES = 5


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wave_files")


def waveform_header_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waveforms.header_catalog(_files(spark, tables_dir))


def header_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waveforms.header_attributes(waveform_header_scan(spark, tables_dir))


def waveform_signal_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waveforms.decode_signals(_files(spark, tables_dir))


def waveform_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waveforms.decode_signals(_files(spark, tables_dir), max_samples=HEAD_SAMPLES)


def waveform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waveforms.record_summary(_files(spark, tables_dir))


def waveform_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record and signal: samples, missing samples, mean and population
    deviation; partial aggregation runs in the same stage as the decoding."""
    samples = waveform_signal_scan(spark, tables_dir)
    return samples.groupBy("path", "channel_index", "channel").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_pop"),
    )


def link_records_to_patients(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every header linked to its patient's ICU stays and demographics through
    the patient id in its path.

    A summary of each record's decoded signals (``signals``) and the prevalence
    of diagnoses (``diagnoses``) are written beside it under ``report_dir``.
    """
    report_dir = report_dir or new_output_path(spark, "record_report")
    waveform_channel_stats(spark, tables_dir).write.parquet(f"{report_dir}/signals")
    diagnosis_prevalence(spark, tables_dir).write.parquet(f"{report_dir}/diagnoses")
    heads = waveforms.parse_headers(_files(spark, tables_dir)).select(
        "path", "record_name", patient_id_from_path("path").alias("subject_id")
    ).filter(F.col("subject_id").isNotNull())
    stays = stays_patients(spark, tables_dir).select("subject_id", "icustay_id", "hadm_id", "gender")
    return heads.join(stays, "subject_id").select("path", "record_name", "subject_id", "icustay_id", "hadm_id", "gender")


def _nearest_stays(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    day = F.regexp_replace("base_date", r"^(\d+)/(\d+)/(\d+)$", "$3-$2-$1")
    # A header that lacks its rate or length is a recording too.
    begun = waveforms.parse_headers(files).where("n_seg is not null").select(
        "path", patient_id_from_path("path").alias("subject_id"),
        F.concat(day, F.lit(" "), "base_time").try_cast("timestamp_ntz").alias("started"),
    )
    return profile.nearest_stays(begun, read_table(spark, tables_dir, "icustays"))


def recording_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ICU stay during which each multi-segment recording began, or else the patient's nearest one."""
    return _nearest_stays(spark, tables_dir, _files(spark, tables_dir))


def cohort_waveform_series(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per-minute series of the monitor recordings that began during the cohort's ICU stays, written and read back."""
    files = read_table(spark, tables_dir, "stay_wave_files")
    during = _nearest_stays(spark, tables_dir, files).where("hours_apart = 0")
    cohort = first_admissions_min_stay(read_table(spark, tables_dir, "admissions"))
    output = output or new_output_path(spark, "cohort_waveform_series")
    recordings.admission_minutes(files, during, cohort).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def waveform_archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state of every archive file: unreadable headers, and missing, short or unused files."""
    return recordings.audit_archive(_files(spark, tables_dir))


def waveform_record_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every multi-segment recording as one continuous per-second series per signal."""
    return recordings.recording_timeline(_files(spark, tables_dir))
