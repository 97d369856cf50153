"""CSV extracts that replace their own source, and writes that meet an earlier one."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from wardflow.plans import waveform_jobs
from wardflow.sources.tables import read_table


def marked(table):
    return table.withColumn("code", F.concat("code", F.lit("!")))


def test_linked_records_match_their_patients_stays(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    linked = waveform_jobs.link_records_to_patients(spark, tables, str(tmp_path / "report"))
    people = {r.subject_id: r.gender for r in read_table(spark, tables, "patients").collect()}
    stays = read_table(spark, tables, "icustays").dropDuplicates(["icustay_id"]).collect()
    want = set()
    for r in read_table(spark, tables, "wave_files").where("path like '%.hea'").select("path").distinct().collect():
        for s in stays:
            if f"p{s.subject_id:06d}" in r.path and s.subject_id in people:
                want.add((r.path, s.subject_id, s.icustay_id, s.hadm_id, people[s.subject_id]))
    got = rows_of(linked.drop("record_name").collect())
    assert want and sorted(got) == sorted(want)
    for name in ("signals", "diagnoses"):
        assert spark.read.parquet(str(tmp_path / "report" / name)).count() > 0
