"""Keys that join the clinical tables, checked for rows that the joins would lose, repeat or misplace."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import has_key, lenient_digits_long

MEASURES = ["stored", "copies", "missing", "orphans", "wrong_patient"]


def link_facts(rows: DataFrame, row_id: str, key: str, to: DataFrame, link: str) -> tuple[DataFrame, DataFrame]:
    """How many rows a link has, and which of them it fails.

    ``rows`` refer by ``key`` to ``to`` (``key``, and ``owner``, the patient it
    belongs to).  Gives counts as ``link, measure, value``, and one row per
    failing row with the ``finding`` ``orphans`` or ``wrong_patient``.  Rows
    without a key are counted before the join, where they would meet in one task.
    """
    text = F.col(key).cast("string")
    missing = ~has_key(text)
    counts = rows.agg(
        F.count(F.lit(1)).alias("stored"), F.count_distinct(row_id).alias("different"),
        F.count_distinct(F.when(missing, F.col(row_id))).alias("missing"),
    )
    facts = counts.select(
        F.lit(link).alias("link"), F.expr("stack(3, 'stored', stored, 'copies', stored - different, 'missing', missing)").alias("measure", "value")
    )
    number = lenient_digits_long(key) if rows.schema[key].dataType.simpleString() == "string" else F.col(key)
    keyed = rows.where(~missing).dropDuplicates([row_id]).select(
        F.col(row_id).alias("row_id"), "subject_id", text.alias("stored_key"), number.alias(key)
    )
    found = keyed.join(to.withColumn("known", F.lit(True)), key, "left")
    finding = F.when(F.col("known").isNull(), "orphans").when(~F.col("subject_id").eqNullSafe(F.col("owner")), "wrong_patient")
    failing = found.select(F.lit(link).alias("link"), finding.alias("finding"), "row_id", "subject_id", F.col("stored_key").alias("key"))
    return facts, failing.where("finding is not null")


def table_links(
    admissions: DataFrame, patients: DataFrame, icustays: DataFrame, prescriptions: DataFrame, lab_events: DataFrame, chart_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """``link_facts`` of all links between the clinical tables."""
    people = patients.select(F.col("subject_id").alias("patient"), F.col("subject_id").alias("owner")).distinct()
    stays = admissions.dropDuplicates(["hadm_id"]).select("hadm_id", F.col("subject_id").alias("owner"))

    def to_patients(rows: DataFrame, row_id: str, name: str) -> tuple[DataFrame, DataFrame]:
        return link_facts(rows.select(row_id, "subject_id", F.col("subject_id").alias("patient")), row_id, "patient", people, f"{name}.subject_id")

    links = [to_patients(admissions, "hadm_id", "admissions"), to_patients(icustays, "row_id", "icustays")]
    for name, rows in (("icustays", icustays), ("prescriptions", prescriptions), ("lab_events", lab_events), ("chart_events", chart_events)):
        links.append(link_facts(rows.select("row_id", "subject_id", "hadm_id"), "row_id", "hadm_id", stays, f"{name}.hadm_id"))
    return tuple(reduce(DataFrame.unionByName, part) for part in zip(*links))


def link_report(facts: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per link with all its measures, 0 where nothing was found."""
    found = findings.groupBy("link", F.col("finding").alias("measure")).agg(F.count(F.lit(1)).alias("value"))
    return facts.unionByName(found).groupBy("link").pivot("measure", MEASURES).agg(F.sum("value")).fillna(0, MEASURES)
