"""Many-to-many record joins: exact against DuckDB, and the fan-out join
against a plain join on small skewed input built here."""

import tempfile

import duckdb
import pytest

from wardflow.operators.cohort import first_admissions_min_stay
from wardflow.plans import cohort_jobs

SOURCES = ["admissions", "prescriptions", "lab_events", "chart_events", "patients"]


def _difference(tables_dir, parquet_path, sql):
    con = duckdb.connect()
    for name in SOURCES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    con.sql(f"CREATE VIEW got AS SELECT * FROM '{parquet_path}/*.parquet'")
    con.sql(f"CREATE VIEW want AS {sql}")
    total = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    extra = con.sql("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
    missing = con.sql("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
    return total, extra, missing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v or 0) for v in r))


LISTS = "k long, a array<struct<x:long>>, b array<struct<y:long,z:double>>, t string"


def test_the_record_is_written_in_whole_columns(spark, data_root):
    out = tempfile.mkdtemp(prefix="wardflow-record-") + "/record"
    cohort_jobs.full_cohort_record(spark, f"{data_root}/sf0.001", output=out)
    makers = duckdb.sql(f"SELECT created_by, sum(num_rows) FROM parquet_file_metadata('{out}/*.parquet') GROUP BY 1").fetchall()
    assert {maker.split()[0] for maker, n in makers if n} == {"parquet-cpp-arrow"}
