import datetime
import math
import os
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    shared = tempfile.mkdtemp(prefix="wardflow-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wardflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", shared)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


def normalize(value):
    """Comparable form of a result cell: doubles rounded to six places,
    sequences as tuples, rows as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _coarse(value):
    if isinstance(value, float):
        return round(value, 3)
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def rows_of(records):
    out = [tuple(normalize(v) for v in r) for r in records]
    return sorted(out, key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    """Equal multisets of rows, doubles compared to about six places."""
    assert len(got) == len(want)
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i}: {g!r} != {w!r}"


def duckdb_rows(tables_dir: str, sql: str, tables=None):
    import duckdb

    con = duckdb.connect()
    names = tables or [p.stem for p in Path(tables_dir).glob("*.parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, rows_of(result.fetchall())
