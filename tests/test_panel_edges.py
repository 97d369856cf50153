"""Series panel operators on small hand-made panels."""

import pytest
from pyspark.sql import functions as F
from wardflow.operators import panel


def test_zscore_population_and_flat(spark):
    p = spark.createDataFrame(
        [(1, "a", 0, 1.0), (1, "a", 1, 2.0), (1, "a", 2, 3.0), (2, "a", 0, 5.0), (2, "a", 1, 5.0), (3, "a", 0, None)],
        "series_id long, channel string, t int, value double",
    )
    z = {(r.series_id, r.t): r.z for r in panel.zscore(p).collect()}
    assert z[(1, 0)] == pytest.approx(-1.224745, abs=1e-6)
    assert z[(1, 1)] == pytest.approx(0.0)
    assert z[(1, 2)] == pytest.approx(1.224745, abs=1e-6)
    assert z[(2, 0)] is None and z[(2, 1)] is None and z[(3, 0)] is None


def test_segment_rows_by_lengths(spark):
    rows = spark.createDataFrame([(p * 10, float(p)) for p in range(5)], "row_pos long, v double")
    series = spark.createDataFrame([(1, 2), (2, 3)], "series_id long, n_steps int")
    got = sorted((r.series_id, r.t, r.v) for r in panel.segment_rows(rows, series, ("v",)).collect())
    assert got == [(1, 0, 0.0), (1, 1, 1.0), (2, 0, 2.0), (2, 1, 3.0), (2, 2, 4.0)]
    short = spark.createDataFrame([(1, 2), (2, 2)], "series_id long, n_steps int")
    with pytest.raises(ValueError):
        panel.segment_rows(rows, short, ("v",))


def test_running_total_with_many_buckets(spark):
    from wardflow.operators.ranking import running_total

    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"), (F.col("id") % 5).alias("w"))
    ranked = running_total(df, "k", "w", width=300).collect()
    got = sorted((r.k, r._rank) for r in ranked)
    expect, acc = [], 0
    for i in range(5000):
        expect.append((i * 7 + 3, acc))
        acc += i % 5
    assert got == expect
