"""Nesting is reversible, and mean padding keeps each channel's prefix and mean."""

import math

import pytest
from pyspark.sql import functions as F

from wardflow.operators import panel
from wardflow.plans import panel_jobs


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nested_vitals_unnest_to_the_long_panel(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    nested = panel_jobs.raw_nested_vitals(spark, tables_dir)
    back = nested.select(
        "series_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("v")) for c in panel.VITAL_CHANNELS])).alias("s"),
    ).select("series_id", "s.channel", F.posexplode("s.v").alias("t", "value"))
    got = sorted((r.series_id, r.channel, r.t, r.value) for r in back.collect())
    want = sorted(
        (r.series_id, r.channel, r.t, r.value)
        for r in panel_jobs.segment_by_lengths(spark, tables_dir).select("series_id", "channel", "t", "value").collect()
    )
    assert len(got) == len(want)
    assert all(g[:3] == w[:3] and _same(g[3], w[3]) for g, w in zip(got, want))


def test_padding_keeps_prefix_and_mean(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    longest = max(r.n_steps for r in spark.read.parquet(f"{tables_dir}/vital_series.parquet").collect())
    lengths = {r.series_id: r.n_steps for r in spark.read.parquet(f"{tables_dir}/vital_series.parquet").collect()}
    z = {}
    for r in panel_jobs.zscore_series(spark, tables_dir).collect():
        z[(r.series_id, r.channel, r.t)] = r.z
    for row in panel_jobs.nest_panel(spark, tables_dir).collect():
        n = lengths[row.series_id]
        for c in panel.VITAL_CHANNELS:
            values = row[c]
            assert len(values) == longest
            prefix = [z[(row.series_id, c, t)] for t in range(n)]
            assert all(_same(a, b) for a, b in zip(values[:n], prefix))
            present = [v for v in prefix if v is not None]
            if present and n < longest:
                mean = sum(present) / len(present)
                assert all(_same(v, mean) for v in values[n:])
