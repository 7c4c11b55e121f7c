"""Property checks on small generated tables."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalstat.operators.aggregates import harmonic_mean, weighted_harmonic_mean
from pedalstat.operators.binning import histogram

speeds = st.lists(st.floats(min_value=0.5, max_value=60, allow_nan=False), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(speeds)
def test_harmonic_mean_at_most_arithmetic(spark, values):
    df = spark.createDataFrame([(v, 1.0) for v in values], "v double, w double")
    row = df.agg(harmonic_mean("v").alias("h"), weighted_harmonic_mean("v", "w").alias("wh"),
                 F.avg("v").alias("a")).first()
    assert row.h <= row.a * (1 + 1e-12)
    assert math.isclose(row.h, row.wh, rel_tol=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=1, max_size=60),
       st.sampled_from([0.5, 1.0, 3.0]))
def test_histogram_counts_every_value_once(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    h = histogram(df, "x", width=width).toPandas()
    assert h["count"].sum() == len(values)
    bins = sorted(h.bin)
    assert bins == list(range(bins[0], bins[-1] + 1))
    lo = min(values)
    for v in values:
        k = max(math.ceil(v / width - 0.5), math.floor(lo / width - 0.5) + 1)
        assert k in set(h.bin)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=2, max_size=50), st.integers(1, 7))
def test_results_survive_repartitioning(spark, values, parts):
    from pedalstat.operators.inference import group_moments
    df = spark.createDataFrame([(i % 3, float(v)) for i, v in enumerate(values)], "g int, y double")
    a = sorted(tuple(r) for r in group_moments(df, ["g"], "y").collect())
    b = sorted(tuple(r) for r in group_moments(df.repartition(parts), ["g"], "y").collect())
    for ra, rb in zip(a, b):
        assert ra[:2] == rb[:2] and math.isclose(ra[2], rb[2], rel_tol=1e-12)
        assert (ra[3] is None and rb[3] is None) or math.isclose(ra[3], rb[3], rel_tol=1e-9, abs_tol=1e-12)
