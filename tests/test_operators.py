"""Operators on small hand-made tables, with NULLs, ties and repeated keys."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalstat.operators.aggregates import exact_percentiles, harmonic_mean, pearson, weighted_harmonic_mean
from pedalstat.operators.binning import (array_histogram, band_index, boxplot_stats, histogram, kernel_density,
                                         kernel_sums)
from pedalstat.operators.profile import completeness, missing_patterns, summary_temporal
from pedalstat.operators.quantiles import exact_quantiles
from pedalstat.operators.relational import apply_station_fixes, exclude_dates, last_per_key, null_safe_join


def test_band_index_right_closed(spark):
    breaks = F.array(*[F.lit(b) for b in range(15, 101, 5)])
    df = spark.createDataFrame([(v,) for v in [15, 16, 20, 21, 100, 101, None]], "x int")
    idx = band_index("x", breaks, 18)
    got = [r[0] for r in df.select(F.when(idx.isNotNull(), breaks[idx - 1])).collect()]
    assert got == [None, 15, 15, 20, 95, None, None]


def test_histogram_width(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (1.6,), (9.0,), (None,)], "x double")
    got = [(r.bin_center, r["count"]) for r in histogram(df, "x", width=3.0).orderBy("bin").collect()]
    assert got == [(0.0, 2), (3.0, 1), (6.0, 0), (9.0, 1)]


def test_histogram_lowest_edge_and_constant(spark):
    df = spark.createDataFrame([(1.5,), (4.5,)], "x double")
    got = [(r.bin, r["count"]) for r in histogram(df, "x", width=3.0).orderBy("bin").collect()]
    assert got == [(1, 2)]
    const = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    rows = histogram(const, "x", bins=80).collect()
    assert [(r.bin, r.bin_center, r["count"]) for r in rows] == [(0, 7.0, 2)]


def test_histogram_density_sums_to_one(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame([("a", float(v)) for v in rng.normal(size=300)], "g string, x double")
    h = histogram(df, "x", width=0.25, by=["g"], density=True)
    assert h.agg(F.sum(F.col("density") * 0.25)).first()[0] == pytest.approx(1.0)


def test_quantiles_and_fence(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    q = df.agg(exact_percentiles("x", [0.25, 0.5, 0.75]).alias("q")).first().q
    assert q == [1.75, 3.0, 5.5]
    whole = df.select(F.col("x").cast("long").alias("x"))
    assert exact_quantiles(whole, ["x"], [0.25, 0.5, 0.75]) == {"x": [1.75, 3.0, 5.5]}


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(-10**6, 10**12, size=20000)
    vals[:500] = vals[0]  # heavy ties
    small = vals % 7
    df = spark.createDataFrame([(int(v), int(w), None if w else 5) for v, w in zip(vals, small)],
                               "x long, y long, z long").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["x", "y", "z"], probs)
    assert got["x"] == pytest.approx(list(np.quantile(vals.astype(float), probs)), rel=1e-12)
    assert got["y"] == pytest.approx(list(np.quantile(small.astype(float), probs)), rel=1e-12)
    assert got["z"] == [5.0] * 7


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None, 3)], "x long, y long")
    assert exact_quantiles(df, ["x", "y"], [0.5]) == {"x": [None], "y": [3.0]}


def test_summary_temporal_truncates_to_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 0, 0, 0, 900000),), (dt.datetime(2018, 1, 1, 0, 0, 2),),
                                (None,)], "ts timestamp_ntz")
    row = summary_temporal(df, ["ts"]).first()
    assert row["min"] == dt.datetime(2018, 1, 1, 0, 0, 0)
    assert row["median"] == dt.datetime(2018, 1, 1, 0, 0, 1)
    assert row["missing"] == 1


def test_last_per_key_keeps_null(spark):
    df = spark.createDataFrame([(1, 30, 2015, 1), (1, None, 2016, 2), (2, 40, 2017, 5), (2, 41, 2017, 3)],
                               "rider_id long, age int, file_year int, line_no long")
    got = {r.rider_id: r.age for r in last_per_key(df, "rider_id", "age", ["file_year", "line_no"]).collect()}
    assert got == {1: None, 2: 40}


def test_harmonic_means(spark):
    df = spark.createDataFrame([("a", 10.0, 1.0), ("a", 20.0, 3.0), ("b", 10.0, 1.0), ("b", 0.0, 3.0)],
                               "g string, v double, w double")
    rows = {r.g: r for r in df.groupBy("g").agg(harmonic_mean("v").alias("h"),
                                                 weighted_harmonic_mean("v", "w").alias("wh")).collect()}
    assert rows["a"].h == pytest.approx(13.333333, abs=1e-6) and rows["a"].wh == pytest.approx(16.0)
    assert rows["b"].h == 0.0 and rows["b"].wh == 0.0


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None


def test_completeness(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, None), (4, None)], "a int, b int")
    rows = {r.column_name: r for r in completeness(df).collect()}
    assert rows["a"].completeness == pytest.approx(1 - 1 / 3) and rows["a"].present_fraction == 0.75
    assert rows["b"].completeness is None and rows["b"].present_fraction == 0.0


def test_missing_patterns_skip_complete_rows(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (None, None), (None, 5)], "a int, b int")
    got = {r.pattern: r.rows for r in missing_patterns(df, ["a", "b"]).collect()}
    assert got == {"a": 2, "a,b": 1}


def test_null_safe_join_and_exclude_dates(spark):
    left = spark.createDataFrame([(None, 1), (2, 2)], "k int, v int")
    right = spark.createDataFrame([(None, "x"), (2, "y")], "k int, w string")
    got = sorted((r.v, r.w) for r in null_safe_join(left, right, ["k"]).collect())
    assert got == [(1, "x"), (2, "y")]
    days = spark.createDataFrame([(dt.date(2018, 1, 1),), (None,), (dt.date(2018, 1, 2),)], "d date")
    cal = spark.createDataFrame([(dt.date(2018, 1, 1),)], "h date")
    kept = sorted(r.d is None for r in exclude_dates(days, "d", cal, "h").collect())
    assert kept == [False, True]


def test_station_fix_overwrites_existing_values(spark):
    trips = spark.createDataFrame(
        [(1, "Old Place", 120, -1.0, -2.0, "old street", "Other", 5, -3.0, -4.0, "x")],
        "trip_id long, origin_name string, origin_station_id long, origin_lon double, origin_lat double, "
        "origin_address string, dest_name string, dest_station_id long, dest_lon double, dest_lat double, "
        "dest_address string")
    fixes = spark.createDataFrame([("Old Place", 120, -34.6, -58.4, "new street")],
                                  "station_name string, station_id long, lat double, lon double, address string")
    row = apply_station_fixes(trips, fixes).first()
    assert (row.origin_lat, row.origin_lon, row.origin_address) == (-34.6, -58.4, "new street")
    assert (row.dest_station_id, row.dest_address) == (5, "x")


def test_boxplot_against_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.exponential(20, size=2000), 2)
    df = spark.createDataFrame([("w", float(v)) for v in vals], "g string, x double")
    row = boxplot_stats(df, "x", ["g"]).first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (row.q1, row.median, row.q3) == pytest.approx((q1, med, q3))
    assert row.lower_whisker == vals[vals >= lo].min() and row.upper_whisker == vals[vals <= hi].max()
    assert row.outliers == int(((vals < lo) | (vals > hi)).sum())


def test_kernel_density_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=400)
    df = spark.createDataFrame([("r", float(v)) for v in vals], "g string, v double")
    out = kernel_density(df, "v", ["g"], points=512).orderBy("point").toPandas()
    s = vals.std(ddof=1)
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    bw = 0.9 * min(s, (q3 - q1) / 1.34) * len(vals) ** -0.2
    x = np.linspace(vals.min(), vals.max(), 512)
    dens = np.exp(-0.5 * ((x[:, None] - vals[None, :]) / bw) ** 2).sum(axis=1) / (len(vals) * bw * np.sqrt(2 * np.pi))
    assert len(out) == 512
    assert np.allclose(out["x"], x) and np.allclose(out["density"], dens, rtol=1e-10)


def test_kernel_sums_match_the_full_sum():
    rng = np.random.default_rng(4)
    for values in (rng.normal(size=1000), np.r_[rng.normal(size=50), 400.0], np.array([1.0, 1.0, 2.0])):
        for bandwidth in (0.001, 0.2, 5.0):
            x = np.linspace(values.min(), values.max(), 512)
            full = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).sum(axis=1)
            got = kernel_sums(values, values.min(), (values.max() - values.min()) / 511, 512, bandwidth)
            assert np.allclose(got, full, rtol=1e-9, atol=1e-9)


def test_array_histogram_matches_rows(spark):
    values = [-0.25, -0.25, 0.13, 0.124, 0.125, 0.375, 2.0, None, float("nan")]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 0.125), ("c", None)], "g string, x double")
    arrays = rows.groupBy("g").agg(F.array_agg("x").alias("v"))
    want = histogram(rows.where("not isnan(x)"), "x", width=0.25, by=["g"], density=True)
    assert sorted(array_histogram(arrays, "v", ["g"], 0.25).collect()) == sorted(want.collect())
