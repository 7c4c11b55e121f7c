"""Bootstrap, percentile intervals and exact-size sampling."""

import math
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalstat.operators import resampling
from pedalstat.operators.resampling import GroupSums, bootstrap_correlation, percentile_interval
from pedalstat.operators.sampling import sample_exact


def _route_rows(spark, n=300, seed=11):
    rng = np.random.default_rng(seed)
    age = rng.integers(16, 80, size=n)
    dur = 20 + 0.3 * age + rng.normal(0, 8, size=n)
    rows = [(1, 2, i, float(a), float(d)) for i, (a, d) in enumerate(zip(age, dur))]
    rows += [(3, 4, 10_000 + i, float(a), 5.0) for i, a in enumerate(age[:50])]  # constant duration
    return spark.createDataFrame(rows, "o long, d long, trip_id long, x double, y double"), age, dur


def test_bootstrap_is_reproducible_and_complete(spark):
    df, age, dur = _route_rows(spark)
    a = bootstrap_correlation(df, ["o", "d"], "x", "y", 1000, 0)
    b = bootstrap_correlation(df.repartition(13), ["o", "d"], "x", "y", 1000, 0)
    pa, pb = a.toPandas().sort_values(["o", "replicate"]), b.toPandas().sort_values(["o", "replicate"])
    assert len(pa) == 2000 and (pa.groupby("o").size() == 1000).all()
    assert np.allclose(pa.statistic.fillna(9).values, pb.statistic.fillna(9).values)
    main = pa[pa.o == 1].statistic
    assert main.between(-1, 1).all()
    assert pa[pa.o == 3].statistic.isna().all()
    r = np.corrcoef(age, dur)[0, 1]
    assert abs(main.mean() - r) < 0.02
    # a large independent multinomial bootstrap of the same rows
    rng = np.random.default_rng(99)
    idx = rng.integers(0, len(age), size=(4000, len(age)))
    ref = np.array([np.corrcoef(age[i], dur[i])[0, 1] for i in idx])
    assert abs(main.std() / ref.std() - 1) < 0.15
    other = bootstrap_correlation(df, ["o", "d"], "x", "y", 1000, 1).toPandas()
    assert not np.allclose(other.sort_values(["o", "replicate"]).statistic.fillna(9).values,
                           pa.statistic.fillna(9).values)


def test_every_replicate_draws_all_rows(monkeypatch):
    """Draws per cell are multinomial, in one block of cells or many."""
    counts = np.array([40, 1, 7, 300, 12, 3, 37])
    n = int(counts.sum())
    cells = np.column_stack([np.eye(len(counts)), counts])
    for block in (1, 3, 1024):
        monkeypatch.setattr(resampling, "BLOCK_CELLS", block)
        group = GroupSums(n, 4000, 7, 12345)
        for part in (cells[:2], cells[2:6], cells[6:]):
            group.add(part, lambda c: c)
        sums = group.sums(lambda c: c)
        assert (sums[:, 0] == counts).all() and (sums.sum(axis=0) == n).all()
        drawn = sums[:, 1:]
        assert np.allclose(drawn.mean(axis=1), counts, atol=6 * np.sqrt(counts / 4000).max())
        expected = n * (np.diag(counts / n) - np.outer(counts, counts) / n ** 2)
        assert np.allclose(np.cov(drawn), expected, atol=0.1 * expected.max())


def test_draws_of_a_large_group_are_multinomial(monkeypatch):
    """As above where rows are drawn one by one, which is faster than a count for each cell."""
    counts = np.tile([1, 4, 2, 1, 7, 1], 50)
    n, kinds = int(counts.sum()), np.tile(np.eye(6), (50, 1))
    expected = np.bincount(np.tile(np.arange(6), 50), counts)
    for block in (64, 1024):
        monkeypatch.setattr(resampling, "BLOCK_CELLS", block)
        group = GroupSums(n, 4000, 7, 12345)
        group.random = SimpleNamespace(binomial=group.random.binomial, integers=group.random.integers)
        group.add(np.column_stack([kinds, counts]), lambda c: c)
        sums = group.sums(lambda c: c)
        assert (sums[:, 0] == expected).all() and (sums.sum(axis=0) == n).all()
        assert np.allclose(sums[:, 1:].mean(axis=1), expected, atol=6 * np.sqrt(expected / 4000).max())
        spread = n * (np.diag(expected / n) - np.outer(expected, expected) / n ** 2)
        assert np.allclose(np.cov(sums[:, 1:]), spread, atol=0.1 * spread.max())


def test_equal_rows_and_repartitioning_do_not_matter(spark, monkeypatch):
    df, age, dur = _route_rows(spark)
    monkeypatch.setattr(resampling, "BLOCK_CELLS", 64)
    doubled = df.union(df.limit(100))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    a = bootstrap_correlation(doubled, ["o", "d"], "x", "y", 200, 5).orderBy("o", "replicate").collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    b = bootstrap_correlation(doubled.repartition(7), ["o", "d"], "x", "y", 200, 5).orderBy("o", "replicate").collect()
    assert len(a) == 400 and a == b


def _boot_ci(values, conf=0.95):
    t = np.sort(np.asarray([v for v in values if v is not None and math.isfinite(v)]))
    r = len(t)
    out = []
    for q in ((1 - conf) / 2, 1 - (1 - conf) / 2):
        rk = (r + 1) * q
        k = int(math.floor(rk))
        if k == rk:
            out.append(t[k - 1])
        elif k <= 0:
            out.append(t[0])
        elif k >= r:
            out.append(t[-1])
        else:
            nd = NormalDist()
            z, zk, zk1 = nd.inv_cdf(q), nd.inv_cdf(k / (r + 1)), nd.inv_cdf((k + 1) / (r + 1))
            out.append(t[k - 1] + (z - zk) / (zk1 - zk) * (t[k] - t[k - 1]))
    return r, out


def test_percentile_interval_matches_definition(spark):
    rng = np.random.default_rng(2)
    vals = [float(v) for v in rng.normal(size=1000)]
    vals[:7] = [None, float("nan"), float("inf"), None, 0.5, 0.5, 0.5]
    small = [0.1, 0.3, None]
    rows = [("a", i, v) for i, v in enumerate(vals)] + [("b", i, v) for i, v in enumerate(small)]
    df = spark.createDataFrame(rows, "g string, replicate int, statistic double")
    got = {r.g: r for r in percentile_interval(df, ["g"]).collect()}
    for g, src in (("a", vals), ("b", small)):
        r, (lo, hi) = _boot_ci(src)
        assert got[g].replicates == r
        assert got[g].ci_low == pytest.approx(lo) and got[g].ci_high == pytest.approx(hi)


def test_sample_exact_size_and_stability(spark):
    df = spark.range(5000).select(F.col("id").alias("trip_id"), (F.col("id") % 7).alias("weekday"))
    s1 = sample_exact(df, "trip_id", 1200, seed=3)
    s2 = sample_exact(df.repartition(11), "trip_id", 1200, seed=3)
    a = sorted(r.trip_id for r in s1.collect())
    b = sorted(r.trip_id for r in s2.collect())
    assert len(a) == 1200 and a == b and len(set(a)) == 1200
    assert sample_exact(df, "trip_id", 9000).count() == 5000
    c = sorted(r.trip_id for r in sample_exact(df, "trip_id", 1200, seed=4).collect())
    assert c != a
    shares = s1.groupBy("weekday").count().toPandas().set_index("weekday")["count"] / 1200
    se = math.sqrt((1 / 7) * (6 / 7) / 1200)
    assert (abs(shares - 1 / 7) <= 4 * se).all()


def test_sample_of_what_an_earlier_sample_left(spark):
    df = spark.range(5000).withColumnRenamed("id", "trip_id")
    first = sample_exact(df, "trip_id", 2000, seed=3)
    rest = df.join(first, "trip_id", "left_anti")
    assert sample_exact(rest, "trip_id", 500, seed=3).count() == 500


def test_bootstrap_custom_statistic_mean(spark):
    from pedalstat.operators.resampling import bootstrap_statistic

    rng = np.random.default_rng(8)
    vals = rng.exponential(10, size=400)
    rows = [("a", i, float(v)) for i, v in enumerate(vals)] + [("b", 1000, 3.0), ("b", 1001, None)]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    out = bootstrap_statistic(df, ["g"], {"v": F.col("v")}, lambda s: s["sum_v"] / s["n"], 500, 2)
    pdf = out.toPandas()
    assert (pdf.groupby("g").size() == 500).all()
    a = pdf[pdf.g == "a"].statistic
    assert abs(a.mean() - vals.mean()) < 0.1 * vals.std() / math.sqrt(400) * 10
    assert abs(a.std() / (vals.std(ddof=1) / math.sqrt(400)) - 1) < 0.15
    assert (pdf[pdf.g == "b"].statistic == 3.0).all()
    split = bootstrap_statistic(df, ["g"], {"v": F.col("v")}, lambda s: s["n"], 50, 2)
    # every replicate of a group draws exactly n rows
    assert set(split.where(F.col("g") == "a").toPandas().statistic) == {400.0}
