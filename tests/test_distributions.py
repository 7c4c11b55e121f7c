"""Tail probabilities and quantiles against published values."""

import math

import pytest
from pyspark.sql import functions as F

from pedalstat.functions import distributions as D
from pedalstat.functions.studentized_range import ptukey, qtukey
from pedalstat.operators.inference import (
    anova_from_moments,
    binomial_test,
    group_moments,
    mean_interval,
    proportion_power_curve,
    welch_from_moments,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_binomial_test_matches_published_result(spark):
    stats = spark.createDataFrame([(198, 1073)], "slow long, n long")
    row = binomial_test(stats, "slow", "n", 0.2, "less", 0.95).first()
    assert row.p_value == pytest.approx(0.1088, abs=5e-5)
    assert row.ci_high == pytest.approx(0.2051093, abs=1e-7)
    assert row.estimate == pytest.approx(0.1845294, abs=1e-7)


def test_binomial_test_all_successes(spark):
    stats = spark.createDataFrame([(5, 5)], "slow long, n long")
    row = binomial_test(stats, "slow", "n", 0.2, "less").first()
    assert row.p_value == 1.0 and row.ci_high == 1.0


def test_t_quantiles(spark):
    assert one(spark, D.t_quantile(F.lit(0.975), F.lit(4.0))) == pytest.approx(2.776445, abs=1e-6)
    assert one(spark, D.t_quantile(F.lit(0.975), F.lit(1.0))) == pytest.approx(12.7062, abs=1e-4)
    assert one(spark, D.t_quantile(F.lit(0.95), F.lit(30.0))) == pytest.approx(1.697261, abs=1e-6)
    assert one(spark, D.t_quantile(F.lit(0.975), F.lit(1e9))) == pytest.approx(1.959964, abs=1e-6)
    assert one(spark, D.t_quantile(F.lit(0.025), F.lit(4.0))) == pytest.approx(-2.776445, abs=1e-6)


def test_normal(spark):
    assert one(spark, D.normal_cdf(F.lit(1.959963984540054))) == pytest.approx(0.975, abs=1e-12)
    assert one(spark, D.normal_quantile(F.lit(0.05))) == pytest.approx(-1.644854, abs=1e-6)


def test_mean_interval(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5]] + [("b", 7.0)] +
                               [("c", 2.0), ("c", 2.0)], "g string, x double")
    rows = {r.g: r for r in mean_interval(df, ["g"], "x").collect()}
    assert rows["a"].ci_low == pytest.approx(3 - 1.963243, abs=1e-6)
    assert rows["a"].ci_high == pytest.approx(3 + 1.963243, abs=1e-6)
    assert rows["b"].ci_low is None and rows["b"].ci_high is None
    assert rows["c"].ci_low == 2.0 and rows["c"].ci_high == 2.0


def test_welch_interval_from_published_moments(spark):
    # moments reconstructed from a published two-sample comparison (rounded inputs)
    m1, m2, t, dof = 25.02425, 27.66453, -80.135, 1224267.0
    se = (m1 - m2) / t
    n_x = n_y = 612134.0
    # equal n and equal variances reproduce se and df closely enough for the interval
    v = se * se / 2 * n_x
    stats = spark.createDataFrame([(int(n_x), int(n_y), m1, m2, v, v)],
                                  "n_x long, n_y long, mean_x double, mean_y double, var_x double, var_y double")
    row = welch_from_moments(stats).first()
    assert row.ci_low == pytest.approx(-2.704855, abs=1e-5)
    assert row.ci_high == pytest.approx(-2.575701, abs=1e-5)
    assert row.df == pytest.approx(dof, rel=1e-3)


def test_welch_swap_negates_t(spark):
    stats = spark.createDataFrame([(10, 12, 5.0, 4.0, 2.0, 3.0), (12, 10, 4.0, 5.0, 3.0, 2.0)],
                                  "n_x long, n_y long, mean_x double, mean_y double, var_x double, var_y double")
    a, b = welch_from_moments(stats).collect()
    assert a.t == pytest.approx(-b.t) and a.p_value == pytest.approx(b.p_value)


def test_welch_degenerate_is_null(spark):
    stats = spark.createDataFrame([(1, 12, 5.0, 4.0, None, 3.0), (5, 5, 1.0, 1.0, 0.0, 0.0)],
                                  "n_x long, n_y long, mean_x double, mean_y double, var_x double, var_y double")
    for row in welch_from_moments(stats).collect():
        assert row.t is None and row.p_value is None and row.ci_low is None


def test_power_curve(spark):
    stats = spark.createDataFrame([(1073,)], "n long")
    curve = proportion_power_curve(stats, "n", 0.2, 0.05, 0.001, 150, 0.05, "less")
    got = {round(r.p, 3): r.power for r in curve.collect()}
    assert len(got) == 151
    assert got[0.17] == pytest.approx(0.812680, abs=1e-6)
    assert got[0.18] == pytest.approx(0.510229, abs=1e-6)
    assert got[0.2] == pytest.approx(0.05, abs=1e-9)


def test_anova_table(spark):
    rows = [("a", v) for v in (1.0, 2.0, 3.0)] + [("b", v) for v in (2.0, 3.0, 4.0)] + \
        [("c", v) for v in (6.0, 7.0, 8.0)]
    df = spark.createDataFrame(rows, "g string, y double")
    out = anova_from_moments(group_moments(df, ["g"], "y")).first()
    assert out.ss_between == pytest.approx(42.0) and out.ss_within == pytest.approx(6.0)
    assert out.f_value == pytest.approx(21.0)
    assert out.p_value == pytest.approx(0.001953125, rel=1e-6)
    assert (out.df_between, out.df_within) == (2, 6)


def test_anova_two_groups_is_pooled_t_squared(spark):
    rows = [("a", v) for v in (1.0, 4.0, 2.5, 3.0)] + [("b", v) for v in (5.0, 6.5, 4.0, 7.0)]
    df = spark.createDataFrame(rows, "g string, y double")
    out = anova_from_moments(group_moments(df, ["g"], "y")).first()
    import statistics
    a, b = [1.0, 4.0, 2.5, 3.0], [5.0, 6.5, 4.0, 7.0]
    sp2 = (3 * statistics.variance(a) + 3 * statistics.variance(b)) / 6
    t = (statistics.mean(a) - statistics.mean(b)) / math.sqrt(sp2 * (1 / 4 + 1 / 4))
    assert out.f_value == pytest.approx(t * t)


def test_studentized_range():
    assert qtukey(0.95, 10, float("inf")) == pytest.approx(4.474124, abs=2e-6)
    # two groups: q = sqrt(2) * t quantile
    assert qtukey(0.95, 2, 10.0) == pytest.approx(math.sqrt(2) * 2.228139, abs=1e-5)
    assert qtukey(0.95, 2, 3.0) == pytest.approx(math.sqrt(2) * 3.182446, abs=1e-4)
    assert qtukey(0.95, 3, 20.0) == pytest.approx(3.577935, abs=1e-4)
    assert ptukey(qtukey(0.9, 5, 50.0), 5, 50.0) == pytest.approx(0.9, abs=1e-9)
