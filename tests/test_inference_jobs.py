"""Jobs without an exact SQL form, checked against plain-Python statistics."""

import math
import statistics as st

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalstat.plans import age, durations, routes, volume
from pedalstat.plans.cleaning import CLEAN_TRIPS_SQL
from tests import plain_stats as R
from tests.duck import TABLES


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def test_weekday_seasonality(spark, medium_dir):
    got = {r.weekday: r for r in volume.weekday_seasonality(spark, medium_dir).collect()}
    daily = duck(medium_dir, "SELECT dayofweek(d) + 1 AS wd, n FROM (SELECT CAST(start_ts AS DATE) d, "
                             "COUNT(DISTINCT trip_id) n FROM bike_trips GROUP BY 1)")
    assert set(got) == set(daily.wd)
    for wd, g in daily.groupby("wd"):
        vals = list(g.n.astype(float))
        m, s, n = st.mean(vals), st.stdev(vals), len(vals)
        half = R.t_ppf(0.975, n - 1) * s / math.sqrt(n)
        row = got[wd]
        assert row.n_days == n and row.mean_trips == pytest.approx(m)
        assert row.ci_low == pytest.approx(m - half, rel=1e-9) and row.ci_high == pytest.approx(m + half, rel=1e-9)


def test_duration_by_gender(spark, medium_dir):
    row = durations.duration_by_gender(spark, medium_dir).first()
    d = duck(medium_dir, f"SELECT user_gender g, duration_min x FROM ({CLEAN_TRIPS_SQL}) "
                         "WHERE duration_min IS NOT NULL AND user_gender IN ('M', 'F')")
    x, y = list(d[d.g == "M"].x), list(d[d.g == "F"].x)
    t, df, p, lo, hi = R.welch(x, y)
    assert (row.n_x, row.n_y) == (len(x), len(y))
    assert row.t == pytest.approx(t, rel=1e-9) and row.df == pytest.approx(df, rel=1e-9)
    assert row.p_value == pytest.approx(p, rel=1e-6, abs=1e-300)
    assert row.ci_low == pytest.approx(lo, rel=1e-9) and row.ci_high == pytest.approx(hi, rel=1e-9)


def test_holiday_volume_test(spark, medium_dir):
    row = volume.holiday_volume_test(spark, medium_dir).first()
    daily = duck(medium_dir, f"WITH cal AS ({volume.HOLIDAY_CALENDAR_SQL}) "
                             "SELECT d, n, d IN (SELECT holiday_date FROM cal) AS hol FROM "
                             "(SELECT CAST(start_ts AS DATE) d, COUNT(DISTINCT trip_id) n FROM bike_trips GROUP BY 1)")
    x, y = list(daily[daily.hol].n.astype(float)), list(daily[~daily.hol].n.astype(float))
    t, df, p, lo, hi = R.welch(x, y)
    assert row.n_x == len(x) and row.t == pytest.approx(t, rel=1e-9)
    assert row.p_value == pytest.approx(p, rel=1e-6, abs=1e-300)
    assert row.ci_low == pytest.approx(lo, rel=1e-9)


def test_station_opening_effect(spark, medium_dir):
    got = {r.station_id: r for r in volume.station_opening_effect(spark, medium_dir).collect()}
    daily = duck(medium_dir, volume.STATION_DAILY_COUNTS_SQL)
    for sid in [1, 9, 57, 120]:
        g = daily[daily.station_id == sid]
        after = g.start_date >= np.datetime64("2018-05-17")
        x, y = list(g[after].trips.astype(float)), list(g[~after].trips.astype(float))
        t, df, p, lo, hi = R.welch(x, y, alternative="greater")
        row = got[sid]
        assert row.t == pytest.approx(t, rel=1e-9) and row.df == pytest.approx(df, rel=1e-9)
        assert row.p_value == pytest.approx(p, rel=1e-6, abs=1e-300)
        assert row.ci_low == pytest.approx(lo, rel=1e-9) and row.ci_high == math.inf


def test_route_slow_share_and_power(spark, medium_dir):
    tests = {(r.origin_station_id, r.dest_station_id): r
             for r in routes.route_slow_share_test(spark, medium_dir).collect()}
    for key in [(9, 66), (1, 1)]:
        row = tests[key]
        assert row.p_value == pytest.approx(R.binom_cdf(row.slow, row.n, 0.2), rel=1e-9)
        want = 1.0 if row.slow == row.n else R.beta_ppf(0.95, row.slow + 1, row.n - row.slow)
        assert row.ci_high == pytest.approx(want, rel=1e-9)
    power = routes.route_test_power(spark, medium_dir).where(
        (F.col("origin_station_id") == 9) & (F.col("dest_station_id") == 66)).collect()
    assert len(power) == 151
    n = tests[(9, 66)].n
    for r in power:
        h = 2 * math.asin(math.sqrt(r.p)) - 2 * math.asin(math.sqrt(0.2))
        assert r.power == pytest.approx(R.norm_cdf(R.norm_ppf(0.05) - h * math.sqrt(n)), rel=1e-9)


def test_age_bands_anova_and_tukey(spark, medium_dir):
    anova = age.age_band_anova(spark, medium_dir).first()
    breaks = sorted(r.break_value for r in age.age_decile_breaks(spark, medium_dir).collect())
    pdf = age.trips_with_age(spark, medium_dir).select("age", "duration_min").dropna().toPandas()
    pdf = pdf[(pdf.age > breaks[0]) & (pdf.age <= breaks[-1])]
    pdf["band_lower"] = np.array(breaks)[np.searchsorted(breaks, pdf.age.to_numpy()) - 1]
    groups = [g.duration_min.to_numpy() for _, g in pdf.groupby("band_lower")]
    grand = pdf.duration_min.mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(pdf)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    assert (anova.df_between, anova.df_within) == (k - 1, n - k)
    assert anova.ss_between == pytest.approx(ssb, rel=1e-9) and anova.ss_within == pytest.approx(ssw, rel=1e-9)
    assert anova.f_value == pytest.approx(f, rel=1e-9)
    assert anova.p_value == pytest.approx(R.f_sf(f, k - 1, n - k), rel=1e-6)
    tukey = age.age_band_tukey(spark, medium_dir).collect()
    assert len(tukey) == k * (k - 1) // 2
    means = {b: g.duration_min.mean() for b, g in pdf.groupby("band_lower")}
    for r in tukey:
        assert r.band_i_lower < r.band_j_lower
        assert r.diff == pytest.approx(means[r.band_j_lower] - means[r.band_i_lower], rel=1e-9, abs=1e-9)
        assert r.ci_low < r.diff < r.ci_high and 0 <= r.p_adj <= 1


def test_trip_sample_properties(spark, medium_dir):
    s = durations.trip_sample(spark, medium_dir)
    pdf = s.toPandas()
    assert len(pdf) == 20000 and pdf.trip_id.is_unique
    pop = duck(medium_dir, "SELECT dayofweek(start_ts) + 1 AS wd, COUNT(*) c FROM "
                           "(SELECT DISTINCT trip_id, start_ts FROM bike_trips) GROUP BY 1")
    total = pop.c.sum()
    shares = pdf.weekday.value_counts() / len(pdf)
    for wd, c in zip(pop.wd, pop.c):
        p = c / total
        se = math.sqrt(p * (1 - p) / 20000)
        assert abs(shares.get(wd, 0) - p) <= 4 * se


def test_approximate_quantiles_within_rank_bound(spark, medium_dir):
    got = durations.approx_duration_quantiles_by_station(spark, medium_dir).toPandas()
    d = duck(medium_dir, f"SELECT origin_station_id s, duration_min x FROM ({CLEAN_TRIPS_SQL}) "
                         "WHERE duration_min IS NOT NULL AND origin_station_id IS NOT NULL")
    for _, row in got.iterrows():
        vals = np.sort(d[d.s == row.origin_station_id].x.to_numpy())
        assert row.n == len(vals)
        tol = max(1, 0.01 * len(vals))
        for p, v in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            assert np.isclose(vals, v).any()
            lo, hi = np.searchsorted(vals, v - 1e-9, "left") + 1, np.searchsorted(vals, v + 1e-9, "right")
            assert lo - tol <= p * len(vals) <= hi + tol


def test_approximate_distinct_riders(spark, medium_dir):
    est = volume.approx_daily_distinct_riders(spark, medium_dir).toPandas().set_index("start_date")
    exact = volume.daily_distinct_riders(spark, medium_dir).toPandas().set_index("start_date")
    rel = (est.riders_estimate - exact.riders).abs() / exact.riders
    assert (rel <= 0.10).all() and (rel <= 0.05).mean() >= 0.95
    assert (est.riders_estimate[exact.riders == 1] == 1).all()


def test_bootstrap_outputs_agree(spark, small_dir):
    reps = age.route_correlation_bootstrap(spark, small_dir).toPandas()
    ci = age.route_correlation_ci(spark, small_dir).toPandas()
    hist = age.bootstrap_replicate_histogram(spark, small_dir).toPandas()
    assert (reps.groupby(["origin_station_id", "dest_station_id"]).size() == 1000).all()
    assert set(map(tuple, ci[["origin_station_id", "dest_station_id"]].values)) == \
        set(map(tuple, reps[["origin_station_id", "dest_station_id"]].drop_duplicates().values))
    total = hist.groupby(["origin_station_id", "dest_station_id"])["count"].sum()
    finite = reps.dropna().groupby(["origin_station_id", "dest_station_id"]).size()
    assert (total.reindex(finite.index) == finite).all()
    dens = hist.groupby(["origin_station_id", "dest_station_id"]).apply(
        lambda g: (g.density * 0.008).sum(), include_groups=False)
    assert np.allclose(dens.reindex(finite.index), 1.0)


def test_approximate_temporal_quartiles_within_rank_bound(spark, medium_dir):
    from pedalstat.plans import quality

    got = {r.column_name: r for r in quality.approx_trip_summary_temporal(spark, medium_dir).collect()}
    exact = {r.column_name: r for r in quality.trip_summary_temporal(spark, medium_dir).collect()}
    d = duck(medium_dir, f"SELECT start_ts, end_ts, exported_at, CAST(start_date AS TIMESTAMP) AS start_date "
                         f"FROM ({CLEAN_TRIPS_SQL})")
    for col in ["start_ts", "end_ts", "exported_at", "start_date"]:
        vals = np.sort(d[col].dropna().astype("datetime64[s]").to_numpy())
        n = len(vals)
        for name in ("min", "max", "mean", "missing"):
            assert got[col][name] == exact[col][name]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = np.datetime64(got[col][name], "s")
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert hi >= lo, (col, name)
            assert lo - 0.001 * n <= p * n <= hi + 0.001 * n
