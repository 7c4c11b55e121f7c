"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python."""

import re

import pytest

from pedalstat.plans import age, cleaning, durations, quality, registry, routes, volume


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [cleaning.clean_trips, cleaning.station_patch_counts, cleaning.repeated_trip_rows,
        registry.rider_latest_age, registry.orphan_rider_count, quality.trip_missing_patterns,
        quality.trip_summary_temporal, volume.daily_trip_counts, volume.station_opening_effect,
        durations.weekday_duration_boxplot, durations.trip_sample, routes.rider_mean_speed,
        routes.route_test_power, age.age_band_tukey, age.route_correlation_ci]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_row_at_a_time_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in plan


def test_daily_counts_read_two_columns(spark, small_dir):
    df = volume.daily_trip_counts(spark, small_dir)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = re.findall(r"ReadSchema: (struct<.*?>)\n", text)
    assert schemas and all(s == "struct<trip_id:bigint,start_ts:timestamp_ntz>" for s in schemas)


def test_route_filters_reach_the_scan(spark, small_dir):
    df = routes.route_counts(spark, small_dir)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters" in text
    assert "origin_address" not in text and "exported_at" not in text
