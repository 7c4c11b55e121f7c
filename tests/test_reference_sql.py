"""Every job with an exact definition agrees with its reference SQL run in DuckDB."""

import pytest

from pedalstat.plans import age, cleaning, durations, facts, quality, registry, riders, routes, volume
from pedalstat.streaming import jobs
from tests.duck import assert_same_rows

CASES = {
    "clean_trips": (cleaning.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    "station_patch_counts": (cleaning.station_patch_counts, cleaning.STATION_PATCH_COUNTS_SQL),
    "duration_parse_audit": (cleaning.duration_parse_audit, cleaning.DURATION_PARSE_AUDIT_SQL),
    "unmatched_station_names": (cleaning.unmatched_station_names, cleaning.UNMATCHED_STATION_NAMES_SQL),
    "repeated_trip_rows": (cleaning.repeated_trip_rows, cleaning.REPEATED_TRIP_ROWS_SQL),
    "quarantine_bad_trips": (cleaning.quarantine_bad_trips, cleaning.QUARANTINE_BAD_TRIPS_SQL),
    "load_rider_registry": (registry.load_rider_registry, registry.LOAD_RIDER_REGISTRY_SQL),
    "rider_latest_age": (registry.rider_latest_age, registry.RIDER_LATEST_AGE_SQL),
    "conflicting_rider_ages": (registry.conflicting_rider_ages, registry.CONFLICTING_RIDER_AGES_SQL),
    "orphan_rider_count": (registry.orphan_rider_count, registry.ORPHAN_RIDER_COUNT_SQL),
    "quarantine_rider_rows": (registry.quarantine_rider_rows, registry.QUARANTINE_RIDER_ROWS_SQL),
    "signup_format_audit": (registry.signup_format_audit, registry.SIGNUP_FORMAT_AUDIT_SQL),
    "rider_population_pyramid": (registry.rider_population_pyramid, registry.RIDER_POPULATION_PYRAMID_SQL),
    "trip_missing_counts": (quality.trip_missing_counts, quality.TRIP_MISSING_COUNTS_SQL),
    "trip_completeness": (quality.trip_completeness, quality.TRIP_COMPLETENESS_SQL),
    "trip_missing_patterns": (quality.trip_missing_patterns, quality.TRIP_MISSING_PATTERNS_SQL),
    "trip_columns_with_missing": (quality.trip_columns_with_missing, quality.TRIP_COLUMNS_WITH_MISSING_SQL),
    "trip_summary_numeric": (quality.trip_summary_numeric, quality.TRIP_SUMMARY_NUMERIC_SQL),
    "trip_summary_temporal": (quality.trip_summary_temporal, quality.TRIP_SUMMARY_TEMPORAL_SQL),
    "trip_summary_categorical": (quality.trip_summary_categorical, quality.TRIP_SUMMARY_CATEGORICAL_SQL),
    "daily_trip_counts": (volume.daily_trip_counts, volume.DAILY_TRIP_COUNTS_SQL),
    "monthly_trip_counts": (volume.monthly_trip_counts, volume.MONTHLY_TRIP_COUNTS_SQL),
    "holiday_calendar": (volume.holiday_calendar, volume.HOLIDAY_CALENDAR_SQL),
    "trips_excluding_holidays": (volume.trips_excluding_holidays, volume.TRIPS_EXCLUDING_HOLIDAYS_SQL),
    "daily_distinct_riders": (volume.daily_distinct_riders, volume.DAILY_DISTINCT_RIDERS_SQL),
    "station_daily_counts": (volume.station_daily_counts, volume.STATION_DAILY_COUNTS_SQL),
    "station_hourly_profile": (volume.station_hourly_profile, volume.STATION_HOURLY_PROFILE_SQL),
    "rider_trip_frequency": (volume.rider_trip_frequency, volume.RIDER_TRIP_FREQUENCY_SQL),
    "station_net_flow": (volume.station_net_flow, volume.STATION_NET_FLOW_SQL),
    "duration_quantiles": (durations.duration_quantiles, durations.DURATION_QUANTILES_SQL),
    "duration_outliers": (durations.duration_outliers, durations.DURATION_OUTLIERS_SQL),
    "duration_histogram": (durations.duration_histogram, durations.DURATION_HISTOGRAM_SQL),
    "outlier_histogram": (durations.outlier_histogram, durations.OUTLIER_HISTOGRAM_SQL),
    "weekday_duration_boxplot": (durations.weekday_duration_boxplot, durations.WEEKDAY_DURATION_BOXPLOT_SQL),
    "route_distances_from_lookups": (routes.route_distances_from_lookups, routes.ROUTE_DISTANCES_FROM_LOOKUPS_SQL),
    "route_distance_resolution": (routes.route_distance_resolution, routes.ROUTE_DISTANCE_RESOLUTION_SQL),
    "pending_route_lookups": (routes.pending_route_lookups, routes.PENDING_ROUTE_LOOKUPS_SQL),
    "trip_speeds": (routes.trip_speeds, routes.TRIP_SPEEDS_SQL),
    "rider_mean_speed": (routes.rider_mean_speed, routes.RIDER_MEAN_SPEED_SQL),
    "route_mean_speed": (routes.route_mean_speed, routes.ROUTE_MEAN_SPEED_SQL),
    "route_duration_summary": (routes.route_duration_summary, routes.ROUTE_DURATION_SUMMARY_SQL),
    "route_duration_by_month": (routes.route_duration_by_month, routes.ROUTE_DURATION_BY_MONTH_SQL),
    "rider_retention": (riders.rider_retention, riders.RIDER_RETENTION_SQL),
    "overlapping_rentals": (riders.overlapping_rentals, riders.OVERLAPPING_RENTALS_SQL),
    "trip_facts": (facts.trip_facts, facts.TRIP_FACTS_SQL),
    "trips_with_age": (age.trips_with_age, age.TRIPS_WITH_AGE_SQL),
    "age_decile_breaks": (age.age_decile_breaks, age.AGE_DECILE_BREAKS_SQL),
    "age_band_trip_counts": (age.age_band_trip_counts, age.AGE_BAND_TRIP_COUNTS_SQL),
    "route_age_duration_correlation": (age.route_age_duration_correlation,
                                       age.ROUTE_AGE_DURATION_CORRELATION_SQL),
    "stream_clean_trips": (jobs.stream_clean_trips, cleaning.CLEAN_TRIPS_SQL),
    "stream_daily_trip_counts": (jobs.stream_daily_trip_counts, volume.DAILY_TRIP_COUNTS_SQL),
    "stream_rider_latest_age": (jobs.stream_rider_latest_age, registry.RIDER_LATEST_AGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)
