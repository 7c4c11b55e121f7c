"""Data-quality profile of the trip export: missing values, patterns, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.functions.columns import duration_minutes
from pedalstat.operators.profile import (
    columns_with_missing,
    completeness,
    for_each_name,
    missing_counts,
    missing_patterns,
    summary_numeric,
    summary_temporal,
    value_counts,
)
from pedalstat.operators.relational import apply_station_fixes
from pedalstat.plans.cleaning import clean_trips, distinct_trips
from pedalstat.sources.tables import TRIP_COLUMNS, read_bike_trips, read_station_fixes

NUMERIC_TRIP_COLUMNS = ["origin_station_id", "origin_lon", "origin_lat", "dest_station_id",
                        "dest_lon", "dest_lat", "duration_min"]
TEMPORAL_TRIP_COLUMNS = ["start_ts", "end_ts", "exported_at", "start_date"]


def raw_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row as given, plus the parsed duration_min."""
    trips = read_bike_trips(spark, data_dir)
    return trips.withColumn("duration_min", duration_minutes("duration_raw"))


def trip_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in a double) per export column and duration_min."""
    return missing_counts(raw_with_duration(spark, data_dir), [*TRIP_COLUMNS, "duration_min"])


def trip_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: 1 - missing/present (the project's measure) and present share."""
    return completeness(raw_with_duration(spark, data_dir), [*TRIP_COLUMNS, "duration_min"])


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows tagged 'raw', and the same rows after station fixes tagged 'fixed'."""
    trips = read_bike_trips(spark, data_dir)
    fixed = apply_station_fixes(trips, read_station_fixes(spark, data_dir))
    return (trips.withColumn("stage", F.lit("raw"))
            .unionByName(fixed.withColumn("stage", F.lit("fixed"))))


def trip_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact set of NULL columns, before ('raw') and after ('fixed') station fixes."""
    return missing_patterns(staged_rows(spark, data_dir), TRIP_COLUMNS, by=["stage"]) \
        .select("stage", "pattern", "rows")


def trip_columns_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of export columns holding any NULL, before and after station fixes."""
    counts = columns_with_missing(staged_rows(spark, data_dir), TRIP_COLUMNS, by=["stage"])
    return for_each_name(counts, "stage", ["raw", "fixed"]).fillna(0)


def trip_summary_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing per numeric column of the cleaned trips."""
    return summary_numeric(clean_trips(spark, data_dir, ["trip_id", *NUMERIC_TRIP_COLUMNS]),
                           NUMERIC_TRIP_COLUMNS)


def trip_summary_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, exact quartiles, mean, latest and missing per time column of cleaned trips."""
    return summary_temporal(clean_trips(spark, data_dir, ["trip_id", *TEMPORAL_TRIP_COLUMNS]),
                            TEMPORAL_TRIP_COLUMNS)


def approx_trip_summary_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """As trip_summary_temporal with approximate quartiles (rank error 1e-4)."""
    return summary_temporal(clean_trips(spark, data_dir, ["trip_id", *TEMPORAL_TRIP_COLUMNS]),
                            TEMPORAL_TRIP_COLUMNS, approximate=True, accuracy=10_000)


def trip_summary_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per gender level (NULL a level of its own)."""
    trips = distinct_trips(read_bike_trips(spark, data_dir).select("trip_id", "user_gender"))
    return value_counts(trips, "user_gender", "trips").withColumnRenamed("user_gender", "level")


_DURATION_SQL = ("CASE WHEN regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}') = '' THEN NULL "
                 "ELSE (CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 1) AS BIGINT) * 3600 "
                 "+ CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 2) AS BIGINT) * 60 "
                 "+ CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 3) AS BIGINT)) / 60.0 END")

TRIP_MISSING_COUNTS_SQL = "WITH t AS (SELECT *, " + _DURATION_SQL + " AS duration_min FROM bike_trips)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c.endswith(("_lon", "_lat")) or c == "duration_min" else "")
        + ") AS missing FROM t"
        for c in [*TRIP_COLUMNS, "duration_min"])

TRIP_SUMMARY_CATEGORICAL_SQL = """
SELECT user_gender AS level, COUNT(*) AS trips
FROM (SELECT DISTINCT trip_id, user_gender FROM bike_trips)
GROUP BY 1
"""

TRIP_COMPLETENESS_SQL = "WITH m AS (" + TRIP_MISSING_COUNTS_SQL.replace(
    "AS missing FROM t", "AS missing, COUNT(*) AS total FROM t") + """)
SELECT column_name, CASE WHEN total - missing > 0 THEN 1.0 - missing / (total - missing) END AS completeness,
  CASE WHEN total > 0 THEN (total - missing) / total END AS present_fraction
FROM m
"""

_FIXED_ROWS_SQL = """
SELECT raw.trip_id, raw.user_id, raw.user_gender, raw.start_ts,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.station_id ELSE raw.origin_station_id END AS origin_station_id,
  raw.origin_name,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.lon ELSE raw.origin_lon END AS origin_lon,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.lat ELSE raw.origin_lat END AS origin_lat,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.address ELSE raw.origin_address END AS origin_address,
  raw.duration_raw, raw.end_ts,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.station_id ELSE raw.dest_station_id END AS dest_station_id,
  raw.dest_name,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.lon ELSE raw.dest_lon END AS dest_lon,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.lat ELSE raw.dest_lat END AS dest_lat,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.address ELSE raw.dest_address END AS dest_address,
  raw.exported_at
FROM bike_trips raw
LEFT JOIN station_fixes fo ON raw.origin_name = fo.station_name
LEFT JOIN station_fixes fd ON raw.dest_name = fd.station_name
"""

_STAGES_SQL = ("WITH s AS (SELECT 'raw' AS stage, * FROM bike_trips UNION ALL BY NAME "
               "SELECT 'fixed' AS stage, * FROM (" + _FIXED_ROWS_SQL + "))\n")

TRIP_MISSING_PATTERNS_SQL = _STAGES_SQL + """
SELECT stage, pattern, COUNT(*) AS rows FROM (
  SELECT stage, concat_ws(',', """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in TRIP_COLUMNS) + """) AS pattern FROM s)
WHERE pattern <> '' GROUP BY stage, pattern
"""

TRIP_COLUMNS_WITH_MISSING_SQL = _STAGES_SQL + """
SELECT stage, CAST(""" + " + ".join(
    f"MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in TRIP_COLUMNS) + """ AS BIGINT)
  AS columns_with_missing
FROM s GROUP BY stage
"""


def _clean_trips_sql() -> str:
    from pedalstat.plans.cleaning import CLEAN_TRIPS_SQL
    return CLEAN_TRIPS_SQL


TRIP_SUMMARY_NUMERIC_SQL = "WITH c AS (" + _clean_trips_sql() + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, AVG({c}) AS mean,
  quantile_cont({c}, 0.75) AS q3, CAST(MAX({c}) AS DOUBLE) AS max, COUNT(*) FILTER (WHERE {c} IS NULL) AS missing
FROM c""" for c in NUMERIC_TRIP_COLUMNS)

TRIP_SUMMARY_TEMPORAL_SQL = "WITH c AS (" + _clean_trips_sql() + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  make_timestamp(CAST(floor(MIN(epoch_us(CAST({c} AS TIMESTAMP))) / 1000000) * 1000000 AS BIGINT)) AS min,
  make_timestamp(CAST(floor(quantile_cont(epoch_us(CAST({c} AS TIMESTAMP)), 0.25) / 1000000) * 1000000 AS BIGINT)) AS q1,
  make_timestamp(CAST(floor(quantile_cont(epoch_us(CAST({c} AS TIMESTAMP)), 0.5) / 1000000) * 1000000 AS BIGINT)) AS median,
  make_timestamp(CAST(floor(AVG(epoch_us(CAST({c} AS TIMESTAMP))) / 1000000) * 1000000 AS BIGINT)) AS mean,
  make_timestamp(CAST(floor(quantile_cont(epoch_us(CAST({c} AS TIMESTAMP)), 0.75) / 1000000) * 1000000 AS BIGINT)) AS q3,
  make_timestamp(CAST(floor(MAX(epoch_us(CAST({c} AS TIMESTAMP))) / 1000000) * 1000000 AS BIGINT)) AS max,
  COUNT(*) FILTER (WHERE {c} IS NULL) AS missing
FROM c""" for c in TEMPORAL_TRIP_COLUMNS)
