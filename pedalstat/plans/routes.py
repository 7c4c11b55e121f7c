"""Routes: stored routing distances, trip speeds, and per-route duration tests."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.functions.columns import json_long, json_text, speed_kmh
from pedalstat.operators.aggregates import exact_percentiles, harmonic_mean, weighted_harmonic_mean
from pedalstat.operators.inference import binomial_test, proportion_power_curve
from pedalstat.operators.relational import null_safe_join
from pedalstat.plans.cleaning import CLEAN_TRIPS_SQL, clean_trips
from pedalstat.sources.tables import ROUTE_LOOKUPS_SCHEMA, read_route_lookups

# Executor-side Python in this module is shipped with the task itself, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUTE_KEYS = ["origin_station_id", "origin_lon", "origin_lat",
              "dest_station_id", "dest_lon", "dest_lat"]
STATION_PAIR = ["origin_station_id", "dest_station_id"]

DISTANCE_PATH = "$.rows[0].elements[0].distance.value"
STATUS_PATH = "$.rows[0].elements[0].status"

SLOW_MINUTES = 15.0
NULL_PROPORTION = 0.2


def lookup_distances(lookups: DataFrame) -> DataFrame:
    """Route keys, element status and metres parsed from each stored reply."""
    return lookups.select(
        "lookup_id", *ROUTE_KEYS, "requested_at",
        json_text("response", STATUS_PATH).alias("element_status"),
        json_long("response", DISTANCE_PATH).alias("distance_m"))


def route_distances_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed distance in metres and element status from every stored routing reply."""
    return lookup_distances(read_route_lookups(spark, data_dir))


def best_route_distance(lookups: DataFrame) -> DataFrame:
    """One distance per route: the latest request whose reply carries one."""
    d = lookup_distances(lookups).where(F.col("distance_m").isNotNull())
    return d.groupBy(*ROUTE_KEYS).agg(
        F.max_by("distance_m", F.struct("requested_at", "lookup_id")).alias("distance_m"))


def ridden_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips that end at a different station name than they start."""
    cols = ["trip_id", "user_id", *ROUTE_KEYS, "origin_name", "dest_name", "duration_min"]
    return clean_trips(spark, data_dir, cols).where(F.col("origin_name") != F.col("dest_name"))


def route_distance_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct directed route ridden (NULL equals NULL), its trips and distance.

    Routes are aggregated first, so each is resolved once however many trips
    it has; the lookup side is bounded by the number of station pairs.
    """
    routes = ridden_trips(spark, data_dir).groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"))
    best = best_route_distance(read_route_lookups(spark, data_dir))
    out = null_safe_join(routes, best, ROUTE_KEYS, "left")
    return out.select(*ROUTE_KEYS, "trips", "distance_m")


def pending_route_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridden routes still lacking a usable stored distance, to be requested."""
    return route_distance_resolution(spark, data_dir).where(F.col("distance_m").isNull()) \
        .select(*ROUTE_KEYS, "trips")


def speeds_of(trips: DataFrame, lookups: DataFrame) -> DataFrame:
    """Trips with their route distance and average speed in km/h."""
    best = best_route_distance(lookups)
    joined = null_safe_join(trips, best, ROUTE_KEYS, "left")
    return joined.withColumn("speed_kmh", speed_kmh("distance_m", "duration_min"))


def trip_speeds_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return speeds_of(ridden_trips(spark, data_dir), read_route_lookups(spark, data_dir))


def trip_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed of each non-round trip from its routed distance and duration."""
    return trip_speeds_full(spark, data_dir).select(
        "trip_id", "user_id", "distance_m", "duration_min", "speed_kmh")


def _speed_means(df: DataFrame, by: list[str]) -> DataFrame:
    km = F.col("distance_m").cast("double") / 1000.0
    return (df.where(F.col("speed_kmh").isNotNull())
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("trips"),
                 harmonic_mean("speed_kmh").alias("harmonic_kmh"),
                 weighted_harmonic_mean("speed_kmh", km).alias("weighted_harmonic_kmh")))


def rider_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's plain and distance-weighted harmonic mean speed, round trips excluded."""
    return _speed_means(trip_speeds_full(spark, data_dir), ["user_id"])


def route_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and distance-weighted harmonic mean speed per station pair."""
    speeds = trip_speeds_full(spark, data_dir).where(
        F.col("origin_station_id").isNotNull() & F.col("dest_station_id").isNotNull())
    return _speed_means(speeds, STATION_PAIR)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station pair (both known): trips with a duration and those over 15 minutes."""
    trips = clean_trips(spark, data_dir, ["trip_id", *STATION_PAIR, "duration_min"]).where(
        F.col("origin_station_id").isNotNull() & F.col("dest_station_id").isNotNull())
    return trips.groupBy(*STATION_PAIR).agg(
        F.count("duration_min").alias("n"),
        F.count_if(F.col("duration_min") > SLOW_MINUTES).alias("slow"))


def route_slow_share_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: exact one-sided binomial test that under 20% of trips exceed 15 minutes."""
    counts = route_counts(spark, data_dir).where(F.col("n") >= 1)
    tested = binomial_test(counts, "slow", "n", NULL_PROPORTION, "less", 0.95)
    return tested.select(*STATION_PAIR, "n", "slow", "estimate", "p_value", "ci_high")


def route_test_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: power of the slow-share test over true proportions 0.05 to 0.2 by 0.001."""
    counts = route_counts(spark, data_dir).where(F.col("n") >= 1).select(*STATION_PAIR, "n")
    curve = proportion_power_curve(counts, "n", NULL_PROPORTION, 0.05, 0.001, 150, 0.05, "less")
    return curve.select(*STATION_PAIR, F.col("step").cast("int").alias("step"), "p", "n", "power")


def route_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: trips, trips with a duration, trips over 15 minutes and duration quartiles."""
    trips = clean_trips(spark, data_dir, ["trip_id", *STATION_PAIR, "duration_min"]).where(
        F.col("origin_station_id").isNotNull() & F.col("dest_station_id").isNotNull())
    agg = trips.groupBy(*STATION_PAIR).agg(
        F.count(F.lit(1)).alias("trips"), F.count("duration_min").alias("with_duration"),
        F.count_if(F.col("duration_min") > SLOW_MINUTES).alias("over_15"),
        exact_percentiles("duration_min", (0.25, 0.5, 0.75)).alias("q"))
    return agg.select(*STATION_PAIR, "trips", "with_duration", "over_15",
                      F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def route_duration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and start month: trips with a duration and their duration quartiles.

    Shows seasonal slowdowns on each route. Quartiles interpolate (position
    1 + (n-1)p) and are exact; durations are whole seconds, so each group's
    set of distinct values stays bounded.
    """
    trips = clean_trips(spark, data_dir, ["trip_id", *STATION_PAIR, "start_date", "duration_min"]).where(
        F.col("origin_station_id").isNotNull() & F.col("dest_station_id").isNotNull()
        & F.col("duration_min").isNotNull())
    agg = trips.groupBy(*STATION_PAIR, F.month("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), exact_percentiles("duration_min", (0.25, 0.5, 0.75)).alias("q"))
    return agg.select(*STATION_PAIR, "month", "trips", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


# A routing client maps a batch of routes (the six key columns) to reply
# texts, one per route, in the same order.
RoutingClient = Callable[[pd.DataFrame], pd.Series]


def fetch_missing_route_distances(spark: SparkSession, data_dir: str,
                                  client: RoutingClient | None = None,
                                  requested_at=None) -> DataFrame:
    """New route_lookups rows for ridden routes that lack a usable stored distance.

    Pending routes are requested in parallel, one batch per task, through
    ``client``; the replies come back as rows with the route_lookups schema,
    numbered after the largest existing lookup_id, ready to be appended to
    that table. Without a client no request is sent and the rows carry a
    NULL reply, listing what would be requested.
    """
    lookups = read_route_lookups(spark, data_dir)
    pending = pending_route_lookups(spark, data_dir).select(*ROUTE_KEYS)
    now = F.lit(requested_at).cast("timestamp_ntz") if requested_at is not None \
        else F.localtimestamp()
    if client is None:
        replies = pending.withColumn("response", F.lit(None).cast("string"))
    else:
        schema = T.StructType([*(ROUTE_LOOKUPS_SCHEMA[c] for c in ROUTE_KEYS),
                               T.StructField("response", T.StringType())])

        def call(batches):
            for pdf in batches:
                out = pdf[ROUTE_KEYS].copy()
                out["response"] = list(client(pdf[ROUTE_KEYS])) if len(pdf) else []
                yield out

        replies = pending.mapInPandas(call, schema)
    top = lookups.agg(F.coalesce(F.max("lookup_id"), F.lit(0)).alias("m")).scalar()
    # Pending routes are bounded by the number of station pairs, so a single
    # ordered numbering of them is small.
    numbered = replies.withColumn("lookup_id", top + F.row_number().over(Window.orderBy(*ROUTE_KEYS)))
    return numbered.select("lookup_id", *ROUTE_KEYS, now.alias("requested_at"), "response")


_CLEAN_TRIPS_CTE = """
WITH raw AS (SELECT DISTINCT * FROM bike_trips),
fixed AS (
  SELECT raw.trip_id, raw.user_id, raw.user_gender, raw.start_ts,
    CASE WHEN fo.station_name IS NOT NULL THEN fo.station_id ELSE raw.origin_station_id END AS origin_station_id,
    raw.origin_name,
    CASE WHEN fo.station_name IS NOT NULL THEN fo.lon ELSE raw.origin_lon END AS origin_lon,
    CASE WHEN fo.station_name IS NOT NULL THEN fo.lat ELSE raw.origin_lat END AS origin_lat,
    CASE WHEN fd.station_name IS NOT NULL THEN fd.station_id ELSE raw.dest_station_id END AS dest_station_id,
    raw.dest_name,
    CASE WHEN fd.station_name IS NOT NULL THEN fd.lon ELSE raw.dest_lon END AS dest_lon,
    CASE WHEN fd.station_name IS NOT NULL THEN fd.lat ELSE raw.dest_lat END AS dest_lat,
    CASE WHEN regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}') = '' THEN NULL
    ELSE (CAST(split_part(regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 1) AS BIGINT) * 3600
        + CAST(split_part(regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 2) AS BIGINT) * 60
        + CAST(split_part(regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 3) AS BIGINT)) / 60.0
    END AS duration_min
  FROM raw
  LEFT JOIN station_fixes fo ON raw.origin_name = fo.station_name
  LEFT JOIN station_fixes fd ON raw.dest_name = fd.station_name),
best AS (
  SELECT origin_station_id, origin_lon, origin_lat, dest_station_id, dest_lon, dest_lat,
         arg_max(distance_m, requested_at) AS distance_m
  FROM (SELECT *, TRY_CAST(CASE WHEN json_valid(response)
                  THEN json_extract_string(response, '$.rows[0].elements[0].distance.value') END AS BIGINT) AS distance_m
        FROM route_lookups)
  WHERE distance_m IS NOT NULL
  GROUP BY ALL),
speeds AS (
  SELECT f.trip_id, f.user_id, f.origin_station_id, f.dest_station_id, b.distance_m, f.duration_min,
    CASE WHEN f.duration_min = 0 THEN NULL ELSE (b.distance_m / 1000.0) / (f.duration_min / 60.0) END AS speed_kmh
  FROM fixed f LEFT JOIN best b
    ON f.origin_station_id IS NOT DISTINCT FROM b.origin_station_id
   AND f.origin_lon IS NOT DISTINCT FROM b.origin_lon AND f.origin_lat IS NOT DISTINCT FROM b.origin_lat
   AND f.dest_station_id IS NOT DISTINCT FROM b.dest_station_id
   AND f.dest_lon IS NOT DISTINCT FROM b.dest_lon AND f.dest_lat IS NOT DISTINCT FROM b.dest_lat
  WHERE f.origin_name <> f.dest_name)
"""

TRIP_SPEEDS_SQL = _CLEAN_TRIPS_CTE + """
SELECT trip_id, user_id, distance_m, duration_min, speed_kmh FROM speeds
"""

RIDER_MEAN_SPEED_SQL = _CLEAN_TRIPS_CTE + """
SELECT user_id, COUNT(*) AS trips,
  CASE WHEN bool_or(speed_kmh = 0) THEN 0.0 ELSE COUNT(*) / SUM(1.0 / speed_kmh) END AS harmonic_kmh,
  CASE WHEN bool_or(speed_kmh = 0) THEN 0.0
       ELSE SUM(distance_m / 1000.0) / SUM((distance_m / 1000.0) / speed_kmh) END AS weighted_harmonic_kmh
FROM speeds WHERE speed_kmh IS NOT NULL GROUP BY user_id
"""

ROUTE_DISTANCES_FROM_LOOKUPS_SQL = """
SELECT lookup_id, origin_station_id, origin_lon, origin_lat, dest_station_id, dest_lon, dest_lat, requested_at,
  CASE WHEN json_valid(response) THEN json_extract_string(response, '$.rows[0].elements[0].status') END
    AS element_status,
  TRY_CAST(CASE WHEN json_valid(response)
           THEN json_extract_string(response, '$.rows[0].elements[0].distance.value') END AS BIGINT) AS distance_m
FROM route_lookups
"""

ROUTE_DURATION_BY_MONTH_SQL = """
WITH c AS (""" + CLEAN_TRIPS_SQL + """)
SELECT origin_station_id, dest_station_id, CAST(month(start_date) AS INTEGER) AS month, COUNT(*) AS trips,
  quantile_cont(duration_min, 0.25) AS q1, quantile_cont(duration_min, 0.5) AS median,
  quantile_cont(duration_min, 0.75) AS q3
FROM c WHERE origin_station_id IS NOT NULL AND dest_station_id IS NOT NULL AND duration_min IS NOT NULL
GROUP BY 1, 2, 3
"""

ROUTE_DURATION_SUMMARY_SQL = _CLEAN_TRIPS_CTE + """
SELECT origin_station_id, dest_station_id, COUNT(*) AS trips, COUNT(duration_min) AS with_duration,
  COUNT(*) FILTER (WHERE duration_min > 15) AS over_15,
  quantile_cont(duration_min, 0.25) AS q1, quantile_cont(duration_min, 0.5) AS median,
  quantile_cont(duration_min, 0.75) AS q3
FROM fixed WHERE origin_station_id IS NOT NULL AND dest_station_id IS NOT NULL
GROUP BY origin_station_id, dest_station_id
"""

_RESOLUTION_SQL = """
WITH c AS (""" + CLEAN_TRIPS_SQL + """),
routes AS (SELECT origin_station_id, origin_lon, origin_lat, dest_station_id, dest_lon, dest_lat,
             COUNT(*) AS trips FROM c WHERE origin_name <> dest_name GROUP BY ALL),
best AS (
  SELECT origin_station_id, origin_lon, origin_lat, dest_station_id, dest_lon, dest_lat,
         arg_max(distance_m, requested_at) AS distance_m
  FROM (SELECT *, TRY_CAST(CASE WHEN json_valid(response)
                  THEN json_extract_string(response, '$.rows[0].elements[0].distance.value') END AS BIGINT) AS distance_m
        FROM route_lookups)
  WHERE distance_m IS NOT NULL GROUP BY ALL),
res AS (
  SELECT r.*, b.distance_m FROM routes r LEFT JOIN best b
    ON r.origin_station_id IS NOT DISTINCT FROM b.origin_station_id
   AND r.origin_lon IS NOT DISTINCT FROM b.origin_lon AND r.origin_lat IS NOT DISTINCT FROM b.origin_lat
   AND r.dest_station_id IS NOT DISTINCT FROM b.dest_station_id
   AND r.dest_lon IS NOT DISTINCT FROM b.dest_lon AND r.dest_lat IS NOT DISTINCT FROM b.dest_lat)
"""

ROUTE_DISTANCE_RESOLUTION_SQL = _RESOLUTION_SQL + "SELECT * FROM res"

PENDING_ROUTE_LOOKUPS_SQL = _RESOLUTION_SQL + """
SELECT origin_station_id, origin_lon, origin_lat, dest_station_id, dest_lon, dest_lat, trips
FROM res WHERE distance_m IS NULL
"""

ROUTE_MEAN_SPEED_SQL = _CLEAN_TRIPS_CTE + """
SELECT origin_station_id, dest_station_id, COUNT(*) AS trips,
  CASE WHEN bool_or(speed_kmh = 0) THEN 0.0 ELSE COUNT(*) / SUM(1.0 / speed_kmh) END AS harmonic_kmh,
  CASE WHEN bool_or(speed_kmh = 0) THEN 0.0
       ELSE SUM(distance_m / 1000.0) / SUM((distance_m / 1000.0) / speed_kmh) END AS weighted_harmonic_kmh
FROM speeds
WHERE speed_kmh IS NOT NULL AND origin_station_id IS NOT NULL AND dest_station_id IS NOT NULL
GROUP BY origin_station_id, dest_station_id
"""
