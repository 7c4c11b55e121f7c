"""The wide trip table that analyses start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.plans.age import MAX_AGE
from pedalstat.plans.cleaning import CLEAN_TRIPS_SQL, clean_trips
from pedalstat.plans.registry import RIDER_LATEST_AGE_SQL, latest_age
from pedalstat.plans.routes import ROUTE_KEYS, TRIP_SPEEDS_SQL, speeds_of
from pedalstat.plans.volume import HOLIDAY_CALENDAR_SQL, holiday_calendar
from pedalstat.session import new_work_dir
from pedalstat.sources.tables import read_riders, read_route_lookups

FACT_COLUMNS = ["trip_id", "user_id", "user_gender", "start_ts", "start_date", "weekday", "is_holiday", "age",
                "origin_station_id", "dest_station_id", "is_round_trip", "duration_min", "distance_m", "speed_kmh"]


def build_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned trip, with rider age, holiday flag, routed distance and speed.

    Each table that is joined has one row per key, so no trip is repeated, and
    all joins keep trips without a match. Ages above ``MAX_AGE`` are NULL, and
    round trips have neither distance nor speed.
    """
    trips = clean_trips(spark, data_dir, [
        "trip_id", "user_id", "user_gender", "start_ts", "start_date", "weekday", "duration_min",
        "origin_name", "dest_name", *ROUTE_KEYS])
    ages = latest_age(read_riders(spark, data_dir)).where(F.col("age") <= MAX_AGE)
    holidays = holiday_calendar(spark, data_dir).withColumnRenamed("holiday_date", "start_date")
    facts = (speeds_of(trips, read_route_lookups(spark, data_dir))
             .join(ages.withColumnRenamed("rider_id", "user_id"), "user_id", "left")
             .join(holidays.withColumn("is_holiday", F.lit(True)), "start_date", "left")
             .withColumns({"is_holiday": F.coalesce("is_holiday", F.lit(False)),
                           "is_round_trip": F.col("origin_name") == F.col("dest_name")}))
    ridden = {c: F.when(~F.col("is_round_trip"), F.col(c)) for c in ("distance_m", "speed_kmh")}
    return facts.withColumns(ridden).select(*FACT_COLUMNS)


def write_trip_facts(spark: SparkSession, data_dir: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the wide trip table as Parquet, and return it as read from there."""
    facts = build_trip_facts(spark, data_dir)
    facts.write.mode(mode).parquet(out_path)
    return spark.read.schema(facts.schema).parquet(out_path)


def trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide trip table, written to a fresh folder under the checkpoint root."""
    return write_trip_facts(spark, data_dir, new_work_dir(spark, "trip-facts"))


TRIP_FACTS_SQL = f"""
SELECT c.trip_id, c.user_id, c.user_gender, c.start_ts, c.start_date, c.weekday,
  c.start_date IN ({HOLIDAY_CALENDAR_SQL}) AS is_holiday, CASE WHEN a.age <= 100 THEN a.age END AS age,
  c.origin_station_id, c.dest_station_id, c.origin_name = c.dest_name AS is_round_trip, c.duration_min,
  s.distance_m, s.speed_kmh
FROM ({CLEAN_TRIPS_SQL}) c
LEFT JOIN ({TRIP_SPEEDS_SQL}) s ON c.trip_id = s.trip_id
LEFT JOIN ({RIDER_LATEST_AGE_SQL}) a ON c.user_id = a.rider_id
"""
