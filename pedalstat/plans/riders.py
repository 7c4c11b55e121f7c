"""Riders over time: who keeps riding after signing up, and who has two bikes out at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.plans.cleaning import distinct_trips
from pedalstat.plans.registry import SIGNUP_DATE_SQL, load_rider_registry
from pedalstat.sources.tables import read_bike_trips


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup year and later month, the riders signed up before it and the share who rode in it.

    A rider signs up on the earliest date that the registry has for them.
    Trips are reduced to one row per rider and month before any join.
    """
    signups = (load_rider_registry(spark, data_dir).groupBy("rider_id").agg(F.min("signup_date").alias("signup"))
               .where("signup is not null")
               .select("rider_id", F.year("signup").alias("signup_year"), F.trunc("signup", "month").alias("signup_month")))
    rode = (read_bike_trips(spark, data_dir)
            .select("user_id", F.trunc("start_ts", "month").alias("ride_month")).distinct())
    earlier = F.col("signup_month") < F.col("ride_month")
    joined = signups.groupBy("signup_year", "signup_month").agg(F.count("*").alias("riders"))
    cohorts = (joined.join(rode.select("ride_month").distinct(), earlier)  # months on both sides
               .groupBy("signup_year", "ride_month").agg(F.sum("riders").alias("cohort_riders")))
    active = (rode.join(signups, (F.col("user_id") == F.col("rider_id")) & earlier)
              .groupBy("signup_year", "ride_month").agg(F.count("*").alias("active_riders")))
    return cohorts.join(active, ["signup_year", "ride_month"], "left").select(
        "signup_year", "ride_month", "cohort_riders", F.coalesce("active_riders", F.lit(0)).alias("active_riders"),
        (F.coalesce("active_riders", F.lit(0)) / F.col("cohort_riders")).alias("retention"))


def overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that began while the same rider had other bikes out, and how many.

    Bikes out are a running sum of starts and ends, so no trips are paired. It
    runs within a rider's day, on top of the sum of the days before; a rider
    with very many trips is thus spread over as many tasks as days.
    """
    trips = distinct_trips(read_bike_trips(spark, data_dir).select("trip_id", "user_id", "start_ts", "end_ts"))
    lasts = F.coalesce(F.col("end_ts") > F.col("start_ts"), F.lit(False))
    starts = trips.select("trip_id", "user_id", F.col("start_ts").alias("at"), lasts.cast("long").alias("change"))
    ends = trips.where(lasts).select(F.lit(None).cast("long").alias("trip_id"), "user_id", F.col("end_ts").alias("at"),
                                     F.lit(-1).cast("long").alias("change"))
    events = starts.unionByName(ends).withColumn("day", F.to_date("at"))
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("user_id", "day").agg(F.sum("change").alias("net"))
            .select("user_id", "day", F.coalesce(F.sum("net").over(days_before), F.lit(0)).alias("before")))
    until_now = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn("today", F.sum("change").over(until_now)).where("trip_id is not null")
    return (running.join(days, ["user_id", "day"])
            .select("trip_id", "user_id", F.col("at").alias("start_ts"),
                    (F.col("before") + F.col("today") - F.col("change")).alias("open_trips"))
            .where("open_trips > 0"))


RIDER_RETENTION_SQL = """
WITH s AS (SELECT rider_id, MIN(""" + SIGNUP_DATE_SQL + """) AS signup FROM riders GROUP BY rider_id),
m AS (SELECT DISTINCT CAST(date_trunc('month', start_ts) AS DATE) AS ride_month FROM bike_trips),
t AS (SELECT DISTINCT user_id, CAST(date_trunc('month', start_ts) AS DATE) AS ride_month FROM bike_trips)
SELECT CAST(year(signup) AS INTEGER) AS signup_year, m.ride_month, COUNT(*) AS cohort_riders,
       COUNT(t.user_id) AS active_riders, COUNT(t.user_id) / COUNT(*) AS retention
FROM s JOIN m ON s.signup < m.ride_month LEFT JOIN t ON t.user_id = s.rider_id AND t.ride_month = m.ride_month
GROUP BY ALL
"""

OVERLAPPING_RENTALS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, user_id, start_ts, end_ts FROM bike_trips)
SELECT t.trip_id, t.user_id, t.start_ts, COUNT(*) AS open_trips
FROM t JOIN t u ON u.user_id = t.user_id AND u.trip_id <> t.trip_id AND u.start_ts <= t.start_ts AND t.start_ts < u.end_ts
GROUP BY ALL
"""
