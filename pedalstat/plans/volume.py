"""Trip volume over time: daily and monthly counts, weekday seasonality,
holidays, per-station volume and the station opening test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.functions.columns import date_from_parts
from pedalstat.operators.inference import mean_interval, welch_from_moments, welch_moments
from pedalstat.operators.relational import exclude_dates
from pedalstat.plans.cleaning import clean_trips, distinct_trips
from pedalstat.sources.tables import read_bike_trips, read_public_holidays

TRIP_YEAR = 2018
EVENT_DATE = dt.date(2018, 5, 17)


def trip_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with their start date: (trip_id, start_date)."""
    trips = read_bike_trips(spark, data_dir).select("trip_id", "start_ts")
    return distinct_trips(trips).select("trip_id", F.to_date("start_ts").alias("start_date"))


def daily_counts(starts: DataFrame) -> DataFrame:
    """Trips per start date; days without trips are absent."""
    return starts.groupBy("start_date").agg(F.count(F.lit(1)).alias("trips"))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per calendar day of start."""
    return daily_counts(trip_starts(spark, data_dir))


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips per calendar month of start (1-12), ignoring the year."""
    starts = trip_starts(spark, data_dir)
    return (starts.groupBy(F.month("start_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def holiday_dates(holidays: DataFrame, year: int = TRIP_YEAR) -> DataFrame:
    """Distinct valid dates from month/day records in ``year``; invalid ones dropped."""
    d = date_from_parts(year, "month", "day")
    return holidays.select(d.alias("holiday_date")).where(F.col("holiday_date").isNotNull()).distinct()


def holiday_calendar(spark: SparkSession, data_dir: str, year: int = TRIP_YEAR) -> DataFrame:
    """The holiday dates of the trip year."""
    return holiday_dates(read_public_holidays(spark, data_dir), year)


def weekday_volume(daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per weekday (1 = Sunday): days, mean daily trips and 95% t interval."""
    days = daily.withColumn("weekday", F.dayofweek("start_date"))
    out = mean_interval(days, [*by, "weekday"], "trips")
    return out.select(*by, "weekday", F.col("n").alias("n_days"), F.col("mean").alias("mean_trips"),
                      "ci_low", "ci_high")


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily trip volume per weekday with a 95% confidence interval."""
    return weekday_volume(daily_trip_counts(spark, data_dir))


def weekday_seasonality_no_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday volume intervals with public holidays left out."""
    daily = daily_trip_counts(spark, data_dir)
    cal = holiday_calendar(spark, data_dir)
    return weekday_volume(exclude_dates(daily, "start_date", cal, "holiday_date"))


def trips_excluding_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips not starting on a public holiday (a NULL start date is kept)."""
    cal = holiday_calendar(spark, data_dir)
    return exclude_dates(trip_starts(spark, data_dir), "start_date", cal, "holiday_date")


def holiday_volume_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch two-sided t-test of daily trip volume on holidays (x) against other days (y)."""
    daily = daily_trip_counts(spark, data_dir)
    cal = holiday_calendar(spark, data_dir).withColumn("__hol", F.lit(True))
    tagged = daily.join(cal, daily["start_date"] == cal["holiday_date"], "left")
    is_hol = F.col("__hol").isNotNull()
    stats = welch_moments(tagged, "trips", is_hol, ~is_hol)
    return welch_from_moments(stats, "two-sided")


def station_daily(trips: DataFrame) -> DataFrame:
    """Per station and day, trips starting or ending there; a round trip counts once."""
    stations = F.array_distinct(F.array(F.col("origin_station_id"), F.col("dest_station_id")))
    exploded = trips.select("start_date", F.explode(stations).alias("station_id"))
    return (exploded.where(F.col("station_id").isNotNull())
            .groupBy("station_id", "start_date").agg(F.count(F.lit(1)).alias("trips")))


def station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips touching each station per day, from the cleaned trips."""
    trips = clean_trips(spark, data_dir, ["start_date", "origin_station_id", "dest_station_id"])
    return station_daily(trips)


def station_opening_effect(spark: SparkSession, data_dir: str,
                           event_date: dt.date = EVENT_DATE) -> DataFrame:
    """Per station: Welch test (alternative 'greater') of daily volume from ``event_date`` on.

    x are the station's days on or after the date, y those before; days
    without trips are absent, not zero.
    """
    daily = station_daily_counts(spark, data_dir)
    after = F.col("start_date") >= F.lit(event_date)
    stats = welch_moments(daily, "trips", after, ~after, by=["station_id"])
    out = welch_from_moments(stats, "greater", keep=["station_id"])
    return out.select("station_id", F.col("n_x").alias("n_after"), F.col("n_y").alias("n_before"),
                      F.col("mean_x").alias("mean_after"), F.col("mean_y").alias("mean_before"),
                      "t", "df", "p_value", "ci_low", "ci_high")


def station_weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily volume per station and weekday with 95% intervals."""
    return weekday_volume(station_daily_counts(spark, data_dir), by=("station_id",))


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour of day, over the cleaned trips.

    Departures count trips by origin station and hour of start; arrivals by
    destination station and hour of end (trips without an end time are not
    arrivals). The intraday shape behind dock capacity planning.
    """
    trips = clean_trips(spark, data_dir, ["trip_id", "start_ts", "end_ts", "origin_station_id",
                                          "dest_station_id"])
    out = trips.select(F.inline(F.array(
        F.struct(F.col("origin_station_id").alias("station_id"), F.hour("start_ts").alias("hour"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest_station_id").alias("station_id"), F.hour("end_ts").alias("hour"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    return (out.where(F.col("station_id").isNotNull() & F.col("hour").isNotNull())
            .groupBy("station_id", "hour")
            .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: departures, arrivals and net flow (arrivals minus departures).

    Departures count cleaned trips by origin station and start date, arrivals
    by destination station and the date of the trip's end; trips without an
    end time are not arrivals. Stations that gain or lose bikes day after day
    need rebalancing.
    """
    trips = clean_trips(spark, data_dir, ["trip_id", "start_date", "end_ts", "origin_station_id",
                                          "dest_station_id"])
    moves = trips.select(F.inline(F.array(
        F.struct(F.col("origin_station_id").alias("station_id"), F.col("start_date").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest_station_id").alias("station_id"), F.to_date("end_ts").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    counts = (moves.where(F.col("station_id").isNotNull() & F.col("day").isNotNull())
              .groupBy("station_id", "day")
              .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")))
    return counts.select("station_id", "day", "departures", "arrivals",
                         (F.col("arrivals") - F.col("departures")).alias("net_flow"))


def rider_trip_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders took k trips in each month: (month, trips, riders).

    Separates commuters from occasional riders. Trips per rider are reduced
    on the map side, so a very active rider is one row before the shuffle.
    """
    trips = distinct_trips(read_bike_trips(spark, data_dir).select("trip_id", "user_id", "start_ts"))
    per_rider = trips.groupBy(F.month("start_ts").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("trips"))
    return per_rider.groupBy("month", "trips").agg(F.count(F.lit(1)).alias("riders"))


def daily_distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct riders per start date."""
    trips = read_bike_trips(spark, data_dir)
    return (trips.groupBy(F.to_date("start_ts").alias("start_date"))
            .agg(F.count_distinct("user_id").alias("riders")))


def approx_daily_distinct_riders(spark: SparkSession, data_dir: str,
                                 relative_sd: float = 0.01) -> DataFrame:
    """Distinct riders per day estimated with HyperLogLog++ (1% relative standard error).

    One small sketch per day is merged across tasks, instead of shuffling
    every (day, rider) pair.
    """
    trips = read_bike_trips(spark, data_dir)
    return (trips.groupBy(F.to_date("start_ts").alias("start_date"))
            .agg(F.approx_count_distinct("user_id", relative_sd).cast("long").alias("riders_estimate")))


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(start_ts AS DATE) AS start_date, COUNT(*) AS trips
FROM (SELECT DISTINCT trip_id, start_ts FROM bike_trips)
GROUP BY 1
"""

MONTHLY_TRIP_COUNTS_SQL = """
SELECT CAST(month(start_ts) AS INTEGER) AS month, COUNT(*) AS trips
FROM (SELECT DISTINCT trip_id, start_ts FROM bike_trips)
GROUP BY 1
"""

HOLIDAY_CALENDAR_SQL = """
SELECT DISTINCT CAST(try_strptime(printf('%04d-%02d-%02d', 2018, month, day), '%Y-%m-%d') AS DATE)
       AS holiday_date
FROM public_holidays
WHERE try_strptime(printf('%04d-%02d-%02d', 2018, month, day), '%Y-%m-%d') IS NOT NULL
"""

TRIPS_EXCLUDING_HOLIDAYS_SQL = """
WITH cal AS (""" + HOLIDAY_CALENDAR_SQL + """)
SELECT trip_id, start_date
FROM (SELECT DISTINCT trip_id, CAST(start_ts AS DATE) AS start_date FROM bike_trips) t
WHERE NOT EXISTS (SELECT 1 FROM cal WHERE cal.holiday_date = t.start_date)
"""

RIDER_TRIP_FREQUENCY_SQL = """
SELECT month, trips, COUNT(*) AS riders FROM (
  SELECT CAST(month(start_ts) AS INTEGER) AS month, user_id, COUNT(*) AS trips
  FROM (SELECT DISTINCT trip_id, user_id, start_ts FROM bike_trips) GROUP BY 1, 2)
GROUP BY month, trips
"""

DAILY_DISTINCT_RIDERS_SQL = """
SELECT CAST(start_ts AS DATE) AS start_date, COUNT(DISTINCT user_id) AS riders
FROM bike_trips GROUP BY 1
"""


def _clean_trips_sql() -> str:
    from pedalstat.plans.cleaning import CLEAN_TRIPS_SQL
    return CLEAN_TRIPS_SQL


STATION_DAILY_COUNTS_SQL = "WITH c AS (" + _clean_trips_sql() + """)
SELECT station_id, start_date, COUNT(*) AS trips FROM (
  SELECT trip_id, start_date, origin_station_id AS station_id FROM c WHERE origin_station_id IS NOT NULL
  UNION
  SELECT trip_id, start_date, dest_station_id AS station_id FROM c WHERE dest_station_id IS NOT NULL)
GROUP BY station_id, start_date
"""


STATION_HOURLY_PROFILE_SQL = "WITH c AS (" + _clean_trips_sql() + """)
SELECT station_id, hour, SUM(dep) AS departures, SUM(arr) AS arrivals FROM (
  SELECT origin_station_id AS station_id, CAST(hour(start_ts) AS INTEGER) AS hour, 1 AS dep, 0 AS arr FROM c
  UNION ALL
  SELECT dest_station_id, CAST(hour(end_ts) AS INTEGER), 0, 1 FROM c)
WHERE station_id IS NOT NULL AND hour IS NOT NULL
GROUP BY station_id, hour
"""

STATION_NET_FLOW_SQL = "WITH c AS (" + _clean_trips_sql() + """)
SELECT station_id, day, SUM(dep) AS departures, SUM(arr) AS arrivals, SUM(arr) - SUM(dep) AS net_flow FROM (
  SELECT origin_station_id AS station_id, start_date AS day, 1 AS dep, 0 AS arr FROM c
  UNION ALL
  SELECT dest_station_id, CAST(end_ts AS DATE), 0, 1 FROM c)
WHERE station_id IS NOT NULL AND day IS NOT NULL
GROUP BY station_id, day
"""
