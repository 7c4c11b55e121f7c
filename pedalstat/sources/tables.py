"""Explicit schemas and readers for the project's tables.

Every table is read with a declared schema, never inferred, so a changed
export fails loudly instead of silently retyping a column. Readers return
lazy DataFrames: Catalyst prunes the columns and pushes filters into the
Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pedalstat.session import path_join

# The raw trip export, in file column order.
BIKE_TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_gender", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("origin_station_id", T.LongType()),
    T.StructField("origin_name", T.StringType()),
    T.StructField("origin_lon", T.DoubleType()),
    T.StructField("origin_lat", T.DoubleType()),
    T.StructField("origin_address", T.StringType()),
    T.StructField("duration_raw", T.StringType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("dest_station_id", T.LongType()),
    T.StructField("dest_name", T.StringType()),
    T.StructField("dest_lon", T.DoubleType()),
    T.StructField("dest_lat", T.DoubleType()),
    T.StructField("dest_address", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

TRIP_COLUMNS = [f.name for f in BIKE_TRIPS_SCHEMA.fields]

# The rider registry: yearly files stacked, with file order kept.
RIDERS_SCHEMA = T.StructType([
    T.StructField("rider_id", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("signup_raw", T.StringType()),
    T.StructField("file_year", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

# Corrections keyed by exact station name (latitude before longitude).
STATION_FIXES_SCHEMA = T.StructType([
    T.StructField("station_name", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("address", T.StringType()),
])

# Holiday records: month and day, the year comes from the caller.
PUBLIC_HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("holiday_key", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("kind", T.StringType()),
])

# Stored routing replies, one per request, keyed by the six route values.
ROUTE_LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("origin_station_id", T.LongType()),
    T.StructField("origin_lon", T.DoubleType()),
    T.StructField("origin_lat", T.DoubleType()),
    T.StructField("dest_station_id", T.LongType()),
    T.StructField("dest_lon", T.DoubleType()),
    T.StructField("dest_lat", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("response", T.StringType()),
])

SCHEMAS = {
    "bike_trips": BIKE_TRIPS_SCHEMA,
    "riders": RIDERS_SCHEMA,
    "station_fixes": STATION_FIXES_SCHEMA,
    "public_holidays": PUBLIC_HOLIDAYS_SCHEMA,
    "route_lookups": ROUTE_LOOKUPS_SCHEMA,
    "route_replies": ROUTE_LOOKUPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder (``<dir>/<name>.parquet``)."""
    return path_join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_trips")


def read_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "riders")


def read_station_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_fixes")


def read_public_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "public_holidays")


def read_route_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_lookups")
