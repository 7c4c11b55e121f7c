"""Streaming jobs over the growing trip export and rider registry.

Each job reads its source folder as a file stream with an explicit schema,
keeps the needed state in Spark's state store (partitioned by key across
the cluster, restored from the checkpoint after a stop or an executor
loss), and writes idempotent micro-batch output. Run them with a trigger
that processes what is available (as here) or continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.operators.relational import apply_station_fixes
from pedalstat.plans.cleaning import CLEAN_TRIP_COLUMNS, derive_trip_columns
from pedalstat.session import new_work_dir
from pedalstat.sources.tables import BIKE_TRIPS_SCHEMA, RIDERS_SCHEMA, read_station_fixes
from pedalstat.streaming.tables import (
    layout,
    read_appended,
    read_latest,
    read_stream,
    run_to_completion,
    write_batch_partition,
)

DAILY_COUNTS_SCHEMA = T.StructType([T.StructField("start_date", T.DateType()),
                                    T.StructField("trips", T.LongType())])
LATEST_AGE_SCHEMA = T.StructType([T.StructField("rider_id", T.LongType()),
                                  T.StructField("age", T.IntegerType())])


def clean_trips_stream(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Streaming cleaned trips: first copy of each trip_id only, fixes applied.

    De-duplication keeps every trip_id seen in the state store, so a copy
    arriving in any later batch, however late its trip, is dropped and no
    row is ever discarded for lateness.
    """
    first_copies = trips.dropDuplicates(["trip_id"])
    return derive_trip_columns(apply_station_fixes(first_copies, fixes))


def run_clean_trips_stream(spark: SparkSession, source_dir: str, fixes: DataFrame, root: str,
                           file_name: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the cleaning stream until the source is consumed; return the output table.

    Restarting with the same ``root`` resumes from its checkpoint.
    """
    checkpoint, table = layout(root)
    stream = read_stream(spark, source_dir, BIKE_TRIPS_SCHEMA, file_name, max_files_per_trigger)
    cleaned = clean_trips_stream(stream, fixes)
    writer = cleaned.writeStream.foreachBatch(
        lambda df, batch_id: write_batch_partition(df, batch_id, table))
    run_to_completion(writer, checkpoint)
    schema = T.StructType([cleaned.schema[c] for c in CLEAN_TRIP_COLUMNS])
    return read_appended(spark, table, schema)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the cleaned trip table from the trip export read as a stream."""
    root = new_work_dir(spark, "stream_clean_trips")
    fixes = read_station_fixes(spark, data_dir)
    return run_clean_trips_stream(spark, data_dir, fixes, root, file_name="bike_trips.parquet")


def daily_counts_stream(trips: DataFrame) -> DataFrame:
    """Streaming trips per start date, each trip_id counted once across batches."""
    first = trips.select("trip_id", "start_ts").dropDuplicates(["trip_id"])
    return first.groupBy(F.to_date("start_ts").alias("start_date")).agg(
        F.count(F.lit(1)).alias("trips"))


def run_daily_counts_stream(spark: SparkSession, source_dir: str, root: str,
                            file_name: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily-count stream until consumed; return the current counts.

    In update mode each batch emits the new totals of the days it touched,
    including days reached by late rows; the table resolves each day to its
    latest total.
    """
    checkpoint, table = layout(root)
    stream = read_stream(spark, source_dir, BIKE_TRIPS_SCHEMA, file_name, max_files_per_trigger)
    counts = daily_counts_stream(stream)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch_partition(df, batch_id, table))
    run_to_completion(writer, checkpoint)
    return read_latest(spark, table, DAILY_COUNTS_SCHEMA, ["start_date"])


def stream_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-day trip counts current while export rows arrive."""
    root = new_work_dir(spark, "stream_daily_trip_counts")
    return run_daily_counts_stream(spark, data_dir, root, file_name="bike_trips.parquet")


def latest_age_stream(riders: DataFrame) -> DataFrame:
    """Streaming age per rider from the line with the largest (file_year, line_no)."""
    order = F.struct("file_year", "line_no")
    return riders.groupBy("rider_id").agg(F.max_by("age", order).alias("age"))


def run_latest_age_stream(spark: SparkSession, source_dir: str, root: str,
                          file_name: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the rider-age stream until consumed; return one age per rider.

    Lines may arrive in any order: the state keeps, per rider, the age of
    the largest (file_year, line_no) seen, and each batch upserts the riders
    it changed.
    """
    checkpoint, table = layout(root)
    stream = read_stream(spark, source_dir, RIDERS_SCHEMA, file_name, max_files_per_trigger)
    ages = latest_age_stream(stream)
    writer = ages.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch_partition(df, batch_id, table))
    run_to_completion(writer, checkpoint)
    return read_latest(spark, table, LATEST_AGE_SCHEMA, ["rider_id"])


def stream_rider_latest_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the one-age-per-rider table current as registry lines arrive."""
    root = new_work_dir(spark, "stream_rider_latest_age")
    return run_latest_age_stream(spark, data_dir, root, file_name="riders.parquet")
