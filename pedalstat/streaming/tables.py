"""Streaming sources and idempotent micro-batch sinks.

Sinks write each micro-batch into its own ``batch_id=<n>`` partition with
overwrite, so a batch replayed after a failure replaces its own output and
never duplicates it. Keyed tables are kept as an update log: every batch
writes the new values of the keys it changed, and readers resolve each key
to its value from the latest batch (merge on read). Writing costs O(batch),
not O(table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.session import path_join


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                file_name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder of files with a declared schema.

    With ``file_name`` only the table of that name in the folder is read, a
    file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if file_name:
        # a pattern finds the table in either form; a plain path must be a folder
        source = path_join(source, file_name + "*")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def write_batch_partition(df: DataFrame, batch_id: int, table_path: str) -> None:
    """Write one micro-batch's rows to its own partition, replacing a replay's output."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table_path))


def read_appended(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch_partition`, without the batch column."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(table_path).select(*schema.fieldNames())


def read_latest(spark: SparkSession, table_path: str, schema: T.StructType,
                keys: Sequence[str]) -> DataFrame:
    """Resolve an update log to one row per key: the row from the latest batch."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])) \
        .parquet(table_path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def run_to_completion(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops; wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def layout(root: str) -> tuple[str, str]:
    """(checkpoint, table) folders of a streaming job rooted at ``root``."""
    return path_join(root, "checkpoint"), path_join(root, "table")
