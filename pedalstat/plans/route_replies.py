"""Add delivered routing replies to the stored lookups, for ridden routes that have no distance yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators.relational import null_safe_join
from pedalstat.plans.routes import ROUTE_KEYS, lookup_distances, pending_route_lookups
from pedalstat.session import new_work_dir
from pedalstat.sources.tables import read_route_lookups, read_table


def needed_replies(replies: DataFrame, lookups: DataFrame, pending: DataFrame) -> DataFrame:
    """For each pending route, the latest new reply that carries a distance, unchanged."""
    useful = lookup_distances(replies).where("distance_m is not null").select("lookup_id")
    new = replies.join(useful, "lookup_id", "left_semi").join(lookups, "lookup_id", "left_anti")
    latest = new.groupBy(*ROUTE_KEYS).agg(
        F.max_by(F.struct(*replies.columns), F.struct("requested_at", "lookup_id")).alias("reply"))
    return null_safe_join(latest, pending.select(*ROUTE_KEYS), ROUTE_KEYS, "left_semi").select("reply.*")


def complete_route_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lookups with the needed replies appended; ``added`` marks those.

    The table is written to a fresh folder and the new rows are appended there,
    so the given one stays as it is.
    """
    lookups, out = read_route_lookups(spark, data_dir), new_work_dir(spark, "route-lookups")
    new = needed_replies(read_table(spark, data_dir, "route_replies"), lookups, pending_route_lookups(spark, data_dir))
    lookups.withColumn("added", F.lit(False)).write.parquet(out)
    new.withColumn("added", F.lit(True)).write.mode("append").parquet(out)
    return spark.read.parquet(out)
