"""Exact-size, seeded simple random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstat.functions.columns import uniform_hash
from pedalstat.operators.quantiles import one_row

# Equal ranges of the hash that rows are counted by to find the cutoff.
BUCKETS = 1 << 16


def sample_exact(df: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, N)`` rows, every subset of that size equally likely.

    Each row gets a uniform number from hashing (seed, key); the sample is
    the n smallest. Rows are counted per range of that number, and only the
    lowest ranges that hold n rows together reach the final top-n, so it never
    lacks any. The result depends on the seed and the keys alone, not on
    partitioning. ``key`` must be unique.
    """
    u = uniform_hash(F.col(key), seed=seed)
    bucket = F.floor(u * BUCKETS)
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    ranges = F.array_sort(F.collect_list(F.struct("bucket", "rows")))
    none = F.struct(F.lit(-1).cast("long").alias("bucket"), F.lit(0).cast("long").alias("rows"))
    last = F.aggregate(ranges, none, lambda last, x: F.when(last["rows"] >= int(n), last).otherwise(
        F.struct(x["bucket"].alias("bucket"), (last["rows"] + x["rows"]).alias("rows"))))
    cutoff = one_row(counts.agg(last["bucket"].alias("cutoff")))["cutoff"]
    return (df.withColumn("__u", u).where(F.floor(F.col("__u") * BUCKETS) <= cutoff)
            .orderBy("__u", key).limit(int(n)).drop("__u"))
