"""Deal documents into shards of nearly equal size, equal texts together.

Texts are hashed into ``UNITS`` ordered units, so that equal texts share one.
The shards are runs of consecutive units. Their capacity is the smallest that
works: a binary search over capacities, each tried by filling the shards
greedily in order. Only the sizes of the units come to the driver, which are
as many however large the table is.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.llm.runtime import read_table

UNITS = 65_536
#: Parts of a shard that are numbered on their own.
PARTS = 4_096


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first begins, for the smallest possible largest shard.

    ``sizes`` are in order, and a shard takes a run of them. Later shards can
    be empty, which then begin at ``len(sizes)``.
    """
    total = [0, *accumulate(sizes)]

    def fill(capacity: int) -> list[int]:
        cuts = [0]
        for _ in range(shards):
            cuts.append(bisect_right(total, total[cuts[-1]] + capacity) - 1)
        return cuts[1:]

    low, high = max([0, *sizes]), total[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return fill(low)[:-1]


def assign_shards(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the text in UTF-8 plus 8 bytes. Equal texts get one shard,
    and null texts, which have only the 8 bytes, are spread by id. Slots
    number a shard's rows from 0, without gaps. They follow no order of ids,
    so that no task has to sort a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.when(F.col(text_column).isNull(), F.xxhash64(id_column)).otherwise(F.xxhash64(text_column)),
               F.lit(UNITS)).cast("int").alias("unit"))
    sizes = [0] * UNITS
    for unit, size in rows.groupBy("unit").agg(F.sum("size")).collect():
        sizes[unit] = size
    cuts = smallest_cuts(sizes, shards)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<int>"), lambda cut: cut <= F.col("unit")))
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)).cast("int"))

    parts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within))
            .join(F.broadcast(parts), ["shard", "part"])  # shards * PARTS rows at most
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` shards of nearly equal bytes."""
    dealt = assign_shards(read_table(spark, data_dir, "documents"), shards=shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
