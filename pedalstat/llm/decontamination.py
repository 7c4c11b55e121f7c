"""Find the items of a benchmark that a document holds.

A short item inside a long document has next to no similarity to the whole of
it, so the search is for containment. The items are partitioned by size, and
each partition has a MinHash sketch length of its own: the ``k`` smallest
hashes of an item's shingles, where ``k`` is one more than the number that an
item of this size may lack. A document that holds enough of an item therefore
always has one of its sketch's shingles. Where one turns up, the full sets
are compared, once for each document and item however often it turns up.

The search broadcasts the sketches alone, ``BLOCK_MINIMA`` hashes at a time,
and reads the documents once for each such block. Documents with a hit are
read once more for the comparison.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.runtime import free_name, read_table, stored
from pedalstat.llm.shingles import own_shingles, shingle_hashes, short_lengths

#: Sketch hashes in a broadcast, of 16 bytes each with their item.
BLOCK_MINIMA = 1_000_000


def contained_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles``: each document that holds an item.

    It does if it has at least ``percent`` of the item's distinct
    ``width``-word shingles. An item of fewer words is one shingle of its own
    length; blank and null ones are found nowhere. Rows with equal ids and
    counts are reported once.
    """
    shorter = sorted(items.agg(short_lengths(F.col(item_text_column), width)).first()[0])
    named = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("item_text"))
    wanted = stored(named.select("item_id", F.xxhash64("item_id", "item_text").alias("item_key"),
                                 own_shingles(F.col("item_text"), width).alias("wanted")).where("size(wanted) > 0"), "items")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    hits = stored(_hits(texts, stored(_sketches(wanted, percent), "sketches"), width, shorter), "hits")

    # a row_key or item_key that differing rows share only adds comparisons
    held = (texts.join(hits.select("row_key").distinct(), "row_key", "left_semi")
            .select("doc_id", "row_key", shingle_hashes(F.col("text"), width, shorter).alias("held")))
    shared = F.size(F.array_intersect("wanted", "held"))
    return (held.join(hits, "row_key").join(wanted, "item_key")
            .select("doc_id", "item_id", shared.cast("long").alias("n_shared"), F.size("wanted").cast("long").alias("n_shingles"))
            .where(100 * F.col("n_shared") >= percent * F.col("n_shingles")).distinct())


def _sketches(wanted: DataFrame, percent: int) -> DataFrame:
    """``(minimum, item_key)`` for each hash in the sketch of an item."""
    # sizes from 2^c to under 2^(c+1) are one partition; its largest size sets the sketch length
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("wanted"))) + 1) - 1
    may_lack = F.floor(largest * (100 - percent) / 100)
    return wanted.select(F.explode(F.slice(F.array_sort("wanted"), F.lit(1), (may_lack + 1).cast("int"))).alias("minimum"),
                         "item_key")


def _hits(texts: DataFrame, sketches: DataFrame, width: int, shorter: list[int]) -> DataFrame:
    """``(row_key, item_key)``: once for each text and item with a sketch hash in common."""
    n = max(1, math.ceil(sketches.count() / BLOCK_MINIMA))
    # the outer form keeps the planner from making the shingles twice, once to test for empty arrays
    held = texts.select("row_key", F.explode_outer(shingle_hashes(F.col("text"), width, shorter)).alias("minimum"))
    blocks = (held.join(F.broadcast(sketches.where(F.pmod("minimum", F.lit(n)) == k)), "minimum") for k in range(n))
    return reduce(DataFrame.unionByName, blocks).select("row_key", "item_key").distinct()


def clean_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that hold no item; null ids are judged by their text like all others."""
    key, dirty = free_name(docs, "text_key"), free_name(docs, "dirty_key")
    # two hashes, as rows with equal keys share a verdict
    keyed = docs.withColumn(key, F.array(F.xxhash64(id_column, text_column), F.xxhash64(F.lit(1), id_column, text_column)))
    held = contained_items(keyed, items, key, text_column, width=width, percent=percent)
    return keyed.join(held.select(F.col("doc_id").alias(dirty)).distinct(), F.col(key) == F.col(dirty), "left_anti").drop(key)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items in each document, by 5-word shingles of which 80% are there."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contained_items(docs, items)
