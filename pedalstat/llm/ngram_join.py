"""Groups of documents linked by the Jaccard similarity of their word n-grams, found by a grouped prefix join.

All n-grams have one order, frequent ones last. Two sets as similar as asked
for then share an n-gram within their first few, the prefix. Documents with the
same prefix and size act as one group: each group is listed once under every
n-gram of its prefix. Where an n-gram stands in two prefixes says how much the
sets can share at most, which rules out most pairs of groups. Members are
looked up, and compared in full, only for the pairs that are left.

In a list, all members are first compared with those of its most central
group's first member. Documents that this leaves outside the main component of
a list are then compared with the rest of the list. So no link between
components is lost, while a large group of near copies never meets itself pair
by pair.

The order comes from counts in a fixed number of buckets that n-grams are
hashed to, so it costs the same small table at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.components import connected_components
from pedalstat.llm.runtime import read_table, ship_package, stored
from pedalstat.llm.words import TextBlock, blocks, mix, window_hashes

#: Buckets that n-grams are counted in; a power of two.
BUCKETS = 1 << 17
#: Documents of a list that are compared with the rest of it in one task.
LIST_PART = 500
#: Bits that say whether an odd number of a set's n-grams falls into each of as many parts.
PARITY_BITS = 1_024
#: Keys of texts that are sent to all executors (about 60 MB); with more of them the texts are shuffled instead.
BROADCAST_KEYS = 1_000_000

_PREFIXES = "doc_id long, key long, n_shingles long, node binary, family binary, prefix array<long>, parity array<long>"


def linked_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     width: int = 3, percent: int = 90) -> DataFrame:
    """The component of each document: ``doc_id, n_shingles, component_id``.

    Words are cut at ASCII blanks, with A to Z in lower case. A document's set
    holds its distinct runs of ``width`` words; a shorter text is one run.
    Documents link when ``100 * shared >= percent * united``. ``component_id``
    is the smallest id that links lead to, the document itself included.

    Null and blank texts have no runs and link with nothing. Equal texts link,
    also when they repeat an id. Null ids are passed over when the smallest id
    is chosen.
    """
    ship_package(docs.sparkSession)
    ids, text = F.col(id_column).cast("long"), F.col(text_column)
    texts = docs.select(ids.alias("doc_id"), text.alias("text"), F.xxhash64(ids, text).alias("key"))
    counts = _bucket_counts(texts, width)
    sketches = stored(texts.mapInArrow(lambda b: _prefixes(b, width, percent, counts), _PREFIXES), "prefixes")
    sets = sketches.where("n_shingles > 0")
    members = sets.select(F.xxhash64("family").alias("group"), "node").distinct()
    groups = stored(sets.groupBy("family").agg(
        F.first("n_shingles").cast("int").alias("size"), F.first("prefix").alias("prefix"),
        (F.min("node") != F.max("node")).alias("several")), "groups").withColumn("group", F.xxhash64("family"))
    lists = stored(_lists(groups), "lists")
    nodes = stored(sets.groupBy("node").agg(F.min("key").alias("key"), F.first("n_shingles").alias("size"),
                                            F.first("parity").alias("parity")), "nodes")

    def linked(pairs: DataFrame) -> DataFrame:
        return _linked(_overlapping(pairs, groups, percent), nodes, texts, width, percent)

    first = connected_components(linked(_central_pairs(lists, members, percent)))
    more = linked(_pairs_apart(lists, members, first, percent))
    roots = connected_components(first.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    named = sketches.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return named.join(least, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches with the hashed runs of ``width`` words of each text, repeats included."""
    for batch in blocks(batches, "text"):
        text = TextBlock.of(batch.column("text"), lower=True)
        words = text.word_hashes()
        runs = window_hashes(words, width)
        yield batch, [runs[a:b - width + 1] if b - a >= width else window_hashes(words[a:b], b - a)[:1]
                      for a, b in zip(text.first[:-1], text.first[1:])]


def _digest(values: np.ndarray) -> bytes:
    """128 bits of a set of hashes, whatever their order."""
    return b"".join(mix(values ^ np.uint64(salt)).sum(dtype=np.uint64).tobytes() for salt in (0, 0x5851F42D4C957F2D))


def _bucket(runs: np.ndarray) -> np.ndarray:
    return (runs & np.uint64(BUCKETS - 1)).astype(np.int64)


def _bucket_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for _, sets in _runs(batches, width):
            counts += np.bincount(_bucket(np.concatenate(sets)), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = found.toPandas()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray
              ) -> Iterator[pa.RecordBatch]:
    """The first n-grams of each set: as many as a linked set can lack, and one more.

    Equal sets share the 128 bits of ``node``; equal prefixes of sets of one size those of ``family``.
    """
    for batch, runs in _runs(batches, width):
        sets = [np.unique(x) for x in runs]
        prefixes = []
        for x in sets:
            order = np.lexsort((x, counts[_bucket(x)]))
            prefixes.append(x[order[:len(x) - -(-percent * len(x) // 100) + 1]])
        families = [_digest(np.append(x, np.uint64(len(whole)))) for x, whole in zip(prefixes, sets)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("key"), pa.array([len(x) for x in sets], pa.int64()),
            pa.array([_digest(x) for x in sets], pa.binary()), pa.array(families, pa.binary()),
            pa.array([x.view(np.int64) for x in prefixes], pa.list_(pa.int64())),
            pa.array([_parity(x) for x in sets], pa.list_(pa.int64()))],
            names=["doc_id", "key", "n_shingles", "node", "family", "prefix", "parity"])


def _parity(shingles: np.ndarray) -> np.ndarray:
    falls = np.bincount((shingles >> np.uint64(40) & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64)


def _lists(groups: DataFrame) -> DataFrame:
    """Groups under each n-gram of their prefix that two documents or more have, with the most central group there.

    ``longer`` marks lists with documents that have not all been compared once each has met the central one.
    """
    posts = groups.select(F.posexplode("prefix").alias("at", "shingle"), "group", "size", "several").repartition("shingle")
    # few rare n-grams before a shared one: few changes to the text that its copies have in common
    centre = F.min(F.struct("at", "group", "size", "several"))
    centres = posts.groupBy("shingle").agg(F.count("*").alias("n"), F.max("several").alias("any"), centre.alias("centre"))
    # filtered last, so that both sides are the same shuffled rows
    return (posts.join(centres, "shingle").where("n > 1 or several").withColumn("longer", F.expr("n > 2 or any"))
            .drop("n", "any", "several"))


def _may_link(size: Column, at: Column, other_size: Column, other_at: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough when they first meet at these places of their order."""
    most_shared = F.least(size - at, other_size - other_at)
    return ((100 + percent) * most_shared >= percent * (size + other_size)) & (
        100 * F.least(size, other_size) >= percent * F.greatest(size, other_size))


def _central_pairs(lists: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Members of each group with the first member of the central group of each of its lists."""
    pairs = (lists.where(_may_link(F.col("size"), F.col("at"), F.col("centre.size"), F.col("centre.at"), percent))
             .select("group", F.col("centre.group").alias("other_group")).distinct())
    heads = members.groupBy(F.col("group").alias("other_group")).agg(F.min("node").alias("other_node"))
    return pairs.join(heads, "other_group").join(members, "group")


def _pairs_apart(lists: DataFrame, members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs in one list that are in different components and may be linked."""
    columns = ("group", "size", "at", "node", "root")
    rooted = members.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = lists.where("longer").join(rooted, "group").select("shingle", *columns)
    main = (placed.groupBy("shingle", "root").agg(F.count("*").alias("n"))
            .groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"),
                                    F.ceil(F.sum("n") / LIST_PART).alias("parts"))
            .where("roots > 1").drop("roots"))
    placed = placed.join(main, "shingle")
    outside = placed.where("root != main").select(
        "shingle", *(F.col(c).alias(f"other_{c}") for c in columns),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    once = (F.col("root") == F.col("main")) | (F.col("node") < F.col("other_node"))
    may_link = _may_link(F.col("size"), F.col("at"), F.col("other_size"), F.col("other_at"), percent)
    same = [placed["shingle"] == outside["shingle"], placed["part"] == outside["part"]]
    return (placed.join(outside, [*same, F.col("root") != F.col("other_root"), once, may_link])
            .select("group", "node", "other_group", "other_node").distinct())


def _overlapping(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of members ``(a, b)`` of groups whose prefixes have enough in common.

    What two sets share beyond their prefixes is less than the whole of the
    larger one without its prefix. Prefixes are compared by 16 bits of each
    n-gram; those that coincide within one prefix count as shared.
    """
    pairs = stored(pairs.where("node != other_node"), "candidates")
    bits = F.array_distinct(F.transform("prefix", lambda x: (F.pmod(x, F.lit(1 << 16)) - (1 << 15)).cast("short")))
    known = groups.select("group", "size", F.size("prefix").alias("length"), bits.alias("bits"))
    both = (pairs.select("group", "other_group").distinct().join(known, "group")
            .join(known.toDF("other_group", "other_size", "other_length", "other_bits"), "other_group"))
    rest = F.greatest(F.col("size") - F.col("length"), F.col("other_size") - F.col("other_length"))
    hidden = F.greatest(F.col("length") - F.size("bits"), F.col("other_length") - F.size("other_bits"))
    most_shared = rest + hidden + F.size(F.array_intersect("bits", "other_bits"))
    similar = both.where((100 + percent) * most_shared >= percent * (F.col("size") + F.col("other_size")))
    return (pairs.join(similar.select("group", "other_group"), ["group", "other_group"], "left_semi")
            .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough; the sets are made again from the texts.

    Sets differ in at least as many n-grams as their parities differ in bits,
    which rules out most pairs before their texts are read.
    """
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _runs(batches, width):
            found = [np.unique(x) for x in runs]
            # another text may have the key
            right = pa.array([_digest(x) == node.as_py() for x, node in zip(found, batch.column("node"))], pa.bool_())
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                names=["node", "shingles"]).filter(right)

    known = nodes.select("node", "size", "parity")
    both = pairs.join(known.toDF("a", "x", "p"), "a").join(known.toDF("b", "y", "q"), "b")
    differ = sum(F.bit_count(F.col("p")[k].bitwiseXOR(F.col("q")[k])) for k in range(PARITY_BITS // 64))
    likely = (100 + percent) * differ <= (100 - percent) * (F.col("x") + F.col("y"))
    pairs = stored(both.where(likely).select("a", "b"), "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    keys = stored(nodes.select("node", "key").join(wanted, "node"), "keys")
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    held = (texts.select("key", "text").join(keys, "key").select("node", "text")
            .mapInArrow(full_sets, "node binary, shingles array<long>").dropDuplicates(["node"]))
    both = pairs.join(held.toDF("a", "x"), "a").join(held.toDF("b", "y"), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return stored(both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"), "links")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document, by 3-word runs and a similarity of 0.9."""
    return linked_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
