"""Groups of near-duplicate documents, found by posting MinHash signatures.

A document's set holds its distinct word shingles. Its signature has
``coordinates`` minima of that set; two sets agree at a coordinate with a
probability equal to their similarity. Each coordinate and value is a list of
the sets that have it, and linked sets meet in at least ``least`` lists. Both
numbers follow from the similarity asked for, so that a pair just at it is
missed with a chance of at most ``MISS_CHANCE`` (at 0.8, one in 30,000).

So two linked sets also meet within the rarest ``coordinates - least + 1``
lists of either. Only those are merged, and the long lists behind common
passages are skipped. Pairs whose signatures agree often enough are compared
on their full sets.

Equal sets are one node from the start, however many documents share them. In
a list, each set is first compared with the smallest one there. Only the sets
that this leaves outside the largest group of a list are then compared with the
others, so a large group of near copies is never compared pair by pair. Two sets
that meet in several lists are compared in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.components import connected_components
from pedalstat.llm.runtime import free_name, read_table, ship_package, stored
from pedalstat.llm.words import TextBlock, blocks, mix, window_hashes

#: Of a signature; similarities of under about 0.25 take more.
COORDINATES = 32
#: Lists that linked sets have in common; similarities of under about 0.8 take fewer.
LEAST_SHARED = 16
MISS_CHANCE = 1e-4

PARITY_BITS = 1_024
#: Sets from this size on are sketched by a half, a quarter, ... of their shingles.
FULLY_SKETCHED = 512

_SKETCH = "doc_id long, row_key long, n_shingles long, node binary, signature array<long>, parity array<long>"


def signature_shape(percent: int) -> tuple[int, int]:
    """``(coordinates, least)``: a signature's length, and how many values linked sets share at least."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent is {percent}, and must be over 0 and at most 100")
    alike = percent / 100
    coordinates = COORDINATES
    if (1 - alike) ** coordinates > MISS_CHANCE:
        coordinates = math.ceil(math.log(MISS_CHANCE) / math.log1p(-alike))
    least, missed = 0, 0.0
    while least < LEAST_SHARED:
        missed += math.comb(coordinates, least) * alike ** least * (1 - alike) ** (coordinates - least)
        if missed > MISS_CHANCE:
            break
        least += 1
    return coordinates, max(1, least)


def _seeds(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 4, percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id, kept, row_key, node, root``.

    Words are cut at ASCII blanks, with A to Z in lower case. Documents are
    linked when ``100 * shared >= percent * united`` holds for their sets of
    ``width``-word shingles; a shorter text is one shingle. ``component_id``
    is the smallest id in the group, and ``kept`` marks its document.

    Null and blank texts have no shingles and are groups of their own. Null
    ids are passed over when the smallest id is chosen. Rows that repeat an
    id are all reported; ``row_key`` (of id and text), ``node`` (of the set)
    and ``root`` (of the group) tell them apart.
    """
    coordinates, least_shared = signature_shape(percent)
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), _row_key(id_column, text_column).alias("row_key"),
                        F.col(text_column).alias("text"))
    sketches = stored(texts.mapInArrow(lambda b: _sketch(b, width, coordinates), _SKETCH), "sketches")
    nodes = stored(sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"),
        F.first("signature").alias("signature"), F.first("parity").alias("parity")), "nodes")
    lists = stored(_rare_lists(nodes, least_shared), "lists")

    lowest = lists.groupBy("entry").agg(
        F.max_by(F.struct("node", "size", "signature", "parity"), F.struct("common", "node")).alias("low"))
    links = stored(_confirmed(_likely(lists.join(lowest, "entry"), percent), nodes, texts, width, percent), "links")

    first = connected_components(links)
    across = _likely(_apart(lists, first, percent), percent)
    joined = _between(_confirmed(across, nodes, texts, width, percent), first)
    roots = _merged(first, connected_components(joined))
    named = sketches.drop("signature", "parity").join(roots, "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (named.join(least, "root", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key", "node", "root"))


def _apart(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in one list that are in different groups and may be linked.

    The largest group of a list is never compared with itself: only the sets
    outside it are held against the whole list. Lists are dealt by size band,
    as linked sets are in the same band or in neighbouring ones.
    """
    placed = (lists.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
              .select("entry", "root", "node", "size", "signature", "places", "parity"))
    largest = (placed.groupBy("entry", "root").agg(F.count("*").alias("n"))
               .groupBy("entry").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("groups"))
               .where("groups > 1").select("entry", "main"))
    band = F.floor(F.log("size") / max(1.000001 * math.log(100 / percent), 0.01))
    placed = placed.join(largest, "entry").withColumn("band", band)
    outside = placed.where("root != main").select(
        F.col("entry").alias("other_entry"), F.struct("node", "size", "signature", "places", "parity").alias("low"),
        F.col("root").alias("other_root"), F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("other_band"))
    once = (F.col("root") == F.col("main")) | (F.col("low.node") < F.col("node"))
    return placed.join(outside, (F.col("entry") == F.col("other_entry")) & (F.col("band") == F.col("other_band"))
                       & (F.col("root") != F.col("other_root")) & once & _may_link(percent) & (F.col("entry") == _first_common_list()))


def _first_common_list() -> Column:
    """Of the lists that hold both a set and ``low``, the one where the two are compared."""
    own, other = (F.slice(F.col(f"{at}signature"), F.lit(1), F.col(f"{at}places")) for at in ("", "low."))
    return F.array_min(F.array_intersect(own, other))


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Links of sets as links of the groups that they are in."""
    for end in ("a", "b"):
        named = groups.select(F.col("node").alias(end), F.col("root").alias("to"))
        links = links.join(named, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    return links.select("a", "b")


def _merged(groups: DataFrame, larger: DataFrame) -> DataFrame:
    """``(node, root)`` after the groups named in ``larger`` have joined others."""
    moved = larger.select(F.col("node").alias("root"), F.col("root").alias("to"))
    return (groups.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
            .unionByName(larger))


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group.

    It is the one with the smallest id, null ids last. Rows that repeat both
    id and text are one document. Blank and null texts all stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, width, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    chosen = (groups.where("root is not null").groupBy("root").agg(F.min(order).alias("first"))
              .select(F.col("first.row_key").alias("chosen_key"))
              .union(groups.where("root is null").select("row_key")).distinct())
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, _row_key(id_column, text_column))
    return (keyed.join(chosen.withColumnRenamed("chosen_key", free_name(keyed, "chosen_key")),
                       F.col(key) == F.col(free_name(keyed, "chosen_key")), "left_semi")
            .dropDuplicates([key]).drop(key))


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches with the sorted distinct shingle hashes of each text."""
    for batch in blocks(batches, "text"):
        text = TextBlock.of(batch.column("text"), lower=True)
        words = text.word_hashes()
        shingles = window_hashes(words, width)
        sets = []
        for a, b in zip(text.first[:-1], text.first[1:]):
            whole = shingles[a:b - width + 1] if b - a >= width else window_hashes(words[a:b], b - a)[:1]
            sets.append(np.unique(whole))
        yield batch, sets


def _node(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles ^ _seeds(1)[0]).sum(dtype=np.uint64)]).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch], width: int, coordinates: int) -> Iterator[pa.RecordBatch]:
    seeds = _seeds(coordinates)
    for batch, sets in _sets(batches, width):
        signatures = [_signature(x, seeds) if len(x) else None for x in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("row_key"), pa.array([len(x) for x in sets], pa.int64()),
            pa.array([_node(x) for x in sets], pa.binary()),
            pa.array(signatures, pa.list_(pa.int64())), pa.array([_parity(x) for x in sets], pa.list_(pa.int64()))],
            names=["doc_id", "row_key", "n_shingles", "node", "signature", "parity"])


def _signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest hash of the set: 32 bits, with the coordinate above them."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096, None] * seeds
        least = np.minimum(least, (part ^ (part >> np.uint64(29))).min(axis=0))
    return (least >> np.uint64(32)).astype(np.int64) | np.arange(len(seeds)) << 32


def _halvings(size):
    """How many times the share of sketched shingles is halved for a set of this size."""
    return max(0, int(size).bit_length() - FULLY_SKETCHED.bit_length() + 1)


def _parity(shingles: np.ndarray) -> np.ndarray:
    sketched = shingles[shingles >> np.uint64(64 - 32) & np.uint64((1 << _halvings(len(shingles))) - 1) == 0]
    flips = np.bincount((sketched & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _rare_lists(nodes: DataFrame, least_shared: int) -> DataFrame:
    """``(entry, node, size, signature, places, ...)``: each set under the rarest of its coordinate values.

    These values are the first ``places`` of the signature. A value that no
    other set has takes up a place too, but needs no list.
    """
    posts = nodes.select("node", F.explode("signature").alias("entry"))
    lengths = posts.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    shared = (posts.join(lengths, "entry").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("n", "entry"))).alias("shared")))
    places = F.size("shared") - (least_shared - 1)
    common = F.aggregate("shared", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    rare = F.transform(F.slice("shared", F.lit(1), places), lambda x: x["entry"])
    return (shared.where(places > 0).select("node", common.alias("common"), places.alias("places"), rare.alias("rare"))
            .join(nodes, "node").withColumn("signature", F.concat("rare", F.array_except("signature", "rare")))
            .select(F.explode("rare").alias("entry"), "node", "size", "signature", "places", "parity", "common"))


def _may_link(percent: int) -> Column:
    """Whether sizes, parities and signatures allow a link between a set and ``low``."""
    x, y = F.col("size"), F.col("low.size")
    # linked sets differ in at most this many shingles
    differ = (x + y) * ((100 - percent) / (100 + percent))
    share = F.pow(F.lit(2.0), -_halvings_of(x))
    limit = differ * share + F.when(share < 1, 5 * F.sqrt(differ * share)).otherwise(0)
    # a loop over the words, as 16 written-out terms make the join's code too long for the JVM to compile
    differing = F.zip_with("parity", "low.parity", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    bits = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return ((100 * F.least(x, y) >= percent * F.greatest(x, y))
            & ((_halvings_of(x) != _halvings_of(y)) | (bits <= limit))
            & (F.size(F.array_intersect("signature", "low.signature")) >= signature_shape(percent)[1]))


def _halvings_of(size: Column) -> Column:
    return F.greatest(F.lit(0), F.length(F.bin(size)) - (FULLY_SKETCHED.bit_length() - 1))


def _likely(pairs: DataFrame, percent: int) -> DataFrame:
    return (pairs.where((F.col("low.node") != F.col("node")) & _may_link(percent))
            .select(F.least("low.node", "node").alias("a"), F.greatest("low.node", "node").alias("b")).distinct())


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough; the sets are made again from the texts."""
    pairs = stored(pairs, "pairs")
    wanted = (pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
              .join(nodes.select("node", "row_key"), "node"))
    held = texts.join(wanted, "row_key").select("node", "text")
    sets = stored(held.mapInArrow(lambda b: _full_sets(b, width), "node binary, shingles array<long>")
                  .dropDuplicates(["node"]), "sets")
    both = (pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "x"}), "a")
            .join(sets.withColumnsRenamed({"node": "b", "shingles": "y"}), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch, sets in _sets(batches, width):
        yield pa.RecordBatch.from_arrays([
            batch.column("node"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
            names=["node", "shingles"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by 4-word shingles and a similarity of 0.8."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).drop("row_key", "node", "root")
