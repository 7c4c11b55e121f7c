"""Remove passages that an earlier document already holds.

Two documents share a passage of ``width`` words or more exactly where they
share a window of ``width`` words. Posting every window of every text is
costly, so the search starts from anchors: shorter windows, taken only at the
positions that a difference cover names modulo its period. For any offset
between two texts, the cover holds two positions with that difference, so two
equal passages always have an aligned anchor in common. Only the windows
around shared anchors are then extended to the full width and compared.

Texts are dealt once into chunks by id. A chunk posts each distinct hash once,
so a passage that a third of all documents hold costs one entry a chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.llm.runtime import free_name, read_table, ship_package
from pedalstat.llm.words import TextBlock, window_hashes

#: Perfect difference sets: the differences of their members reach every residue of the period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
#: Text in a chunk, on average; a chunk is handled in one piece.
CHUNK_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max

_POSTS = "bucket int, chunk int, hashes binary, ids binary"
_REPLIES = "chunk int, hashes binary"


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", width: int = 13) -> DataFrame:
    """Cut each word that lies in a ``width``-word passage which a smaller id also holds.

    Passages are judged on the given texts, not on what other removals leave.
    Returns the columns of ``docs`` with the shortened text, and ``n_words``
    (words before) and ``n_removed``, which replace columns of those names.

    Ids are whole numbers. Rows with the same id never remove words from each
    other; a null id counts as the largest. A null text stays null, with no
    words. Texts shorter than ``width`` words are left as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / CHUNK_BYTES))
    bits = max(1, math.ceil(math.log2(n)))
    chunk = free_name(docs, "chunk")
    dealt = docs.withColumn(
        chunk, F.pmod(F.xxhash64(id_column), F.lit(n)).cast("int")).repartition(n, chunk)
    columns = {"chunk": chunk, "ids": id_column, "texts": text_column}

    def anchors(table: pa.Table) -> pa.Table:
        return _post_anchors(_Chunk(table, columns), width, bits)

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        return _post_windows(_Chunk(table, columns), shared, width, bits)

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        return _cut(table, _Chunk(table, columns), repeated, width, chunk, text_column)

    shared = (dealt.groupBy(chunk).applyInArrow(anchors, _POSTS)
              .groupBy("bucket").applyInArrow(_shared_anchors, _REPLIES))
    repeated = (dealt.groupBy(chunk).cogroup(shared.groupBy("chunk")).applyInArrow(windows, _POSTS)
                .groupBy("bucket").applyInArrow(_repeated_windows, _REPLIES))
    schema = T.StructType([*(f for f in docs.schema.fields),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy(chunk).cogroup(repeated.groupBy("chunk")).applyInArrow(cut, schema)


class _Chunk:
    """The words of a chunk's texts, with the id of the document that each word is in."""

    def __init__(self, table: pa.Table, columns: dict[str, str]):
        ids = table[columns["ids"]].combine_chunks().cast(pa.int64()).fill_null(NO_ID)
        self.number = table[columns["chunk"]][0].as_py()
        self.text = TextBlock.of(table[columns["texts"]].combine_chunks())
        self.ids = np.repeat(ids.to_numpy(zero_copy_only=False), self.text.words_per_text)
        self.hashes = self.text.word_hashes()

    def anchors(self, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the anchors start, and their keys: a bucket and 32 more bits of the hash.

        The keys only choose which windows to compare in full.
        """
        period = max(p for p in DIFFERENCE_COVERS if 2 * p <= width + 1)
        size = width - period + 1
        place = np.arange(len(self.hashes)) - np.repeat(self.text.first[:-1], self.text.words_per_text)
        at = np.flatnonzero(np.isin(place % period, DIFFERENCE_COVERS[period]) & self.text.whole_windows(size))
        return at, window_hashes(self.hashes, size)[at] >> np.uint64(32 - bits)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct key begins in it, and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(keys) else order
    return order, begins, np.diff(np.append(begins, len(keys)))


def _least(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each entry, the smallest owner of an equal key."""
    order, begins, counts = _groups(keys)
    out = np.empty_like(owners)
    if len(keys):
        out[order] = np.repeat(np.minimum.reduceat(owners[order], begins), counts)
    return out


def _among(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys


def _posts(chunk: int, buckets: np.ndarray, hashes: np.ndarray, ids: np.ndarray | None) -> pa.Table:
    """One row for each bucket that the (sorted) hashes fall in."""
    begins = np.flatnonzero(np.diff(buckets, prepend=-1))
    ends = np.append(begins[1:], len(buckets))
    return pa.table({
        "bucket": pa.array(buckets[begins], pa.int32()),
        "chunk": pa.array(np.full(len(begins), chunk), pa.int32()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
        # equal bytes of the ids lie together, as the high ones are mostly zero and compress
        "ids": pa.array([None if ids is None else ids[a:b].view(np.uint8).reshape(-1, 8).T.tobytes()
                         for a, b in zip(begins, ends)], pa.binary())})


def _post_anchors(chunk: _Chunk, width: int, bits: int) -> pa.Table:
    keys = np.unique(chunk.anchors(width, bits)[1])
    return _posts(chunk.number, (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), None)


def _shared_anchors(posts: pa.Table) -> pa.Table:
    """To each chunk, those of its anchors that another chunk has too."""
    bucket = np.uint64(posts["bucket"][0].as_py())
    sent = [np.frombuffer(x, np.uint32) for x in posts["hashes"].to_pylist()]
    keys = np.concatenate(sent)
    order, begins, counts = _groups(keys)
    shared = np.empty(len(keys), dtype=bool)
    shared[order] = np.repeat(counts > 1, counts)
    return _replies(posts, sent, shared, lambda part: part.astype(np.uint64) | bucket << np.uint64(32))


def _replies(posts: pa.Table, sent: list[np.ndarray], chosen: np.ndarray, full=lambda part: part) -> pa.Table:
    parts = np.split(chosen, np.cumsum([len(x) for x in sent])[:-1])
    return pa.table({"chunk": posts["chunk"].combine_chunks(),
                     "hashes": pa.array([full(x[y]).tobytes() for x, y in zip(sent, parts)], pa.binary())})


def _received(replies: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(replies["hashes"].to_pylist()), np.uint64))


def _post_windows(chunk: _Chunk, shared: pa.Table, width: int, bits: int) -> pa.Table:
    """Extend the shared anchors: every window of full width that holds one, with its smallest id."""
    at, keys = chunk.anchors(width, bits)
    ids = chunk.ids[at]
    hit = _among(keys, _received(shared)) | (_least(keys, ids) != -_least(keys, -ids))
    period = max(p for p in DIFFERENCE_COVERS if 2 * p <= width + 1)
    total = np.zeros(len(chunk.hashes) + period + 1, dtype=np.int64)
    total[at[hit] + 1] = 1
    total = np.cumsum(total)
    near = total[period:-1] > total[:-period - 1]  # an anchor starts within the next `period` words
    starts = np.flatnonzero(near & chunk.text.whole_windows(width))
    hashes = window_hashes(chunk.hashes, width)[starts]
    order, begins, _ = _groups(hashes)
    if not len(starts):
        return _posts(chunk.number, np.empty(0, np.int64), hashes, chunk.ids[:0])
    least = np.minimum.reduceat(chunk.ids[starts][order], begins)
    hashes = hashes[order][begins]
    return _posts(chunk.number, (hashes >> np.uint64(64 - bits)).astype(np.int64), hashes, least)


def _repeated_windows(posts: pa.Table) -> pa.Table:
    """To each chunk, those of its windows that a smaller id in another chunk holds."""
    sent = [np.frombuffer(x, np.uint64) for x in posts["hashes"].to_pylist()]
    ids = np.concatenate([np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
                          for x in posts["ids"].to_pylist()])
    return _replies(posts, sent, ids > _least(np.concatenate(sent), ids))


def _cut(table: pa.Table, chunk: _Chunk, repeated: pa.Table, width: int, chunk_column: str, text_column: str) -> pa.Table:
    text = chunk.text
    starts = np.flatnonzero(text.whole_windows(width))
    hashes, ids = window_hashes(chunk.hashes, width)[starts], chunk.ids[starts]
    starts = starts[_among(hashes, _received(repeated)) | (ids > _least(hashes, ids))]
    step = np.zeros(len(chunk.hashes) + 1, dtype=np.int64)
    step[starts] += 1
    step[starts + width] -= 1
    removed = np.cumsum(step)[:-1] > 0

    # a removed word goes with the blanks after it, up to the next word or the end of its text
    until = np.append(text.starts[1:], len(text.data))
    until = np.minimum(until, np.repeat(text.bounds[1:] - 1, text.words_per_text))
    edge = np.zeros(len(text.data) + 1, dtype=np.int8)
    np.add.at(edge, text.starts[removed], 1)
    np.add.at(edge, until[removed], -1)
    keep = np.cumsum(edge, dtype=np.int8)[:-1] == 0
    keep[text.bounds[1:] - 1] = False  # the line feeds between texts
    bounds = np.concatenate(([0], np.cumsum(keep)))[text.bounds]
    nulls = table[text_column].combine_chunks().is_null().to_numpy(zero_copy_only=False)
    shortened = pa.LargeStringArray.from_buffers(
        len(nulls), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text.data[keep]),
        pa.array(~nulls).buffers()[1])
    total = np.concatenate(([0], np.cumsum(removed)))[text.first]
    at = table.column_names.index(text_column)
    return (table.set_column(at, text_column, shortened.cast(pa.string())).drop_columns([chunk_column])
            .append_column("n_words", pa.array(text.words_per_text, pa.int64()))
            .append_column("n_removed", pa.array(np.diff(total), pa.int64())))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
