"""Keep token counts of documents current while the documents are edited.

A document's pieces are grouped into segments, and a tree over them holds the
token counts: node ``i`` has those of nodes ``2i`` and ``2i + 1``, and node 1
the whole document's. An edit changes the count of the segments that it
touches, and of the nodes above them. Only those segments are encoded again,
with a neighbour where the edit reaches its border, since white space there
decides how the neighbour is cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.byte_bpe import chunked_pieces, default_ranks
from pedalstat.llm.pieces import rank_pieces
from pedalstat.llm.runtime import read_table, ship_package

#: Pieces in a segment.
SEGMENT = 64

COUNTS = "struct<ends: array<int>, tree: array<int>>"
EDITS = "array<struct<start: int, stop: int, replacement: string>>"
_COUNTS = pa.struct([("ends", pa.list_(pa.int32())), ("tree", pa.list_(pa.int32()))])
_EDITS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("replacement", pa.string())]))
_RECOUNT = pa.struct([("counts", _COUNTS), ("n_encoded", pa.int32())])

#: Personal data and secrets, with what takes their place.
PRIVATE = [
    (re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+"), "[email]"),
    (re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"), "[address]"),
    (re.compile(r"(?<![0-9a-fA-F])[0-9a-f]{32,}(?![0-9a-fA-F])"), "[secret]"),
    (re.compile(r"(?<!\d)\d{13,19}(?!\d)"), "[number]"),
]


class SegmentTree:
    """Token counts of a text's segments, and where each segment ends."""

    def __init__(self, ends: list[int], tree: list[int]):
        self.ends, self.tree = ends, tree

    @classmethod
    def of(cls, text: str, ids: dict) -> SegmentTree:
        pieces = chunked_pieces(text)
        starts = range(0, len(pieces), SEGMENT)
        lengths = [sum(map(len, pieces[k:k + SEGMENT])) for k in starts]
        counts = [sum(map(len, map(ids.__getitem__, pieces[k:k + SEGMENT]))) // 4 for k in starts] or [0]
        tree = [0] * len(counts) + counts
        for node in range(len(counts) - 1, 0, -1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
        return cls(np.cumsum(lengths or [0]).tolist(), tree)

    @property
    def total(self) -> int:
        return self.tree[1]

    def edit(self, text: str, edits: list[tuple[int, int, str]], ids: dict) -> int:
        """Count ``text`` after edits; returns how many characters were encoded for it.

        An edit ``(start, stop, replacement)`` gives places in ``text``, which
        has none of the edits yet. They are in order and don't overlap. The
        work grows with the number of segments and of edits, not their product.
        """
        ends, last = np.array(self.ends), len(self.ends) - 1
        # a place on a border touches the segments on both sides of it
        lows = np.searchsorted(ends, [start for start, _, _ in edits], "left").tolist()
        highs = np.minimum(np.searchsorted(ends, [stop for _, stop, _ in edits], "right"), last).tolist()
        grown, encoded, k = np.zeros_like(ends), 0, 0
        while k < len(edits):
            low, high = lows[k], highs[k]
            at, parts = self.ends[low - 1] if low else 0, []
            while k < len(edits) and lows[k] <= high:  # edits that touch the same segments
                start, stop, replacement = edits[k]
                parts += text[at:start], replacement
                grown[low] += len(replacement) - (stop - start)
                at, high, k = stop, max(high, highs[k]), k + 1
            part = "".join([*parts, text[at:self.ends[high]]])
            encoded += len(part)
            # the first of the segments takes the whole part, and the others are left empty
            ends[low:high + 1] = ends[high]
            self._set(low, sum(len(ids[piece]) for piece in chunked_pieces(part)) // 4)
            for emptied in range(low + 1, high + 1):
                self._set(emptied, 0)
        self.ends = (ends + np.cumsum(grown)).tolist()
        return encoded

    def _set(self, segment: int, count: int) -> None:
        node = segment + len(self.ends)
        change = count - self.tree[node]
        while node and change:
            self.tree[node] += change
            node //= 2


def token_tree(text: Column, ranks: str) -> Column:
    """The counts of a text (``COUNTS``); a null text counts as empty."""

    def count(texts: pa.Array) -> pa.Array:
        ids = rank_pieces(ranks)
        trees = (SegmentTree.of(text or "", ids) for text in texts.to_pylist())
        return pa.array([{"ends": t.ends, "tree": t.tree} for t in trees], _COUNTS)

    return F.arrow_udf(count, COUNTS)(text)


def recounted(text: Column, counts: Column, edits: Column, ranks: str) -> Column:
    """The counts after edits, and ``n_encoded``, the characters that were encoded for it.

    Edits (``EDITS``) give places in the text before any of them, and don't
    overlap. None, or null, leaves the counts as they are.
    """

    def update(texts: pa.Array, counts: pa.Array, edits: pa.Array) -> pa.Array:
        ids = rank_pieces(ranks)
        out = []
        for text, held, changes in zip(texts.to_pylist(), counts.to_pylist(), edits.to_pylist()):
            tree = SegmentTree(held["ends"], held["tree"])
            encoded = tree.edit(text or "", sorted((e["start"], e["stop"], e["replacement"]) for e in changes or []), ids)
            out.append({"counts": {"ends": tree.ends, "tree": tree.tree}, "n_encoded": encoded})
        return pa.array(out, _RECOUNT)

    return F.arrow_udf(update, f"struct<counts: {COUNTS}, n_encoded: int>")(text, counts, edits)


def private_data_edits(text: Column) -> Column:
    """Edits that replace mail and network addresses, long numbers and keys by placeholders."""

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            found, last = [], 0
            for start, stop, name in sorted((m.start(), m.end(), name) for pattern, name in PRIVATE
                                            for m in pattern.finditer(text or "")):
                if start >= last:
                    found.append({"start": start, "stop": stop, "replacement": name})
                    last = stop
            out.append(found)
        return pa.array(out, _EDITS)

    return F.arrow_udf(find, EDITS)(text)


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens before and after private data is replaced.

    ``n_encoded`` of its ``n_chars`` characters were encoded for the second count.
    """
    ship_package(spark)
    ranks, text = default_ranks(), F.col("text")
    counted = (read_table(spark, data_dir, "documents").select("doc_id", "text")
               .withColumn("edits", private_data_edits(text)).withColumn("counts", token_tree(text, ranks))
               .withColumn("after", recounted(text, F.col("counts"), F.col("edits"), ranks)))
    return counted.select(
        "doc_id", F.coalesce(F.length(text), F.lit(0)).alias("n_chars"), F.size("edits").alias("n_edits"),
        F.get("counts.tree", F.lit(1)).cast("long").alias("n_tokens"),
        F.get("after.counts.tree", F.lit(1)).cast("long").alias("n_tokens_redacted"),
        F.col("after.n_encoded").alias("n_encoded"))
