"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

All scores of an anchor are needed, so anchors meet every row, in cells of a
grid: anchors are dealt into a few groups, rows into buckets, and each group
meets each bucket in one task of bounded size.

Within a cell, the components of several rows are raised to be positive and
packed side by side into one wide number, so that one multiplication by an
anchor's component serves them all. Fields are wide enough for the whole sum,
which makes the scores exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstat.llm.runtime import ship_package, stored
from pedalstat.llm.vectors import exact_product, matrix, whole_components

#: Rows, and anchors, that one task holds (about 64 MB each with 64 components).
CELL_ROWS = 1 << 17
#: Scores worked out at a time.
BLOCK_SCORES = 1 << 21
#: Bits of a number that multiplication in floating point keeps exact.
WORD_BITS = 53

_LOWEST = np.iinfo(np.int64).min
_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = _POSITIVES + ", negative_id long, negative_score long"


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within a band of the positive's score.

    A score is the inner product with the anchor, after each component has
    become ``floor(256 * x)``; equal scores are ordered by id. An anchor's
    positives are the first rows of its own label. Its negatives score between
    ``least_percent`` and ``most_percent`` of a positive's score. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without negatives has no row.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part. Of rows that repeat an id, the one with the smallest label,
    then vector, counts. A shorter vector is filled up with zeros.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                          whole_components(F.col(vector_column)).alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    grid = max(1, math.ceil(sizes["anchors"] / CELL_ROWS)), max(1, math.ceil(sizes["rows"] / CELL_ROWS))
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    found = _cells(anchors, rows, grid).applyInArrow(lambda a, b: _positives(a, b, positives), _POSITIVES)
    best = _ranked(found, ["anchor_id"], "positive", positives)
    bands = best.groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = anchors.join(bands.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _cells(asked, rows, grid).applyInArrow(
        lambda a, b: _negatives(a, b, negatives, least_percent, most_percent), _NEGATIVES)
    return _ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _cells(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int]):
    """Both sides dealt to the cells of a grid, where each anchor meets each row once."""
    groups, buckets = grid
    key = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = anchors.withColumn("group", F.pmod(key, F.lit(groups)).cast("int")).withColumn("bucket", every(buckets))
    right = rows.withColumn("group", every(groups)).withColumn("bucket", F.pmod(key, F.lit(buckets)).cast("int"))
    # new names for the columns, as both sides may come from one table
    left, right = (df.toDF(*df.columns).groupBy("group", "bucket") for df in (left, right))
    return left.cogroup(right)


def _ranked(found: DataFrame, by: list[str], kind: str, most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


class Packed:
    """Rows of a matrix packed side by side, to be multiplied together."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` bounds the size of the components on both sides."""
        self.largest = largest
        self.rows, width = vectors.shape
        self.bits = max(1, (4 * width * largest * largest).bit_length())
        fields = max(1, WORD_BITS // self.bits)
        raised = vectors + largest
        self.sums = raised.sum(axis=1)
        self.per_field = -(-self.rows // fields)
        self.words = np.zeros((width, self.per_field), dtype=np.int64)
        for field in range(fields):
            part = raised[field * self.per_field:(field + 1) * self.per_field]
            self.words[:, :len(part)] += part.T << (field * self.bits)
        self.fields = fields
        if self.bits * fields <= WORD_BITS:
            self.words = self.words.astype(np.float64)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each anchor with each row."""
        raised = anchors + self.largest
        products = exact_product(raised, self.words, 1 << (self.bits * self.fields))
        if self.fields > 1:
            mask = (1 << self.bits) - 1
            products = np.concatenate([products >> (f * self.bits) & mask for f in range(self.fields)], axis=1)
        # (a + m)(b + m) = ab + m(b + m) + ma, summed over the components
        products = products[:, :self.rows]
        products -= self.largest * self.sums
        products -= self.largest * anchors.sum(axis=1)[:, None]
        return products


class Cell:
    """The anchors and rows that meet in one task, rows in the order of their ids."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        rows = rows.take(pa.array(np.argsort(rows.column("vec_id").to_numpy(), kind="stable")))
        self.anchor_ids, self.ids = (t.column("vec_id").to_numpy() for t in (anchors, rows))
        self.anchor_labels, self.labels = (t.column("label").to_numpy() for t in (anchors, rows))
        left, right = (matrix(t.column("vector")) for t in (anchors, rows))
        width = max(left.shape[1], right.shape[1])
        self.anchors, self.rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (left, right))
        self.largest = int(max(abs(x).max(initial=1) for x in (left, right)))

    def scores(self, anchors: np.ndarray, rows: np.ndarray | slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of the given anchors, with their scores for the given rows."""
        packed = Packed(self.rows[rows], self.largest)
        step = max(1, BLOCK_SCORES // max(1, packed.rows))
        for at in range(0, len(anchors), step):
            block = anchors[at:at + step]
            yield block, packed.scores(self.anchors[block])


def _positives(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """Each anchor's best rows of its own label within a cell."""
    cell = Cell(anchors, rows)
    found = []
    for label in np.unique(cell.anchor_labels):
        alike = np.flatnonzero(cell.labels == label)
        for block, scores in cell.scores(np.flatnonzero(cell.anchor_labels == label), alike):
            scores[cell.anchor_ids[block, None] == cell.ids[alike]] = _LOWEST
            row, column = _first(scores, most)
            score = scores[row, column]
            other = score != _LOWEST
            found.append((cell.anchor_ids[block[row]][other], cell.ids[alike[column]][other], score[other]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _first(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest scores in each row; of equal ones the first."""
    n = scores.shape[1]
    if n <= most:
        return np.nonzero(np.ones(scores.shape, dtype=bool))
    last = np.partition(scores, n - most, axis=1)[:, n - most, None]
    higher, equal = scores > last, scores == last
    room = most - higher.sum(axis=1, keepdims=True)
    return np.nonzero(higher | equal & (np.cumsum(equal, axis=1) <= room))


def _negatives(anchors: pa.Table, rows: pa.Table, most: int, least_percent: int, most_percent: int) -> pa.Table:
    """For each anchor and positive, the best rows of other labels within its band and a cell."""
    cell = Cell(anchors, rows)
    positives = anchors.column("positives").to_pylist()
    found = []
    for block, scores in cell.scores(np.arange(len(cell.anchor_ids)), slice(None)):
        for anchor, score in zip(block, scores):
            bands = [(-(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100, p)
                     for p in positives[anchor]]
            lowest, highest = min(b[0] for b in bands), max(b[1] for b in bands)
            near = np.flatnonzero((score >= lowest) & (score <= highest) & (cell.labels != cell.anchor_labels[anchor]))
            near = near[np.argsort(-score[near], kind="stable")]
            falling = -score[near]
            for low, high, positive in bands:
                at = np.searchsorted(falling, -high)
                chosen = near[at:at + most]
                chosen = chosen[score[chosen] >= low]
                same = np.ones(len(chosen), dtype=np.int64)
                found.append((same * cell.anchor_ids[anchor], same * positive["positive_id"],
                              same * positive["positive_score"], cell.ids[chosen], score[chosen]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = zip(*parts) if parts else [[np.zeros(0, dtype=np.int64)]] * len(names)
    return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in columns], names=names)
