"""Exact quantiles for columns with unbounded value sets.

``percentile`` keeps every distinct value of a group in one map, which does
not scale for timestamps. Here each order statistic is closed in on instead:
a pass counts the values in equal parts of the range that holds it, and the
next pass looks at the one part where its rank falls. A range of a year in
microseconds takes three passes. Rows are never sorted, ranked or moved, and
only a fixed number of counts leaves the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Executor-side Python in this module is shipped with the task itself, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A range is cut into two to this power parts.
PART_BITS = 15


def one_row(df: DataFrame) -> Column:
    """A one-row DataFrame as a struct-valued scalar subquery column.

    Use it for a figure referenced once; each reference runs the subquery.
    """
    return df.select(F.struct(*df.columns).alias("__row")).scalar()


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Interpolated quantiles (position 1 + (n-1)p) of whole-number columns, exactly.

    NULLs are left out; a column without values has None for each quantile.
    All columns are searched in the same passes over ``df``, which should be
    cheap to read again.
    """
    figures = [f(F.col(c)).alias(f"{name}{i}") for i, c in enumerate(columns)
               for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]
    row = df.agg(*figures).first()
    at, found = {}, {}
    for i, c in enumerate(columns):
        positions = [(row[f"n{i}"] - 1) * p for p in probs] if row[f"n{i}"] else []
        for rank in {int(f(p)) for p in positions for f in (np.floor, np.ceil)}:
            # a range of 2 ** bits values from low on, and the rank within it
            at[c, rank] = row[f"low{i}"], (row[f"high{i}"] - row[f"low{i}"]).bit_length(), rank
        found[c] = positions
    while any(bits for _, bits, _ in at.values()):
        ranges = sorted({(c, low, bits) for (c, _), (low, bits, _) in at.items() if bits})
        counts = dict(zip(ranges, _part_counts(df, ranges)))
        for (c, rank), (low, bits, within) in at.items():
            if bits:
                upto = np.cumsum(counts[c, low, bits])
                part = int(np.searchsorted(upto, within, "right"))
                rest = max(0, bits - PART_BITS)
                at[c, rank] = low + (part << rest), rest, within - int(upto[part - 1] if part else 0)

    def value(c: str, position: float) -> float:
        below, above = (at[c, int(f(position))][0] for f in (np.floor, np.ceil))
        return below + (position - np.floor(position)) * (above - below)

    return {c: [float(value(c, p)) for p in positions] or [None] * len(probs) for c, positions in found.items()}


def _part_counts(df: DataFrame, ranges: Sequence[tuple[str, int, int]]) -> np.ndarray:
    """For each range ``(column, low, bits)``, how many values fall into each of its parts."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        totals = np.zeros((len(ranges), 1 << PART_BITS), dtype=np.int64)
        for batch in batches:
            for total, (column, low, bits) in zip(totals, ranges):
                above = batch.column(column).drop_null().to_numpy() - low
                above = above[(above >= 0) & (above < 1 << bits)]
                total += np.bincount(above >> max(0, bits - PART_BITS), minlength=len(total))
        which, part = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(which), pa.array(part), pa.array(totals[which, part])],
                                         names=["range", "part", "n"])

    used = df.select(*sorted({column for column, _, _ in ranges}))
    rows = (used.mapInArrow(count, "range long, part long, n long")
            .groupBy("range", "part").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(ranges), 1 << PART_BITS), dtype=np.int64)
    counts[rows["range"], rows["part"]] = rows["n"]
    return counts
