"""Vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Steps that the unit is cut into.
STEPS = 256
#: Whole components stay within this, which is 16,384 before scaling; larger ones count as that.
LARGEST = 1 << 22


def whole_components(vector: Column) -> Column:
    """``floor(256 * x)`` of each component; null for a null vector or one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))

    def whole(x: Column) -> Column:
        scaled = F.greatest(F.least(x.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))
        return F.floor(scaled).cast("int")

    return F.when(finite, F.transform(vector, whole))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows of one matrix; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_product(a: np.ndarray, b: np.ndarray, largest: int) -> np.ndarray:
    """``a @ b`` in whole numbers, none of which is over ``largest``: by floating point where that is exact."""
    kind = np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind, copy=False) @ b.astype(kind, copy=False)).astype(np.int64, copy=False)
