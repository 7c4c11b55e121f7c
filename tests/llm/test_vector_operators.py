"""Clusters and hard negatives against plain-Python versions. All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalstat.llm import hard_negatives as negatives
from pedalstat.llm.clusters import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, vector string"
NAN, INF = float("nan"), float("inf")


def whole(vector):
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def vector_rows(width, n=300):
    """Vectors around a few centres, with repeats, unusable ones, and one of very large components."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], i % 4) for i in range(n)]
    rows += [(1000 + i, rows[3][1], i % 2) for i in range(40)]
    rows += [(2000, None, 1), (2050, [NAN] * width, 1), (2100, [INF] + [0.0] * (width - 1), 2),
             (2150, [None] + [0.0] * (width - 1), 2), (2200, [0.5] * width, None), (2250, [9_000.0] * width, 3)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)


def plain_clusters(rows, k, rounds):
    kept = [(i, whole(v)) for i, v, _ in rows if usable(v)]
    points = [v for _, v in kept]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for p in points]
        return [(min(range(len(centroids)), key=lambda c: (d[c], c)), min(d)) for d in far]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [p for p, (a, _) in zip(points, found) if a == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    sums = [sum(d for a, d in found if a == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, a, d, sums[a], sum(sums), digests[a]) for (i, _), (a, d) in zip(kept, found))


@pytest.mark.parametrize("k", [1, 2, 9, 25])
def test_clusters_match_full_search(spark, k):
    rows = vector_rows(6)
    got = centroid_clusters(table(spark, rows + [(3000, [1.0] * 5, 0)]), clusters=k, rounds=4, dimensions=6)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, k, 4)


def test_fewer_vectors_than_clusters(spark):
    rows = vector_rows(3, n=4)[:4]
    got = centroid_clusters(table(spark, rows), clusters=9, rounds=2, dimensions=3).collect()
    assert {(r.distance, r.inertia) for r in got} == {(0, 0)} and len({r.cluster for r in got}) == 4
    empty = centroid_clusters(table(spark, []), dimensions=3)
    assert empty.collect() == [] and "centroid_sha256" in empty.columns


def plain_negatives(rows):
    best = {}
    for i, v, label in rows:
        if usable(v) and label is not None:
            best[i] = min(best.get(i, (label, whole(v))), (label, whole(v)))
    out = []
    for a in (i for i in best if i % 50 == 0):
        def score(i):
            return sum(x * y for x, y in zip(best[a][1], best[i][1]))
        order = sorted(best, key=lambda i: (-score(i), i))
        for p in [i for i in order if i != a and best[i][0] == best[a][0]][:5]:
            fits = [i for i in order if best[i][0] != best[a][0]
                    and 50 * score(p) <= 100 * score(i) <= 95 * score(p)][:3]
            out += [(a, p, rank, i, score(p), score(i)) for rank, i in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("cell_rows", [1 << 17, 70])
def test_hard_negatives_match_full_search(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(negatives, "BLOCK_SCORES", 900)
    rows = vector_rows(6) + [(50, [0.1] * 6, 2), (100, [1.0, 2.0], 1), (7, [], 0), (150, [0.0] * 6, 3)]
    got = negatives.hard_negatives(table(spark, rows), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)


def test_no_anchors_no_rows(spark):
    for rows in ([], vector_rows(3, n=5)[:5]):
        assert negatives.hard_negatives(table(spark, rows), F.lit(False)).collect() == []


@pytest.mark.parametrize("largest", [3, 150, 1 << 22])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    rows, anchors = (rng.integers(-largest, largest + 1, size=(n, 64)) for n in (37, 5))
    rows[0], anchors[0] = largest, largest
    packed = negatives.Packed(rows, largest)
    assert packed.fields == (1 if largest > 1000 else 53 // packed.bits)
    assert (packed.scores(anchors) == anchors @ rows.T).all()
