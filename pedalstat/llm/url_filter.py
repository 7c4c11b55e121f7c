"""Allow or block web addresses by rules for hosts and paths.

A rule's key is a host and the start of a path, such as ``example.org/es/``.
The keys are held in a cascade of Bloom filters. The first level holds the
listed keys, the second those other keys of the corpus that the first wrongly
takes for listed, the third the listed keys that the second wrongly takes for
such, and so on until no mistake is left. Every key that the corpus can ask
for was considered, so the answers are exact, and each address is judged on
its own, without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.runtime import read_table, ship_package
from pedalstat.llm.words import mix

#: A list's keys and about as many mistakes come to the driver and go to every task.
MAX_KEYS = 5_000_000

RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


@dataclass
class BloomFilter:
    keys: np.ndarray
    hashes: int
    seed: int
    bits: np.ndarray = field(init=False)

    def __post_init__(self):
        size = math.ceil(max(1, len(self.keys)) * self.hashes / math.log(2) / 8)
        self.bits = np.zeros(size, dtype=np.uint8)
        for place in self._places(self.keys):
            np.bitwise_or.at(self.bits, place >> 3, (1 << (place & 7)).astype(np.uint8))
        self.keys = None  # only the bits travel

    def _places(self, keys: np.ndarray):
        for k in range(self.hashes):
            yield (mix(keys + np.uint64(self.seed * 64 + k + 1)) % np.uint64(8 * len(self.bits))).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), dtype=bool)
        for place in self._places(keys):
            out &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return out


class FilterCascade:
    """Exact membership of 64-bit keys in a list, for the keys of a known universe."""

    def __init__(self, listed: np.ndarray, universe: DataFrame, first_hashes: int | None = None):
        """``universe`` has one column, ``key``, with repeats or not.

        The first level is made long enough to be wrong about as many keys as
        are listed, which bounds the levels after it too.
        """
        listed = np.unique(listed)
        if len(listed) > MAX_KEYS:
            raise ValueError(f"{len(listed)} keys are listed; a cascade takes {MAX_KEYS}")
        if first_hashes is None:
            others = universe.agg(F.approx_count_distinct("key")).first()[0]
            first_hashes = max(1, math.ceil(math.log2(max(2.0, others / max(1, len(listed))))))
        self.levels = [BloomFilter(listed, first_hashes, 0)]
        passed = universe.where(_udf(self.levels[0].holds, "boolean")("key")).distinct().toPandas()["key"]
        inside, outside = listed, np.setdiff1d(passed.to_numpy(np.int64).view(np.uint64), listed)
        while len(outside):
            self.levels.append(BloomFilter(outside, 1, len(self.levels)))
            inside, outside = outside, inside[self.levels[-1].holds(inside)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """The first level that lacks a key decides: an odd one (from 0) lacks only listed keys."""
        out = np.full(len(keys), len(self.levels) % 2 == 1)
        open_ = np.ones(len(keys), dtype=bool)
        for k, level in enumerate(self.levels):
            inside = level.holds(keys)
            out[open_ & ~inside] = k % 2 == 1
            open_ &= inside
        return out


def _udf(holds, kind: str):
    return F.arrow_udf(lambda keys: pa.array(holds(_unsigned(keys))), kind)


def _unsigned(keys: pa.Array) -> np.ndarray:
    return keys.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A to Z in lower case, and the path; both empty without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """The keys of all rules that could fit, longest first.

    A rule fits its host and those below it, if the path starts with the rule's.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)),
                      lambda start: start.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda start: F.concat(h, start))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_column: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``, which replace columns of those names.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a key. The
    longest key that fits decides. Without one, ``rule`` is null and the
    address is allowed, as it is in no block list. That holds for null
    addresses and those without ``://`` too.
    """
    ship_package(pages.sparkSession)
    lengths = sorted({len(key) - len(key.split("/")[0]) for _, key in rules})
    host, path = host_and_path(F.col(url_column))
    keyed = (pages.withColumns({"host": host, "path": path})
             .withColumn("rule", rule_keys(F.col("host"), F.col("path"), lengths)))
    universe = keyed.select(F.explode("rule").alias("rule")).select(F.xxhash64("rule").alias("key"))
    blocked, allowed = (FilterCascade(_hashes(pages.sparkSession, [k for v, k in rules if v == verdict]), universe)
                        for verdict in ("block", "allow"))

    def first_listed(keys: pa.Array) -> pa.Array:
        """For each list of keys, the place of the first listed one from 1 on; below 0 if it blocks, 0 if there is none."""
        flat = _unsigned(keys.flatten())
        stops = blocked.holds(flat)
        sign = np.where(stops, -1, np.where(allowed.holds(flat), 1, 0))
        ends = np.cumsum(keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        hits = np.append(np.flatnonzero(sign), len(flat))
        begins = np.concatenate(([0], ends[:-1])).astype(np.int64)
        hit = hits[np.searchsorted(hits, begins)]
        found = hit < ends
        return pa.array(np.where(found, (hit - begins + 1) * np.append(sign, 0)[hit], 0), pa.int64())

    place = F.arrow_udf(first_listed, "long")(F.transform("rule", lambda key: F.xxhash64(key)))
    return (keyed.withColumn("verdict", place)
            .withColumn("rule", F.get("rule", (F.abs("verdict") - 1).cast("int")))
            .withColumn("verdict", F.when(F.col("verdict") < 0, "block").otherwise("allow")))


def _hashes(spark: SparkSession, keys: list[str]) -> np.ndarray:
    rows = spark.createDataFrame([(k,) for k in keys], "key string").select(F.xxhash64("key")).collect()
    return np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each page's address under ``RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).drop("url")
