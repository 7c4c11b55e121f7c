"""Seeded bootstrap resampling over counted values.

Rows of a group with equal values are one cell with a count, so work follows
the number of different values and not that of rows. A replicate draws exactly
n of the group's n rows with replacement: how often each cell is drawn is
multinomial. Cells are taken in their order, a block at a time. A block's share
of the draws that are left is binomial, and is then dealt to its cells. So a
group of any size passes through one task in blocks. Where a large group has few
equal rows, the share is drawn row by row: the counts have the same distribution
and take a fraction of the time. Random streams depend on the seed and the group
only, never on how rows are partitioned.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.functions.distributions import normal_quantile

# Executor-side Python in this module is shipped with the task itself, so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cells whose draws are held at once, for all replicates.
BLOCK_CELLS = 1024
# In groups of more rows than this, blocks with up to ROWS_PER_CELL rows a cell are drawn row by row.
SMALL_GROUP = 512
ROWS_PER_CELL = 8
# Rows drawn at once, few enough for a processor's cache.
ROWS_AT_ONCE = 65_536
# Groups per Arrow batch handed back to Spark.
EMIT_GROUPS = 256

Finish = Callable[[np.ndarray], np.ndarray]


class GroupSums:
    """Sums over the rows of one group: of the rows as they are, and of each replicate's draws."""

    def __init__(self, rows: int, replicates: int, seed: int, salt: int):
        self.random = np.random.Generator(np.random.PCG64(np.random.SeedSequence(
            [int(seed) & 0xFFFFFFFF, (int(salt) >> 32) & 0xFFFFFFFF, int(salt) & 0xFFFFFFFF])))
        self.rows = self.rows_left = rows
        self.draws_left = np.full(replicates, rows, dtype=np.int64)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.total: np.ndarray | float = 0.0

    def add(self, cells: np.ndarray, features: Finish) -> None:
        """Take cells, one row each: the values, with the count in the last column."""
        self.waiting.append(cells)
        self.n_waiting += len(cells)
        if self.n_waiting >= BLOCK_CELLS:
            cells = np.concatenate(self.waiting)
            whole = len(cells) - len(cells) % BLOCK_CELLS
            for at in range(0, whole, BLOCK_CELLS):
                self._draw(cells[at:at + BLOCK_CELLS], features)
            self.waiting, self.n_waiting = [cells[whole:]], len(cells) - whole

    def sums(self, features: Finish) -> np.ndarray:
        """Sums of the features: one column for the rows as they are, then one for each replicate."""
        if self.n_waiting:
            self._draw(np.concatenate(self.waiting), features)
        return self.total

    def _draw(self, cells: np.ndarray, features: Finish) -> None:
        counts = cells[:, -1]
        rows = int(counts.sum())
        share = self.draws_left if rows == self.rows_left else self.random.binomial(
            self.draws_left, rows / self.rows_left)
        values = features(cells[:, :-1])
        if self.rows > SMALL_GROUP and rows <= ROWS_PER_CELL * len(cells):
            sums = np.vstack([counts @ values, drawn_row_sums(self.random, share, counts.astype(np.int64), values)]).T
        else:
            sums = values.T @ np.vstack([counts, self.random.multinomial(share, counts / rows)]).T
        self.rows_left -= rows
        self.draws_left = self.draws_left - share
        self.total = self.total + sums


def drawn_row_sums(random: np.random.Generator, share: np.ndarray, counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry of ``share``, the sum of ``values`` over so many draws from rows of which each cell has ``counts``."""
    cell_of_row = np.repeat(np.arange(len(counts)), counts)
    sums = np.empty((len(share), values.shape[1]))
    step = max(1, ROWS_AT_ONCE // len(cell_of_row))
    for at in range(0, len(share), step):
        some = share[at:at + step]
        cells = cell_of_row[random.integers(0, len(cell_of_row), some.sum(), dtype=np.uint16)]
        cells += np.repeat(np.arange(len(some)) * len(counts), some)
        drawn = np.bincount(cells, minlength=len(some) * len(counts)).reshape(len(some), -1)
        sums[at:at + step] = drawn.astype(float) @ values
    return sums


def _resampled(values: DataFrame, by: Sequence[str], features: Finish, finish: Finish, names: Sequence[str],
               replicates: int, seed: int) -> DataFrame:
    """One row per group: ``by``, its rows ``n``, and arrays ``names`` of its own figure and then its replicates'.

    ``values`` holds ``by`` and numeric columns without NULLs. ``features``
    turns the values of cells into the features to be summed, and ``finish``
    turns their sums into the named figures (NaN becomes NULL).
    """
    columns = [c for c in values.columns if c not in by]
    # An explicit count keeps all partitions: the rows are narrow, but
    # resampling them is work for every core.
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = Window.partitionBy("__salt", *by)
    cells = (values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("__count"))
             .withColumn("__salt", F.xxhash64(*by)).repartition(parts, "__salt", *by)
             .withColumn("__rows", F.sum("__count").over(group))
             .sortWithinPartitions("__salt", *by, *columns))
    schema = T.StructType([*(values.schema[c] for c in by), T.StructField("n", T.LongType()), *(T.StructField(n, T.ArrayType(T.DoubleType())) for n in names)])
    return cells.mapInArrow(_group_figures(list(by), columns, features, finish, list(names), replicates, seed), schema)


def _group_figures(by: list[str], columns: list[str], features: Finish, finish: Finish, names: list[str],
                   replicates: int, seed: int):
    import pyarrow as pa

    def table(done: list[tuple[list, np.ndarray]], fields: list[pa.DataType]) -> pa.RecordBatch:
        arrays = [pa.array([key[i] for key, _ in done], kind) for i, kind in enumerate([*fields, pa.int64()])]
        offsets = pa.array(np.arange(len(done) + 1, dtype=np.int32) * (replicates + 1))
        for k in range(len(names)):
            flat = np.concatenate([figures[k] for _, figures in done])
            arrays.append(pa.ListArray.from_arrays(offsets, pa.array(flat, mask=np.isnan(flat))))
        return pa.RecordBatch.from_arrays(arrays, names=[*by, "n", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt, key, group, done, fields = None, None, None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            fields = [batch.schema.field(c).type for c in by]
            salts, rows = (batch.column(c).to_numpy() for c in ("__salt", "__rows"))
            cells = np.stack([batch.column(c).to_numpy().astype(float) for c in (*columns, "__count")], axis=1)
            starts = np.flatnonzero(np.r_[True, salts[1:] != salts[:-1]])
            for a, b in zip(starts, np.r_[starts[1:], batch.num_rows]):
                if salts[a] != salt:
                    if group is not None:
                        done.append((key, finish(group.sums(features))))
                    if len(done) == EMIT_GROUPS:
                        yield table(done, fields)
                        done = []
                    salt, key = salts[a], [batch.column(c)[int(a)].as_py() for c in (*by, "__rows")]
                    group = GroupSums(int(rows[a]), replicates, seed, int(salt))
                group.add(cells[a:b], features)
        if group is not None:
            done.append((key, finish(group.sums(features))))
            yield table(done, fields)

    return run


def correlation_features(cells: np.ndarray) -> np.ndarray:
    """Features whose sums give a correlation: 1, x, y, x^2, y^2, xy."""
    x, y = cells.T
    return np.stack([np.ones_like(x), x, y, x * x, y * y, x * y], axis=1)


def correlation_from_sums(sums: np.ndarray) -> np.ndarray:
    """One row of correlations from sums of :func:`correlation_features`; NaN where a side is constant."""
    w, sx, sy, sxx, syy, sxy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        cxx, cyy, cxy = sxx - sx * sx / w, syy - sy * sy / w, sxy - sx * sy / w
        varies = (w >= 2) & (cxx > 1e-12 * sxx) & (cyy > 1e-12 * syy)
        r = np.clip(cxy / np.sqrt(cxx * cyy), -1.0, 1.0)
    return np.where(varies, r, np.nan)[None, :]


def bootstrap_correlation_arrays(df: DataFrame, by: Sequence[str], x: str, y: str,
                                 replicates: int = 1000, seed: int = 0) -> DataFrame:
    """Bootstrap replicates of the Pearson correlation of x and y, one array per group.

    Returns (by..., n, r, statistics): the rows with both values, their
    correlation, and those of the replicates in order (NULL where a side is
    constant).
    Every replicate draws as many rows as the group has with both values.
    Values are taken from the middle of the group's range, for accuracy.
    """
    group = Window.partitionBy(*by)
    middle = {c: (F.min(c).over(group) + F.max(c).over(group)) / 2 for c in (x, y)}
    values = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .select(*by, *((F.col(c).cast("double") - middle[c]).alias(f"__{i}") for i, c in enumerate((x, y)))))
    figures = _resampled(values, by, correlation_features, correlation_from_sums, ["figures"], replicates, seed)
    return figures.select(*by, "n", F.col("figures")[0].alias("r"), F.slice("figures", 2, replicates).alias("statistics"))


def bootstrap_statistic(df: DataFrame, by: Sequence[str], features: dict[str, Column],
                        statistic: Callable[[dict[str, Column]], Column], replicates: int = 1000,
                        seed: int = 0) -> DataFrame:
    """Bootstrap any statistic computable from sums of per-row features.

    ``features`` names numeric Column expressions (rows where one is NULL
    are left out). ``statistic`` receives a dict with ``n`` (the resample
    size) and ``sum_<name>`` for every feature, as Columns, and returns the
    statistic's Column, for example ``lambda s: s["sum_x"] / s["n"]`` for a
    mean. Returns (by..., replicate, statistic).
    """
    columns = [f"__f{i}" for i in range(len(features))]
    values = df.select(*by, *(f.cast("double").alias(c) for f, c in zip(features.values(), columns))).dropna(subset=columns)
    sums = ["__n", *columns]
    names = ["n", *(f"sum_{name}" for name in features)]

    def with_count(cells: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(cells)), cells])

    arrays = _resampled(values, by, with_count, lambda totals: totals, sums, replicates, seed)
    zipped = F.arrays_zip(*(F.col(c).alias(n) for c, n in zip(sums, names)))
    rows = arrays.select(*by, F.posexplode(zipped).alias("replicate", "__sums")).where("replicate > 0")
    return rows.select(*by, "replicate", statistic({n: F.col("__sums")[n] for n in names}).alias("statistic"))


def bootstrap_correlation(df: DataFrame, by: Sequence[str], x: str, y: str,
                          replicates: int = 1000, seed: int = 0) -> DataFrame:
    """Bootstrap replicates of the Pearson correlation as rows (by..., replicate, statistic)."""
    return replicate_rows(bootstrap_correlation_arrays(df, by, x, y, replicates, seed), by)


def replicate_rows(arrays: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per replicate, numbered from 1, from arrays of ``statistics``."""
    return arrays.select(*by, F.posexplode("statistics").alias("__pos", "statistic")).select(
        *by, (F.col("__pos") + 1).cast("int").alias("replicate"), "statistic")


def interval_from_arrays(arrays: DataFrame, by: Sequence[str], values: str = "statistics",
                         confidence: float = 0.95) -> DataFrame:
    """Bootstrap percentile interval per group from an array of its replicates.

    Non-finite and NULL replicates are dropped, R counts the rest. For tail
    q, j = floor((R+1)q); the bound interpolates between order statistics j
    and j+1 on the normal-quantile scale of rank/(R+1), uses order statistic
    j itself when (R+1)q is whole, and the extreme order statistic when j is
    0 or R. The arrays hold a fixed number of replicates per group.
    """
    finite = F.filter(F.col(values), lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) != F.lit(float("inf"))))
    agg = arrays.select(*by, F.array_sort(finite).alias("__t")).select(
        *by, F.size("__t").alias("__r"), "__t")
    r = F.col("__r")
    rp1 = (r + 1).cast("double")
    outs = []
    for name, q in (("ci_low", (1.0 - confidence) / 2.0), ("ci_high", 1.0 - (1.0 - confidence) / 2.0)):
        j = F.floor(rp1 * F.lit(q)).cast("int")
        t_j = F.get(F.col("__t"), j - 1)
        t_j1 = F.get(F.col("__t"), j)
        zq = normal_quantile(F.lit(q))
        zj = normal_quantile(j.cast("double") / rp1)
        zj1 = normal_quantile((j + 1).cast("double") / rp1)
        interp = t_j + (zq - zj) / (zj1 - zj) * (t_j1 - t_j)
        bound = (F.when(r == 0, F.lit(None).cast("double"))
                 .when(j <= 0, F.get(F.col("__t"), 0))
                 .when(j >= r, F.get(F.col("__t"), r - 1))
                 .when(rp1 * F.lit(q) == j.cast("double"), t_j)
                 .otherwise(interp))
        outs.append(bound.alias(name))
    return agg.select(*by, r.cast("int").alias("replicates"), *outs)


def percentile_interval(replicates: DataFrame, by: Sequence[str], stat: str = "statistic",
                        confidence: float = 0.95) -> DataFrame:
    """Bootstrap percentile interval per group from replicate rows (see interval_from_arrays).

    Each group's replicates (a fixed number, not its data rows) are gathered
    into one array.
    """
    arrays = replicates.groupBy(*by).agg(F.collect_list(F.col(stat)).alias("__v"))
    return interval_from_arrays(arrays, by, "__v", confidence)
