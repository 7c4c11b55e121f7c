"""Data-quality profiling: missing values, patterns, summaries.

Column-wise statistics are computed for all columns in one ``agg`` pass and
then turned into one row per column, so profiling a wide table costs a
single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.functions.columns import micros_to_ntz, ntz_to_micros
from pedalstat.operators.quantiles import exact_quantiles
from pedalstat.session import new_work_dir

_FLOATING = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, name: str, nan_as_missing: bool = True) -> Column:
    """NULL, or NaN for floating columns when ``nan_as_missing``."""
    c = F.col(name)
    if nan_as_missing and isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def aggregate_each_column(df: DataFrame, columns: Sequence[str],
                          stats: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Apply caller-given aggregates to every column in one pass.

    Returns one row per column: ``column_name`` plus one field per entry of
    ``stats`` (each a function from a column name to an aggregate Column).
    """
    aggs = []
    for i, c in enumerate(columns):
        for key, fn in stats.items():
            aggs.append(fn(c).alias(f"__{i}_{key}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"__{i}_{key}").alias(key) for key in stats])
                     for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None,
                   nan_as_missing: bool = True) -> DataFrame:
    """Missing values per column: (column_name, missing)."""
    columns = list(columns or df.columns)
    return aggregate_each_column(
        df, columns, {"missing": lambda c: F.count_if(is_missing(df, c, nan_as_missing))})


def completeness(df: DataFrame, columns: Sequence[str] | None = None,
                 nan_as_missing: bool = True) -> DataFrame:
    """Per column: completeness = 1 - missing/present and present_fraction.

    ``completeness`` divides by present rows (NULL when none are present);
    ``present_fraction`` is present over all rows.
    """
    columns = list(columns or df.columns)
    counts = aggregate_each_column(df, columns, {
        "m": lambda c: F.count_if(is_missing(df, c, nan_as_missing)),
        "p": lambda c: F.count_if(~is_missing(df, c, nan_as_missing)),
    })
    m, p = F.col("m").cast("double"), F.col("p").cast("double")
    return counts.select("column_name",
                         F.when(p > 0, F.lit(1.0) - m / p).alias("completeness"),
                         F.try_divide(p, m + p).alias("present_fraction"))


def missing_pattern(columns: Sequence[str]) -> Column:
    """Names of a row's NULL columns, in the given order, joined by commas."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def missing_patterns(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per exact set of missing columns; complete rows are not counted."""
    pattern = missing_pattern(columns)
    return (df.select(*by, pattern.alias("pattern"))
            .where(F.col("pattern") != "")
            .groupBy(*by, "pattern").agg(F.count(F.lit(1)).alias("rows")))


def for_each_name(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """One row of ``df`` for each name, with NULLs where it has none, as for an empty table."""
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias(column))
    return every.join(df, column, "left")


def columns_with_missing(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Number of columns holding at least one NULL, per group."""
    flags = [F.max(F.col(c).isNull().cast("int")).alias(f"__m{i}") for i, c in enumerate(columns)]
    grouped = df.groupBy(*by).agg(*flags) if by else df.agg(*flags)
    total = sum((F.col(f"__m{i}") for i in range(len(columns))), F.lit(0))
    return grouped.select(*by, total.cast("long").alias("columns_with_missing"))


SUMMARY_PROBS = (0.25, 0.5, 0.75)


def summary_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min, quartiles, mean, max and missing count per numeric column, one pass.

    Quartiles interpolate at position 1 + (n-1)p, computed exactly with
    ``percentile`` (its memory grows with the distinct values of a column, so
    this suits ids, coordinates and whole-second durations).
    """
    def quart(c):
        return F.percentile(F.col(c).cast("double"), F.array(*[F.lit(p) for p in SUMMARY_PROBS]))

    wide = aggregate_each_column(df, columns, {
        "min": lambda c: F.min(F.col(c).cast("double")),
        "q": quart,
        "mean": lambda c: F.avg(F.col(c).cast("double")),
        "max": lambda c: F.max(F.col(c).cast("double")),
        "missing": lambda c: F.count_if(F.col(c).isNull()),
    })
    return wide.select("column_name", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                       "mean", F.col("q")[2].alias("q3"), "max", "missing")


def _second_floor_ntz(micros: Column) -> Column:
    secs = F.floor(micros / F.lit(1_000_000))
    return micros_to_ntz(secs * F.lit(1_000_000))


def summary_temporal(df: DataFrame, columns: Sequence[str], approximate: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """Earliest, quartiles, mean, latest and missing count per date/time column.

    Statistics are computed on microseconds since 1970 (a date counts as
    midnight) and reported as zone-free timestamps truncated to the second.
    The mean uses an exact decimal sum. Quartiles are exact by default, closed
    in on by counts over a narrow copy of the columns in the checkpoint folder;
    with ``approximate`` they come from ``percentile_approx`` at the given
    accuracy, in one pass.
    """
    micros = df.select(*(ntz_to_micros(F.col(c)).alias(c) for c in columns))
    figures = {"mn": F.min, "mx": F.max, "avg": lambda c: F.avg(F.col(c).cast("decimal(20,0)")),
               "missing": lambda c: F.count_if(F.col(c).isNull())}
    if approximate:
        figures["q"] = lambda c: F.percentile_approx(c, F.array(*map(F.lit, SUMMARY_PROBS)), accuracy)
        basic = aggregate_each_column(micros, columns, figures)
    else:
        path = new_work_dir(df.sparkSession, "times")
        micros.write.parquet(path)
        micros = df.sparkSession.read.schema(micros.schema).parquet(path)
        exact = exact_quantiles(micros, columns, SUMMARY_PROBS)
        quartiles = F.create_map(*(x for c, q in exact.items() for x in (
            F.lit(c), F.array(*(F.lit(v).cast("double") for v in q)))))
        basic = aggregate_each_column(micros, columns, figures).withColumn("q", quartiles[F.col("column_name")])
    qv = F.col("q")
    return basic.select(
        "column_name",
        _second_floor_ntz(F.col("mn")).alias("min"),
        _second_floor_ntz(qv[0]).alias("q1"),
        _second_floor_ntz(qv[1]).alias("median"),
        _second_floor_ntz(F.col("avg")).alias("mean"),
        _second_floor_ntz(qv[2]).alias("q3"),
        _second_floor_ntz(F.col("mx")).alias("max"),
        F.col("missing").cast("long").alias("missing"))


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per distinct value, NULL being a level of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def conflicting_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys carrying at least two distinct values (NULL counts as a value)."""
    return (df.select(key, value).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("distinct_values") > 1))
