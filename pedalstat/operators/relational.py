"""Joins, de-duplication and keyed reductions.

Lookup joins carry no broadcast hint: the planner broadcasts a side only
when its size statistics are under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise plans a shuffle join, and adaptive execution re-checks with
the measured sizes at runtime and splits skewed partitions. Only global
aggregates, which have exactly one row, are broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def attach_group_table(df: DataFrame, table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach per-group figures (one row per key of ``by``) to every row of the group.

    With no keys the table is a global aggregate of exactly one row, which is
    broadcast to every task. With keys it is an equi-join; adaptive execution
    broadcasts the figures at runtime when their measured size is small.
    """
    if not by:
        return df.crossJoin(F.broadcast(table))
    return df.join(table, list(by), "inner")


def null_safe_condition(left: DataFrame, right: DataFrame,
                        pairs: Sequence[tuple[str, str]]) -> Column:
    """AND of null-safe equalities between left and right columns (NULL equals NULL)."""
    cond = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on the shared ``keys`` with NULL matching NULL; right keys are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = null_safe_condition(left, renamed, [(k, f"__r_{k}") for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


STATION_ROLES = ("origin", "dest")


def apply_station_fixes(trips: DataFrame, fixes: DataFrame,
                        roles: Sequence[str] = STATION_ROLES) -> DataFrame:
    """Overwrite station id, position and address wherever the name has a fix.

    A trip whose ``<role>_name`` equals a fix's ``station_name`` exactly takes
    the fix's id, latitude, longitude and address for that role, even where
    the export already holds values. Other rows and columns are unchanged;
    columns absent from ``trips`` are skipped. ``station_name`` must be
    unique in ``fixes``.
    """
    out = trips
    f_all = fixes.select(
        F.col("station_name").alias("__fix_name"),
        F.col("station_id").alias("__fix_id"),
        F.col("lat").alias("__fix_lat"),
        F.col("lon").alias("__fix_lon"),
        F.col("address").alias("__fix_address"),
        F.lit(True).alias("__fix_hit"),
    )
    fix_cols = ["__fix_name", "__fix_id", "__fix_lat", "__fix_lon", "__fix_address", "__fix_hit"]
    for role in roles:
        fixable = {f"{role}_station_id": "__fix_id", f"{role}_lat": "__fix_lat",
                   f"{role}_lon": "__fix_lon", f"{role}_address": "__fix_address"}
        present = {c: f for c, f in fixable.items() if c in trips.columns}
        if f"{role}_name" not in trips.columns or not present:
            continue
        out = out.join(f_all, out[f"{role}_name"] == f_all["__fix_name"], "left")
        hit = F.col("__fix_hit").isNotNull()
        out = out.withColumns({c: F.when(hit, F.col(f)).otherwise(F.col(c)) for c, f in present.items()})
        out = out.drop(*fix_cols)
    return out


def exclude_dates(df: DataFrame, date_col: str, calendar: DataFrame, calendar_col: str) -> DataFrame:
    """Drop rows whose date is listed in ``calendar``; a NULL date is kept."""
    cal = calendar.select(F.col(calendar_col).alias("__cal_date")).distinct()
    return df.join(cal, df[date_col] == cal["__cal_date"], "left_anti")


def last_per_key(df: DataFrame, key: str | Sequence[str], value: str,
                 order_cols: Sequence[str], alias: str | None = None) -> DataFrame:
    """Each key's value on its last row by ``order_cols``, kept even if NULL.

    ``max_by`` over a struct of the ordering columns is a partial aggregate,
    so a key with very many rows is reduced on the map side first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.struct(*[F.col(c) for c in order_cols])
    return df.groupBy(*keys).agg(F.max_by(F.col(value), order).alias(alias or value))


def encode_categories(df: DataFrame, column: str, name: str | None = None,
                      descending: bool = False) -> DataFrame:
    """Add the 1-based rank of each value among a categorical column's sorted levels.

    NULL gets no level. With ``descending`` the order of levels is reversed.
    The level table has one row per distinct value and is joined back.
    """
    levels = df.select(column).where(F.col(column).isNotNull()).distinct()
    order = F.col(column).desc() if descending else F.col(column).asc()
    ranked = levels.select(column, F.dense_rank().over(Window.orderBy(order)).alias(name or f"{column}_level"))
    return df.join(ranked, column, "left")
