"""Run reference SQL in DuckDB over the same Parquet tables and compare rows."""

import math

import duckdb

TABLES = ["bike_trips", "riders", "station_fixes", "public_holidays", "route_lookups"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.sql(sql)
    return list(res.columns), res.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def sorted_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(df, data_dir: str, sql: str):
    cols, want = duck_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted_rows([tuple(r) for r in df.collect()])
    want = sorted_rows(want)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
