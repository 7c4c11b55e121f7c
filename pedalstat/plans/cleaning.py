"""Cleaning the trip export: one typed, corrected row per trip, and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.functions.columns import duration_minutes, duration_outcome, weekday_number
from pedalstat.operators.relational import apply_station_fixes
from pedalstat.session import new_work_dir
from pedalstat.sources.csv_import import scan_csv, write_records
from pedalstat.sources.tables import BIKE_TRIPS_SCHEMA, TRIP_COLUMNS, read_bike_trips, read_station_fixes

CLEAN_TRIP_COLUMNS = [
    "trip_id", "user_id", "user_gender", "start_ts", "start_date", "weekday",
    "origin_station_id", "origin_name", "origin_lon", "origin_lat", "origin_address",
    "duration_raw", "duration_min", "end_ts",
    "dest_station_id", "dest_name", "dest_lon", "dest_lat", "dest_address", "exported_at",
]


def import_trip_files(spark: SparkSession, csv_path: str, out_path: str,
                      mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Load the trip export from its CSV files into a typed table at ``out_path``.

    Every record that fits is one row, repeated copies included. Returns the
    table, and the file path and text of the records that don't fit.
    """
    return write_records(scan_csv(spark, csv_path, BIKE_TRIPS_SCHEMA), out_path, mode)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id.

    Rows sharing a trip_id are identical copies, so a whole-row ``distinct``
    gives one row per trip. It runs as a hash aggregate with map-side
    combining, where ``dropDuplicates`` on the key alone would sort.
    """
    return trips.distinct()


# Raw columns each cleaned column is computed from.
_SOURCES = {"start_date": ["start_ts"], "weekday": ["start_ts"], "duration_min": ["duration_raw"]}
for _role in ("origin", "dest"):
    for _c in ("station_id", "lon", "lat", "address"):
        _SOURCES[f"{_role}_{_c}"] = [f"{_role}_{_c}", f"{_role}_name"]


def derive_trip_columns(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add duration_min, start_date and weekday and put columns in table order."""
    derived = {"start_date": F.to_date("start_ts").alias("start_date"),
               "weekday": weekday_number("start_ts").alias("weekday"),
               "duration_min": duration_minutes("duration_raw").alias("duration_min")}
    wanted = columns or CLEAN_TRIP_COLUMNS
    return trips.select(*[derived[c] if c in derived else F.col(c) for c in wanted])


def clean_trips_from(trips: DataFrame, fixes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The cleaned trip table from raw export rows and station fixes.

    With ``columns``, only the raw columns those need (and trip_id) are
    carried: copies of a trip are identical, so de-duplicating that
    projection still gives one row per trip, and the shuffle moves only
    those columns. Station fixes are applied row by row with a lookup join
    (broadcast by the planner, the table being tiny), if any wanted column can change, before the
    de-duplicating shuffle, so that shuffle is the only exchange of trip rows.
    """
    if columns:
        raw = ["trip_id"]
        for c in columns:
            for src in _SOURCES.get(c, [c]):
                if src not in raw:
                    raw.append(src)
        trips = trips.select(*raw)
    if not columns or any(c in _SOURCES and c.startswith(("origin_", "dest_")) for c in columns):
        trips = apply_station_fixes(trips, fixes)
    return derive_trip_columns(distinct_trips(trips), columns)


def clean_trips(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One typed, de-duplicated, station-corrected row per trip.

    Adds duration_min (first HH:MM:SS of the raw text, day prefix ignored),
    start_date and weekday (1 = Sunday). No row is dropped for NULLs.
    ``columns`` restricts the output (and the work) to those columns.
    """
    return clean_trips_from(read_bike_trips(spark, data_dir), read_station_fixes(spark, data_dir),
                            columns)


def write_clean_trips(spark: SparkSession, data_dir: str, out_path: str,
                      mode: str = "errorifexists") -> None:
    """Write the cleaned trip table as Parquet, partitioned by start month.

    Downstream jobs then read only the months and columns they need.
    """
    (clean_trips(spark, data_dir)
     .withColumn("start_month", F.date_trunc("month", F.col("start_ts")).cast("date"))
     .write.mode(mode).partitionBy("start_month").parquet(out_path))


def station_patch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct trips each station fix rewrites, per role, zero rows kept.

    had_null_id counts those whose raw station id for that role is NULL.
    Trips are first cut to those whose name matches a fix (a join with the
    tiny fixes table), so only those are de-duplicated.
    """
    trips = read_bike_trips(spark, data_dir)
    fixes = read_station_fixes(spark, data_dir)
    names = fixes.select("station_name").distinct()
    parts = []
    for role in ("origin", "dest"):
        hit = trips.join(names, trips[f"{role}_name"] == names["station_name"], "inner").select(
            "station_name", F.lit(role).alias("role"), "trip_id",
            F.col(f"{role}_station_id").isNull().alias("null_id"))
        parts.append(hit)
    hits = parts[0].unionByName(parts[1]).distinct()
    counts = hits.groupBy("station_name", "role").agg(
        F.count(F.lit(1)).alias("patched_trips"), F.count_if("null_id").alias("had_null_id"))
    grid = fixes.select("station_name").distinct().select(
        "station_name", F.explode(F.array(F.lit("origin"), F.lit("dest"))).alias("role"))
    return grid.join(counts, ["station_name", "role"], "left").select(
        "station_name", "role",
        F.coalesce("patched_trips", F.lit(0)).cast("long").alias("patched_trips"),
        F.coalesce("had_null_id", F.lit(0)).cast("long").alias("had_null_id"))


def duration_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips by how their raw duration parses: null, no_match, multi_day, parsed."""
    trips = distinct_trips(read_bike_trips(spark, data_dir).select("trip_id", "duration_raw"))
    return (trips.groupBy(duration_outcome("duration_raw").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("trips")))


def unmatched_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names of distinct trips whose station id is missing, per role, with counts."""
    trips = read_bike_trips(spark, data_dir)
    parts = []
    for role in ("origin", "dest"):
        part = (trips.where(F.col(f"{role}_station_id").isNull())
                .select("trip_id", F.col(f"{role}_name").alias("station_name"))
                .distinct()
                .groupBy("station_name").agg(F.count(F.lit(1)).alias("trips"))
                .select(F.lit(role).alias("role"), "station_name", "trips"))
        parts.append(part)
    return parts[0].unionByName(parts[1])


def row_fingerprint(columns: list[str], seed: int) -> F.Column:
    """64-bit hash of a whole row, NULL positions included."""
    nulls = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                              for c in columns])
    return F.xxhash64(F.lit(seed), nulls, *[F.col(c) for c in columns])


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once, with the copy count and whether copies differ.

    Rows are compared by two independent 64-bit fingerprints of all columns
    (NULL positions included), so only (trip_id, count, fingerprints) cross
    the shuffle, not whole rows.
    """
    trips = read_bike_trips(spark, data_dir)
    fp = F.struct(row_fingerprint(TRIP_COLUMNS, 17).alias("a"),
                  row_fingerprint(TRIP_COLUMNS, 91).alias("b"))
    return (trips.select("trip_id", fp.alias("fp"))
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("fp").alias("lo"), F.max("fp").alias("hi"))
            .where(F.col("copies") > 1)
            .select("trip_id", "copies", (F.col("lo") != F.col("hi")).alias("differing")))


QUARANTINE_REASONS = ("no_duration", "no_origin", "no_dest", "end_before_start")


def trip_quarantine_reason(df: DataFrame) -> F.Column:
    """The first reason a cleaned trip is unusable, or NULL if it is usable."""
    return (F.when(F.col("duration_min").isNull(), F.lit("no_duration"))
            .when(F.col("origin_station_id").isNull(), F.lit("no_origin"))
            .when(F.col("dest_station_id").isNull(), F.lit("no_dest"))
            .when(F.col("end_ts") < F.col("start_ts"), F.lit("end_before_start")))


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned trip with quarantined flag and the first reason it is unusable."""
    trips = clean_trips(spark, data_dir, ["trip_id", "duration_min", "origin_station_id",
                                          "dest_station_id", "start_ts", "end_ts"])
    reason = trip_quarantine_reason(trips)
    return trips.select("trip_id", reason.isNotNull().alias("quarantined"), reason.alias("reason"))


def write_trip_quarantine(spark: SparkSession, data_dir: str, usable_path: str,
                          quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write usable cleaned trips and, separately, quarantined trips with their reason.

    The tagged table is written once to a fresh folder under the session's
    checkpoint root and both outputs are read from it, so the cleaning runs
    once. Existing output paths are refused unless ``mode`` says otherwise.
    """
    trips = clean_trips(spark, data_dir)
    tagged = trips.withColumn("reason", trip_quarantine_reason(trips))
    staging = new_work_dir(spark, "trip_quarantine")
    tagged.write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(usable_path)
    staged.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)


# Reference SQL (DuckDB) for the cleaned trip table, used to test the job.
_DURATION_MIN_SQL = """CASE WHEN regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}') = '' THEN NULL
    ELSE (CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 1) AS BIGINT) * 3600
        + CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 2) AS BIGINT) * 60
        + CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 3) AS BIGINT)) / 60.0
    END"""

CLEAN_TRIPS_SQL = """
SELECT raw.trip_id, raw.user_id, raw.user_gender, raw.start_ts, CAST(raw.start_ts AS DATE) AS start_date,
  CAST(dayofweek(raw.start_ts) + 1 AS INTEGER) AS weekday,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.station_id ELSE raw.origin_station_id END AS origin_station_id,
  raw.origin_name,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.lon ELSE raw.origin_lon END AS origin_lon,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.lat ELSE raw.origin_lat END AS origin_lat,
  CASE WHEN fo.station_name IS NOT NULL THEN fo.address ELSE raw.origin_address END AS origin_address,
  raw.duration_raw, """ + _DURATION_MIN_SQL.replace("duration_raw", "raw.duration_raw") + """ AS duration_min,
  raw.end_ts,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.station_id ELSE raw.dest_station_id END AS dest_station_id,
  raw.dest_name,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.lon ELSE raw.dest_lon END AS dest_lon,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.lat ELSE raw.dest_lat END AS dest_lat,
  CASE WHEN fd.station_name IS NOT NULL THEN fd.address ELSE raw.dest_address END AS dest_address,
  raw.exported_at
FROM (SELECT DISTINCT * FROM bike_trips) raw
LEFT JOIN station_fixes fo ON raw.origin_name = fo.station_name
LEFT JOIN station_fixes fd ON raw.dest_name = fd.station_name
"""

STATION_PATCH_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, origin_name, origin_station_id, dest_name, dest_station_id FROM bike_trips),
hits AS (
  SELECT f.station_name, 'origin' AS role, t.trip_id, t.origin_station_id IS NULL AS null_id
  FROM t JOIN station_fixes f ON t.origin_name = f.station_name
  UNION ALL
  SELECT f.station_name, 'dest' AS role, t.trip_id, t.dest_station_id IS NULL AS null_id
  FROM t JOIN station_fixes f ON t.dest_name = f.station_name),
grid AS (SELECT station_name, r.role FROM station_fixes, (VALUES ('origin'), ('dest')) r(role))
SELECT g.station_name, g.role, COUNT(h.trip_id) AS patched_trips,
  COUNT(h.trip_id) FILTER (WHERE h.null_id) AS had_null_id
FROM grid g LEFT JOIN hits h ON g.station_name = h.station_name AND g.role = h.role
GROUP BY g.station_name, g.role
"""

DURATION_PARSE_AUDIT_SQL = """
SELECT CASE WHEN duration_raw IS NULL THEN 'null'
  WHEN regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}') = '' THEN 'no_match'
  WHEN regexp_extract(duration_raw, '^([0-9]+) days', 1) <> ''
   AND TRY_CAST(regexp_extract(duration_raw, '^([0-9]+) days', 1) AS DECIMAL(38,0)) <> 0 THEN 'multi_day'
  ELSE 'parsed' END AS outcome, COUNT(*) AS trips
FROM (SELECT DISTINCT trip_id, duration_raw FROM bike_trips)
GROUP BY 1
"""

UNMATCHED_STATION_NAMES_SQL = """
SELECT 'origin' AS role, origin_name AS station_name, COUNT(*) AS trips
FROM (SELECT DISTINCT trip_id, origin_name FROM bike_trips WHERE origin_station_id IS NULL) GROUP BY 2
UNION ALL
SELECT 'dest' AS role, dest_name AS station_name, COUNT(*) AS trips
FROM (SELECT DISTINCT trip_id, dest_name FROM bike_trips WHERE dest_station_id IS NULL) GROUP BY 2
"""

REPEATED_TRIP_ROWS_SQL = """
WITH c AS (SELECT trip_id, COUNT(*) AS copies FROM bike_trips GROUP BY trip_id HAVING COUNT(*) > 1),
v AS (SELECT trip_id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM bike_trips) GROUP BY trip_id)
SELECT c.trip_id, c.copies, v.variants > 1 AS differing FROM c JOIN v USING (trip_id)
"""

QUARANTINE_BAD_TRIPS_SQL = """
WITH c AS (""" + CLEAN_TRIPS_SQL + """),
r AS (SELECT trip_id, CASE WHEN duration_min IS NULL THEN 'no_duration'
  WHEN origin_station_id IS NULL THEN 'no_origin' WHEN dest_station_id IS NULL THEN 'no_dest'
  WHEN end_ts < start_ts THEN 'end_before_start' END AS reason FROM c)
SELECT trip_id, reason IS NOT NULL AS quarantined, reason FROM r
"""
