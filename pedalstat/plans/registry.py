"""The rider registry: stacking, parsing, de-duplicating and auditing it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstat.functions.columns import date_format_name, parse_date_formats
from pedalstat.operators.binning import fixed_band_lower
from pedalstat.operators.profile import conflicting_values
from pedalstat.operators.relational import last_per_key
from pedalstat.session import new_work_dir
from pedalstat.sources.csv_import import FILE_PATH, RAW_TEXT, scan_csv, write_records
from pedalstat.sources.tables import RIDERS_SCHEMA, read_bike_trips, read_riders

REGISTRY_COLUMNS = ["rider_id", "sex", "age", "signup_date", "file_year", "line_no"]
#: The year that ends the name of a file (``riders_2016.csv``) or of its folder (``file_year=2016``).
YEAR_IN_PATH = r"(?:^|[/_=-])(\d{4})(?:/[^/]*)?(?:\.csv)?$"


def import_rider_files(spark: SparkSession, csv_path: str, out_path: str,
                       mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Load the registry from its yearly CSV files into a typed table at ``out_path``.

    Columns are matched by each file's own header, and a column that a year
    lacks is null. The year comes from the path (null if there is none).
    Signup dates are parsed as in :func:`load_rider_registry`. Returns the
    table, and the file path and text of the records that don't fit.
    """
    fields = [f for f in RIDERS_SCHEMA if f.name != "file_year"]
    year = F.regexp_extract(FILE_PATH, YEAR_IN_PATH, 1).try_cast("int")
    records = scan_csv(spark, csv_path, T.StructType(fields)).withColumn("file_year", year)
    parsed = records.withColumn("signup_date", parse_date_formats("signup_raw"))
    return write_records(parsed.select(*REGISTRY_COLUMNS, FILE_PATH, RAW_TEXT), out_path, mode)


def stack_registry_files(files: Sequence[DataFrame]) -> DataFrame:
    """Stack yearly registry tables by column name; absent columns become NULL."""
    out = files[0]
    for f in files[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def parse_registry(riders: DataFrame) -> DataFrame:
    """Registry rows with signup_raw parsed to signup_date, all rows kept."""
    return riders.select(
        "rider_id", "sex", "age", parse_date_formats("signup_raw").alias("signup_date"),
        "file_year", "line_no")


def load_rider_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked registry with signup dates parsed from their mixed formats.

    Formats tried in order on the trimmed text: dd/MM/yyyy, yyyy-MM-dd,
    yyyy-MM-dd HH:mm:ss (time dropped); anything else gives NULL.
    """
    return parse_registry(read_riders(spark, data_dir))


def write_rider_registry(spark: SparkSession, data_dir: str, out_path: str,
                         mode: str = "errorifexists") -> None:
    """Write the parsed registry, partitioned by yearly file."""
    load_rider_registry(spark, data_dir).write.mode(mode).partitionBy("file_year").parquet(out_path)


def latest_age(riders: DataFrame) -> DataFrame:
    """One age per rider from their last line in file order (file_year, line_no)."""
    return last_per_key(riders, "rider_id", "age", ["file_year", "line_no"])


def rider_latest_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's age on their last registration line, kept even if NULL or implausible."""
    return latest_age(read_riders(spark, data_dir))


def conflicting_rider_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders recorded with at least two distinct ages (NULL is a value of its own)."""
    conflicts = conflicting_values(read_riders(spark, data_dir), "rider_id", "age")
    return conflicts.withColumnRenamed("distinct_values", "distinct_ages")


def orphan_rider_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trip riders absent from the registry, and their distinct trips.

    Trips are reduced to one row per rider before the anti join, so a rider
    with a large share of all trips is a single row there.
    """
    trips = read_bike_trips(spark, data_dir).select("user_id", "trip_id").distinct()
    per_rider = trips.groupBy("user_id").agg(F.count(F.lit(1)).alias("trips"))
    registered = read_riders(spark, data_dir).select("rider_id").distinct()
    orphans = per_rider.join(registered, per_rider["user_id"] == registered["rider_id"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_riders"),
                       F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("orphan_trips"))


def rider_quarantine_reason() -> F.Column:
    """The first reason a registry line is unusable, or NULL."""
    return (F.when(F.col("age").isNull(), F.lit("no_age"))
            .when(F.col("age") > 100, F.lit("age_out_of_range"))
            .when(~F.coalesce(F.col("sex").isin("M", "F", "O"), F.lit(False)), F.lit("bad_sex"))
            .when(F.col("signup_date").isNull(), F.lit("bad_signup")))


def quarantine_rider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry line (file_year, line_no) with quarantined flag and first reason."""
    reg = load_rider_registry(spark, data_dir).dropDuplicates(["file_year", "line_no"])
    reason = rider_quarantine_reason()
    return reg.select("file_year", "line_no", "rider_id", reason.isNotNull().alias("quarantined"),
                      reason.alias("reason"))


def write_rider_quarantine(spark: SparkSession, data_dir: str, clean_path: str,
                           quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write clean registry lines and, separately, quarantined lines with their reason."""
    reg = load_rider_registry(spark, data_dir).dropDuplicates(["file_year", "line_no"])
    tagged = reg.withColumn("reason", rider_quarantine_reason())
    staging = new_work_dir(spark, "rider_quarantine")
    tagged.write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(clean_path)
    staged.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)


def signup_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry lines per yearly file by the first date format their signup text follows."""
    riders = read_riders(spark, data_dir)
    return (riders.groupBy("file_year", date_format_name("signup_raw").alias("format"))
            .agg(F.count(F.lit(1)).alias("rows")))


def rider_population_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows by sex (M, F) and five-year band (a, a+5], a = 15..95; men negated."""
    riders = read_riders(spark, data_dir).where(F.col("sex").isin("M", "F"))
    banded = riders.select("sex", fixed_band_lower("age", 15, 5, 100).alias("band_lower")) \
        .where(F.col("band_lower").isNotNull())
    counts = banded.groupBy("sex", "band_lower").agg(F.count(F.lit(1)).alias("n"))
    upper = (F.col("band_lower") + 5).cast("int")
    return counts.select(
        "sex", F.col("band_lower").cast("int").alias("band_lower"), upper.alias("band_upper"),
        F.format_string("(%d,%d]", F.col("band_lower"), upper).alias("band_label"),
        F.when(F.col("sex") == "M", -F.col("n")).otherwise(F.col("n")).cast("long").alias("total"))


# Reference SQL (DuckDB) used to test the registry jobs.
SIGNUP_DATE_SQL = """COALESCE(
  CASE WHEN regexp_full_match(trim(signup_raw), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(trim(signup_raw), '%d/%m/%Y') AS DATE) END,
  CASE WHEN regexp_full_match(trim(signup_raw), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(trim(signup_raw), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim(signup_raw), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN CAST(try_strptime(trim(signup_raw), '%Y-%m-%d %H:%M:%S') AS DATE) END)"""

LOAD_RIDER_REGISTRY_SQL = """
SELECT rider_id, sex, age, """ + SIGNUP_DATE_SQL + """ AS signup_date, file_year, line_no FROM riders
"""

RIDER_LATEST_AGE_SQL = """
SELECT rider_id, arg_max_null(age, file_year * 1000000000000 + line_no) AS age FROM riders GROUP BY rider_id
"""

CONFLICTING_RIDER_AGES_SQL = """
SELECT rider_id, COUNT(*) AS distinct_ages
FROM (SELECT DISTINCT rider_id, age FROM riders) GROUP BY rider_id HAVING COUNT(*) > 1
"""

ORPHAN_RIDER_COUNT_SQL = """
WITH o AS (SELECT DISTINCT user_id, trip_id FROM bike_trips
           WHERE user_id NOT IN (SELECT rider_id FROM riders))
SELECT COUNT(DISTINCT user_id) AS orphan_riders, COUNT(DISTINCT trip_id) AS orphan_trips FROM o
"""

QUARANTINE_RIDER_ROWS_SQL = """
WITH r AS (SELECT DISTINCT ON (file_year, line_no) rider_id, sex, age,
             """ + SIGNUP_DATE_SQL + """ AS signup_date, file_year, line_no FROM riders),
q AS (SELECT *, CASE WHEN age IS NULL THEN 'no_age' WHEN age > 100 THEN 'age_out_of_range'
        WHEN sex IS NULL OR sex NOT IN ('M', 'F', 'O') THEN 'bad_sex'
        WHEN signup_date IS NULL THEN 'bad_signup' END AS reason FROM r)
SELECT file_year, line_no, rider_id, reason IS NOT NULL AS quarantined, reason FROM q
"""

SIGNUP_FORMAT_AUDIT_SQL = """
SELECT file_year, CASE WHEN signup_raw IS NULL THEN 'null'
  WHEN regexp_full_match(trim(signup_raw), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
   AND try_strptime(trim(signup_raw), '%d/%m/%Y') IS NOT NULL THEN 'dd/MM/yyyy'
  WHEN regexp_full_match(trim(signup_raw), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   AND try_strptime(trim(signup_raw), '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
  WHEN regexp_full_match(trim(signup_raw), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   AND try_strptime(trim(signup_raw), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
  ELSE 'unparsed' END AS format, COUNT(*) AS rows
FROM riders GROUP BY 1, 2
"""

RIDER_POPULATION_PYRAMID_SQL = """
WITH b AS (SELECT sex, CAST(15 + 5 * (CAST(ceil((age - 15) / 5.0) AS INTEGER) - 1) AS INTEGER) AS band_lower
           FROM riders WHERE sex IN ('M', 'F') AND age > 15 AND age <= 100)
SELECT sex, band_lower, band_lower + 5 AS band_upper,
  printf('(%d,%d]', band_lower, band_lower + 5) AS band_label,
  CASE WHEN sex = 'M' THEN -COUNT(*) ELSE COUNT(*) END AS total
FROM b GROUP BY sex, band_lower
"""
