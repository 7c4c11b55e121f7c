"""Rider age against trip duration: decile bands, ANOVA, Tukey, route bootstrap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators.aggregates import pearson
from pedalstat.operators.binning import array_histogram, band_index, kernel_density_arrays
from pedalstat.operators.inference import anova_from_moments, tukey_hsd
from pedalstat.operators.resampling import bootstrap_correlation_arrays, interval_from_arrays, replicate_rows
from pedalstat.plans.cleaning import clean_trips
from pedalstat.plans.registry import latest_age
from pedalstat.sources.tables import read_riders

MAX_AGE = 100
DECILES = tuple(i / 10 for i in range(11))
REPLICATES = 1000
BOOTSTRAP_SEED = 0
ROUTE = ["origin_station_id", "dest_station_id"]


def trips_with_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips joined to each rider's latest registry age, ages above 100 and NULL dropped.

    The registry is reduced to one row per rider before the join, so the
    join cannot fan out; it is an equi-join on the rider id that adaptive
    execution can split when one rider holds many trips.
    """
    trips = clean_trips(spark, data_dir, ["trip_id", "user_id", "duration_min", "origin_station_id",
                                          "dest_station_id"])
    ages = latest_age(read_riders(spark, data_dir)).where(
        F.col("age").isNotNull() & (F.col("age") <= MAX_AGE))
    joined = trips.join(ages, trips["user_id"] == ages["rider_id"], "inner")
    return joined.select("trip_id", "user_id", "age", "duration_min", "origin_station_id",
                         "dest_station_id")


def age_totals(with_age: DataFrame) -> DataFrame:
    """One row: ``breaks``, the distinct truncated age deciles, and ``ages``, the duration totals of each age.

    An age has the number of its trips with a duration (``n``), their mean and
    their squared deviations from it (``ss``). There are about a hundred ages,
    however many trips. Quantiles are rounded to 9 decimals before truncation
    so that an interpolated 20.9999999999 counts as 21.
    """
    n = F.count("duration_min")
    per_age = with_age.groupBy("age").agg(
        F.count(F.lit(1)).alias("trips"), n.alias("n"), F.coalesce(F.avg("duration_min"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("duration_min") * n, F.lit(0.0)).alias("ss"))
    deciles = F.percentile("age", F.array(*map(F.lit, DECILES)), F.col("trips"))
    trunc = F.transform(deciles, lambda v: F.round(v, 9).cast("int"))
    return per_age.agg(F.array_sort(F.array_distinct(trunc)).alias("breaks"),
                       F.collect_list(F.struct("age", "n", "mean", "ss")).alias("ages"))


def age_decile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band breaks at the deciles of the trips' rider ages, truncated to whole years."""
    b = age_totals(trips_with_age(spark, data_dir))
    return b.select(F.posexplode("breaks").alias("pos", "break_value")).select(
        (F.col("pos") + 1).cast("int").alias("position"), F.col("break_value").cast("int"))


def age_band_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a duration per decile band (empty bands 0), plus trips in no band."""
    breaks, none = F.col("breaks"), F.lit(None).cast("int")
    bands = F.arrays_zip(F.slice(breaks, 1, F.size(breaks) - 1).alias("band_lower"),
                         F.slice(breaks, 2, F.size(breaks)).alias("band_upper"))
    no_band = F.array(F.struct(none.alias("band_lower"), none.alias("band_upper")))
    totals = age_totals(trips_with_age(spark, data_dir)).select(
        "breaks", "ages", F.explode(F.concat(F.coalesce(bands, F.array()), no_band)).alias("band"))
    lower, upper = F.col("band.band_lower"), F.col("band.band_upper")

    def belongs(age: Column) -> Column:
        outside = (age <= F.array_min(breaks)) | (age > F.array_max(breaks))
        return F.when(lower.isNull(), outside).otherwise((age > lower) & (age <= upper))

    trips = F.aggregate("ages", F.lit(0).cast("long"),
                        lambda total, a: total + F.when(belongs(a["age"]), a["n"]).otherwise(0))
    return totals.select(lower.alias("band_lower"), upper.alias("band_upper"), trips.alias("trips"))


def band_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n``, ``mean`` and ``var`` of the duration in each non-empty decile band, put together from its ages."""
    breaks = F.col("breaks")
    index = band_index(F.col("age"), breaks, len(DECILES))
    ages = (age_totals(trips_with_age(spark, data_dir)).select("breaks", F.inline("ages"))
            .select(breaks[index - 1].alias("band_lower"), breaks[index].alias("band_upper"), "n", "mean", "ss")
            .where("band_lower is not null and n > 0"))
    n, total = F.sum("n"), F.sum(F.col("n") * F.col("mean"))
    squares = F.sum(F.col("ss") + F.col("n") * F.col("mean") ** 2) - total * total / n
    return ages.groupBy("band_lower", "band_upper").agg(
        n.alias("n"), (total / n).alias("mean"), F.when(n > 1, squares / (n - 1)).alias("var"))


def age_band_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of duration across non-empty decile age bands."""
    return anova_from_moments(band_moments(spark, data_dir))


def age_band_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey HSD for every pair of non-empty age bands (diff = later minus earlier band)."""
    pairs = tukey_hsd(band_moments(spark, data_dir), "band_lower", ["band_upper"])
    return pairs.select(
        F.col("i_band_lower").cast("int").alias("band_i_lower"),
        F.col("i_band_upper").cast("int").alias("band_i_upper"),
        F.col("j_band_lower").cast("int").alias("band_j_lower"),
        F.col("j_band_upper").cast("int").alias("band_j_upper"),
        "diff", "ci_low", "ci_high", "p_adj")


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with age, a duration and both station ids: the route correlation input."""
    return trips_with_age(spark, data_dir).where(
        F.col("duration_min").isNotNull() & F.col("origin_station_id").isNotNull()
        & F.col("dest_station_id").isNotNull())


def route_age_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: rows and the Pearson correlation of age and duration."""
    rows = route_rows(spark, data_dir)
    return rows.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"),
                                    pearson(F.col("age").cast("double"), "duration_min").alias("r"))


def route_replicate_arrays(spark: SparkSession, data_dir: str, replicates: int = REPLICATES,
                           seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Per route with two trips or more: ``r`` and the array of its seeded bootstrap correlations."""
    arrays = bootstrap_correlation_arrays(route_rows(spark, data_dir), ROUTE, "age", "duration_min", replicates, seed)
    return arrays.where("n >= 2").drop("n")


def route_correlation_bootstrap(spark: SparkSession, data_dir: str,
                                replicates: int = REPLICATES, seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Per route with two trips or more: ``replicates`` seeded bootstrap correlations of age and duration."""
    return replicate_rows(route_replicate_arrays(spark, data_dir, replicates, seed), ROUTE)


def route_correlation_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: r, usable replicates and the 95% bootstrap percentile interval."""
    return interval_from_arrays(route_replicate_arrays(spark, data_dir), [*ROUTE, "r"])


def bootstrap_replicate_histogram(spark: SparkSession, data_dir: str,
                                  width: float = 0.008) -> DataFrame:
    """Per route: density-scaled histogram of its bootstrap replicates in bins of ``width``."""
    return array_histogram(route_replicate_arrays(spark, data_dir), "statistics", ROUTE, width)


def bootstrap_replicate_density(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    """Per route: Gaussian kernel density of its bootstrap replicates on ``points`` points.

    Each route's group holds its replicates only (a fixed 1,000 values), not
    its trips.
    """
    return kernel_density_arrays(route_replicate_arrays(spark, data_dir), "statistics", ROUTE, points)


_TRIPS_WITH_AGE_CTE = """
WITH raw AS (SELECT DISTINCT * FROM bike_trips),
fixed AS (
  SELECT raw.trip_id, raw.user_id,
    CASE WHEN fo.station_name IS NOT NULL THEN fo.station_id ELSE raw.origin_station_id END AS origin_station_id,
    CASE WHEN fd.station_name IS NOT NULL THEN fd.station_id ELSE raw.dest_station_id END AS dest_station_id,
    CASE WHEN regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}') = '' THEN NULL
    ELSE (CAST(split_part(regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 1) AS BIGINT) * 3600
        + CAST(split_part(regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 2) AS BIGINT) * 60
        + CAST(split_part(regexp_extract(raw.duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 3) AS BIGINT)) / 60.0
    END AS duration_min
  FROM raw
  LEFT JOIN station_fixes fo ON raw.origin_name = fo.station_name
  LEFT JOIN station_fixes fd ON raw.dest_name = fd.station_name),
latest AS (
  SELECT rider_id, arg_max_null(age, file_year * 1000000000000 + line_no) AS age
  FROM riders GROUP BY rider_id),
wa AS (
  SELECT f.trip_id, f.user_id, l.age, f.duration_min, f.origin_station_id, f.dest_station_id
  FROM fixed f JOIN latest l ON f.user_id = l.rider_id
  WHERE l.age IS NOT NULL AND l.age <= 100)
"""

TRIPS_WITH_AGE_SQL = _TRIPS_WITH_AGE_CTE + "SELECT * FROM wa"

AGE_DECILE_BREAKS_SQL = _TRIPS_WITH_AGE_CTE + """
, q AS (SELECT unnest(list_distinct(list_transform(
          quantile_cont(age, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
          lambda v: CAST(trunc(round(v, 9)) AS INTEGER)))) AS break_value FROM wa)
SELECT CAST(row_number() OVER (ORDER BY break_value) AS INTEGER) AS position, break_value FROM q
"""

ROUTE_AGE_DURATION_CORRELATION_SQL = _TRIPS_WITH_AGE_CTE + """
SELECT origin_station_id, dest_station_id, COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_samp(age) > 0 AND var_samp(duration_min) > 0
       THEN corr(age, duration_min) END AS r
FROM wa
WHERE duration_min IS NOT NULL AND origin_station_id IS NOT NULL AND dest_station_id IS NOT NULL
GROUP BY origin_station_id, dest_station_id
"""

AGE_BAND_TRIP_COUNTS_SQL = _TRIPS_WITH_AGE_CTE + """
, br AS (SELECT list_sort(list_distinct(list_transform(
          quantile_cont(age, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
          lambda v: CAST(trunc(round(v, 9)) AS INTEGER)))) AS b FROM wa),
bands AS (SELECT b[i] AS band_lower, b[i + 1] AS band_upper FROM br, range(1, len(b)) t(i)),
tagged AS (SELECT (SELECT MAX(band_lower) FROM bands WHERE band_lower < wa.age AND wa.age <= band_upper)
             AS band_lower FROM wa WHERE duration_min IS NOT NULL),
counts AS (SELECT band_lower, COUNT(*) AS trips FROM tagged GROUP BY band_lower)
SELECT bands.band_lower, bands.band_upper, COALESCE(counts.trips, 0) AS trips
FROM bands LEFT JOIN counts ON bands.band_lower = counts.band_lower
UNION ALL
SELECT NULL, NULL, COALESCE((SELECT trips FROM counts WHERE band_lower IS NULL), 0)
"""
