"""Trip duration: quantiles, outliers, histograms, box plots, sampling, gender test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.operators.aggregates import exact_percentiles
from pedalstat.operators.binning import boxplot_stats, histogram
from pedalstat.operators.inference import welch_from_moments, welch_moments
from pedalstat.operators.sampling import sample_exact
from pedalstat.plans.cleaning import clean_trips

QUARTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
SAMPLE_SIZE = 20_000
SAMPLE_SEED = 0


def durations(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Cleaned trips reduced to trip_id, duration_min and the other columns that are named."""
    return clean_trips(spark, data_dir, ["trip_id", "duration_min", *more])


def quartiles_of(values: DataFrame, column: str = "duration_min") -> DataFrame:
    """One row: n, p0, p25, p50, p75, p100 and iqr of a column (exact, interpolated).

    ``percentile`` holds the distinct values, and whole-second durations have
    a bounded set of them however many trips there are.
    """
    q = values.agg(F.count(column).alias("n"), exact_percentiles(column, QUARTILE_PROBS).alias("q"))
    return q.select("n", *[F.col("q")[i].alias(name) for i, name in
                           enumerate(["p0", "p25", "p50", "p75", "p100"])],
                    (F.col("q")[3] - F.col("q")[1]).alias("iqr"))


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, extremes and interquartile range of trip duration."""
    return quartiles_of(durations(spark, data_dir))


def outliers_of(values: DataFrame) -> DataFrame:
    """Trips above the upper fence p75 + 1.5 IQR; the fence is a scalar subquery."""
    fence = quartiles_of(values).select((F.col("p75") + F.lit(1.5) * F.col("iqr")).alias("fence"))
    return values.where(F.col("duration_min") > fence.scalar()).select("trip_id", "duration_min")


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually long trips: duration strictly above the upper interquartile fence."""
    return outliers_of(durations(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str, bins: int = 80) -> DataFrame:
    """Histogram of duration with ``bins`` equal-width bins over the observed range."""
    h = histogram(durations(spark, data_dir), "duration_min", bins=bins, count_name="trips")
    return h.select("bin", "bin_center", "trips")


def outlier_histogram(spark: SparkSession, data_dir: str, width: float = 3.0) -> DataFrame:
    """Histogram of the outlier durations in ``width``-minute bins."""
    h = histogram(outliers_of(durations(spark, data_dir)), "duration_min", width=width,
                  count_name="trips")
    return h.select("bin", "bin_center", "trips")


def weekday_duration_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of duration per weekday over all trips (no sampling)."""
    return boxplot_stats(durations(spark, data_dir, "weekday"), "duration_min", ["weekday"])


def trip_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible simple random sample of exactly n distinct trips (or all of them)."""
    trips = durations(spark, data_dir, "weekday")
    return sample_exact(trips, "trip_id", n, seed)


def approx_duration_quantiles_by_station(spark: SparkSession, data_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """Approximate duration quartiles per origin station; n is exact.

    ``percentile_approx`` keeps a bounded sketch per station, so the cost does
    not grow with a station's trip count.
    """
    d = durations(spark, data_dir, "origin_station_id").where(
        F.col("duration_min").isNotNull() & F.col("origin_station_id").isNotNull())
    q = d.groupBy("origin_station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_min", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                            accuracy).alias("q"))
    return q.select("origin_station_id", "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def duration_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch two-sided 95% t-test of duration: men (x) against women (y)."""
    d = durations(spark, data_dir, "user_gender")
    stats = welch_moments(d, "duration_min", F.col("user_gender") == "M", F.col("user_gender") == "F")
    return welch_from_moments(stats, "two-sided")


_CLEAN_DURATION_SQL = """
WITH t AS (SELECT DISTINCT trip_id, duration_raw, start_ts FROM bike_trips),
d AS (
  SELECT trip_id, dayofweek(start_ts) + 1 AS weekday,
    CASE WHEN regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}') = '' THEN NULL
    ELSE (CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 1) AS BIGINT) * 3600
        + CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 2) AS BIGINT) * 60
        + CAST(split_part(regexp_extract(duration_raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), ':', 3) AS BIGINT)) / 60.0
    END AS duration_min
  FROM t)
"""

DURATION_QUANTILES_SQL = _CLEAN_DURATION_SQL + """
SELECT COUNT(duration_min) AS n,
  quantile_cont(duration_min, 0.0) AS p0, quantile_cont(duration_min, 0.25) AS p25,
  quantile_cont(duration_min, 0.5) AS p50, quantile_cont(duration_min, 0.75) AS p75,
  quantile_cont(duration_min, 1.0) AS p100,
  quantile_cont(duration_min, 0.75) - quantile_cont(duration_min, 0.25) AS iqr
FROM d
"""

DURATION_OUTLIERS_SQL = _CLEAN_DURATION_SQL + """
, f AS (SELECT quantile_cont(duration_min, 0.75)
          + 1.5 * (quantile_cont(duration_min, 0.75) - quantile_cont(duration_min, 0.25)) AS fence FROM d)
SELECT trip_id, duration_min FROM d, f WHERE duration_min > fence
"""

WEEKDAY_DURATION_BOXPLOT_SQL = _CLEAN_DURATION_SQL + """
, q AS (SELECT weekday, COUNT(*) AS n, quantile_cont(duration_min, 0.25) AS q1,
          quantile_cont(duration_min, 0.5) AS median, quantile_cont(duration_min, 0.75) AS q3
        FROM d WHERE duration_min IS NOT NULL GROUP BY weekday)
SELECT q.weekday, q.n, q.q1, q.median, q.q3,
  MIN(d.duration_min) FILTER (WHERE d.duration_min >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  MAX(d.duration_min) FILTER (WHERE d.duration_min <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE d.duration_min < q.q1 - 1.5 * (q.q3 - q.q1)
                      OR d.duration_min > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM d JOIN q ON d.weekday = q.weekday
WHERE d.duration_min IS NOT NULL
GROUP BY q.weekday, q.n, q.q1, q.median, q.q3
"""

DURATION_HISTOGRAM_SQL = _CLEAN_DURATION_SQL + """
, v AS (SELECT duration_min AS x FROM d WHERE duration_min IS NOT NULL),
r AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 79.0 AS w FROM v),
k AS (SELECT CASE WHEN r.w <= 0 THEN 0
             ELSE GREATEST(CAST(ceil(v.x / r.w - 0.5) AS BIGINT), CAST(floor(r.lo / r.w - 0.5) + 1 AS BIGINT)) END AS bin
      FROM v, r),
c AS (SELECT bin, COUNT(*) AS trips FROM k GROUP BY bin),
g AS (SELECT CASE WHEN r.w <= 0 THEN 0 ELSE CAST(floor(r.lo / r.w - 0.5) + 1 AS BIGINT) END AS k_lo,
             CASE WHEN r.w <= 0 THEN 0 ELSE CAST(ceil(r.hi / r.w - 0.5) AS BIGINT) END AS k_hi, r.w, r.lo
      FROM r WHERE r.lo IS NOT NULL)
SELECT s.bin, CASE WHEN g.w <= 0 THEN g.lo ELSE s.bin * g.w END AS bin_center, COALESCE(c.trips, 0) AS trips
FROM g, (SELECT unnest(range(g.k_lo, g.k_hi + 1)) AS bin FROM g) s
LEFT JOIN c ON c.bin = s.bin
"""

OUTLIER_HISTOGRAM_SQL = _CLEAN_DURATION_SQL + """
, f AS (SELECT quantile_cont(duration_min, 0.75)
          + 1.5 * (quantile_cont(duration_min, 0.75) - quantile_cont(duration_min, 0.25)) AS fence FROM d),
v AS (SELECT duration_min AS x FROM d, f WHERE duration_min > fence),
r AS (SELECT MIN(x) AS lo, MAX(x) AS hi, 3.0 AS w FROM v),
k AS (SELECT GREATEST(CAST(ceil(v.x / r.w - 0.5) AS BIGINT), CAST(floor(r.lo / r.w - 0.5) + 1 AS BIGINT)) AS bin
      FROM v, r),
c AS (SELECT bin, COUNT(*) AS trips FROM k GROUP BY bin),
g AS (SELECT CAST(floor(r.lo / r.w - 0.5) + 1 AS BIGINT) AS k_lo, CAST(ceil(r.hi / r.w - 0.5) AS BIGINT) AS k_hi, r.w
      FROM r WHERE r.lo IS NOT NULL)
SELECT s.bin, s.bin * g.w AS bin_center, COALESCE(c.trips, 0) AS trips
FROM g, (SELECT unnest(range(g.k_lo, g.k_hi + 1)) AS bin FROM g) s
LEFT JOIN c ON c.bin = s.bin
"""
