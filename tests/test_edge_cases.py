"""Small and empty inputs, ties, and tables stored as folders of part files."""

import os
import random

import numpy as np
import pytest

from pedalstat.functions.columns import json_text
from pedalstat.operators.binning import histogram
from pedalstat.operators.profile import summary_temporal
from pedalstat.operators.quantiles import exact_quantiles
from pedalstat.plans.quality import trip_columns_with_missing
from pedalstat.plans.volume import daily_trip_counts
from pedalstat.sources.tables import BIKE_TRIPS_SCHEMA
from pedalstat.streaming.jobs import stream_daily_trip_counts


def test_exact_quantiles_of_every_small_size(spark):
    rng = random.Random(2)
    columns = {f"n{n}": [rng.randint(0, 10 ** 12) for _ in range(n)] for n in range(1, 51)}
    columns["ties"] = [7] * 900 + [rng.randint(0, 9) for _ in range(100)]
    columns["all"] = list(range(2_819))
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(2_819)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns)).repartition(3)
    got = exact_quantiles(df, list(columns), [0.25, 0.5, 0.75])
    for c, values in columns.items():
        assert got[c] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist())


def test_empty_trips_keep_their_fixed_rows(spark, small_dir, tmp_path):
    empty = spark.createDataFrame([], BIKE_TRIPS_SCHEMA)
    rows = summary_temporal(empty, ["start_ts", "end_ts"]).collect()
    assert {(r.column_name, r.median, r.missing) for r in rows} == {("start_ts", None, 0), ("end_ts", None, 0)}
    empty.write.parquet(str(tmp_path / "bike_trips.parquet"))
    spark.read.parquet(os.path.join(small_dir, "station_fixes.parquet")).write.parquet(str(tmp_path / "station_fixes.parquet"))
    assert {tuple(r) for r in trip_columns_with_missing(spark, str(tmp_path)).collect()} == {("raw", 0), ("fixed", 0)}


def test_values_on_one_edge_fill_one_bin(spark):
    rows = spark.createDataFrame([(61.5,)] * 4, "x double")
    assert [r["count"] for r in histogram(rows, "x", width=3.0, count_name="count").collect()] == [4]


def test_json_with_text_after_it_is_not_json(spark):
    rows = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} x',), ('{"a": 1}, 2',), ('{"a"',), (None,)], "t string")
    assert [r[0] for r in rows.select(json_text("t", "$.a")).collect()] == ["1", None, None, None, None]


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    trips = spark.read.schema(BIKE_TRIPS_SCHEMA).parquet(os.path.join(small_dir, "bike_trips.parquet"))
    trips.repartition(3).write.parquet(str(tmp_path / "bike_trips.parquet"))
    expected = sorted(map(tuple, daily_trip_counts(spark, small_dir).collect()))
    for folder in (small_dir, str(tmp_path)):
        assert sorted(map(tuple, stream_daily_trip_counts(spark, folder).collect())) == expected
