"""Streaming jobs: stop and restart from the checkpoint gives the batch result."""

import os
import random
import tempfile

import pyarrow.parquet as pq

from pedalstat.plans.cleaning import clean_trips
from pedalstat.plans.registry import rider_latest_age
from pedalstat.plans.volume import daily_trip_counts
from pedalstat.sources.tables import read_station_fixes
from pedalstat.streaming.jobs import run_clean_trips_stream, run_daily_counts_stream, run_latest_age_stream


def _split(src: str, out_dir: str, parts: int, sort_by: str | None, seed: int = 0) -> list[str]:
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    else:
        idx = list(range(table.num_rows))
        random.Random(seed).shuffle(idx)
        table = table.take(idx)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths, folder, names):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        if os.path.basename(p) in names:
            os.link(p, os.path.join(folder, os.path.basename(p)))


def test_clean_and_daily_streams_resume(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-")
    parts = _split(os.path.join(small_dir, "bike_trips.parquet"), work, 6, "exported_at")
    src = os.path.join(work, "source")
    first = {os.path.basename(p) for p in parts[:3]}
    _stage(parts, src, first)
    fixes = read_station_fixes(spark, small_dir)
    clean_root, daily_root = os.path.join(work, "clean"), os.path.join(work, "daily")
    run_clean_trips_stream(spark, src, fixes, clean_root, max_files_per_trigger=1)
    run_daily_counts_stream(spark, src, daily_root, max_files_per_trigger=1)
    _stage(parts, src, {os.path.basename(p) for p in parts[3:]})
    cleaned = run_clean_trips_stream(spark, src, fixes, clean_root, max_files_per_trigger=1)
    daily = run_daily_counts_stream(spark, src, daily_root, max_files_per_trigger=1)
    want = clean_trips(spark, small_dir)
    assert cleaned.count() == want.count()
    assert cleaned.exceptAll(want).count() == 0 and want.exceptAll(cleaned).count() == 0
    want_daily = daily_trip_counts(spark, small_dir)
    assert daily.exceptAll(want_daily).count() == 0 and want_daily.exceptAll(daily).count() == 0


def test_latest_age_stream_any_order(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-")
    parts = _split(os.path.join(small_dir, "riders.parquet"), work, 5, None, seed=4)
    src = os.path.join(work, "source")
    _stage(parts, src, {os.path.basename(p) for p in parts[:2]})
    root = os.path.join(work, "ages")
    run_latest_age_stream(spark, src, root, max_files_per_trigger=1)
    _stage(parts, src, {os.path.basename(p) for p in parts[2:]})
    got = run_latest_age_stream(spark, src, root, max_files_per_trigger=1)
    want = rider_latest_age(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
