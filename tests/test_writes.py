"""Write jobs: outputs land in fresh folders and existing ones are refused."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from pedalstat.plans import cleaning, registry


def test_trip_quarantine_split(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-")
    usable, quarantine = os.path.join(out, "usable"), os.path.join(out, "quarantine")
    cleaning.write_trip_quarantine(spark, small_dir, usable, quarantine)
    tags = cleaning.quarantine_bad_trips(spark, small_dir)
    assert spark.read.parquet(usable).count() == tags.where("NOT quarantined").count()
    q = spark.read.parquet(quarantine)
    assert q.count() == tags.where("quarantined").count()
    assert q.where("reason IS NULL").count() == 0
    with pytest.raises(AnalysisException):
        cleaning.write_trip_quarantine(spark, small_dir, usable, quarantine)


def test_registry_and_clean_trip_writes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-")
    cleaning.write_clean_trips(spark, small_dir, os.path.join(out, "trips"))
    assert spark.read.parquet(os.path.join(out, "trips")).count() == \
        cleaning.clean_trips(spark, small_dir).count()
    registry.write_rider_registry(spark, small_dir, os.path.join(out, "riders"))
    registry.write_rider_quarantine(spark, small_dir, os.path.join(out, "clean"), os.path.join(out, "bad"))
    total = spark.read.parquet(os.path.join(out, "clean")).count() + \
        spark.read.parquet(os.path.join(out, "bad")).count()
    assert total == registry.quarantine_rider_rows(spark, small_dir).count()
