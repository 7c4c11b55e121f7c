"""What the text jobs need from the session: code on the executors, stored steps, tables."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import pedalstat
from pedalstat.session import new_work_dir, path_join

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Put this package on the executors' import path, once per application.

    Tasks import it there, so that a Python worker keeps loaded vocabularies
    and its caches from one task to the next.
    """
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        root = os.path.dirname(os.path.abspath(pedalstat.__file__))
        archive = shutil.make_archive(
            os.path.join(tempfile.mkdtemp(prefix="pedalstat-code-"), "pedalstat"), "zip",
            root_dir=os.path.dirname(root), base_dir=os.path.basename(root))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation and
    the step runs once however often it is used.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted
