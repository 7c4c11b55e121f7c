"""Typed tables from delivered CSV files, with malformed records set aside.

Files are UTF-8 with a header line, commas between fields and double quotes
around fields that need them, where a quote is doubled. An unquoted empty field
is null and a quoted one is empty text. Line breaks within quotes are part of
the field, so a file is read by one task: deliver large exports as many files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns that a scan adds to those of the table.
FILE_PATH, RAW_TEXT = "_file_path", "_raw_text"

_PART = "_part"
_QUOTING = {"header": "true", "quote": '"', "escape": '"'}
# unquoted empty fields are null, and no text is: the reader would take text equal to this for null
_NO_TEXT = "\0"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every record of the CSV files under ``path``: the columns of ``schema``, ``_file_path`` and ``_raw_text``.

    Each file's columns are matched by its own header. One that a file lacks
    is null, and one that ``schema`` lacks is passed over. A record that has
    another number of fields than its header, or a value that the column's
    type can't hold, keeps its text in ``_raw_text``, which is null otherwise.
    Finding the headers takes a small job for each file.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in map(unquote, spark.read.text(path).inputFiles()):
        header = tuple(spark.read.options(**_QUOTING).csv(file).columns)
        if header:
            by_header.setdefault(header, []).append(file)
    none = spark.createDataFrame([], T.StructType([*schema, *_added()]))
    return reduce(DataFrame.unionByName, (_scan(spark, files, header, schema) for header, files in by_header.items()), none)


def _added() -> list[T.StructField]:
    return [T.StructField(FILE_PATH, T.StringType()), T.StructField(RAW_TEXT, T.StringType())]


def _scan(spark: SparkSession, files: list[str], header: tuple[str, ...], schema: T.StructType) -> DataFrame:
    types = {field.name: field.dataType for field in schema}
    found = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header]).add(RAW_TEXT, T.StringType())
    # without pruning, so that records are held against the whole header whatever columns a query uses
    rows = (spark.read.schema(found)
            .options(**_QUOTING, multiLine="true", nullValue=_NO_TEXT, mode="PERMISSIVE", columnPruning="false",
                     columnNameOfCorruptRecord=RAW_TEXT)
            .csv(files))
    columns = [F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    return rows.select(*columns, F.col("_metadata.file_path").alias(FILE_PATH), RAW_TEXT)


def write_records(records: DataFrame, out_path: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Write scanned records as Parquet, in one pass, and return the table and what was set aside.

    The second DataFrame holds the file path and raw text of each malformed
    record. Both read the written files.
    """
    part = F.when(F.col(RAW_TEXT).isNull(), F.lit("records")).otherwise(F.lit("rejected"))
    records.withColumn(_PART, part).write.mode(mode).partitionBy(_PART).parquet(out_path)
    written = records.sparkSession.read.schema(T.StructType([*records.schema, T.StructField(_PART, T.StringType())]))
    table = written.parquet(out_path)
    return (table.where(F.col(_PART) == "records").drop(FILE_PATH, RAW_TEXT, _PART),
            table.where(F.col(_PART) == "rejected").select(FILE_PATH, RAW_TEXT))
