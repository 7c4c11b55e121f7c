"""CSV files with odd text, other headers and malformed records. All records are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from pedalstat.operators.relational import encode_categories
from pedalstat.plans.registry import import_rider_files
from pedalstat.sources.csv_import import scan_csv, write_records

SCHEMA = (T.StructType().add("id", T.LongType()).add("name", T.StringType()).add("at", T.TimestampNTZType())
          .add("share", T.DoubleType()))


def folder_with(files):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_text_is_kept_as_it_was(spark):
    names = ["", None, " out side ", 'a "quoted" word', "back\\slash\\", "two\r\nlines\n", ",", "ÑANDÚ", "null", "NA", '"', "#1"]
    fields = ["" if n is None else '"' + n.replace('"', '""') + '"' for n in names]
    text = "id,name,at,share\n" + "".join(f"{i},{f},2018-01-02T03:04:05.000006,0.1\n" for i, f in enumerate(fields))
    rows = scan_csv(spark, folder_with({"a.csv": text}), SCHEMA).orderBy("id").collect()
    assert [r.name for r in rows] == names
    assert {(str(r["at"]), r.share, r._raw_text) for r in rows} == {("2018-01-02 03:04:05.000006", 0.1, None)}


def test_malformed_records_are_set_aside_with_their_text(spark):
    bad = ["2,few", "3,a,,0.5,more", "four,a,,0.5", '5,"two\nlines",yesterday,0.5', "6,a,,half", "7000000000000000000000,a,,1"]
    folder = folder_with({"a.csv": "\n".join(["id,name,at,share", "1,good,,0.5", *bad, "8,good,,"]) + "\n",
                          "b c.csv": "share,extra,id\n0.25,x,9\n0.25,10\n", "empty.csv": ""})
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    table, rejected = write_records(scan_csv(spark, folder, SCHEMA), out)
    assert sorted(table.collect()) == [(1, "good", None, 0.5), (8, "good", None, None), (9, None, None, 0.25)]
    assert table.schema == SCHEMA
    assert sorted(r._raw_text for r in rejected.collect()) == sorted([*bad, "0.25,10"])
    assert {os.path.basename(r._file_path) for r in rejected.collect()} == {"a.csv", "b%20c.csv"}
    assert table.select("name").where("id = 3").count() == 0
    with pytest.raises(AnalysisException):
        write_records(scan_csv(spark, folder, SCHEMA), out)


def test_no_records(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    table, rejected = write_records(scan_csv(spark, folder_with({"a.csv": "id,name\n"}), SCHEMA), out)
    assert table.collect() == rejected.collect() == []


def test_yearly_rider_files_with_other_headers(spark):
    folder = folder_with({
        "riders_2015.csv": "rider_id,age,signup_raw,line_no\n1,30,03/02/2015,1\n1,30,03/02/2015,1\n2,,sin dato,2\nx,1,,3\n",
        "file_year=2016/part-0000-1999-c000.csv": "line_no,signup_raw,age,sex,rider_id\n1,2016-05-06,40,F,3\n",
        "riders.csv": "rider_id,line_no\n4,1\n"})
    table, rejected = import_rider_files(spark, folder, os.path.join(tempfile.mkdtemp(prefix="run-"), "table"))
    rows = sorted((r.rider_id, r.sex, r.age, str(r.signup_date), r.file_year, r.line_no) for r in table.collect())
    assert rows == [(1, None, 30, "2015-02-03", 2015, 1), (1, None, 30, "2015-02-03", 2015, 1),
                    (2, None, None, "None", 2015, 2), (3, "F", 40, "2016-05-06", 2016, 1), (4, None, None, "None", None, 1)]
    assert [r._raw_text for r in rejected.collect()] == ["x,1,,3"]


def test_category_levels(spark):
    df = spark.createDataFrame([("M", 1), ("F", 2), (None, 3), ("M", 4), ("N", 5)], "g string, i int")
    levels = {r.i: r.g_level for r in encode_categories(df, "g").collect()}
    assert levels == {1: 2, 2: 1, 3: None, 4: 2, 5: 3}
    rev = {r.i: r.g_level for r in encode_categories(df, "g", descending=True).collect()}
    assert rev[2] == 3 and rev[5] == 1
