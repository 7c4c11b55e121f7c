"""Column functions on small hand-made rows, including malformed ones."""

import datetime as dt

import pytest

from pedalstat.functions.columns import (
    date_format_name,
    date_from_parts,
    duration_minutes,
    duration_outcome,
    micros_to_ntz,
    ntz_to_micros,
    parse_date_formats,
    speed_kmh,
    weekday_number,
)


def test_duration_minutes(spark):
    raw = ["0 days 00:19:53.000000000", "0 days 00:26:19.000000000", "0 days 00:27:39.000000000",
           "0 days 00:48:51.000000000", "0 days 00:49:27.000000000", "1 days 02:00:00.000000000",
           "junk", "NaT", None]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(duration_minutes("raw")).collect()]
    want = [19.883333, 26.316667, 27.65, 48.85, 49.45, 120.0, None, None, None]
    for g, w in zip(got, want):
        assert (g is None and w is None) or g == pytest.approx(w, abs=1e-6)
    with_days = df.select(duration_minutes("raw", include_days=True)).collect()
    assert with_days[5][0] == pytest.approx(1560.0)


def test_duration_outcome(spark):
    raw = ["0 days 00:19:53.000000000", "1 days 02:00:00.000000000", "NaT", None, "00 days 00:01:00"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(duration_outcome("raw")).collect()]
    assert got == ["parsed", "multi_day", "no_match", "null", "parsed"]


def test_parse_date_formats(spark):
    raw = ["05/11/2015", "2016-02-29", "2017-05-03 10:11:12", " 2018-01-02 ", "31/02/2018",
           "sin dato", None, "1/02/2018", "2018-13-01"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(parse_date_formats("raw")).collect()]
    assert got == [dt.date(2015, 11, 5), dt.date(2016, 2, 29), dt.date(2017, 5, 3), dt.date(2018, 1, 2),
                   None, None, None, None, None]
    names = [r[0] for r in df.select(date_format_name("raw")).collect()]
    assert names == ["dd/MM/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "unparsed",
                     "unparsed", "null", "unparsed", "unparsed"]


def test_date_from_parts_rejects_invalid(spark):
    df = spark.createDataFrame([(2, 29), (2, 28), (13, 1)], "m int, d int")
    got = [r[0] for r in df.select(date_from_parts(2018, "m", "d")).collect()]
    assert got == [None, dt.date(2018, 2, 28), None]


def test_weekday_starts_on_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 5, 13, 10),), (dt.datetime(2018, 5, 19, 10),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(weekday_number("ts")).collect()] == [1, 7]


def test_micros_round_trip(spark):
    ts = dt.datetime(2018, 3, 11, 2, 30, 0, 123456)
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    row = df.select(ntz_to_micros("ts").alias("u")).select("u", micros_to_ntz("u").alias("back")).first()
    assert row.back == ts
    assert row.u == 1520735400123456


def test_speed_zero_duration_is_null(spark):
    df = spark.createDataFrame([(3000, 15.0), (3000, 0.0), (None, 10.0)], "m long, d double")
    got = [r[0] for r in df.select(speed_kmh("m", "d")).collect()]
    assert got[0] == pytest.approx(12.0) and got[1] is None and got[2] is None


def test_calendar_labels_and_text(spark):
    from pedalstat.functions.columns import concat_text, month_label, weekday_label

    df = spark.createDataFrame([(dt.datetime(2018, 5, 13, 10), 7, None)], "ts timestamp_ntz, a int, b string")
    row = df.select(month_label("ts").alias("m"), weekday_label("ts").alias("w"),
                    weekday_label("ts", ["do", "lu", "ma", "mi", "ju", "vi", "sa"]).alias("w2"),
                    concat_text("a", "b").alias("t")).first()
    assert (row.m, row.w, row.w2, row.t) == ("May", "Sunday", "do", "7NA")


def test_stack_registry_files_by_name(spark):
    from pedalstat.plans.registry import stack_registry_files

    a = spark.createDataFrame([(1, 30, 2015)], "rider_id long, age int, file_year int")
    b = spark.createDataFrame([(2016, "F", 2)], "file_year int, sex string, rider_id long")
    rows = sorted(tuple(r) for r in stack_registry_files([a, b]).collect())
    assert rows == [(1, 30, 2015, None), (2, None, 2016, "F")]
