"""Column expressions: time zones, calendar years, text rules, aggregates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.numeric import strict_sum, text_to_double
from cohortlens.functions.text import conduction_flags, is_paced_text
from cohortlens.functions.time import (
    anniversary, as_instant, as_timestamp, calendar_years, days_between, instant_date, local_to_instant,
    relabel_as_local,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_local_midnight_dates_to_previous_utc_day(spark):
    ts = F.col("t")
    row = (dt.datetime(2016, 11, 4, 0, 0),)
    utc = one(spark, instant_date(local_to_instant(ts, "CET"), "UTC"), "t timestamp_ntz", row)
    local = one(spark, instant_date(local_to_instant(ts, "CET"), "CET"), "t timestamp_ntz", row)
    assert utc == dt.date(2016, 11, 3)
    assert local == dt.date(2016, 11, 4)


@pytest.mark.parametrize("month,expected_hour", [(1, 11), (7, 10)])
def test_relabel_discharge_moves_one_or_two_hours(spark, month, expected_hour):
    v = one(spark, relabel_as_local(F.col("t"), "CET"), "t timestamp_ntz",
            (dt.datetime(2020, month, 15, 12, 0),))
    assert v == dt.datetime(2020, month, 15, expected_hour, 0)


def test_calendar_years_published_example(spark):
    v = one(spark, calendar_years(F.col("a"), F.col("b")), "a date, b date",
            (dt.date(1940, 9, 1), dt.date(2020, 3, 1)))
    assert v == pytest.approx(79 + 182 / 366, abs=1e-9)


def test_calendar_years_zero_negative_and_null(spark):
    schema = "a date, b date"
    assert one(spark, calendar_years(F.col("a"), F.col("b")), schema,
               (dt.date(2000, 5, 5), dt.date(2000, 5, 5))) == 0.0
    neg = one(spark, calendar_years(F.col("a"), F.col("b")), schema,
              (dt.date(2020, 3, 1), dt.date(2019, 3, 1)))
    assert neg == pytest.approx(-1.0)
    assert one(spark, calendar_years(F.col("a"), F.col("b")), schema, (None, dt.date(2020, 1, 1))) is None


def test_anniversary_of_leap_day_rolls_to_march(spark):
    v = one(spark, anniversary(F.col("a"), -1), "a date", (dt.date(2020, 2, 29),))
    assert v == dt.date(2019, 3, 1)


def test_days_between_is_fractional(spark):
    v = one(spark, days_between(F.col("a"), F.col("b")), "a timestamp_ntz, b timestamp_ntz",
            (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 31, 1, 0)))
    assert v == pytest.approx(30 + 1 / 24)


@pytest.mark.parametrize("text,expected", [
    ("anteriort fascikulært blok", {"LBBB": 0, "RBBB": 0, "LAFB": 1, "LPFB": 0}),
    ("fascikulært blok", {"LBBB": 0, "RBBB": 0, "LAFB": 0, "LPFB": 1}),
    ("VENSTRESIDIGT GRENBLOK", {"LBBB": 0, "RBBB": 0, "LAFB": 0, "LPFB": 0}),
    ("Venstresidigt grenblok ", {"LBBB": 1, "RBBB": 0, "LAFB": 0, "LPFB": 0}),
    ("Højresidigt grenblok", {"LBBB": 0, "RBBB": 1, "LAFB": 0, "LPFB": 0}),
])
def test_conduction_flags(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(*[v.alias(k) for k, v in conduction_flags(F.col("t")).items()]).first()
    assert row.asDict() == expected


@pytest.mark.parametrize("text,paced", [
    ("pacet rytme", True), ("Pacemakerrytme", True), ("pacet rytme, nodal pacemaker", False),
    ("Sinusrytme", False), (None, None),
])
def test_paced_text(spark, text, paced):
    assert one(spark, is_paced_text(F.col("t")), "t string", (text,)) == paced


def test_text_numbers_and_strict_sum(spark):
    df = spark.createDataFrame([("96",), (" 12.5 ",), ("TX",), ("*",), (None,)], "t string")
    got = [r["v"] for r in df.select(text_to_double(F.col("t")).alias("v")).collect()]
    assert got == [96.0, 12.5, None, None, None]
    vals = spark.createDataFrame([(1,), (None,), (2,)], "x int")
    assert vals.agg(strict_sum(F.col("x")).alias("s")).first()["s"] is None
    assert vals.dropna().agg(strict_sum(F.col("x")).alias("s")).first()["s"] == 3


def test_instants_survive_a_round_trip_through_timestamps(spark):
    df = spark.sql("select explode(array(timestamp_ntz'2020-10-25 00:30:00.123456', timestamp_ntz'1950-07-01 12:00:00.5', null)) t")
    assert all(r[0] == r[1] for r in df.select("t", as_instant(as_timestamp(F.col("t")))).collect())
