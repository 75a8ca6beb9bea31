"""Importing CSV extracts with awkward and unreadable rows, all made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortlens.sources.csv_import import field_profile, import_csv
from cohortlens.sources.registry import load_registry, read_extract
from cohortlens.sources.schemas import EXTRACTS

ROWS = {
    "devices": [
        '0012,"",2020-02-29," BFCA0 ","a ""quoted"", text\r\nand\nmore"',
        "1,2,NA,NA,NA",
        "1,2,2021-02-29,x,no such day",
        "1,2,01-02-2021,x,other order",
        "1,2,2021-02-01",
        "1,2,2021-02-01,x,y,one too many",
        "1,2,,x,an empty date",
    ],
    "admissions": ["1,2,2020-01-01 10:00:00.123456,2020-01-01T11:00,H,Æ"] * 2 + ["1,2,2020-01-01 10:00:00+02:00,NA,H,zone"],
}


@pytest.fixture
def folder(scratch_dir) -> str:
    for name, schema in EXTRACTS.items():
        lines = [",".join(f"{i}" for i in range(len(schema))), *ROWS.get(name, [])]
        Path(f"{scratch_dir}/{name}.csv").write_bytes("\n".join([*lines, ""]).encode("utf-8" if name == "ecg" else "latin-1"))
    return scratch_dir


def test_import_keeps_values_and_sets_unreadable_rows_aside(spark, folder):
    done = import_csv(spark, folder, f"{folder}/out")
    rows = {tuple(r) for r in done.tables["devices"].collect()}
    assert rows == {("0012", "", dt.date(2020, 2, 29), " BFCA0 ", 'a "quoted", text\r\nand\nmore'), ("1", "2", None, None, None)}
    assert [tuple(r) for r in done.tables["admissions"].collect()] == [
        ("1", "2", dt.datetime(2020, 1, 1, 10, 0, 0, 123456), dt.datetime(2020, 1, 1, 11), "H", "Æ")]
    log = {r.source: (r.rows, r.unreadable, r.kept, r.patients) for r in done.log.collect()}
    assert log == {"devices": (7, 5, 2, 2), "admissions": (3, 1, 1, 1)} | {n: (0,) * 4 for n in ("population", "ecg", "medication")}
    aside = [r[0] for r in spark.read.parquet(f"{folder}/out/unreadable/devices.parquet").collect()]
    assert len(aside) == 5 and all(any(word in a for a in aside) for word in ("no such day", "one too many", "2021-02-01"))
    assert load_registry(spark, f"{folder}/out").devices.count() == 2


def test_reading_without_setting_aside_stops_at_an_unreadable_row(spark, folder):
    with pytest.raises(Exception, match="unreadable row in devices"):
        read_extract(spark, "devices", f"{folder}/devices.csv", "csv").select("PID").collect()


def test_profile_of_columns(spark):
    df = spark.createDataFrame([("ab", dt.date(2020, 1, 2), 5), ("", dt.date(2019, 1, 2), None), (None, None, None)],
                               "t string, d date, n int")
    got = {r.field: tuple(r)[2:] for r in field_profile({"x": df, "none": df.filter(F.lit(False))}).collect() if r.source == "x"}
    assert got == {"t": (1, 3, 2, 2, None, None), "n": (3, 3, 1, None, None, None),
                   "d": (2, 3, 2, None, dt.datetime(2019, 1, 2), dt.datetime(2020, 1, 2))}
