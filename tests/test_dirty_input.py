"""Extracts with awkward values, empty cohorts and repeated writes."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from cohortlens.functions.numeric import is_integer_text
from cohortlens.operators.report import report_table, summarise_with_total
from cohortlens.operators.stats import chi_squared
from cohortlens.plans import audit
from cohortlens.sources.registry import EXTRACTS, read_extract
from cohortlens.sources.storage import current_version, lasting_root, write_atomically
from cohortlens.sources.tsv import read_tsv, tsv_writer_options


def test_csv_extract_is_read_under_its_schema(spark, scratch_dir):
    names = EXTRACTS["admissions"].fieldNames()
    values = {"PID": "0101", "CPR": "NA", "ADM_IN": "2020-01-02 03:04:05", "ADM_OUT": "NA", "ADM_WARD": '"line one\nline two"'}
    path = Path(scratch_dir) / "admissions.csv"
    path.write_text(",".join(f"c{i}" for i in range(len(names))) + "\n"
                    + ",".join(values.get(n, "x") for n in names) + "\n")
    row, = read_extract(spark, "admissions", str(path), "csv").collect()
    assert (row.PID, row.CPR, row.ADM_OUT, row.ADM_WARD) == ("0101", None, None, "line one\nline two")
    assert str(row.ADM_IN) == "2020-01-02 03:04:05"


def test_integer_text_has_no_line_end(spark):
    df = spark.createDataFrame([("72",), ("72\n",), ("-3",), ("",)], "t string")
    assert [r[0] for r in df.select(is_integer_text(F.col("t"))).collect()] == [True, False, True, False]


def test_report_of_an_empty_cohort_names_every_statistic(spark):
    empty = spark.createDataFrame([], "GROUP string, x int")
    summary = summarise_with_total(empty, "GROUP", {"n": F.count(F.lit(1)), "x": F.sum("x")}, {})
    rows = report_table(summary.filter("false"), "GROUP", ["n", "x"], ["Early", "All"]).collect()
    assert [tuple(r) for r in rows] == [("n", None, None), ("x", None, None)]
    test = chi_squared(spark.createDataFrame([], "a string, b string, n long"), "a", "b").first()
    assert test.n == 0 and test.statistic is None


def test_a_second_write_keeps_the_first_and_returns_its_own_data(spark, scratch_dir):
    first = write_atomically(spark.range(3), f"{scratch_dir}/t")
    second = write_atomically(spark.range(5), f"{scratch_dir}/t")
    assert (spark.read.parquet(first).count(), spark.read.parquet(second).count()) == (3, 5)


def test_lasting_folder_is_the_configured_one(spark):
    assert lasting_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_a_second_validation_is_the_current_one(spark, scratch_dir, data_root):
    for folder in ("odd", "sf0.001"):
        audit.raw_row_validation(spark, f"{data_root}/{folder}", quarantine_dir=f"{scratch_dir}/aside").collect()
    rows = spark.read.parquet(current_version(spark, f"{scratch_dir}/aside/devices"))
    devices = spark.read.parquet(f"{data_root}/sf0.001/devices.parquet")
    assert rows.drop("rules").exceptAll(devices).count() == 0


def test_repeated_rows_are_counted_where_hashes_and_nulls_meet(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), (None, "a"), ("b", "c"), (None, None)], "x string, y string")
    assert tuple(audit.repeated_rows(df).first()) == (5, 4, 1) and tuple(audit.repeated_rows(df.limit(0)).first()) == (0, 0, 0)


def test_tsv_round_trip(spark, scratch_dir):
    rows = [(1, "two\nlines\tand \"quotes\""), (2, ""), (3, None), (None, " padded "), (5, "back\\slash")]
    df = spark.createDataFrame(rows, "n int, t string")
    df.write.options(**tsv_writer_options()).csv(f"{scratch_dir}/t")
    assert {tuple(r) for r in read_tsv(spark, f"{scratch_dir}/t", df.schema).collect()} == set(rows)
