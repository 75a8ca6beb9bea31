"""Tables saved as text compare equal with themselves, and row by row with others."""

from __future__ import annotations

import datetime as dt
import os

from cohortlens.plans import comparison
from cohortlens.plans._base import open_study

SCHEMA = "b string, a string, t timestamp_ntz, z timestamp, d date, x double"


def test_text_and_times_survive(spark, scratch_dir):
    when = dt.datetime(2020, 3, 29, 2, 30, 0, 123456)
    texts = ["a\tb", 'say "x"', '"', "two\nlines", "cr\rlf\r\nend", "  padded ", "\\", "\\\"", "#", "æøå", "", "NA", None, "\n", "na", " "]
    df = spark.createDataFrame([(t, "k", when, when, when.date(), .1 + .2) for t in texts]
                               + [(None,) * 6] * 2, SCHEMA).repartition(3)
    folder = comparison.save_as_text({"t": df}, scratch_dir)
    assert [tuple(r) for r in comparison.compare_with_saved({"t": df}, folder).collect()] == [("t", 18, 18, 18)]


def test_rows_pair_off_one_to_one(spark, scratch_dir):
    table = lambda *texts: spark.createDataFrame([(t, "k") for t in texts], "b string, a string")
    folder = comparison.save_as_text({"t": table("x", "x", "y", None, "gone"), "none": table()}, scratch_dir)
    # The columns of a table may come in another order.
    fresh = {"t": table("x", "y", "y", "NA", "new", "newer").select("a", "b"), "none": table()}
    assert [tuple(r) for r in comparison.compare_with_saved(fresh, folder).collect()] == [("t", 5, 6, 3), ("none", 0, 0, 0)]


def test_a_run_equals_itself(spark, data_root, scratch_dir):
    tables = comparison.run_tables(open_study(spark, f"{data_root}/odd"))
    got = comparison.compare_with_saved(tables, comparison.save_as_text(tables, scratch_dir)).collect()
    assert len(got) == 10 and all(r.saved == r.fresh == r.equal for r in got)


def test_rows_pair_off_within_patients_that_differ(spark, scratch_dir):
    rows = lambda *r: spark.createDataFrame(r, "CPR string, x string")
    saved = rows(("a", "1"), ("a", "1"), ("b", "1"), ("b", "1"), ("b", "2"), ("c", "1"), (None, "1"))
    fresh = rows(("a", "1"), ("a", "1"), ("b", "1"), ("b", "2"), ("b", "3"), ("d", "1"), (None, "1"))
    folder = comparison.save_as_text({"t": saved}, scratch_dir)
    files = [n for n in os.listdir(f"{folder}/t") if n.startswith("part-")]
    assert files and all(n.endswith(".gz") for n in files)
    assert [tuple(r) for r in comparison.compare_with_saved({"t": fresh}, folder).collect()] == [("t", 7, 7, 5)]
