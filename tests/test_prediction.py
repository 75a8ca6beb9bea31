"""Predicted risks on outcomes that the test makes up from real readings, and on few rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortlens.functions.numeric import text_to_double
from cohortlens.operators.prediction import cross_fitted_risk, reading_traits
from cohortlens.plans import models
from cohortlens.plans._base import open_study


def ranked_right(rows):
    """Share of (paced, other) pairs in which the paced patient has the higher risk."""
    ones, zeros = ([r.risk for r in rows if r.y == y] for y in (1, 0))
    return sum(a > b for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return models.pacemaker_readings(open_study(spark, f"{data_root}/sf0.1")).cache()


@pytest.fixture(scope="module")
def traits(readings):
    return reading_traits(readings, "PID").cache()


@pytest.mark.parametrize("decisive", [
    "name = '21095' and value > 221", "name = '21097' and value >= 431",
    "name = '21106' and lower(text) like '%gammel inferior infarkt%'",
])
def test_one_limit_or_phrase_is_found(readings, traits, decisive):
    ones = readings.withColumn("value", text_to_double(F.col("text"))).filter(decisive).select("PID", F.lit(1).alias("y")).distinct()
    rows = cross_fitted_risk(traits.join(ones, "PID", "left").fillna(0, ["y"]), "PID", "y").collect()
    share = sum(r.y for r in rows) / len(rows)
    assert 100 <= sum(r.y for r in rows) <= len(rows) - 100
    assert abs(sum(r.risk for r in rows) / len(rows) - share) < 0.05
    assert ranked_right(rows) >= 0.9


def test_own_outcome_does_not_enter_the_risk(spark):
    rows = [(f"p{i}", i % 3 // 2, ["x"] * (i % 2) + [f"t{i % 7}"]) for i in range(60)]
    risk = lambda rows: {r.k: r.risk for r in cross_fitted_risk(spark.createDataFrame(rows, "k string, y int, traits array<string>"), "k", "y").collect()}
    before = risk(rows)
    changed = risk([("p8", 1 - rows[8][1], rows[8][2]) if r[0] == "p8" else r for r in rows])
    assert changed["p8"] == pytest.approx(before["p8"], abs=1e-9) and changed != before


@pytest.mark.parametrize("outcomes, known", [([], None), ([0], None), ([1] * 9, None), ([0] * 8 + [1], True)])
def test_few_or_equal_outcomes(spark, outcomes, known):
    rows = [(str(i), y, None if i % 2 else ["a"]) for i, y in enumerate(outcomes)]
    got = cross_fitted_risk(spark.createDataFrame(rows, "k string, y int, traits array<string>"), "k", "y").collect()
    assert len(got) == len(outcomes) and all((r.risk is not None) == bool(known) and 0 <= (r.risk or 0) <= 1 for r in got)


def test_risks_after_rows_were_counted_while_written(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    rows = [(str(i), i % 2, ["a"]) for i in range(20)]
    got = cross_fitted_risk(spark.createDataFrame(rows, "k string, y int, traits array<string>"), "k", "y").collect()
    assert seen.get["rows"] == 3 and len(got) == 20 and all(0 < r.risk < 1 for r in got)
