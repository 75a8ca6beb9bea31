"""Regression, export and cohort comparison on made-up rows, against closed forms and plain versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.config import StudyConfig
from cohortlens.operators.regression import logistic_regression
from cohortlens.plans import comparison, models
from cohortlens.plans.study import Study
from cohortlens.sources.registry import load_registry


def table(spark, rows):
    width = len(rows[0]) - 1
    return spark.createDataFrame(rows, "y int, " + ", ".join(f"x{i} double" for i in range(width)))


def test_one_binary_predictor_gives_the_odds_ratio_of_the_table(spark):
    a, b, c, d = 12, 5, 20, 31
    rows = [(1, 1.0)] * a + [(0, 1.0)] * b + [(1, 0.0)] * c + [(0, 0.0)] * d + [(None, 1.0), (1, None)]
    fit = logistic_regression(table(spark, rows), "y", ["x0"])
    assert (fit.n, fit.events) == (a + b + c + d, a + c)
    assert fit.coefficients[1] == pytest.approx(math.log(a * d / (b * c)), abs=1e-9)
    assert fit.covariance[1, 1] == pytest.approx(1 / a + 1 / b + 1 / c + 1 / d, rel=1e-8)


def test_fit_solves_the_likelihood_equations(spark):
    rng = random.Random(1)
    x = [(rng.gauss(80, 8), float(rng.random() < .4)) for _ in range(500)]
    rows = [(int(rng.random() < 1 / (1 + math.exp(-(.05 * (p - 80) - q)))), p, q) for p, q in x]
    fit = logistic_regression(table(spark, rows), "y", ["x0", "x1"])
    design, y = np.array([(1, p, q) for _, p, q in rows]), np.array([r[0] for r in rows])
    chance = 1 / (1 + np.exp(-design @ fit.coefficients))
    assert abs(design.T @ (y - chance)).max() < 1e-6
    assert np.linalg.inv((design.T * chance * (1 - chance)) @ design) == pytest.approx(fit.covariance, rel=1e-6)


@pytest.mark.parametrize("rows", [
    [(int(x > 3), float(x)) for x in range(8)],  # separated
    [(int(x > 3), float(x)) for x in range(8)] + [(0, 4.0)],  # separated but for a tie
    [(0, 1.0), (0, 2.0)], [(1, 2.0), (0, 2.0)],
    [(x % 2, float(x % 3), 2.0 * (x % 3)) for x in range(12)],  # one predictor is twice the other
])
def test_no_estimate_without_a_unique_finite_maximum(spark, rows):
    fit = logistic_regression(table(spark, rows), "y", [f"x{i}" for i in range(len(rows[0]) - 1)])
    assert fit.coefficients is None and fit.n == len(rows)


def test_pseudonyms_are_keyed(spark):
    df = spark.createDataFrame([("0012",), (None,), ("none",), ("0012",)], "p string")
    made = lambda key: [r[0] for r in df.select(models.pseudonym(F.col("p"), key)).collect()]
    first, second = made(b"made-up key"), made(b"k" * 80)
    assert first[0] == first[3] == hmac.new(b"made-up key", b"id:0012", hashlib.sha256).hexdigest()
    assert second[0] == hmac.new(b"k" * 80, b"id:0012", hashlib.sha256).hexdigest()
    assert len(set(first)) == 3 and not set(first) & set(second)


def test_export_has_no_identifiers_and_follows_the_secret(spark, sf001):
    ids = lambda key: {r.study_id for r in models.cohort_analysis_export(spark, sf001, secret=key).select("study_id").collect()}
    assert ids(b"a") == ids(b"a") and not ids(b"a") & ids(b"b") and ids(None) != ids(None)
    out = models.cohort_analysis_export(spark, sf001)
    assert not {"PID", "CPR", "ECG_ID"} & set(out.columns)
    assert not any(isinstance(v, (dt.date, dt.datetime)) for r in out.take(20) for v in r)


def test_cohort_changes(spark):
    cohort = lambda rows: spark.createDataFrame(rows, "PID string, GROUP string")
    old = cohort([("same", "None"), ("same", "None"), ("gone", "Late"), ("moved", "None"), (None, "Early"), ("both", "Late"), ("both", "None")])
    new = cohort([("same", "None"), ("new", "Early"), ("moved", "Late"), (None, "Early"), (None, "None"), ("both", "None"), ("both", "Late")])
    assert {tuple(r) for r in comparison.cohort_changes(old, new).collect()} == {
        ("gone", "left", "Late", None), ("new", "entered", None, "Early"), ("moved", "regrouped", "None", "Late"),
        (None, "regrouped", "Early", "Early,None")}


def test_sensitivity_equals_studies_with_other_settings(spark, sf001):
    got = {r.setting: r for r in comparison.study_setting_sensitivity(spark, sf001).collect()}
    settings = {"reference": {}, "first_implant": {"device_choice": "first_implant"},
                "true_discharge": {"relabel_discharge": False}, "latest_ecg": {"pick_not_early": "latest"}}
    assert set(got) == set(settings) | {"local_dates", "running_max"}
    for name, setting in settings.items():
        s = Study(load_registry(spark, sf001), StudyConfig(**setting))
        test, groups = s.chi_squared_test.first(), dict(s.cohort.groupBy("GROUP").count().collect())
        r = got[name]
        assert (r.n, r.statistic) == (test.n, pytest.approx(test.statistic))
        assert (r.early, r.late, r.none) == tuple(groups.get(g, 0) for g in ("Early", "Late", "None"))
        assert r.abnormal == s.abnormal_rows.filter("ABN = 1 and GROUP is not null").count()
    assert got["reference"].changed == got["latest_ecg"].changed == 0


def test_variants_share_the_steps_that_they_do_not_change(spark, sf001):
    study = Study(load_registry(spark, sf001))
    made = comparison.study_variants(study)
    assert made["latest_ecg"].cohort is study.cohort and made["true_discharge"].ecg_candidates is study.ecg_candidates
    assert made["first_implant"].index_episodes is study.index_episodes and made["first_implant"].cohort is not study.cohort
    assert made["local_dates"].device_episodes is study.device_episodes
