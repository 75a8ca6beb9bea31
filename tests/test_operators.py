"""DataFrame operators: episodes, joins, top-1, pivots, tables and tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.episodes import merge_episodes
from cohortlens.operators.joins import anti_join, interval_join
from cohortlens.operators.reshape import value_pivot
from cohortlens.operators.stats import chi2_upper_tail, chi_squared, contingency
from cohortlens.operators.topk import first_per_key
from cohortlens.plans.study import Study

T0 = dt.datetime(2020, 1, 1)


def hours(h):
    return T0 + dt.timedelta(hours=h)


def episodes(spark, spans, gap_from="previous"):
    df = spark.createDataFrame([("p", hours(a), hours(b)) for a, b in spans],
                               "k string, s timestamp_ntz, e timestamp_ntz")
    out = merge_episodes(df, ["k"], "s", "e", 5.0, gap_from)
    return sorted((r["s"], r["e"]) for r in out.collect())


def test_gap_just_below_threshold_merges_and_at_threshold_splits(spark):
    assert len(episodes(spark, [(0, 10), (10 + 4 + 59 / 60, 20)])) == 1
    assert len(episodes(spark, [(0, 10), (15, 20)])) == 2


def test_nested_stay_splits_unless_running_max(spark):
    spans = [(0, 100), (1, 2), (20, 30)]
    assert episodes(spark, spans) == [(hours(0), hours(100)), (hours(20), hours(30))]
    assert episodes(spark, spans, "running_max") == [(hours(0), hours(100))]


def test_episodes_survive_repartitioning(spark):
    rows = [(f"p{i % 7}", hours(i * 3), hours(i * 3 + 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")
    a = merge_episodes(df, ["k"], "s", "e", 5.0).collect()
    b = merge_episodes(df.repartition(13), ["k"], "s", "e", 5.0).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("gap_from", ["previous", "running_max"])
def test_bucketed_episodes_equal_single_scan(spark, gap_from):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = rng.choice(["hot", "hot", "hot", "a", "b", None])
        s = None if rng.random() < 0.03 else hours(rng.randrange(0, 24 * 120))
        if s is None:
            e = hours(rng.randrange(0, 24 * 120))
        elif rng.random() < 0.03:
            e = None
        else:
            # Reversed, empty, short, threshold-sized and long stays.
            e = s + dt.timedelta(hours=rng.choice([-8, 0, 1, 3, 4.9, 5, 30, 24 * 9]))
        rows.append((key, s, e))
    rows += rows[:20]  # repeated rows
    df = spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz")

    def run(bucket_days):
        out = merge_episodes(df, ["k"], "s", "e", 5.0, gap_from, count_name="n",
                             bucket_days=bucket_days)
        return sorted(map(tuple, out.collect()), key=repr)

    single = run(None)
    assert run(1) == single
    assert run(7) == single
    assert run(10_000) == single


def test_interval_join_bounds_and_nulls(spark):
    events = spark.createDataFrame(
        [("a", dt.date(2020, 1, 1)), ("a", dt.date(2020, 1, 3)), ("b", dt.date(2020, 1, 1)),
         (None, dt.date(2020, 1, 2))], "k string, at date")
    spans = spark.createDataFrame(
        [("a", dt.date(2020, 1, 1), dt.date(2020, 1, 3)), ("b", dt.date(2020, 1, 1), None),
         (None, dt.date(2020, 1, 1), dt.date(2020, 1, 5))], "k string, s date, e date")
    got = sorted((r["k"] or "", r["at"]) for r in
                 interval_join(events, spans, ["k"], "at", "s", "e").collect())
    # Both ends match, a null discharge matches nothing, a null key matches a null key.
    assert got == [("", dt.date(2020, 1, 2)), ("a", dt.date(2020, 1, 1)), ("a", dt.date(2020, 1, 3))]


def test_anti_join_keeps_rows_despite_null_keys(spark):
    left = spark.createDataFrame([("x",), (None,), ("y",)], "k string")
    right = spark.createDataFrame([(None,), ("y",)], "k string")
    assert [r["k"] for r in anti_join(left, right, ["k"]).collect()] == ["x"]


def test_first_per_key_nulls_last_and_ties(spark):
    df = spark.createDataFrame(
        [("c", None, "KFMD14"), ("c", dt.datetime(2020, 1, 2), "KFMD10"),
         ("c", dt.datetime(2020, 1, 2), "KFMD14"), ("d", None, "X")],
        "k string, t timestamp_ntz, code string")
    got = {r["k"]: (r["t"], r["code"]) for r in first_per_key(df, ["k"], ["t", "code"]).collect()}
    assert got == {"c": (dt.datetime(2020, 1, 2), "KFMD10"), "d": (None, "X")}


def test_value_pivot_absent_versus_null(spark):
    df = spark.createDataFrame([("e", 1, "a"), ("e", 1, "b"), ("e", 2, None)],
                               "id string, code int, v string")
    row = value_pivot(df, ["id"], "code", "v", [1, 2, 3]).first()
    assert (row["x1"], row["x2"], row["x3"]) == ("b", None, "TX")


def golden_findings(spark):
    """Per-patient findings built to reproduce the published table counts."""
    spec = {  # group: with ECG, without, brady, avb, bbb, lbbb, rbbb, abn
        "Early": (207, 19, 10, 19, 100, 22, 61, 114),
        "Late": (28, 0, 2, 2, 12, 6, 2, 13),
        "None": (1762, 39, 35, 66, 523, 326, 119, 583),
    }
    rows = []
    for g, (n, miss, brady, avb, bbb, lbbb, rbbb, abn) in spec.items():
        for i in range(n):
            rows.append((f"{g}{i}", g, f"e{g}{i}", int(i < brady), int(abn - avb <= i < abn),
                         int(i < bbb), int(i < lbbb), int(lbbb <= i < lbbb + rbbb), 0, 0))
        for i in range(miss):
            rows.append((f"{g}m{i}", g, None, None, None, None, None, None, None, None))
    schema = ("PID string, GROUP string, ECG_ID string, Brady int, AVB int, BBB int, "
              "LBBB int, RBBB int, LAFB int, LPFB int")
    return spark.createDataFrame(rows, schema)


def test_golden_findings_and_abnormal_tables(spark):
    s = Study(None, overrides={"findings": golden_findings(spark)})
    t2 = {r["name"]: (r["Early"], r["Late"], r["None"], r["All"]) for r in s.findings_table.collect()}
    assert t2["miss"] == (19, 0, 39, 58)
    assert t2["n"] == (226, 28, 1801, 2055)
    assert t2["frac_bbb"] == (0.442, 0.429, 0.29, 0.309)
    assert t2["unspec"] == (17, 4, 78, 99)
    assert t2["frac_unspec"] == (0.17, 0.333, 0.149, 0.156)
    t3 = {r["name"]: (r["Early"], r["Late"], r["None"], r["All"]) for r in s.abnormal_table.collect()}
    assert t3["abn"] == (114, 13, 583, 710)
    assert t3["n"] == (207, 28, 1762, 1997)
    assert t3["norm_frac"] == (0.449, 0.536, 0.669, 0.644)
    test = s.chi_squared_test.first()
    assert test["statistic"] == pytest.approx(40.541402, abs=1e-5)
    assert test["df"] == 2 and test["n"] == 1997
    assert test["p_value"] == pytest.approx(1.57234e-09, rel=1e-4)


def test_two_by_two_with_and_without_continuity_correction(spark):
    s = Study(None, overrides={"findings": golden_findings(spark)})
    t = s.early_vs_late_test.first()
    assert t["statistic"] == pytest.approx(0.434753, abs=1e-5)
    assert t["p_value"] == pytest.approx(0.509666, abs=1e-5)
    assert t["statistic_plain"] == pytest.approx(0.741972, abs=1e-5)
    assert t["df"] == 1


def test_contingency_includes_zero_cells_and_single_level_gives_nulls(spark):
    df = spark.createDataFrame([("A", 1), ("A", 0), ("B", 1), ("B", None)], "g string, x int")
    cells = {(r["g"], r["x"]): r["n"] for r in contingency(df, "g", "x").collect()}
    assert cells == {("A", 0): 1, ("A", 1): 1, ("B", 0): 0, ("B", 1): 1}
    one_level = spark.createDataFrame([("A", 1), ("B", 1)], "g string, x int")
    t = chi_squared(contingency(one_level, "g", "x"), "g", "x").first()
    assert t["statistic"] is None and t["df"] is None and t["p_value"] is None


def test_zero_bbb_gives_negative_unspec_and_null_shares(spark):
    rows = [("p1", "Early", "e1", 0, 0, 0, 1, 0, 0, 0)]
    schema = ("PID string, GROUP string, ECG_ID string, Brady int, AVB int, BBB int, "
              "LBBB int, RBBB int, LAFB int, LPFB int")
    s = Study(None, overrides={"findings": spark.createDataFrame(rows, schema)})
    t2 = {r["name"]: r["Early"] for r in s.findings_table.collect()}
    assert t2["unspec"] == -1
    assert t2["frac_lbbb"] is None and t2["frac_unspec"] is None


@pytest.mark.parametrize("x,df,expected", [(40.541402, 2, 1.57234e-09), (3.841459, 1, 0.05),
                                           (7.814728, 3, 0.05), (0.0, 4, 1.0)])
def test_chi2_upper_tail(x, df, expected):
    assert chi2_upper_tail(x, df) == pytest.approx(expected, rel=1e-4)


def test_no_python_udf_or_cartesian_in_core_plans(spark, sf001):
    from cohortlens.plans._base import open_study

    s = open_study(spark, sf001)
    for df in (s.cohort, s.selection(), s.findings):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
