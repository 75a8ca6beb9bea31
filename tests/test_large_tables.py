"""Steps over very large tables move few of their rows; results on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG
from cohortlens.operators.joins import maybe_in
from cohortlens.plans import audit, ecg
from cohortlens.plans.study import Study
from cohortlens.sources.registry import Registry
from cohortlens.sources.schemas import ECG, EXTRACTS


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def study_of(spark, rows):
    empty = {name: spark.createDataFrame([], schema) for name, schema in EXTRACTS.items()}
    return Study(Registry(**(empty | {"ecg": spark.createDataFrame(rows, ECG)})))


def component(pid, ecg, code, text="1", hour=8):
    return pid, "c", ecg, "T", "N", code, dt.datetime(2020, 1, 1, hour), "C", text, None


def test_keys_that_may_occur_include_all_that_do(spark):
    many = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"), "id")
    few = many.filter("id % 1000 = 0").select("k")
    left = [r.id for r in maybe_in(many, few, ["k"]).collect()]
    assert set(range(0, 20_000, 1000)) <= set(left) and len(left) == len(set(left)) < 100


def test_few_other_rows_stay_when_the_keys_fill_the_table(spark):
    many = spark.range(50_000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k"), "id")
    left = [r.id for r in maybe_in(many, many.filter("id < 4000").select("k"), ["k"], words=1 << 10).collect()]
    assert set(range(4000)) <= set(left) and len(left) == len(set(left)) < 4000 + 46_000 / 100


def test_repeated_rows_are_counted_without_a_join(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None)], "x string, y string")
    counts = audit.repeated_rows(df)
    assert tuple(counts.first()) == (4, 3, 1) and "Join" not in plan(counts)


def test_components_of_an_ecg_count_once_over_its_times_and_patients(spark):
    a, b, c = DEFAULT_CONFIG.ecg_codes[:3]
    s = study_of(spark, [component("p", "e", a), component("p", "e", a), component("p", "e", b, hour=9), component("q", "e", c)])
    found = lambda df: sorted((r.PID, r.ECG_YMDHMS.hour, r.components) for r in df.collect())
    assert found(s.ecg_times()) == [("p", 8, 3), ("p", 9, 3), ("q", 8, 3)]
    of_one = s.ecg_times(spark.createDataFrame([("p",)], "PID string"))
    assert found(of_one) == [("p", 8, 2), ("p", 9, 2)]
    # Rows of other patients are dropped below the aggregation of components, not after it.
    assert "getbit" in plan(of_one).split("bit_or(CASE")[-1]


def test_rows_of_chosen_ecgs_are_reduced_before_the_join(spark):
    s = study_of(spark, [component("p", "e", 1), component("p", "e", 2), component(None, "e", 1), component("p", "f", 1)])
    rows = s.rows_of_ecgs(spark.createDataFrame([("p", "e"), ("p", "e"), (None, "e")], "PID string, ECG_ID string"))
    assert sorted((r.PID or "", r.ECG_ID, r.ECG_NPU) for r in rows.collect()) == [("", "e", 1), ("p", "e", 1), ("p", "e", 2)]
    assert "LeftSemi" not in plan(rows)


def test_measures_are_read_for_chosen_ecgs_only(spark, data_root):
    assert "LeftSemi" not in plan(ecg.conduction_change_after_index(spark, f"{data_root}/sf0.001"))
