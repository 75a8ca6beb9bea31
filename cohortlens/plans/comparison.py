"""Comparing cohorts: between extracts, and between readings of the study's rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.numeric import count_distinct_with_null
from cohortlens.functions.rows import row_hash
from cohortlens.operators.joins import join_null_safe, maybe_in
from cohortlens.plans._base import open_study
from cohortlens.plans.study import Study
from cohortlens.sources.schemas import SOURCE_ORDER
from cohortlens.sources.storage import checkpoint_root, write_atomically
from cohortlens.sources.tsv import EXACT_OPTIONS, read_tsv


def cohort_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Patients who enter or leave the cohort or change group: (PID, change, before, after).

    ``before`` and ``after`` are cohorts (``PID``, ``GROUP``).  In the result they hold
    a patient's groups, sorted and joined by a comma, or null if the patient is not in
    that cohort.  A null PID is a patient too.
    """
    def groups(cohort: DataFrame, name: str) -> DataFrame:
        return cohort.groupBy("PID").agg(F.array_join(F.array_sort(F.collect_set("GROUP")), ",").alias(name))

    change = F.when(F.col("before").isNull(), "entered").when(F.col("after").isNull(), "left").otherwise("regrouped")
    return join_null_safe(groups(before, "before"), groups(after, "after"), ["PID"], "full") \
        .filter(~F.col("before").eqNullSafe(F.col("after"))).select("PID", change.alias("change"), "before", "after")


def study_variants(study: Study) -> dict[str, Study]:
    """The study under each other reading of one rule, and as it is.

    ``local_dates`` dates index procedures and stays by the local calendar,
    ``running_max`` measures the gap between stays from the latest discharge so far,
    ``first_implant`` takes each patient's first device, ``true_discharge`` does not
    relabel the discharge time, and ``latest_ecg`` takes the last ECG before discharge.
    """
    study.findings  # What the variants share is built once, here.
    return {
        "reference": study,
        "local_dates": study.with_steps(index_episodes=study.index_episodes_variant(local_dates=True)),
        "running_max": study.with_steps(index_episodes=study.index_episodes_variant(gap_from="running_max")),
        "first_implant": study.with_steps(device_episodes=study.device_first_implant),
        "true_discharge": study.with_steps(chosen_wide=study.selection(relabel_discharge=False)),
        "latest_ecg": study.with_steps(chosen_wide=study.selection(pick_not_early="latest")),
    }


def _result(study: Study, reference: Study) -> DataFrame:
    """Cohort size, changed patients and the main test, each in a row of its own."""
    group = lambda name: F.count_if(F.col("GROUP") == name).alias(name.lower())
    cells = study.group_abnormal_cells
    parts = [
        study.cohort.agg(group("Early"), group("Late"), group("None"), count_distinct_with_null(F.col("PID")).alias("patients")),
        study.chi_squared_test.select("n", "statistic", "p_value"),
        cells.agg(F.coalesce(F.sum(F.when(F.col("ABN") == 1, F.col("n"))), F.lit(0)).alias("abnormal")),
    ]
    if study.cohort is not reference.cohort:
        parts.append(cohort_changes(reference.cohort, study.cohort).agg(F.count(F.lit(1)).alias("changed")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def study_setting_sensitivity(spark: SparkSession, data_dir: str,
                              cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort and main result under each reading of the study's rules.

    ``changed`` counts the patients whose place in the cohort differs from the reference.
    """
    variants = study_variants(open_study(spark, data_dir, cfg))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        _result(s, variants["reference"]).withColumn("setting", F.lit(name)) for name, s in variants.items()))
    counts = lambda *names: [F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in names]
    return rows.groupBy("setting").agg(
        *counts("early", "late", "none", "patients", "changed", "n", "abnormal"),
        F.max("statistic").alias("statistic"), F.max("p_value").alias("p_value"))


def run_tables(study: Study) -> dict[str, DataFrame]:
    """The tables by which two runs of the study are compared: its extracts, patient tables and reports."""
    extracts = {name: study.reg.stays if name == "admissions" else study.reg.table(name) for name in SOURCE_ORDER}
    return extracts | {
        "study_cohort_baseline": study.cohort_output(), "index_ecg_selection": study.chosen_wide,
        "prior_medication_exposure": study.exposure(), "baseline_characteristics_table": study.baseline_table,
        "abnormal_ecg_table": study.abnormal_table}


def _by_name(df: DataFrame) -> DataFrame:
    return df.select(*sorted(df.columns))


def save_as_text(tables: dict[str, DataFrame], folder: str) -> str:
    """Save each table as compressed tab-separated text under ``folder``, its columns in order of name."""
    for name, df in tables.items():
        write_atomically(_by_name(df), f"{folder}/{name}", "csv", **EXACT_OPTIONS, compression="gzip")
    return folder


def compare_with_saved(fresh: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per table, its saved rows, its fresh rows, and how many of them pair off as equal.

    ``folder`` holds the same tables as ``save_as_text`` wrote them.  Null, empty text
    and ``NA`` are equal, since the text cannot tell them apart.

    Rows are first added up per ECG or patient.  Where both sides have the same number of
    rows and the same sums of their hashes, all rows are equal; only the rows of those
    that differ are shuffled and paired one by one.
    """
    def hashed(df: DataFrame, side: str) -> DataFrame:
        plain = df.select(*(F.when(~F.col(f.name).isin("", "NA"), F.col(f.name)).alias(f.name)
                            if f.dataType.typeName() == "string" else f.name for f in df.schema.fields))
        entity = next((c for c in ("ECG_ID", "CPR", "PID") if c in df.columns), df.columns[0])
        return plain.select(F.xxhash64(entity).alias("entity"), row_hash(plain).alias("row"),
                            *(F.lit(int(side == s)).alias(s) for s in ("saved", "fresh"))).select("entity", "row.*", "saved", "fresh")

    def compared(name: str, df: DataFrame) -> DataFrame:
        df = _by_name(df)
        saved = read_tsv(df.sparkSession, f"{folder}/{name}", df.schema, exact=True)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        rows = hashed(saved, "saved").unionByName(hashed(df, "fresh"))
        counts = [F.sum(side).alias(side) for side in ("saved", "fresh")]
        # A sum that overflows is null, and its rows are paired.
        sums = [F.try_sum(F.shiftright(h, 12) * (F.col("fresh") - F.col("saved"))).alias(f"{h}_off") for h in ("a", "b")]
        entities = rows.groupBy("entity").agg(*counts, *sums).withColumn(
            "same", F.coalesce((F.col("saved") == F.col("fresh")) & (F.col("a_off") == 0) & (F.col("b_off") == 0), F.lit(False))).checkpoint()
        mixed = entities.filter("not same and saved > 0 and fresh > 0").select("entity")
        paired = maybe_in(rows, mixed, ["entity"]).groupBy("entity", "a", "b").agg(*counts).join(mixed, "entity") \
            .agg(total(F.least("saved", "fresh")).alias("paired"))
        return entities.agg(total("saved").alias("saved"), total("fresh").alias("fresh"), total(F.when(F.col("same"), F.col("saved"))).alias("whole")) \
            .crossJoin(paired).select(F.lit(name).alias("table"), "saved", "fresh", (F.col("whole") + F.col("paired")).alias("equal"))

    checkpoint_root(next(iter(fresh.values())).sparkSession)
    return reduce(DataFrame.unionByName, (compared(name, df) for name, df in fresh.items()))
