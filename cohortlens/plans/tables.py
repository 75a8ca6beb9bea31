"""Report tables, per-patient findings and tests of independence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.numeric import text_to_double
from cohortlens.operators.joins import join_null_safe
from cohortlens.plans._base import open_study
from cohortlens.plans.study import WIDE_PREFIX


def index_ecg_selection(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One usable, non-paced ECG per cohort patient and window, widened."""
    return open_study(spark, data_dir, cfg).chosen_wide


def index_ecg_selection_true_discharge(spark: SparkSession, data_dir: str,
                                       cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """ECG selection against the true discharge instant (no relabelling)."""
    return open_study(spark, data_dir, cfg).selection(relabel_discharge=False)


def index_ecg_latest_before_discharge(spark: SparkSession, data_dir: str,
                                      cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """ECG selection taking the latest ECG before discharge for non-Early patients."""
    return open_study(spark, data_dir, cfg).selection(pick_not_early="latest")


def baseline_characteristics_table(spark: SparkSession, data_dir: str,
                                   cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Table 1: age, sex and prior medication by pacing group and overall."""
    return open_study(spark, data_dir, cfg).baseline_table


def ecg_findings_per_patient(spark: SparkSession, data_dir: str,
                             cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Threshold and text flags of the chosen ECG, per cohort row."""
    return open_study(spark, data_dir, cfg).findings


def ecg_findings_table(spark: SparkSession, data_dir: str,
                       cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Table 2: missing ECGs, bradycardia, AV block and bundle-branch blocks by group."""
    return open_study(spark, data_dir, cfg).findings_table


def abnormal_ecg_table(spark: SparkSession, data_dir: str,
                       cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Table 3: share of patients with an abnormal chosen ECG by group and overall."""
    return open_study(spark, data_dir, cfg).abnormal_table


def group_abnormal_contingency(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts of pacing group by abnormal ECG, zero cells included."""
    return open_study(spark, data_dir, cfg).group_abnormal_cells


def abnormal_ecg_chi_squared(spark: SparkSession, data_dir: str,
                             cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson's chi-squared test of pacing group against abnormal ECG."""
    return open_study(spark, data_dir, cfg).chi_squared_test


def chi_squared_early_vs_late(spark: SparkSession, data_dir: str,
                              cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """2 x 2 test of Early against Late by abnormal ECG, with and without correction."""
    return open_study(spark, data_dir, cfg).early_vs_late_test


def ecg_measure_summary_by_group(spark: SparkSession, data_dir: str,
                                 cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean, spread and range of heart rate, PR and QRS on the chosen ECG by group."""
    s = open_study(spark, data_dir, cfg)
    groups = s.cohort.select("PID", "GROUP").distinct()
    rows = join_null_safe(s.chosen_wide, groups, ["PID"])
    measures = {
        "heart_rate": f"{WIDE_PREFIX}{cfg.npu_heart_rate}",
        "pr": f"{WIDE_PREFIX}{cfg.npu_pr}",
        "qrs": f"{WIDE_PREFIX}{cfg.npu_qrs}",
    }
    value = {m: text_to_double(F.col(c)) for m, c in measures.items()}
    summary = F.array(*[F.struct(
        F.lit(m).alias("measure"), F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("sd"), F.min(v).alias("min"), F.max(v).alias("max"))
        for m, v in value.items()]).alias("measures")
    # Without a group there is one row at all times, even if no patient has an ECG.
    overall = rows.agg(summary).select(F.lit(cfg.total_label).alias("GROUP"), "measures")
    return rows.groupBy("GROUP").agg(summary).unionByName(overall).select("GROUP", F.inline("measures"))
