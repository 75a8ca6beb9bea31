"""Timing groups, the study cohort and its selection counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.numeric import count_distinct_with_null
from cohortlens.functions.time import days_between, wall_date
from cohortlens.operators.joins import anti_join, join_null_safe, semi_join
from cohortlens.plans._base import open_study

TIMING_GROUPS = ("Known", "Early", "Late", "Censored")


def pacing_timing_groups(spark: SparkSession, data_dir: str,
                         cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each device episode classified against the index episode of the patient."""
    return open_study(spark, data_dir, cfg).timing_output()


def study_cohort_baseline(spark: SparkSession, data_dir: str,
                          cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cohort: index episodes with their pacing group and demographics."""
    return open_study(spark, data_dir, cfg).cohort_output()


def cohort_group_counts(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort rows and distinct patients per pacing group."""
    c = open_study(spark, data_dir, cfg).cohort
    return c.groupBy("GROUP").agg(
        F.count(F.lit(1)).alias("n"),
        count_distinct_with_null(F.col("PID")).alias("patients"),
    )


def paced_ecg_patients_before_index(spark: SparkSession, data_dir: str,
                                    cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Index patients with a paced ECG dated before their index date."""
    s = open_study(spark, data_dir, cfg)
    # A paced ECG before any index date of its patient is before the last one.
    index = s.index_episodes.groupBy("PID").agg(
        F.min("TAVI_YMD").alias("TAVI_YMD"), F.max("TAVI_YMD").alias("last_index"))
    before = join_null_safe(s.paced, index, ["PID"],
                            residual=lambda p, i: wall_date(p["ECG_YMDHMS"]) < i["last_index"])
    return before.groupBy("PID", "TAVI_YMD").agg(
        F.min("ECG_YMDHMS").alias("first_paced"),
        F.count_distinct("ECG_ID").alias("paced_ecgs"),
    )


def pacing_incidence_by_year(spark: SparkSession, data_dir: str,
                             cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort patients and their pacing groups per index year."""
    c = open_study(spark, data_dir, cfg).cohort
    per = c.groupBy(F.year("TAVI_YMD").alias("year"), "PID").agg(
        *[F.max((F.col("GROUP") == g).cast("int")).alias(g) for g in cfg.groups])
    counts = per.groupBy("year").agg(
        F.count(F.lit(1)).alias("patients"),
        *[F.sum(g).cast("long").alias(g.lower()) for g in cfg.groups],
    )
    return counts.select("year", "patients", "early", "late", "none",
                         (F.col("early") / F.col("patients")).alias("early_share"))


def device_codes_by_group(spark: SparkSession, data_dir: str,
                          cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Device codes of each timing group's device episodes."""
    s = open_study(spark, data_dir, cfg)
    t = s.timing.select("CPR", "DEV_IN", "DEV_OUT", "GROUP")
    ep = s.device_episodes.select("CPR", "DEV_IN", "DEV_OUT", "PROCS")
    pairs = join_null_safe(t, ep, ["CPR", "DEV_IN", "DEV_OUT"])
    codes = pairs.select("GROUP", "CPR", F.explode("PROCS").alias("code"))
    return codes.groupBy("GROUP", "code").agg(
        F.count(F.lit(1)).alias("codes"),
        count_distinct_with_null(F.col("CPR")).alias("patients"),
    )


def device_timing_distribution(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Device pairs per whole week from index discharge to device admission."""
    t = open_study(spark, data_dir, cfg).timing
    gap = days_between(F.col("TAVI_OUT"), F.col("DEV_IN"))
    w = t.select("CPR", "GROUP", gap.alias("gap")).filter(F.col("gap").isNotNull())
    return w.groupBy(F.floor(F.col("gap") / 7).cast("long").alias("week")).agg(
        F.count(F.lit(1)).alias("pairs"),
        count_distinct_with_null(F.col("CPR")).alias("patients"),
        F.count_if(F.col("GROUP") == "Late").alias("late"),
    )


def cohort_attrition(spark: SparkSession, data_dir: str,
                     cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients and rows remaining or removed at each selection step.

    Each count is one small aggregate; they are stacked into (label, n) rows.
    """
    return attrition_of(open_study(spark, data_dir, cfg))


def attrition_of(s) -> DataFrame:
    """Attrition counts of one ``Study``."""
    cfg = s.cfg
    pop = s.reg.population
    tavi_rows = pop.filter(F.col("AVR_SKS").startswith(cfg.tavi_code))
    parts: list[DataFrame] = []

    def count(label: str, df: DataFrame, col: str) -> None:
        parts.append(df.agg(count_distinct_with_null(F.col(col)).alias("n"))
                     .select(F.lit(label).alias("label"), "n"))

    count("avr_patients", pop, "CPR")
    count("tavi_patients", tavi_rows, "CPR")
    count("viv_excluded", anti_join(tavi_rows, s.index_patients.select("PID"), ["PID"]), "PID")
    count("no_index_stay",
          anti_join(s.index_patients, s.index_episodes.select("CPR"), ["CPR"]), "CPR")
    kept_devices = s.device_bundles
    count("no_device_stay",
          anti_join(kept_devices, s.device_pairs.select("PID"), ["PID"]), "CPR")
    timing = s.timing.withColumn(
        "__g", F.coalesce(F.col("GROUP"), F.lit("null")))
    timing_counts = _label_counts(timing, "__g", "timing_",
                                  [*TIMING_GROUPS, "null"])
    parts.append(timing_counts)
    prior = semi_join(s.cohort_before_washout, s.prior_paced_pids.select("PID"), ["PID"])
    count("prior_paced_ecg", prior, "PID")
    parts.append(_label_counts(s.cohort, "GROUP", "cohort_", list(cfg.groups)))
    count("cohort_patients", s.cohort, "PID")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("label", F.col("n").cast("long").alias("n"))


def _label_counts(df: DataFrame, col: str, prefix: str, levels) -> DataFrame:
    """Rows per declared level as (label, n), with 0 for levels without rows."""
    counts = df.groupBy().agg(*[
        F.count_if(F.col(col) == F.lit(lv)).alias(f"{prefix}{lv}") for lv in levels
    ])
    names = [f"{prefix}{lv}" for lv in levels]
    return counts.unpivot([], names, "label", "n")


__all__ = [
    "pacing_timing_groups", "study_cohort_baseline", "cohort_group_counts",
    "paced_ecg_patients_before_index", "pacing_incidence_by_year", "device_codes_by_group",
    "device_timing_distribution", "cohort_attrition",
]
