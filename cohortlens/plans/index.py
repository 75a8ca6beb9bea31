"""Index procedures and the hospital episodes around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.time import (
    as_timestamp, calendar_years, days_between, hours_between, local_to_instant,
)
from cohortlens.operators.episodes import mark_episodes, merge_episodes
from cohortlens.operators.joins import anti_join, join_null_safe
from cohortlens.plans._base import open_study


def tavi_index_patients(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients whose first recorded valve procedure was a TAVI, with its UTC date.

    Per CPR the earliest procedure wins (ties by code); it is kept only if its
    code contains the TAVI code, which leaves out valve-in-valve patients.
    """
    return open_study(spark, data_dir, cfg).index_patients


def tavi_index_episodes(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The hospital episode containing each index TAVI.

    Stays whose UTC dates contain the index date are merged when less than
    five hours apart; patients without such a stay drop out.
    """
    s = open_study(spark, data_dir, cfg)
    return s.index_episodes_output()


def tavi_index_episodes_local_dates(spark: SparkSession, data_dir: str,
                                    cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Index episodes dated by local calendar dates instead of UTC dates."""
    s = open_study(spark, data_dir, cfg)
    return s.index_episodes_output(s.index_episodes_variant(local_dates=True))


def tavi_index_episodes_running_max(spark: SparkSession, data_dir: str,
                                    cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Index episodes whose merge gap is measured from the latest discharge so far."""
    s = open_study(spark, data_dir, cfg)
    return s.index_episodes_output(s.index_episodes_variant(gap_from="running_max"))


def index_patients_without_stay(spark: SparkSession, data_dir: str,
                                cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Index patients with no stay containing the index date, and their stay count."""
    s = open_study(spark, data_dir, cfg)
    missing = anti_join(s.index_patients, s.index_episodes.select("CPR"), ["CPR"])
    stays = s.reg.stays.groupBy("PID", "CPR").agg(F.count(F.lit(1)).alias("stays"))
    out = join_null_safe(missing, stays, ["PID", "CPR"], "left")
    return out.select("PID", "CPR", "TAVI_YMD",
                      F.coalesce(F.col("stays"), F.lit(0)).cast("long").alias("stays"))


def index_patient_age(spark: SparkSession, data_dir: str,
                      cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Age in calendar years and sex of each index patient at the index date."""
    s = open_study(spark, data_dir, cfg)
    demo = s.reg.population.select("PID", "DOB", "SEX").distinct()
    rows = join_null_safe(s.index_patients, demo, ["PID"], "left")
    male = (F.when(F.col("SEX") == cfg.male_label, F.lit(1))
            .when(F.col("SEX") == cfg.female_label, F.lit(0)))
    return rows.select(
        "PID", "CPR", "TAVI_YMD", "DOB", "SEX",
        calendar_years(F.col("DOB"), F.col("TAVI_YMD")).alias("AGE"),
        male.alias("MALE"),
    )


def readmission_within_30_days(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days from index discharge to the next admission of the patient, and a 30-day flag."""
    s = open_study(spark, data_dir, cfg)
    ep = s.index_episodes.select("CPR", "TAVI_IN", "TAVI_OUT")
    later = s.reg.stays.filter(F.col("ADM_IN").isNotNull()).select(
        "CPR", local_to_instant(F.col("ADM_IN"), cfg.local_tz).alias("NEXT_IN")).distinct()
    pairs = join_null_safe(ep, later, ["CPR"], "left",
                           residual=lambda e, a: a["NEXT_IN"] > e["TAVI_OUT"])
    first = pairs.groupBy("CPR", "TAVI_IN", "TAVI_OUT").agg(F.min("NEXT_IN").alias("NEXT_IN"))
    days = days_between(F.col("TAVI_OUT"), F.col("NEXT_IN"))
    return first.select(
        "CPR", as_timestamp(F.col("TAVI_IN")).alias("TAVI_IN"),
        as_timestamp(F.col("TAVI_OUT")).alias("TAVI_OUT"),
        days.alias("days_to_readmission"),
        F.when(days <= F.lit(cfg.late_days), F.lit(1)).otherwise(F.lit(0)).alias("readmitted"),
    )


def index_length_of_stay(spark: SparkSession, data_dir: str,
                         cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Length of the index episode in fractional days, summarised per index year."""
    s = open_study(spark, data_dir, cfg)
    ep = s.index_episodes.select(
        F.year("TAVI_YMD").alias("year"), "CPR",
        days_between(F.col("TAVI_IN"), F.col("TAVI_OUT")).alias("los"))
    return ep.groupBy("year").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct(F.struct("CPR")).alias("patients"),
        F.avg("los").alias("mean_los"),
        F.stddev_samp("los").alias("sd_los"),
        F.min("los").alias("min_los"),
        F.max("los").alias("max_los"),
    ).select("year", "episodes", "patients", "mean_los",
             F.when(F.col("episodes") >= 2, F.col("sd_los")).alias("sd_los"),
             "min_los", "max_los")


def index_episode_transfers(spark: SparkSession, data_dir: str,
                            cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ward stays merged into each index episode, its wards and the longest gap bridged.

    Shows how the rule that joins transfers works out.  ``longest_gap`` is in
    hours, negative if all stays overlap and null for a single stay.
    """
    s = open_study(spark, data_dir, cfg)
    by = ["PID", "CPR", "TAVI_YMD"]
    stays = mark_episodes(s.index_stays(s.index_patients, s.stays), by, "IN_I", "OUT_I",
                          cfg.index_gap_hours, cfg.gap_from)
    episode = Window.partitionBy(*by, "episode")
    before = F.lag("OUT_I").over(episode.orderBy("IN_I", "OUT_I"))
    return stays.withColumns({
        "gap": hours_between(before, F.col("IN_I")),
        "TAVI_IN": as_timestamp(F.min("IN_I").over(episode)),
        "TAVI_OUT": as_timestamp(F.max("OUT_I").over(episode)),
    }).groupBy("PID", "CPR", "TAVI_IN", "TAVI_YMD", "TAVI_OUT").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct(F.lower(F.trim("ADM_WARD"))).alias("wards"),
        F.max("gap").alias("longest_gap"),
    )


def episodes_of(stays: DataFrame, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Episodes per CPR from distinct stays, with internal instants.

    Stays with a null CPR or bound, or ending before they start, are left out;
    stays less than ``index_gap_hours`` apart merge.
    """
    valid = stays.filter(F.col("CPR").isNotNull() & F.col("ADM_IN").isNotNull()
                         & F.col("ADM_OUT").isNotNull() & (F.col("ADM_OUT") >= F.col("ADM_IN")))
    inst = valid.select(
        "CPR",
        local_to_instant(F.col("ADM_IN"), cfg.local_tz).alias("IN_I"),
        local_to_instant(F.col("ADM_OUT"), cfg.local_tz).alias("OUT_I"),
    )
    return merge_episodes(inst, ["CPR"], "IN_I", "OUT_I", cfg.index_gap_hours, "previous",
                          out_start="EP_IN", out_end="EP_OUT", count_name="stays",
                          bucket_days=cfg.episode_bucket_days)


def admission_episodes(spark: SparkSession, data_dir: str,
                       cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every patient's ward stays merged into hospital episodes (5-hour rule)."""
    s = open_study(spark, data_dir, cfg)
    eps = episodes_of(s.reg.stays, cfg)
    return eps.select("CPR", "episode", as_timestamp(F.col("EP_IN")).alias("EP_IN"),
                      as_timestamp(F.col("EP_OUT")).alias("EP_OUT"), "stays")


__all__ = [
    "admission_episodes", "episodes_of",
    "tavi_index_patients", "tavi_index_episodes", "tavi_index_episodes_local_dates",
    "tavi_index_episodes_running_max", "index_patients_without_stay", "index_patient_age",
    "readmission_within_30_days", "index_length_of_stay", "index_episode_transfers",
]
