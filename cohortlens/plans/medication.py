"""Drug orders: study families, look-back before the index date, exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.rows import row_digest
from cohortlens.functions.time import as_timestamp, calendar_years, instant_date, wall_date, written_date
from cohortlens.operators.episodes import merge_day_spans
from cohortlens.plans._base import open_study


def cardiovascular_medication_orders(spark: SparkSession, data_dir: str,
                                     cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders in the study's cardiovascular and diabetes families, minus exclusions."""
    return open_study(spark, data_dir, cfg).cv_orders


def medication_lookback_orders(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Study-family orders of each index patient in the year before the index date."""
    s = open_study(spark, data_dir, cfg)
    anchors = s.index_patients.select("PID", "CPR", "TAVI_YMD")
    orders = s.cv_orders.select("PID", s.order_instant().alias("ORD_I"), "ATC_CODE")
    hits = s.lookback(anchors, orders)
    return hits.select(
        "PID", "CPR", "TAVI_YMD",
        as_timestamp(F.col("ORD_I")).alias("ORD_DATE"),
        "ATC_CODE",
        calendar_years(instant_date(F.col("ORD_I"), cfg.date_tz), F.col("TAVI_YMD"))
        .alias("years_before"),
    )


def prior_medication_exposure(spark: SparkSession, data_dir: str,
                              cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort patients exposed to beta blockers, digoxin or amiodarone in the prior year.

    Class columns come in falling order of exposed patients; the order is
    decided from one count per class.
    """
    s = open_study(spark, data_dir, cfg)
    return s.exposure(s.exposure_levels())


def exposure_by_group_and_year(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prior exposure of the cohort rows by pacing group and index year, to see changes in treatment."""
    rows = open_study(spark, data_dir, cfg).baseline_rows
    classes = {"bb": "BB", "dig": "Digoxin", "am": "Amiodarone"}
    sums = rows.groupBy("GROUP", "year").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(label).alias(name) for name, label in classes.items()])
    return sums.select("GROUP", "year", "n", *[
        c for name in classes for c in (F.col(name), (F.col(name) / F.col("n")).alias(f"frac_{name}"))])


def medication_class_counts_by_year(spark: SparkSession, data_dir: str,
                                    cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders and patients per ATC therapeutic subgroup and calendar year."""
    m = open_study(spark, data_dir, cfg).reg.medication
    return m.groupBy(
        F.substring("ATC_CODE", 1, 4).alias("atc3"),
        F.year("ORD_DATE").alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("CPR").alias("patients"),
    )


def medication_treatment_periods(spark: SparkSession, data_dir: str,
                                 cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Continuous treatment of each patient with each drug class, to see who was on a drug at any date.

    An order runs from the day of its start (else of the order) to the day of its stop;
    without a stop, or with one before the start, it covers its first day only.  Orders
    up to ``cfg.treatment_gap_days`` apart are one period.
    """
    m = open_study(spark, data_dir, cfg).reg.medication
    first = F.coalesce(written_date(F.col("START")), wall_date(F.col("ORD_DATE")))
    orders = m.filter("CPR is not null and ATC_CODE is not null") \
        .select("CPR", "ATC_CODE", first.alias("first_day"), written_date(F.col("STOP")).alias("stop"),
                row_digest(m).alias("row")) \
        .filter("first_day is not null").distinct()
    spans = orders.select("CPR", "ATC_CODE", "first_day", F.greatest("first_day", "stop").alias("last_day"))
    return merge_day_spans(spans, ["CPR", "ATC_CODE"], "first_day", "last_day", cfg.treatment_gap_days,
                           count_name="orders")


__all__ = [
    "medication_treatment_periods",
    "cardiovascular_medication_orders", "medication_lookback_orders",
    "prior_medication_exposure", "medication_class_counts_by_year", "exposure_by_group_and_year",
]
