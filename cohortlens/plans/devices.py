"""Device procedures: code bundles, stay matching and device episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.numeric import count_distinct_with_null
from cohortlens.functions.time import as_timestamp
from cohortlens.operators.joins import anti_join
from cohortlens.plans._base import open_study


def device_day_code_lists(spark: SparkSession, data_dir: str,
                          cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Kept device codes of each patient-day as a sorted list (repeats kept)."""
    b = open_study(spark, data_dir, cfg).device_bundles
    return b.select("PID", "CPR", "DEV_DATE", "PROCS",
                    F.size("PROCS").cast("int").alias("n_codes"))


def device_stay_matches(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every (device day, stay) pair whose stay dates contain the device date.

    A stay that ends before it starts matches nothing.
    """
    p = open_study(spark, data_dir, cfg).valid_device_pairs
    return p.select("PID", "CPR", "DEV_DATE",
                    as_timestamp(F.col("IN_I")).alias("ADM_IN"),
                    as_timestamp(F.col("OUT_I")).alias("ADM_OUT"),
                    F.col("n").cast("long").alias("n"))


def device_outcome_episodes(spark: SparkSession, data_dir: str,
                            cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each patient's kept device procedure with the hospital episode around it."""
    s = open_study(spark, data_dir, cfg)
    return s.device_episodes_output()


def device_outcome_first_implant(spark: SparkSession, data_dir: str,
                                 cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per patient the earliest device date inside a stay, with that date's episodes."""
    s = open_study(spark, data_dir, cfg)
    return s.device_episodes_output(s.device_first_implant)


def device_patients_without_stay(spark: SparkSession, data_dir: str,
                                 cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Device patients none of whose kept device days falls in a stay."""
    s = open_study(spark, data_dir, cfg)
    missing = anti_join(s.device_bundles, s.valid_device_pairs.select("CPR"), ["CPR"])
    return missing.groupBy("CPR").agg(
        F.min("PID").alias("PID"),
        count_distinct_with_null(F.col("DEV_DATE")).alias("device_days"),
        F.min("DEV_DATE").alias("first_day"),
    )


def device_code_dictionary(spark: SparkSession, data_dir: str,
                           cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct device codes with their labels, numbered in code order."""
    s = open_study(spark, data_dir, cfg)
    pairs = s.reg.devices.select("SKS", "DESCRIPTION").distinct()
    return numbered(pairs, ["SKS", "DESCRIPTION"])


def numbered(df: DataFrame, order_cols) -> DataFrame:
    """Attach ``ord``, the 1-based position in ascending order with nulls last.

    Meant for code dictionaries, whose size is bounded by the code vocabulary
    (tens to thousands of rows) rather than by the data; the global window
    runs in one task.
    """
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return df.withColumn("ord", F.row_number().over(w).cast("int"))
