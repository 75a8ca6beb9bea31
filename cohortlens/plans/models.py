"""Models on the study cohort, and its export for models made elsewhere."""

from __future__ import annotations

import hashlib
import secrets

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.operators.joins import join_null_safe
from cohortlens.operators.prediction import cross_fitted_risk, reading_traits
from cohortlens.operators.regression import logistic_regression
from cohortlens.plans._base import open_study
from cohortlens.plans.study import FINDINGS, Study, abnormal, index_age
from cohortlens.sources.storage import job_folder, write_atomically

#: The session setting that holds the secret of exported pseudonyms.
SECRET_SETTING = "spark.cohortlens.export.secret"
PREDICTORS = ["ABN", "AGE", "MALE", "DRUG"]


def pacing_risk_regression(spark: SparkSession, data_dir: str,
                           cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Odds of a pacemaker by abnormal ECG, adjusted for age, sex and prior medication.

    One row per term with its odds ratio and 95% interval; these are null if the
    data has no finite estimate.
    """
    s = open_study(spark, data_dir, cfg)
    exposed = s.exposed_classes.select("PID").distinct().withColumn("DRUG", F.lit(1))
    rows = join_null_safe(s.cohort_findings.filter(F.col("ECG_ID").isNotNull()), exposed, ["PID"], "left").select(
        F.col("GROUP").isin("Early", "Late").cast("int").alias("paced"), abnormal().alias("ABN"),
        index_age().alias("AGE"), s.male().alias("MALE"), F.coalesce("DRUG", F.lit(0)).alias("DRUG"))
    fit = logistic_regression(rows, "paced", PREDICTORS)
    terms = ["intercept", *PREDICTORS]
    if fit.coefficients is None:
        ratios = [(None, None, None)] * len(terms)
    else:
        wide = 1.96 * np.sqrt(np.diag(fit.covariance))
        ratios = [tuple(float(np.exp(v)) for v in (b, b - w, b + w)) for b, w in zip(fit.coefficients, wide)]
    return spark.createDataFrame([(t, *r, fit.n, fit.events) for t, r in zip(terms, ratios)],
                                 "term string, odds_ratio double, low double, high double, n long, events long")


def pseudonym(value: Column, secret: bytes) -> Column:
    """A text that names ``value`` and can be computed from it only with ``secret`` (HMAC-SHA256).

    Nulls share one pseudonym, which no text has.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.coalesce(F.concat(F.lit("id:"), value), F.lit("none")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def cohort_analysis_export(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG,
                           secret: bytes | None = None, out: str | None = None) -> DataFrame:
    """The cohort as one table of groups, covariates and outcomes without identifiers or dates.

    ``study_id`` is a pseudonym of the PID.  Its secret comes from the argument or the
    session setting ``spark.cohortlens.export.secret``; without either each export
    draws its own, so two exports cannot be linked.  The secret is part of the query
    plan: keep plans and event logs as safe as the extracts.  The table is written to
    ``out``, by default a new folder, sorted by pseudonym so that its order tells nothing.
    """
    s = open_study(spark, data_dir, cfg)
    set_secret = spark.conf.get(SECRET_SETTING, None)
    secret = secret or (set_secret.encode() if set_secret else secrets.token_bytes(32))
    classes = [label for label, _ in cfg.exposure_classes]
    days = lambda c: F.datediff(c, "TAVI_YMD")
    rows = join_null_safe(s.cohort_findings, s.exposure(), ["PID"], "left").select(
        pseudonym(F.col("PID"), secret).alias("study_id"), "GROUP", F.year("TAVI_YMD").alias("year"),
        F.floor(index_age()).cast("int").alias("AGE"), s.male().alias("MALE"),
        days("DEV_DATE").alias("days_to_device"), days("DOD").alias("days_to_death"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in classes), "heart_rate", "PR", "QRS", *FINDINGS)
    written = write_atomically(rows.orderBy(*rows.columns), out or f"{job_folder(spark, 'cohort_export')}/cohort")
    return spark.read.parquet(written)


def pacemaker_readings(s: Study) -> DataFrame:
    """All that a prediction may use, as (PID, name, text): chosen ECGs, age, sex and prior medication."""
    chosen = s.chosen_wide.select("PID", "ECG_ID").filter("PID is not null")
    components = s.rows_of_ecgs(chosen) \
        .select("PID", F.col("ECG_NPU").cast("string").alias("name"), F.col("ECG_TEXT").alias("text"))
    of_patient = lambda name, text: s.cohort.select("PID", F.lit(name).alias("name"), text.cast("string").alias("text"))
    return components.unionByName(of_patient("age", F.floor(index_age()))).unionByName(of_patient("sex", F.col("SEX"))) \
        .unionByName(s.exposed_classes.select("PID", F.lit("drug").alias("name"), F.col("class").alias("text"))).distinct()


def pacemaker_prediction(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each patient's risk of an early or late pacemaker, predicted from the ECG after the valve procedure.

    To tell who can safely leave hospital early.  The risk comes from a model fitted to
    other patients; it is null if all have the same outcome.
    """
    s = open_study(spark, data_dir, cfg)
    paced = s.cohort.filter(F.col("GROUP").isin("Early", "Late")).select("PID", F.lit(1).alias("paced")).distinct()
    patients = s.chosen_wide.select("PID").filter("PID is not null").distinct().join(paced, "PID", "left") \
        .join(reading_traits(pacemaker_readings(s), "PID"), "PID", "left") \
        .select("PID", F.coalesce("paced", F.lit(0)).alias("paced"), "traits")
    return cross_fitted_risk(patients, "PID", "paced").select("PID", "paced", "risk")
