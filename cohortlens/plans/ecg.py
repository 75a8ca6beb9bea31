"""ECG extract: text flags, paced rhythms, completeness, widening and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.numeric import is_integer_text, is_number_text, text_to_double
from cohortlens.functions.text import any_flag, mentions_block_any_case
from cohortlens.operators.joins import anti_join, join_null_safe, semi_join
from cohortlens.plans._base import open_study
from cohortlens.plans.devices import numbered
from cohortlens.plans.study import Study
from cohortlens.sources.storage import checkpoint_root


def ecg_conduction_text_flags(spark: SparkSession, data_dir: str,
                              cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bundle-branch and fascicular block flags per ECG from interpretation lines."""
    return open_study(spark, data_dir, cfg).text_flags


def paced_ecg_detection(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Interpretation lines naming a paced rhythm, nodal pacemaker texts excluded."""
    return open_study(spark, data_dir, cfg).paced


def ecg_component_completeness(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listed components per ECG and whether the ECG has enough to be usable."""
    return open_study(spark, data_dir, cfg).completeness.select(
        "ECG_ID", "components", "usable", "rows")


def ecg_wide_measurements(spark: SparkSession, data_dir: str,
                          cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every ECG as one row with a text column per listed component code."""
    s = open_study(spark, data_dir, cfg)
    return s.wide(s.reg.ecg)


def ecg_component_dictionary(spark: SparkSession, data_dir: str,
                             cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct (code, name, unit) triples of ECG components, numbered in order."""
    s = open_study(spark, data_dir, cfg)
    triples = s.reg.ecg.select("ECG_NPU", "COMP_NAME", "COMP_UNIT").distinct()
    return numbered(triples, ["ECG_NPU", "COMP_NAME", "COMP_UNIT"])


def unmatched_conduction_texts(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Interpretation lines that mention a block in any case but set no flag."""
    s = open_study(spark, data_dir, cfg)
    text = F.col("ECG_TEXT")
    lines = s.interpretation_rows.filter(
        text.isNotNull() & mentions_block_any_case(text, cfg) & ~any_flag(text, cfg))
    return lines.groupBy("ECG_TEXT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ECG_ID").alias("ecgs"),
    )


def heart_rate_unit_profile(spark: SparkSession, data_dir: str,
                            cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Heart-rate rows per recorded unit, with the range of the numeric values."""
    s = open_study(spark, data_dir, cfg)
    hr = s.reg.ecg.filter(F.col("ECG_NPU") == cfg.npu_heart_rate)
    num = F.when(is_number_text(F.col("ECG_TEXT")), F.trim(F.col("ECG_TEXT")).try_cast("double"))
    return hr.groupBy("COMP_UNIT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ECG_ID").alias("ecgs"),
        F.count_if(is_number_text(F.col("ECG_TEXT"))).alias("numeric"),
        F.min(num).alias("min_value"),
        F.max(num).alias("max_value"),
    )


def ecg_monthly_volume(spark: SparkSession, data_dir: str,
                       cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """ECGs, patients and interpreted ECGs per calendar month of recording."""
    s = open_study(spark, data_dir, cfg)
    e = s.reg.ecg.filter(F.col("ECG_ID").isNotNull() & F.col("ECG_YMDHMS").isNotNull())
    interpreted = (F.col("ECG_NPU") == cfg.npu_interpretation) & F.col("ECG_TEXT").isNotNull()
    per_ecg = e.groupBy(
        F.trunc(F.to_date("ECG_YMDHMS"), "month").alias("month"), "ECG_ID", "CPR"
    ).agg(F.max(interpreted.cast("int")).alias("interp"))
    return per_ecg.groupBy("month").agg(
        F.count_distinct("ECG_ID").alias("ecgs"),
        F.count_distinct("CPR").alias("patients"),
        F.count_distinct(F.when(F.col("interp") == 1, F.col("ECG_ID"))).alias("interpreted"),
    )


def top_ecg_patients(spark: SparkSession, data_dir: str,
                     cfg: StudyConfig = DEFAULT_CONFIG, k: int = 20) -> DataFrame:
    """The ``k`` patients with the most distinct ECGs and their share of all rows.

    A top-k report: each partition keeps its own best ``k`` before the merge,
    so only ``k`` rows per partition move.
    """
    from pyspark.sql import Window

    s = open_study(spark, data_dir, cfg)
    e = s.reg.ecg
    per = e.groupBy("CPR").agg(
        F.count_distinct("ECG_ID").alias("ecgs"), F.count(F.lit(1)).alias("rows"))
    total = e.select(F.count(F.lit(1))).scalar()
    order = [F.col("ecgs").desc(), F.col("rows").desc(), F.col("CPR").asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "CPR", "ecgs", "rows",
                         (F.col("rows") / total).alias("share"))


def ecg_measure_quantiles(spark: SparkSession, data_dir: str,
                          cfg: StudyConfig = DEFAULT_CONFIG,
                          relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles of heart rate, PR and QRS over all integer values."""
    s = open_study(spark, data_dir, cfg)
    codes = (cfg.npu_heart_rate, cfg.npu_pr, cfg.npu_qrs)
    e = s.reg.ecg.filter(F.col("ECG_NPU").isin(*codes) & is_integer_text(F.col("ECG_TEXT")))
    v = F.col("ECG_TEXT").try_cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], int(round(1 / relative_error)))
    return e.groupBy("ECG_NPU").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "ECG_NPU", "n",
        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"))


def ecgs_around_index(s: Study) -> DataFrame:
    """Index patients with their last usable ECG before and first one after the index date."""
    idx = s.index_patients
    usable = semi_join(s.ecg_times().filter(F.col("components") >= F.lit(s.cfg.min_components)), idx.select("PID"), ["PID"])
    checkpoint_root(idx.sparkSession)
    # Read three times below, and small next to the extract.
    ecgs = anti_join(usable, s.paced, ["ECG_ID"]).select("PID", "ECG_ID", "ECG_YMDHMS").checkpoint()
    pairs = join_null_safe(idx, ecgs, ["PID"])
    d = F.to_date("ECG_YMDHMS")
    pre = pairs.filter(d < F.col("TAVI_YMD"))
    post = pairs.filter(d > F.col("TAVI_YMD"))
    # Latest before: greatest time, then smallest id; two aggregations keep
    # the mixed order without a window over a patient's whole ECG history.
    pre_t = pre.groupBy("CPR").agg(F.max("ECG_YMDHMS").alias("__t"))
    pre_id = join_null_safe(pre, pre_t, ["CPR"]).filter(F.col("ECG_YMDHMS") == F.col("__t")) \
        .groupBy("CPR").agg(F.min("ECG_ID").alias("pre_ECG_ID"))
    post_id = post.groupBy("CPR").agg(
        F.min(F.struct("ECG_YMDHMS", "ECG_ID"))["ECG_ID"].alias("post_ECG_ID"))
    return join_null_safe(join_null_safe(idx, pre_id, ["CPR"], "left"), post_id, ["CPR"], "left")


def conduction_change_after_index(spark: SparkSession, data_dir: str,
                                  cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """PR and QRS on the ECGs around the index date and their change, to see new conduction delay.

    A value that is not a number, or is absent, is null, and so is its change.
    """
    s = open_study(spark, data_dir, cfg)
    out = ecgs_around_index(s).checkpoint()
    chosen = out.select("PID", F.explode(F.array("pre_ECG_ID", "post_ECG_ID")).alias("ECG_ID")) \
        .filter("ECG_ID is not null")
    measured = {"PR": cfg.npu_pr, "QRS": cfg.npu_qrs}
    values = s.rows_of_ecgs(chosen).filter(F.col("ECG_NPU").isin(*measured.values())).groupBy("PID", "ECG_ID").agg(*[
        text_to_double(F.max(F.when(F.col("ECG_NPU") == code, F.col("ECG_TEXT")))).alias(name)
        for name, code in measured.items()])
    for when in ("pre", "post"):
        v = values.select(F.col("PID").alias("__pid"), F.col("ECG_ID").alias("__id"),
                          *[F.col(name).alias(f"{name}_{when}") for name in measured])
        out = out.join(v, (out[f"{when}_ECG_ID"] == v["__id"]) & out["PID"].eqNullSafe(v["__pid"]), "left") \
            .drop("__pid", "__id")
    columns = [c for name in measured for c in (
        F.col(f"{name}_pre"), F.col(f"{name}_post"),
        (F.col(f"{name}_post") - F.col(f"{name}_pre")).alias(f"{name}_change"))]
    return out.select("PID", "CPR", "TAVI_YMD", "pre_ECG_ID", "post_ECG_ID", *columns)


def conduction_flag_transitions(spark: SparkSession, data_dir: str,
                                cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Block flags on the last usable ECG before and the first after the index date."""
    s = open_study(spark, data_dir, cfg)
    out = ecgs_around_index(s)
    # Flags are keyed by (PID, ECG_ID); the chosen ECGs belong to the row's PID.
    flags = s.text_flags.select("PID", "ECG_ID", "LBBB", "RBBB")

    def flag_cols(suffix: str) -> DataFrame:
        return flags.select(F.col("PID").alias(f"__pid{suffix}"), F.col("ECG_ID").alias(f"__id{suffix}"),
                            F.col("LBBB").alias(f"__l{suffix}"), F.col("RBBB").alias(f"__r{suffix}"))

    fpre, fpost = flag_cols("pre"), flag_cols("post")
    out = out.join(fpre, (out["pre_ECG_ID"] == fpre["__idpre"])
                   & out["PID"].eqNullSafe(fpre["__pidpre"]), "left")
    out = out.join(fpost, (out["post_ECG_ID"] == fpost["__idpost"])
                   & out["PID"].eqNullSafe(fpost["__pidpost"]), "left")

    def flag(value: str, id_col: str):
        return F.coalesce(F.col(value), F.when(F.col(id_col).isNotNull(), F.lit(0))).cast("int")

    return out.select(
        "PID", "CPR", "pre_ECG_ID", "post_ECG_ID",
        flag("__lpre", "pre_ECG_ID").alias("LBBB_pre"),
        flag("__lpost", "post_ECG_ID").alias("LBBB_post"),
        flag("__rpre", "pre_ECG_ID").alias("RBBB_pre"),
        flag("__rpost", "post_ECG_ID").alias("RBBB_post"),
    )


__all__ = [
    "ecg_conduction_text_flags", "paced_ecg_detection", "ecg_component_completeness",
    "ecg_wide_measurements", "ecg_component_dictionary", "unmatched_conduction_texts",
    "heart_rate_unit_profile", "ecg_monthly_volume", "top_ecg_patients",
    "ecg_measure_quantiles", "conduction_flag_transitions", "conduction_change_after_index",
]
