"""Audits of the raw extracts: loading, profiles, repeats, rule checks, identities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.numeric import count_distinct_with_null, is_integer_text
from cohortlens.functions.rows import row_hash
from cohortlens.plans._base import open_study
from cohortlens.sources.registry import Registry, load_registry
from cohortlens.sources.schemas import SOURCE_ORDER
from cohortlens.sources.storage import job_folder, write_version


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def canonical_tables(reg: Registry) -> dict[str, DataFrame]:
    """The five extracts as the study uses them: only admissions lose repeats."""
    return {name: (reg.stays if name == "admissions" else reg.table(name))
            for name in SOURCE_ORDER}


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct CPR and (for the ECG extract) distinct ECG_ID per table."""
    parts = []
    for name in SOURCE_ORDER:
        df = tables[name]
        ecgs = (count_distinct_with_null(F.col("ECG_ID")) if name == "ecg"
                else F.lit(None).cast("long"))
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            count_distinct_with_null(F.col("CPR")).alias("patients"),
            ecgs.alias("ecgs"),
        ).select(F.lit(name).alias("source"), "rows", "patients", "ecgs"))
    return _stack(parts)


def registry_extract_load(spark: SparkSession, data_dir: str,
                          cfg: StudyConfig = DEFAULT_CONFIG,
                          out_dir: str | None = None) -> DataFrame:
    """Read the five extracts with declared schemas, write the canonical tables,
    and count rows and distinct patients of what was written.

    Tables go to ``out_dir`` (default: a new folder under the checkpoint root)
    as Parquet, each as the newest version in the folder of its name.
    """
    reg = load_registry(spark, data_dir)
    out = out_dir or job_folder(spark, "registry_extract_load")
    written = {}
    for name, df in canonical_tables(reg).items():
        written[name] = spark.read.parquet(write_version(df, f"{out}/{name}"))
    return load_counts(written)


def source_profile(spark: SparkSession, data_dir: str,
                   cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct patients per extract, ECG counts and the procedure window."""
    return profile_of(open_study(spark, data_dir, cfg).reg, cfg)


def profile_of(reg: Registry, cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Source profile of one registry."""
    tables = canonical_tables(reg)
    no_time = F.lit(None).cast("timestamp_ntz")
    no_count = F.lit(None).cast("long")
    parts = [
        tables[name].agg(count_distinct_with_null(F.col("CPR")).alias("count"))
        .select(F.lit(f"patients_{name}").alias("metric"), "count", no_time.alias("time"))
        for name in SOURCE_ORDER
    ]
    e = reg.ecg
    interp = F.col("ECG_NPU") == cfg.npu_interpretation
    with_text = interp & F.col("ECG_TEXT").isNotNull()
    ecg_counts = e.groupBy("ECG_ID").agg(F.bool_or(interp).alias("interp"), F.bool_or(with_text).alias("text")).agg(
        F.count(F.lit(1)).alias("ecgs"), F.count_if("interp").alias("ecgs_interpreted"),
        F.count_if("text").alias("ecgs_interpreted_text"))
    names = ["ecgs", "ecgs_interpreted", "ecgs_interpreted_text"]
    parts.append(ecg_counts.unpivot([], names, "metric", "count")
                 .select("metric", F.col("count").cast("long"), no_time.alias("time")))
    window = reg.population.agg(F.min("PROC_YMD").alias("lo"), F.max("PROC_YMD").alias("hi"))
    parts.append(window.unpivot([], [F.col("lo").alias("first_procedure"),
                                     F.col("hi").alias("last_procedure")], "metric", "time")
                 .select("metric", no_count.alias("count"), "time"))
    return _stack(parts)


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: all rows of ``df``, distinct rows, and distinct rows that occur more than once.

    A hash stands in for each row, so that free text is not shuffled.
    """
    counts = df.select(row_hash(df).alias("__row")).groupBy("__row.a", "__row.b").agg(F.count(F.lit(1)).alias("__k"))
    return counts.agg(F.coalesce(F.sum("__k"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                      F.count_if(F.col("__k") > 1).alias("groups"))


def duplicate_row_audit(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, distinct rows, repeated rows and repeated groups per extract."""
    reg = load_registry(spark, data_dir)
    return _stack([repeated_rows(reg.table(name)).select(
        F.lit(name).alias("table"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "groups") for name in SOURCE_ORDER])


def validation_rules(cfg: StudyConfig = DEFAULT_CONFIG) -> dict[str, dict[str, Column]]:
    """Rule name -> failure predicate, per extract."""
    measure_codes = [c for c in cfg.ecg_codes if 21094 <= c <= 21105]
    return {
        "admissions": {
            "null_pid": F.col("PID").isNull(),
            "null_cpr": F.col("CPR").isNull(),
            "null_out": F.col("ADM_OUT").isNull(),
            "reversed": F.coalesce(F.col("ADM_OUT") < F.col("ADM_IN"), F.lit(False)),
        },
        "population": {
            "null_time": F.col("PROC_YMD").isNull(),
            "null_code": F.col("AVR_SKS").isNull(),
            "unknown_sex": ~F.coalesce(
                F.col("SEX").isin(cfg.male_label, cfg.female_label), F.lit(False)),
        },
        "ecg": {
            "null_id": F.col("ECG_ID").isNull(),
            "bad_number": F.coalesce(
                F.col("ECG_NPU").isin(*measure_codes) & F.col("ECG_TEXT").isNotNull()
                & ~is_integer_text(F.col("ECG_TEXT")), F.lit(False)),
        },
        "devices": {
            "null_date": F.col("DEV_DATE").isNull(),
            "untrimmed_code": F.coalesce(F.col("SKS").rlike(r"^\s|\s\z"), F.lit(False)),
        },
        "medication": {
            "null_pid": F.col("PID").isNull(),
            "null_atc": F.col("ATC_CODE").isNull(),
        },
    }


def raw_row_validation(spark: SparkSession, data_dir: str,
                       cfg: StudyConfig = DEFAULT_CONFIG,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Failures per rule and extract; failing rows go to a quarantine table per source.

    Each quarantine table holds the failing rows unchanged plus ``rules``, the
    names of the rules they fail; it is the newest version in ``<quarantine_dir>/<source>``
    (``storage.current_version``).  The extracts themselves pass on unchanged.
    """
    reg = load_registry(spark, data_dir)
    out = quarantine_dir or job_folder(spark, "raw_row_validation")
    parts = []
    for name, rules in validation_rules(cfg).items():
        df = reg.table(name)
        failed = F.filter(
            F.array(*[F.when(pred, F.lit(rule)) for rule, pred in rules.items()]),
            lambda r: r.isNotNull())
        flagged = df.withColumn("rules", failed)
        write_version(flagged.filter(F.size("rules") > 0), f"{out}/{name}")
        counts = df.agg(*[F.count_if(pred).alias(rule) for rule, pred in rules.items()])
        parts.append(counts.unpivot([], list(rules), "rule", "failures")
                     .select(F.lit(name).alias("table"), "rule",
                             F.col("failures").cast("long").alias("failures")))
    return _stack(parts)


def _id_pairs(reg: Registry) -> DataFrame:
    """Distinct (PID, CPR, source) with both identifiers present."""
    return _stack([
        reg.table(name).filter(F.col("PID").isNotNull() & F.col("CPR").isNotNull())
        .select("PID", "CPR", F.lit(name).alias("source")).distinct()
        for name in SOURCE_ORDER
    ])


def pid_cpr_consistency(spark: SparkSession, data_dir: str,
                        cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Identifiers linked to more than one partner identifier across the extracts."""
    pairs = _id_pairs(load_registry(spark, data_dir))

    def side(kind: str, own: str, other: str) -> DataFrame:
        return pairs.groupBy(F.col(own).alias("id")).agg(
            F.count_distinct(other).alias("partners"),
            F.count_distinct("source").alias("sources"),
        ).filter(F.col("partners") >= 2).select(F.lit(kind).alias("id_kind"), "id",
                                                  "partners", "sources")

    return side("PID", "PID", "CPR").unionByName(side("CPR", "CPR", "PID"))


def demographic_conflicts(spark: SparkSession, data_dir: str,
                          cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients whose procedure rows disagree on birth date, death date or sex."""
    pop = load_registry(spark, data_dir).population
    per = pop.groupBy("PID").agg(
        count_distinct_with_null(F.col("DOB"), F.col("DOD"), F.col("SEX")).alias("combos"),
        count_distinct_with_null(F.col("DOB")).alias("dob_values"),
        count_distinct_with_null(F.col("DOD")).alias("dod_values"),
        count_distinct_with_null(F.col("SEX")).alias("sex_values"),
    )
    return per.filter(F.col("combos") >= 2)


def approx_patients_per_source(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG,
                               relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null CPR per extract."""
    reg = load_registry(spark, data_dir)
    return _stack([
        reg.table(name).agg(F.approx_count_distinct("CPR", relative_sd).cast("double")
                            .alias("patients")).select(F.lit(name).alias("source"), "patients")
        for name in SOURCE_ORDER
    ])


def patient_identity_components(spark: SparkSession, data_dir: str,
                                cfg: StudyConfig = DEFAULT_CONFIG,
                                max_rounds: int | None = None) -> DataFrame:
    """Connected identity groups of every PID and CPR seen together in a row.

    Min-label propagation with pointer jumping over the identifier graph:
    each round every node takes the least label among itself and its
    neighbours, then the label of its label.  Rounds stop when no label
    changes; each round's labels are checkpointed to the shared checkpoint
    folder so lineage stays short.  The rounds needed grow with the diameter
    of the largest group (logarithmically, thanks to the jumps); a given
    ``max_rounds`` that is reached before convergence raises rather than
    returning partial groups.
    """
    from cohortlens.sources.storage import checkpoint_root

    checkpoint_root(spark)
    reg = load_registry(spark, data_dir)
    labelled = _stack([
        reg.table(name).select(
            F.when(F.col("PID").isNotNull(), F.concat(F.lit("P:"), F.col("PID"))).alias("p"),
            F.when(F.col("CPR").isNotNull(), F.concat(F.lit("C:"), F.col("CPR"))).alias("c"))
        for name in SOURCE_ORDER
    ])
    edges = labelled.filter(F.col("p").isNotNull() & F.col("c").isNotNull()).distinct()
    both = edges.select(F.col("p").alias("a"), F.col("c").alias("b")).unionByName(
        edges.select(F.col("c").alias("a"), F.col("p").alias("b")))
    nodes = labelled.select(F.col("p").alias("node")).unionByName(
        labelled.select(F.col("c").alias("node"))).filter(F.col("node").isNotNull()).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"identity groups did not converge in {max_rounds} rounds")
        rounds += 1
        via = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy("a").agg(F.min("label").alias("nb"))
        step = labels.join(via.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nb", "label")).alias("label"))
        jumped = step.join(
            step.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("node", F.least("label", F.coalesce("ll", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component"), "size")
