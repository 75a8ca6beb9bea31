"""The whole study, from the five extracts to the reports, restartable.

Every step writes its table under one run folder; later steps read the
written tables instead of recomputing them, which also cuts lineage.  A step
is redone only when its output is missing or older than one of its inputs.
Outputs are versioned: a step writes a new version folder and it becomes the
current one only once the write has committed (``_SUCCESS``), so a stop at any
point never leaves a partial table in place of a complete one.

Layout under the run folder::

    <step>/v-<millis>-<id>/         Parquet (or TSV for reports and logs)
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.time import as_instant
from cohortlens.plans import audit, cohort
from cohortlens.plans.study import Study
from cohortlens.sources.registry import Registry, read_extract
from cohortlens.sources.schemas import SOURCE_ORDER
from cohortlens.sources.storage import HadoopFS, current_version, lasting_folder, rows_written, write_version
from cohortlens.sources.tsv import spread_arrays, tsv_writer_options


@dataclass
class Step:
    name: str
    inputs: list[str]
    build: Callable[[], DataFrame]
    fmt: str = "parquet"
    # Whether the step is one of the reported study outputs.
    reported: bool = True
    # Reports and dictionaries are one file; tables that grow with the patients are not.
    one_file: bool = True


class RunFolder:
    """Versioned step outputs under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark)

    def current(self, step: str) -> str | None:
        return current_version(self.spark, f"{self.root}/{step}")

    def stamp(self, path: str) -> int:
        return self.fs.mtime(f"{path}/_SUCCESS") if self.fs.exists(f"{path}/_SUCCESS") \
            else self.fs.mtime(path)

    def write(self, step: Step) -> str:
        df, folder = step.build(), f"{self.root}/{step.name}"
        if step.fmt == "tsv":
            df = df.coalesce(1) if step.one_file else df
            return write_version(df, folder, "csv", **tsv_writer_options())
        return write_version(df, folder)


def run_study(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG,
              out_dir: str | None = None) -> tuple[str, dict[str, tuple[str, str]]]:
    """Run (or resume) the study.

    Returns the run folder and, per reported output, its table path and
    format (``parquet`` or ``tsv``).
    """
    out = out_dir or lasting_folder(spark, "study_full_run", data_dir.rstrip("/"), cfg)
    run = RunFolder(spark, out)
    raw = {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in SOURCE_ORDER}
    paths: dict[str, str] = {}

    def table(step: str) -> DataFrame:
        return spark.read.parquet(paths[step])

    def canonical() -> Registry:
        return Registry(**{n: table(f"canonical_{n}") for n in SOURCE_ORDER})

    def study(**overrides: str) -> Study:
        # Steps here are written by the run itself, so the study does not
        # checkpoint them a second time.
        return Study(canonical(), cfg, {k: _with_instants(table(v)) for k, v in overrides.items()},
                     materialize=False)

    steps: list[Step] = []
    for name in SOURCE_ORDER:
        def build_canonical(name=name) -> DataFrame:
            df = read_extract(spark, name, raw[name])
            return df.distinct() if name == "admissions" else df
        steps.append(Step(f"canonical_{name}", [raw[name]], build_canonical, reported=False))
    canon = [f"canonical_{n}" for n in SOURCE_ORDER]
    steps += [
        Step("registry_extract_load", canon,
             lambda: audit.load_counts({n: table(f"canonical_{n}") for n in SOURCE_ORDER}),
             fmt="tsv"),
        Step("source_profile_log", canon, lambda: _profile(spark, canonical(), cfg),
             fmt="tsv", reported=False),
        Step("ecg_conduction_text_flags", ["canonical_ecg"], lambda: study().text_flags),
        Step("paced_ecg_detection", ["canonical_ecg"], lambda: study().paced),
        Step("tavi_index_episodes", ["canonical_population", "canonical_admissions"],
             lambda: study().index_episodes_output()),
        Step("device_code_dictionary", ["canonical_devices"],
             lambda: _dictionary(canonical().devices, "SKS", "DESCRIPTION"),
             fmt="tsv", reported=False),
        Step("ecg_component_dictionary", ["canonical_ecg"],
             lambda: _dictionary(canonical().ecg, "ECG_NPU", "COMP_NAME", "COMP_UNIT"),
             fmt="tsv", reported=False),
        Step("device_outcome_episodes", ["canonical_devices", "canonical_admissions"],
             lambda: study().device_episodes_output()),
        Step("device_episodes_tsv", ["device_outcome_episodes"],
             lambda: spread_arrays(table("device_outcome_episodes")),
             fmt="tsv", reported=False, one_file=False),
        Step("study_cohort_baseline",
             ["tavi_index_episodes", "device_outcome_episodes", "paced_ecg_detection",
              "canonical_population"],
             lambda: study(index_episodes="tavi_index_episodes",
                           device_episodes="device_outcome_episodes",
                           paced="paced_ecg_detection").cohort_output()),
        Step("cohort_log",
             ["study_cohort_baseline", "tavi_index_episodes", "device_outcome_episodes",
              "paced_ecg_detection"],
             lambda: _attrition(study(index_episodes="tavi_index_episodes",
                                      device_episodes="device_outcome_episodes",
                                      paced="paced_ecg_detection",
                                      cohort="study_cohort_baseline")),
             fmt="tsv", reported=False),
        # The next steps read these several times; written once, they save as many passes over the extracts.
        Step("ecg_candidates", ["study_cohort_baseline", "paced_ecg_detection", "canonical_ecg"],
             lambda: study(cohort="study_cohort_baseline",
                           paced="paced_ecg_detection").ecg_candidates, reported=False),
        Step("exposed_classes", ["study_cohort_baseline", "canonical_medication"],
             lambda: study(cohort="study_cohort_baseline").exposed_classes, reported=False),
        Step("index_ecg_selection", ["study_cohort_baseline", "ecg_candidates", "canonical_ecg"],
             lambda: study(cohort="study_cohort_baseline",
                           ecg_candidates="ecg_candidates").selection()),
        Step("prior_medication_exposure", ["exposed_classes"],
             lambda: _exposure(study(exposed_classes="exposed_classes"))),
        Step("ecg_findings_per_patient",
             ["study_cohort_baseline", "index_ecg_selection", "ecg_conduction_text_flags"],
             lambda: study(cohort="study_cohort_baseline", chosen_wide="index_ecg_selection",
                           text_flags="ecg_conduction_text_flags").findings, reported=False),
    ]
    report_inputs = ["ecg_findings_per_patient", "study_cohort_baseline"]

    def reporting() -> Study:
        return study(cohort="study_cohort_baseline", findings="ecg_findings_per_patient")

    steps += [
        Step("baseline_characteristics_table",
             ["study_cohort_baseline", "exposed_classes"],
             lambda: study(cohort="study_cohort_baseline",
                           exposed_classes="exposed_classes").baseline_table, fmt="tsv"),
        Step("ecg_findings_table", report_inputs, lambda: reporting().findings_table, fmt="tsv"),
        Step("abnormal_ecg_table", report_inputs, lambda: reporting().abnormal_table, fmt="tsv"),
        Step("abnormal_ecg_chi_squared", report_inputs,
             lambda: reporting().chi_squared_test, fmt="tsv"),
    ]

    for step in steps:
        input_paths = [paths.get(i, i) for i in step.inputs]
        newest_input = max((run.stamp(p) for p in input_paths), default=0)
        current = run.current(step.name)
        if current is None or run.stamp(current) < newest_input:
            current = run.write(step)
        paths[step.name] = current
    return out, {s.name: (paths[s.name], s.fmt) for s in steps if s.reported}


def _dictionary(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct values of ``cols`` together, in order."""
    return df.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def _with_instants(df: DataFrame) -> DataFrame:
    """Written tables hold zoned timestamps; the steps of a study reckon with instants."""
    return df.withColumns({f.name: as_instant(F.col(f.name)) for f in df.schema.fields if f.dataType.typeName() == "timestamp"})


def _exposure(s: Study) -> DataFrame:
    return s.exposure(s.exposure_levels())


def _profile(spark: SparkSession, reg: Registry, cfg: StudyConfig) -> DataFrame:
    """Source profile over the canonical tables (the count log of the load)."""
    return audit.profile_of(reg, cfg)


def _attrition(s: Study) -> DataFrame:
    return cohort.attrition_of(s)


def study_full_run(spark: SparkSession, data_dir: str,
                   cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run or resume the whole study and report the rows of each output.

    The run folder is fixed by the data folder and the configuration, so
    calling again after a stop resumes where the earlier call ended.
    """
    _, outputs = run_study(spark, data_dir, cfg)
    counts = []
    for name, (path, fmt) in outputs.items():
        rows = rows_written(spark, path)
        if rows is None:
            rows = (spark.read.options(**tsv_writer_options()).csv(path) if fmt == "tsv" else spark.read.parquet(path)).count()
        counts.append((name, rows))
    return spark.createDataFrame(counts, "output string, rows long")
