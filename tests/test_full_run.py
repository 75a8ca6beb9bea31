"""The full study run: outputs, resumption and agreement with the queries."""

from cohortlens.plans import cohort, devices, ecg, full_run, index, tables
from cohortlens.sources.storage import rows_written


def test_full_run_resumes_without_rewriting(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/run"
    _, first = full_run.run_study(spark, data, out_dir=out)
    _, second = full_run.run_study(spark, data, out_dir=out)
    assert first == second
    assert set(first) == {
        "registry_extract_load", "ecg_conduction_text_flags", "paced_ecg_detection",
        "tavi_index_episodes", "device_outcome_episodes", "study_cohort_baseline",
        "index_ecg_selection", "prior_medication_exposure", "baseline_characteristics_table",
        "ecg_findings_table", "abnormal_ecg_table", "abnormal_ecg_chi_squared"}
    # What several steps read is written once, not found anew from the extracts by each.
    assert all(full_run.RunFolder(spark, out).current(step) for step in ("ecg_candidates", "exposed_classes"))
    path, fmt = first["abnormal_ecg_table"]
    assert fmt == "tsv"
    text = spark.read.text(path).collect()
    assert text[0]["value"].split("\t") == ["name", "Early", "Late", "None", "All"]
    assert [r["value"].split("\t")[0] for r in text[1:]] == ["abn", "n", "abn_frac", "norm", "norm_frac"]
    direct = {r["name"] for r in tables.abnormal_ecg_table(spark, data).collect()}
    assert direct == {"abn", "n", "abn_frac", "norm", "norm_frac"}
    written = full_run.RunFolder(spark, out).current("ecg_component_dictionary")
    header, *codes = [r["value"] for r in spark.read.text(written).collect()]
    assert header.split("\t") == ["ECG_NPU", "COMP_NAME", "COMP_UNIT"]
    assert len(codes) == ecg.ecg_component_dictionary(spark, data).count()


def test_outputs_have_the_types_of_the_queries_and_counted_rows(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    _, outputs = full_run.run_study(spark, data, out_dir=f"{scratch_dir}/run")
    for name, query in {"tavi_index_episodes": index.tavi_index_episodes, "study_cohort_baseline": cohort.study_cohort_baseline,
                        "device_outcome_episodes": devices.device_outcome_episodes}.items():
        written, direct = spark.read.parquet(outputs[name][0]), query(spark, data)
        assert written.dtypes == direct.dtypes and written.exceptAll(direct).count() == 0
        assert rows_written(spark, outputs[name][0]) == direct.count()
