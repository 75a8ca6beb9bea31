"""Studies are shared between queries only while the extracts are unchanged."""

import os
import shutil

from cohortlens.config import StudyConfig
from cohortlens.plans import cohort
from cohortlens.plans._base import open_study
from cohortlens.sources.schemas import EXTRACTS


def test_same_extracts_share_a_study_and_a_changed_extract_does_not(spark, data_root, scratch_dir):
    for name in EXTRACTS:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    first = open_study(spark, scratch_dir)
    assert open_study(spark, scratch_dir + "/") is first
    assert open_study(spark, scratch_dir, StudyConfig(late_days=60)) is not first
    before = sorted(map(tuple, cohort.cohort_group_counts(spark, scratch_dir).collect()))

    stat = os.stat(f"{scratch_dir}/devices.parquet")
    os.utime(f"{scratch_dir}/devices.parquet", (stat.st_atime, stat.st_mtime + 60))
    second = open_study(spark, scratch_dir)
    assert second is not first
    after = sorted(map(tuple, cohort.cohort_group_counts(spark, scratch_dir).collect()))
    assert after == before
