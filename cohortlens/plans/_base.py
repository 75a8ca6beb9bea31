"""Shared helpers of the query functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.plans.study import Study
from cohortlens.sources.registry import EXTRACTS, load_registry
from cohortlens.sources.storage import HadoopFS

# The extract versions and study of each application, data folder and configuration.
_STUDIES: dict[tuple, tuple[tuple, Study]] = {}


def open_study(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT_CONFIG) -> Study:
    """A ``Study`` over the extracts in ``data_dir``, shared while they are unchanged.

    Queries of one session over the same extracts and configuration get the
    same ``Study``, so a step checkpointed for one query (the cohort, say) is
    read by the next instead of being rebuilt from the extracts -- the way a
    study pipeline reuses a step's output file.  The key holds the
    modification time of every extract, so replacing an extract gives a new
    study.
    """
    data_dir = data_dir.rstrip("/")
    fs = HadoopFS(spark)
    stamp = tuple(fs.mtime(f"{data_dir}/{name}.parquet") for name in EXTRACTS)
    key = (spark.sparkContext.applicationId, data_dir, cfg)
    if key not in _STUDIES or _STUDIES[key][0] != stamp:
        _STUDIES[key] = stamp, Study(load_registry(spark, data_dir), cfg)
    return _STUDIES[key][1]
