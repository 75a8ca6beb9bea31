"""Cohort analytics on longitudinal hospital registry extracts, built on Spark.

The package turns five raw extracts (valve procedures with demographics, ward
stays, device procedures, ECG components and drug orders) into a study cohort
and its report tables.  Everything is expressed with DataFrame operations so
Catalyst plans each query as a whole and the work is distributed by Spark.

Subpackages:

* ``functions`` - column expressions (time zones, calendar years, text rules,
  code families, strict aggregates).
* ``operators`` - reusable DataFrame operators (null-safe joins, interval
  joins, episode merging, top-1 per key, pivots, report tables, tests).
* ``sources`` - declared schemas, extract readers, TSV sinks and atomic,
  versioned table writes.
* ``plans`` - the study steps and audits, one public function per query.
* ``streaming`` - incremental versions of selected steps on Structured
  Streaming.
"""

from cohortlens.config import StudyConfig, DEFAULT_CONFIG

__all__ = ["StudyConfig", "DEFAULT_CONFIG"]
