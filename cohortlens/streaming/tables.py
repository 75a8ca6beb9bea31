"""A restart-safe table for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same
offsets and the same epoch id.  The table keeps one delta per committed epoch, so
each epoch's effect happens once, and reads as the union of all of them.  A delta
counts once its marker exists, an empty file created after the data; nothing is
overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.storage import HadoopFS


class _EpochLog:
    """Versions under ``data/<epoch>-<id>``; a version counts once its empty
    marker ``_commits/<epoch>-<id>`` exists (created after the data)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = HadoopFS(spark)

    def committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in sorted(self.fs.list_names(f"{self.root}/_commits")):
            epoch, sep, _ = name.partition("-")
            if sep and epoch.isdigit() and int(epoch) not in out:
                out[int(epoch)] = f"data/{name}"
        return out

    def is_committed(self, epoch: int) -> bool:
        return epoch in self.committed()

    def write_version(self, epoch: int, df: DataFrame) -> str:
        name = f"{epoch}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.root}/data/{name}")
        self.fs.touch(f"{self.root}/_commits/{name}")
        return f"data/{name}"


class AppendTable(_EpochLog):
    """A table that grows by one committed delta per epoch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        super().__init__(spark, root)
        self.schema = schema

    def read(self, before: int | None = None) -> DataFrame:
        commits = self.committed()
        paths = [f"{self.root}/{p}" for e, p in sorted(commits.items())
                 if before is None or e < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def apply(self, epoch: int, delta: Callable[[DataFrame], DataFrame]) -> None:
        """Commit ``delta(rows committed before epoch)`` as the epoch's delta."""
        if self.is_committed(epoch):
            return
        self.write_version(epoch, delta(self.read(before=epoch)).select(*self.schema.fieldNames()))
