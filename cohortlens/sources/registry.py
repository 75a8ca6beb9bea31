"""Reading the raw registry extracts with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.csv_import import UNREADABLE, read_csv
from cohortlens.sources.schemas import EXTRACTS

def read_extract(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract under its declared schema; never infer types.

    ``fmt`` is ``parquet`` or ``csv``.  A CSV extract is read as ``csv_import``
    describes, and an unreadable row stops the job; ``import_csv`` sets such rows
    aside instead.
    """
    schema = EXTRACTS[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        stop = F.raise_error(F.concat(F.lit(f"unreadable row in {name}: "), F.left(UNREADABLE, F.lit(500))))
        df = read_csv(spark, name, path).filter(F.when(F.col(UNREADABLE).isNotNull(), stop.cast("boolean")).otherwise(True))
    else:
        raise ValueError(f"unknown extract format {fmt!r}")
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class Registry:
    """The five raw extracts of one data set."""

    admissions: DataFrame
    population: DataFrame
    ecg: DataFrame
    devices: DataFrame
    medication: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "Registry":
        """Read ``<data_dir>/<name>.<fmt>`` for each extract."""
        ext = "parquet" if fmt == "parquet" else "csv"
        return cls(**{
            name: read_extract(spark, name, f"{data_dir.rstrip('/')}/{name}.{ext}", fmt)
            for name in EXTRACTS
        })

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def stays(self) -> DataFrame:
        """Admissions without exact repeated rows (null equal to null)."""
        return self.admissions.distinct()


def load_registry(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Registry:
    """Read the five extracts found in ``data_dir``."""
    return Registry.load(spark, data_dir, fmt)
