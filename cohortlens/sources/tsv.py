"""Tab-separated text sinks and sources for reports, dictionaries and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TSV_OPTIONS = {
    "sep": "\t", "header": "true", "nullValue": "NA", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd",
}

#: The same format with nothing rounded off: times keep their microseconds, text its carriage returns.
EXACT_OPTIONS = TSV_OPTIONS | {
    "lineSep": "\n", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def tsv_writer_options() -> dict[str, str]:
    return dict(TSV_OPTIONS)


def read_tsv(spark: SparkSession, path: str, schema: StructType, exact: bool = False) -> DataFrame:
    """Read tab-separated text with a header under a declared schema.

    Quoted text may hold line breaks, so each file is read by one task.  ``exact`` is for
    files written with ``EXACT_OPTIONS``.
    """
    return spark.read.options(**(EXACT_OPTIONS if exact else TSV_OPTIONS), multiLine=True).schema(schema).csv(path)


def spread_arrays(df: DataFrame) -> DataFrame:
    """Text files cannot hold arrays: spread each array column over ``<name>_1..k``.

    ``k`` is the longest list, one bounded number collected per column.
    """
    from cohortlens.operators.reshape import longest_list, unnest_wider

    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            df = unnest_wider(df, field.name, max(longest_list(df, field.name), 1))
    return df
