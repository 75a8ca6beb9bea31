"""Importing extracts that come as CSV files, without losing values in silence.

The files name their columns in their own way, so the order of the columns
decides.  Only ``NA`` stands for null.  A row in which a value does not fit the
type of its column, or which has too few or too many values, is unreadable.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.functions.numeric import count_distinct_with_null
from cohortlens.sources.schemas import EXTRACTS, SOURCE_ORDER
from cohortlens.sources.storage import write_atomically

#: Four extracts are written in Latin-1, the ECG file in UTF-8.
CSV_ENCODINGS = {name: "UTF-8" if name == "ecg" else "ISO-8859-1" for name in SOURCE_ORDER}

#: How each type may be written; text may hold anything.
WRITTEN_AS = {
    "int": r"[+-]?\d+",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?",
}
UNREADABLE = "unreadable"
_RECORD, _FIELD = "__record", "__field_"


def _value(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(rf"^({WRITTEN_AS[type_name]})\z"), text.try_cast(type_name))


def read_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The extract ``name`` with its declared columns and ``unreadable``.

    ``unreadable`` is null for a row that can be read.  For others it is the row as
    it was written, and values that do not fit are null.  ``path`` is a file with a header, or a
    folder of such files, which may be compressed.  Quoted text may hold line breaks, so each file is read by one
    task, a row at a time; a large extract should come as many files.
    """
    fields = EXTRACTS[name].fields
    text = StructType([StructField(f"{_FIELD}{i}", StringType()) for i in range(len(fields))]
                      + [StructField(_RECORD, StringType())])
    rows = spark.read.csv(
        path, schema=text, header=True, encoding=CSV_ENCODINGS[name], quote='"', escape='"', multiLine=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD)
    # The reader gives null for an empty value, which is text like any other.
    known = [F.nullif(F.coalesce(f"{_FIELD}{i}", F.lit("")), F.lit("NA")) for i in range(len(fields))]
    values = [v if f.dataType.typeName() == "string" else _value(v, f.dataType.simpleString())
              for v, f in zip(known, fields)]
    misfit = reduce(lambda a, b: a | b, (v.isNotNull() & k.isNull() for k, v in zip(values, known)), F.lit(False))
    whole = F.to_csv(F.struct(*(F.col(f"{_FIELD}{i}") for i in range(len(fields)))), {"escape": '"'})
    return rows.select(*(v.alias(f.name) for v, f in zip(values, fields)),
                       F.coalesce(_RECORD, F.when(misfit, whole)).alias(UNREADABLE))


@dataclass(frozen=True)
class Import:
    """The written tables, and per source the rows read, set aside and kept, and the patients."""

    tables: dict[str, DataFrame]
    log: DataFrame


def import_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> Import:
    """Writes the extracts ``<csv_dir>/<name>.csv`` as typed tables ``<out_dir>/<name>.parquet``.

    Unreadable rows go to ``<out_dir>/unreadable/<name>.parquet`` as they were
    written, and are counted.  Exact repeated admissions are dropped; the other
    extracts keep every row.  The log is written to ``<out_dir>/import_log.parquet``.
    ``out_dir`` must not hold these tables yet.
    """
    tables, counts = {}, []
    for name in SOURCE_ORDER:
        seen = Observation()
        rows = read_csv(spark, name, f"{csv_dir}/{name}.csv").observe(
            seen, F.count(F.lit(1)).alias("rows"), F.count(UNREADABLE).alias("unreadable"))
        kept = rows.filter(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
        path = write_atomically(kept.distinct() if name == "admissions" else kept, f"{out_dir}/{name}.parquet", compression="zstd")
        if seen.get["unreadable"]:
            write_atomically(read_csv(spark, name, f"{csv_dir}/{name}.csv").filter(F.col(UNREADABLE).isNotNull())
                             .select(UNREADABLE), f"{out_dir}/unreadable/{name}.parquet")
        tables[name] = spark.read.schema(EXTRACTS[name]).parquet(path)
        counts.append(tables[name].agg(F.count(F.lit(1)).alias("kept"), count_distinct_with_null(F.col("CPR")).alias("patients"))
                      .select(F.lit(name).alias("source"), F.lit(seen.get["rows"]).cast("long").alias("rows"),
                              F.lit(seen.get["unreadable"]).cast("long").alias("unreadable"), "kept", "patients"))
    log = write_atomically(reduce(DataFrame.unionByName, counts).coalesce(1), f"{out_dir}/import_log.parquet")
    return Import(tables, spark.read.parquet(log))


def field_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per source and column: what the column holds, from one scan of each table.

    ``chars`` counts the characters of a text column; ``least`` and ``greatest`` are
    the extremes of a date or time column.
    """
    parts = []
    for name, df in tables.items():
        fields = []
        for i, f in enumerate(df.schema.fields, 1):
            kind, col = f.dataType.typeName(), F.col(f.name)
            timed = kind in ("date", "timestamp_ntz")
            extreme = lambda agg: (agg(col) if timed else F.lit(None)).cast("timestamp_ntz")
            chars = F.coalesce(F.sum(F.length(col).cast("long")), F.lit(0)) if kind == "string" else F.lit(None)
            fields.append(F.struct(
                F.lit(name).alias("source"), F.lit(f.name).alias("field"), F.lit(i).alias("position"),
                F.count(F.lit(1)).alias("rows"), F.count(col).alias("filled"), chars.cast("long").alias("chars"),
                extreme(F.min).alias("least"), extreme(F.max).alias("greatest")))
        parts.append(df.agg(F.array(*fields).alias("fields")).select(F.inline("fields")))
    return reduce(DataFrame.unionByName, parts)
