"""Incremental versions of study steps on Structured Streaming.

Each job reads an extract as a stream of files (oldest first), applies the
same column rules as the batch step, and maintains an output table that a
restart (from the same checkpoint) neither loses rows from nor double counts.
Late rows are never dropped: no job uses a watermark, because every final
result must cover every row.

``run_*`` functions start the stream and return the ``StreamingQuery``; the
query functions of ``(spark, data_dir)`` run the stream to completion with an
``availableNow`` trigger and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlens.config import DEFAULT_CONFIG, StudyConfig
from cohortlens.functions.codes import label_by_prefix, starts_with_any
from cohortlens.functions.text import any_flag, conduction_flags, is_paced_text
from cohortlens.functions.time import as_timestamp
from cohortlens.plans.index import episodes_of
from cohortlens.operators.joins import anti_join, semi_join
from cohortlens.sources.schemas import ADMISSIONS, EXTRACTS, schema_of
from cohortlens.sources.storage import HadoopFS, lasting_folder
from cohortlens.streaming.tables import AppendTable

PACED_SCHEMA = schema_of(
    "PID string, ECG_ID string, ECG_YMDHMS timestamp_ntz, PM int")
FLAGS_SCHEMA = schema_of(
    "PID string, ECG_ID string, LBBB int, RBBB int, LAFB int, LPFB int")
EPISODES_SCHEMA = schema_of(
    "CPR string, episode int, EP_IN timestamp_ntz, EP_OUT timestamp_ntz, stays bigint")
EPISODE_VERSIONS = StructType([*EPISODES_SCHEMA.fields, *schema_of("epoch bigint").fields])
EXPOSURE_SCHEMA = schema_of(
    "CPR string, class string, orders bigint, first_order timestamp_ntz, "
    "last_order timestamp_ntz")

#: A micro-batch takes about this much of an extract's files.
BATCH_BYTES = 1 << 30


def stream_extract(spark: SparkSession, name: str, path: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """An extract read as a stream of Parquet files under its declared schema.

    ``path`` is a folder that receives extract files, or a single file (then
    its folder is watched for that file name only).  Files are taken oldest
    first, ``files_per_batch`` per micro-batch, or by default as many as make up
    ``BATCH_BYTES``: each batch has a fixed cost, so many small files share one.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(EXTRACTS[name]).option(*limit)
    fs = HadoopFS(spark)
    if fs.is_file(path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
    return reader.parquet(path)


def _run_folder(spark: SparkSession, job: str, source: str, cfg: StudyConfig = DEFAULT_CONFIG) -> str:
    """The folder of ``job`` over ``source``, the same in every session, so that a stopped run resumes.

    A single file that is replaced starts a new run; a folder may receive more files.
    """
    fs = HadoopFS(spark)
    return lasting_folder(spark, job, source, fs.mtime(source) if fs.is_file(source) else "", cfg)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ------------------------------------------------------------ paced ECG lines
def run_paced_detection(spark: SparkSession, source: str, out: str, checkpoint: str,
                        cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append paced interpretation lines to a Parquet table (exactly-once file sink)."""
    e = stream_extract(spark, "ecg", source, files_per_batch)
    paced = e.filter((F.col("ECG_NPU") == cfg.npu_interpretation)
                     & is_paced_text(F.col("ECG_TEXT"), cfg)) \
        .select("PID", "ECG_ID", "ECG_YMDHMS", F.lit(1).alias("PM"))
    writer = paced.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def ecg_stream_paced_detection(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paced-rhythm lines detected as ECG rows stream in; the final output table."""
    root = _run_folder(spark, "ecg_stream_paced_detection", f"{data_dir}/ecg.parquet", cfg)
    q = run_paced_detection(spark, f"{data_dir}/ecg.parquet", f"{root}/out",
                            f"{root}/checkpoint", cfg)
    q.awaitTermination()
    return spark.read.schema(PACED_SCHEMA).parquet(f"{root}/out")


# ------------------------------------------------------- ECG conduction flags
def run_conduction_flags(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append each batch's flags per ECG; ``conduction_flags_table`` combines them.

    Lines of one ECG may arrive in different batches.  One delta per epoch makes
    replays harmless, and no batch reads or rewrites what earlier ones wrote.
    """
    table = AppendTable(spark, table_root, FLAGS_SCHEMA)
    e = stream_extract(spark, "ecg", source, files_per_batch)
    text = F.col("ECG_TEXT")
    lines = e.filter((F.col("ECG_NPU") == cfg.npu_interpretation) & text.isNotNull()
                     & any_flag(text, cfg)) \
        .select("PID", "ECG_ID", *[v.alias(k) for k, v in conduction_flags(text, cfg).items()])

    def append(batch: DataFrame, epoch: int) -> None:
        table.apply(epoch, lambda _: _combined_flags(batch))

    return _start(lines.writeStream.foreachBatch(append), checkpoint, available_now)


def _combined_flags(parts: DataFrame) -> DataFrame:
    flags = [f for f in FLAGS_SCHEMA.fieldNames() if f not in ("PID", "ECG_ID")]
    return parts.groupBy("PID", "ECG_ID").agg(*[F.max(k).alias(k) for k in flags])


def conduction_flags_table(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per ECG with any flag, over all batches so far."""
    return _combined_flags(AppendTable(spark, table_root, FLAGS_SCHEMA).read())


def ecg_stream_conduction_flags(spark: SparkSession, data_dir: str,
                                cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-ECG conduction flags maintained from streamed ECG rows; the final table."""
    root = _run_folder(spark, "ecg_stream_conduction_flags", f"{data_dir}/ecg.parquet", cfg)
    q = run_conduction_flags(spark, f"{data_dir}/ecg.parquet", f"{root}/table",
                             f"{root}/checkpoint", cfg)
    q.awaitTermination()
    return conduction_flags_table(spark, f"{root}/table")


# ------------------------------------------------------- admissions: canonical
def _merge_new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` not stored yet, each once (null equal to null)."""
    return anti_join(batch.distinct(), stored, list(ADMISSIONS.fieldNames()))


def run_admissions_merge(spark: SparkSession, source: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append arriving admission rows that have not been seen to a Parquet table.

    Spark's state store remembers the rows, so a batch looks up its own rows only, and
    an extract that is sent again adds nothing.
    """
    a = stream_extract(spark, "admissions", source, files_per_batch).dropDuplicates()
    return _start(a.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now)


def admissions_incremental_merge(spark: SparkSession, data_dir: str,
                                 cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The canonical admissions table after merging the streamed extract."""
    root = _run_folder(spark, "admissions_incremental_merge", f"{data_dir}/admissions.parquet", cfg)
    run_admissions_merge(spark, f"{data_dir}/admissions.parquet", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(ADMISSIONS).parquet(f"{root}/table")


# ------------------------------------------------------- admissions: episodes
def run_admission_episodes(spark: SparkSession, source: str, root: str, checkpoint: str,
                           cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Keep episodes current: recompute the episodes of every CPR a batch touches.

    Distinct stays accumulate in one append table, and the recomputed episodes in
    another, with their epoch.  ``episodes_table`` takes each patient's newest, so
    episodes superseded by a late stay disappear.
    """
    stays_table = AppendTable(spark, f"{root}/stays", ADMISSIONS)
    episodes = AppendTable(spark, f"{root}/episodes", EPISODE_VERSIONS)
    a = stream_extract(spark, "admissions", source, files_per_batch)

    def update(batch: DataFrame, epoch: int) -> None:
        if not episodes.is_committed(epoch):
            stays_table.apply(epoch, lambda stored: _merge_new_rows(batch, stored))
            all_stays = stays_table.read(before=epoch + 1)
            touched = batch.filter(F.col("CPR").isNotNull()).select("CPR").distinct()
            fresh = episodes_of(semi_join(all_stays, touched, ["CPR"]), cfg)
            episodes.apply(epoch, lambda _: fresh.withColumn("epoch", F.lit(epoch).cast("long")))

    return _start(a.writeStream.foreachBatch(update), checkpoint, available_now)


def episodes_table(spark: SparkSession, root: str) -> DataFrame:
    """The current episodes of every patient."""
    rows = AppendTable(spark, f"{root}/episodes", EPISODE_VERSIONS).read()
    newest = rows.groupBy("CPR").agg(F.max("epoch").alias("epoch"))
    return rows.join(newest, ["CPR", "epoch"], "left_semi").select(*EPISODES_SCHEMA.fieldNames())


def admissions_stream_episodes(spark: SparkSession, data_dir: str,
                               cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hospital episodes kept current from streamed ward stays; the final table."""
    root = _run_folder(spark, "admissions_stream_episodes", f"{data_dir}/admissions.parquet", cfg)
    q = run_admission_episodes(spark, f"{data_dir}/admissions.parquet", f"{root}/state",
                               f"{root}/checkpoint", cfg)
    q.awaitTermination()
    eps = episodes_table(spark, f"{root}/state")
    return eps.select("CPR", "episode", as_timestamp(F.col("EP_IN")).alias("EP_IN"),
                      as_timestamp(F.col("EP_OUT")).alias("EP_OUT"), "stays")


# ------------------------------------------------- medication exposure counts
def run_exposure_counts(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                        cfg: StudyConfig = DEFAULT_CONFIG, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Append each batch's order counts per (CPR, class); ``exposure_counts_table`` adds them up."""
    table = AppendTable(spark, table_root, EXPOSURE_SCHEMA)
    m = stream_extract(spark, "medication", source, files_per_batch)
    prefixes = [p for _, p in cfg.exposure_classes]
    orders = m.filter(starts_with_any(F.col("ATC_CODE"), prefixes)).select(
        "CPR", label_by_prefix(F.col("ATC_CODE"), cfg.exposure_classes).alias("class"),
        F.lit(1).alias("orders"), F.col("ORD_DATE").alias("first_order"), F.col("ORD_DATE").alias("last_order"))

    def append(batch: DataFrame, epoch: int) -> None:
        table.apply(epoch, lambda _: _added_counts(batch))

    return _start(orders.writeStream.foreachBatch(append), checkpoint, available_now)


def _added_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("CPR", "class").agg(
        F.sum("orders").alias("orders"), F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"))


def exposure_counts_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Orders per (CPR, class) over all batches so far."""
    return _added_counts(AppendTable(spark, table_root, EXPOSURE_SCHEMA).read())


def medication_stream_exposure_counts(spark: SparkSession, data_dir: str,
                                      cfg: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-patient class order counts maintained from streamed orders; the final table."""
    root = _run_folder(spark, "medication_stream_exposure_counts", f"{data_dir}/medication.parquet", cfg)
    q = run_exposure_counts(spark, f"{data_dir}/medication.parquet", f"{root}/table",
                            f"{root}/checkpoint", cfg)
    q.awaitTermination()
    return exposure_counts_table(spark, f"{root}/table")
