"""From raw documents to a training mix, one operator after the other.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last adds how much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, jaccard_join, language_id, mixing, secret_scan
from cohortlens.sources.storage import job_folder

LEAST_SURE = 0.5
NEAR_DUPLICATE = jaccard_join.Similarity(words=5, over=80, under=100)


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Leaves out the documents that ``found`` names by ``doc_id`` and ``text_hash``."""
    found = found.select("doc_id", "text_hash").distinct()
    return docs.alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
                                & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("f.text_hash")), "left_anti")


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents whose language is recognised; those without a letter go.

    Repeated rows stay, and an empty table stays empty.
    """
    model, found = language_id.fit(docs), _unused(docs, "language")
    return docs.withColumn(found, language_id.predict(F.col("text"), model)) \
        .filter((F.col(f"{found}.lang") != language_id.UNKNOWN) & (F.col(f"{found}.score") >= LEAST_SURE)).drop(found)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group that similarity links.

    Rows that share this id stay together.
    """
    found = jaccard_join.similar_documents(docs, NEAR_DUPLICATE)
    return _without(docs, found.filter((F.col("n_links") > 0) & ~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold benchmark items."""
    return _without(docs, decontamination.leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces the secrets in all texts; repeated rows stay."""
    net, found = secret_scan.learn(*secret_scan.labelled_findings(docs, 1500)), _unused(docs, "found")
    clean = F.coalesce(f"{found}.clean", "text")
    return docs.withColumn(found, secret_scan.scan(F.col("text"), net)) \
        .withColumns({"text": clean, "n_chars": F.length(clean).cast("long")}).drop(found)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix with ``taken``, the words it takes, and their ``first_slot``.

    Rows that share an id are counted together.  Columns that have these names already are replaced.
    """
    docs = docs.drop("taken", "first_slot")
    key = _unused(docs, "id")
    taken = mixing.mix(docs)[1].groupBy(F.col("doc_id").alias(key)).agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"), F.min("slot").alias("first_slot"))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key))).drop(key)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = job_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
