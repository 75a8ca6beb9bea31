"""Grading documents by ordinal regression on rated ones.

One weight per hashed character n-gram gives a text a score; ordered thresholds
on that score divide the grades.  So all grades share the weights, and the model
gives the expected grade and the probability of each grade or better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.language_id import Settings, ngrams
from cohortlens.sources.storage import checkpoint_root

_TEXT = Settings(sizes=(1, 3, 5))
#: Rated rows that a grader learns from.
SAMPLE = 4000


def vector(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and their values, of length 1 together."""
    at, counts = ngrams(text, _TEXT)
    values = 1 + np.log(counts)
    return at, values / max(np.linalg.norm(values), 1e-9)


@dataclass(frozen=True)
class Grader:
    """``thresholds[k]`` lies between grade k and k + 1."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The probability of grade 1 or better, 2 or better, and so on."""
        return 1 / (1 + np.exp(self.thresholds - values @ self.weights[at]))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], grades: int, passes: int = 8,
        rate: float = 0.5) -> Grader:
    """Fits weights and thresholds to (buckets, values, grade) by adaptive gradient steps."""
    share = np.bincount([y for *_, y in rows], minlength=grades) + 1
    above = 1 - np.cumsum(share)[:-1] / share.sum()
    weights, squares = np.zeros(_TEXT.buckets), np.full(_TEXT.buckets, 1e-6)
    model = Grader(weights, -np.log(above / (1 - above)))
    sums = np.full(grades - 1, 1.0)
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, values, grade = rows[i]
            error = model.at_least(at, values) - (np.arange(1, grades) <= grade)
            slope = values * error.sum()
            squares[at] += slope * slope
            weights[at] -= rate * slope / np.sqrt(squares[at])
            sums += error * error
            model.thresholds[:] = np.sort(model.thresholds + rate * error / np.sqrt(sums))
    return model


def sampled(rated: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` rows of ``rated``, chosen by their ``doc_id``."""
    rank = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rated.filter(rank < sample / max(1, rated.count()))


def learn(rated: DataFrame, grades: int, sample: int = SAMPLE) -> Grader:
    """Learns from about ``sample`` rows of ``rated`` (``doc_id``, ``text``, ``grade``).

    Rows with a null text or grade are left out.  Without rows all grades are
    equally likely for every text.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vector(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
                 pa.array([f[1].astype(np.float32) for f in found], pa.list_(pa.float32())), batch.column("grade")],
                ["at", "values", "grade"])

    rated = rated.select("doc_id", "text", F.col("grade").cast("long").alias("grade")).dropna(subset=["text", "grade"])
    found = sampled(rated, sample).orderBy("doc_id").select("text", "grade") \
        .mapInArrow(vectors, "at array<int>, values array<float>, grade long").toArrow()
    return fit([(a.values.to_numpy(), v.values.to_numpy(), g.as_py()) for a, v, g in
                zip(*(found.column(c) for c in ("at", "values", "grade")))], grades)


def tails(text: Column, grader: Grader) -> Column:
    """The probabilities of grade 1 or better, 2 or better, and so on."""
    return F.arrow_udf(lambda texts: pa.array([grader.at_least(*vector(t.as_py())) for t in texts],
                                              pa.list_(pa.float64())), "array<double>")(text)


def grade_labels(labels: DataFrame) -> DataFrame:
    """Grades 0 (poor), 1 (good but toxic) and 2 (good); the worst of a document's ratings counts."""
    return labels.dropna().groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("toxic").alias("toxic")) \
        .select("doc_id", F.when(F.col("good") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is selected as likely good.

    A null or empty text has grade 0 and is not selected.
    """
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    grades = sampled(grade_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    # The sample is bounded, so it goes to the texts.
    rated = docs.join(F.broadcast(grades), "doc_id")
    some = F.coalesce(F.col("text"), F.lit("")) != ""
    at_least = F.when(some, F.col("p")).otherwise(F.array(F.lit(0.0), F.lit(0.0)))
    return docs.select("doc_id", some.alias("some"), "text", tails(F.col("text"), learn(rated, 3)).alias("p")) \
        .select("doc_id", at_least.alias("p")) \
        .select("doc_id", (F.col("p")[0] + F.col("p")[1]).alias("expected_grade"),
                F.col("p")[0].alias("at_least_1"), F.col("p")[1].alias("at_least_2"),
                (F.col("p")[1] >= 0.5).alias("selected"))
