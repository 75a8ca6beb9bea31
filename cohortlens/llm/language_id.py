"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams.  A multinomial model is
fitted with follow-the-regularised-leader, whose elastic net keeps most weights
at zero, and a temperature fitted on rows left out makes its scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import checkpoint_root

UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """``buckets`` is a power of two.  ``sample`` bounds the rows that the weights are
    fitted on; document frequencies use every row."""

    sizes: tuple[int, ...] = (1, 2, 3)
    buckets: int = 1 << 15
    sample: int = 2000
    passes: int = 2
    rate: float = 0.5
    l1: float = 0.02
    l2: float = 0.1


def ngrams(text: str | None, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a lower-cased text and how often each occurs."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    shift = np.uint32(33 - settings.buckets.bit_length())
    found, key = [], np.zeros(len(points), np.uint32)
    for n in range(1, min(max(settings.sizes), len(points)) + 1):
        key = (key[:len(points) - n + 1] ^ points[n - 1:]) * np.uint32(0x9E3779B1)
        if n in settings.sizes:
            found.append((key >> shift).view(np.int32))
        key ^= key >> np.uint32(15)
    counts = np.bincount(np.concatenate(found), minlength=settings.buckets) if found else np.zeros(0, np.int64)
    at = np.flatnonzero(counts)
    return at, counts[at]


@dataclass(frozen=True)
class Model:
    settings: Settings
    labels: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[found]
        return values / max(np.linalg.norm(values), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest label and its probability; ``und`` and 0 for a text without a letter."""
        if not self.labels or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, counts = ngrams(text, self.settings)
        p = softmax(self.vector(found, counts) @ self.weights[found] / self.temperature)
        return self.labels[int(p.argmax())], float(p.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def document_frequencies(texts: DataFrame, settings: Settings) -> tuple[np.ndarray, int]:
    """How many of all ``texts`` hold each n-gram bucket, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(settings.buckets + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngrams(text.as_py(), settings)[0]] += 1
            seen[-1] += len(batch)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(settings.buckets + 1)
    for r in rows:
        out[r.bucket] = r.n
    return out[:-1], int(out[-1])


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, settings: Settings) -> np.ndarray:
    """Weights of a multinomial model after some passes over (buckets, values, class)."""
    z = np.zeros((settings.buckets, classes))
    n = np.zeros_like(z)

    def weights(at):
        step = (1 + np.sqrt(n[at])) / settings.rate + settings.l2
        return np.where(np.abs(z[at]) <= settings.l1, 0, -(z[at] - np.sign(z[at]) * settings.l1) / step)

    rng = np.random.default_rng(0)
    for _ in range(settings.passes):
        for i in rng.permutation(len(rows)):
            at, values, label = rows[i]
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / settings.rate * w
            n[at] += squares
    return weights(slice(None))


def fit(labelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Fits a model on ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows with a null text or label are left out.  Weights come from about
    ``settings.sample`` rows, as many of each label as there are; a fifth of
    these sets the temperature.  Without rows the model knows no label.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    present, total = document_frequencies(labelled, settings)
    idf = np.log((1 + total) / (1 + present)) + 1
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    labels = tuple(sorted(sizes))
    if not labels:
        return Model(settings, (), idf, np.zeros((settings.buckets, 0)), 1.0)
    share = {k: min(1.0, settings.sample / len(labels) / n) for k, n in sizes.items()}
    rank = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    limit = F.element_at(F.create_map(*[F.lit(x) for kv in share.items() for x in kv]), F.col("lang"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [ngrams(t.as_py(), settings) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([p[0].astype(np.int32) for p in pairs], pa.list_(pa.int32())),
                 pa.array([p[1].astype(np.int32) for p in pairs], pa.list_(pa.int32()))], ["lang", "at", "counts"])

    sample = labelled.filter(rank < limit).orderBy("doc_id").select("text", "lang") \
        .mapInArrow(vectors, "lang string, at array<int>, counts array<int>").toArrow()
    blank = Model(settings, labels, idf, np.zeros((settings.buckets, 0)), 1.0)
    rows = []
    for lang, at, counts in zip(*(sample.column(c) for c in ("lang", "at", "counts"))):
        at, counts = at.values.to_numpy(), counts.values.to_numpy()
        if len(at):
            rows.append((at, blank.vector(at, counts), labels.index(lang.as_py())))
    apart = [r for i, r in enumerate(rows) if i % 5 == 0]
    weights = follow_leader([r for i, r in enumerate(rows) if i % 5] or rows, len(labels), settings)
    scores = np.array([v @ weights[at] for at, v, _ in apart]).reshape(len(apart), len(labels))
    truth = np.array([y for *_, y in apart], int)
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.2, 10, 60), key=loss) if len(truth) else 1.0
    return Model(settings, labels, idf, weights, float(temperature))


def predict(text: Column, model: Model) -> Column:
    """A struct of ``lang`` and ``score`` for a text."""

    def run(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(run, "lang string, score double")(text)


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4 for a document; fold 0 is held out.  Null for a null id, which is not learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fold."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.filter(fold() != 0))
    return docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
                       predict(F.col("text"), model).alias("p")) \
        .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
