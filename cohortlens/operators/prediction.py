"""Risks predicted from named readings that may be numbers or text."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import text_to_double
from cohortlens.sources.storage import checkpoint_root

#: Phrases of up to this many words are told apart.
PHRASE_WORDS = 3


def reading_traits(readings: DataFrame, key: str, levels: int = 64) -> DataFrame:
    """What the readings (``key``, ``name``, ``text``) of each ``key`` show, as an array ``traits``.

    A number shows that ``name`` was measured and which of up to ``levels - 1`` limits it
    passes; the limits are quantiles of all numbers of that name.  Other text shows its
    words and phrases, in any letter case.  A null shows nothing.
    """
    numbers = readings.select(key, "name", text_to_double(F.col("text")).alias("value")).filter("value is not null")
    limits = numbers.groupBy("name").agg(F.array_distinct(
        F.percentile_approx("value", [i / levels for i in range(levels)], 10_000)).alias("limits"))
    passed = F.transform(F.filter("limits", lambda x: x < F.col("value")), lambda x: F.concat_ws(">", "name", x.cast("string")))
    measured = numbers.join(limits, "name").select(key, F.explode(F.array_append(passed, F.col("name"))).alias("trait"))

    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.size("words"))
    phrases = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(PHRASE_WORDS), F.size("words") - i + 1)),
        lambda n: F.array_join(F.slice("words", i, n), " "))))
    said = readings.filter(F.col("text").isNotNull() & text_to_double(F.col("text")).isNull()) \
        .select(key, words.alias("words")).filter(F.size("words") > 0).select(key, F.explode(phrases).alias("trait"))
    return measured.unionByName(said).groupBy(key).agg(F.collect_set("trait").alias("traits"))


def cross_fitted_risk(df: DataFrame, key: str, outcome: str, folds: int = 5, width: int = 1 << 14, steps: int = 40,
                      penalty: float = 0.01, sparse: float = 0.5) -> DataFrame:
    """Adds ``risk``, the chance that the 0/1 column ``outcome`` is 1 given the array ``traits``.

    The rows are dealt into ``folds`` by their key, and each gets its risk from a
    logistic regression on the other folds, so no row's own outcome enters its risk.
    Traits are hashed into ``width`` columns.  ``penalty`` is the weight of the elastic
    net and ``sparse`` its share that drops traits altogether; ``steps`` bounds the fit.

    ``risk`` is null if all rows have the same outcome, or if no row is in another fold.
    """
    checkpoint_root(df.sparkSession)
    traits = F.coalesce("traits", F.array().cast("array<string>"))
    rows = HashingTF(inputCol="traits", outputCol="__x", numFeatures=width, binary=True).transform(
        df.withColumn("traits", traits).withColumn("__y", F.col(outcome).cast("double"))) \
        .withColumn("__fold", F.pmod(F.xxhash64(key), F.lit(folds))).drop("traits").checkpoint()
    seen = {r["__fold"]: (r["lo"], r["hi"]) for r in
            rows.groupBy("__fold").agg(F.min("__y").alias("lo"), F.max("__y").alias("hi")).collect()}
    unknown = rows.withColumn("risk", F.lit(None).cast("double"))
    if not seen or min(lo for lo, _ in seen.values()) == max(hi for _, hi in seen.values()) or len(seen) == 1:
        return unknown.drop("__x", "__y", "__fold")
    model = LogisticRegression(featuresCol="__x", labelCol="__y", family="binomial", maxIter=steps,
                               regParam=penalty, elasticNetParam=sparse, standardization=False)

    def predicted(fold: int) -> DataFrame:
        own = F.col("__fold") == fold
        others = {v for f, limits in seen.items() if f != fold for v in limits}
        if len(others) == 1:
            return rows.filter(own).withColumn("risk", F.lit(others.pop()))
        # Tasks get the weights alone: a model holds on to its session, which they cannot always receive.
        fitted = model.fit(rows.filter(~own))
        weights, intercept = fitted.coefficients.toArray(), fitted.intercept
        risk = F.udf(lambda x: float(1 / (1 + np.exp(-(x.dot(weights) + intercept)))), "double")
        return rows.filter(own).withColumn("risk", risk("__x"))

    return reduce(DataFrame.unionByName, map(predicted, sorted(seen))).drop("__x", "__y", "__fold")
