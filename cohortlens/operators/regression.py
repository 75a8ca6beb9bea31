"""Logistic regression by maximum likelihood, for effects rather than predictions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 30


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients (the intercept first) and their covariance; both are None without a unique finite maximum."""

    n: int
    events: int
    coefficients: np.ndarray | None = None
    covariance: np.ndarray | None = None


def logistic_regression(df: DataFrame, outcome: str, predictors: list[str]) -> LogisticFit:
    """Fits the 0/1 column ``outcome`` to numeric ``predictors`` and an intercept, without penalty.

    Rows with a null in any of these are left out; repeated rows count.  The rows are
    first added up per combination of predictor values.  Each Newton step is then one
    aggregation of that table, of which a single row reaches the driver.

    If the outcome can be told from the predictors without error on one side, the
    likelihood has no maximum: the steps do not shrink then, however many are made.
    """
    value = lambda c: F.col(c).cast("double")
    patterns = df.select(value(outcome).alias("__y"), *(value(p).alias(f"__x{i}") for i, p in enumerate(predictors))) \
        .dropna().groupBy(*(f"__x{i}" for i in range(len(predictors)))) \
        .agg(F.count("*").alias("__n"), F.sum("__y").alias("__events")).cache()
    try:
        n, x = F.col("__n"), [F.col(f"__x{i}") for i in range(len(predictors))]
        # Centred and scaled predictors keep the steps well-conditioned.
        sums = patterns.agg(F.sum(n), F.sum("__events"), *(F.sum(n * c) for c in x)).first()
        if not sums[0]:
            return LogisticFit(0, 0)
        rows, events = int(sums[0]), int(sums[1])
        mean = np.array([s / rows for s in sums[2:]])
        scale = np.sqrt(np.array(patterns.agg(*(F.sum(n * (c - F.lit(float(m))) ** 2) for c, m in zip(x, mean))).first(),
                                 float) / rows) if x else np.zeros(0)
        if not 0 < events < rows or (scale < 1e-9 * (1 + abs(mean))).any():
            return LogisticFit(rows, events)
        z = [F.lit(1.0), *((c - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(x, mean, scale))]
        size = len(z)
        pairs = list(combinations_with_replacement(range(size), 2))

        def at(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            """Log-likelihood, gradient and information at ``b``."""
            logit = reduce(lambda s, t: s + t, (F.lit(float(w)) * c for w, c in zip(b, z)))
            p = 1 / (1 + F.exp(-logit))
            likelihood = F.col("__events") * logit - n * (F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))))
            found = patterns.agg(F.sum(likelihood), *(F.sum((F.col("__events") - n * p) * c) for c in z),
                                 *(F.sum(n * p * (1 - p) * z[i] * z[j]) for i, j in pairs)).first()
            information = np.zeros((size, size))
            for (i, j), v in zip(pairs, found[1 + size:]):
                information[i, j] = information[j, i] = v
            return found[0], np.array(found[1:1 + size]), information

        b, step, best = np.zeros(size), np.zeros(size), -np.inf
        for _ in range(MOST_STEPS):
            likelihood, gradient, information = at(b)
            if likelihood < best - 1e-9 * abs(best):
                step = step / 2
                b = b - step
                continue
            best = likelihood
            if np.linalg.cond(information) > 1e12:
                break
            step = np.linalg.solve(information, gradient)
            if abs(step).max() < 1e-9:
                # Back to the predictors as they were given.
                back = np.diag([1.0, *(1 / scale)])
                back[0, 1:] = -mean / scale
                return LogisticFit(rows, events, back @ b, back @ np.linalg.inv(information) @ back.T)
            b = b + step
        return LogisticFit(rows, events)
    finally:
        patterns.unpersist()
