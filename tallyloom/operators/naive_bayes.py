"""Gaussian naive Bayes for features that are often missing.

MLlib's implementation requires non-null features, and imputing a size biases the prediction towards
the average class. This implementation skips null features in both fitting and scoring.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_max, count, expr, from_json, lit

# Pseudo-count that shrinks class variances towards the pooled variance to stabilize rare classes.
_PRIOR_ROWS = 5
_MIN_VARIANCE = 1e-6
_MODEL_TYPE = "array<struct<label: string, prior: double, mean: array<double>, var: array<double>>>"


def fit(training_df: DataFrame, label_col: str, features: Sequence[str]) -> list[dict]:
    """Compute the log prior and the per-feature mean and variance for each class.

    Every distinct label becomes a class, so model size is bounded only by that of `training_df`.
    """
    moments = (
        f"struct(count({f}) AS n, coalesce(avg({f}), 0) AS mean, coalesce(var_pop({f}), 0) AS var)"
        for f in features
    )
    classes = sorted(
        training_df.groupBy(label_col)
        .agg(
            count("*").alias("n"), expr(f"array({', '.join(moments)})").alias("moments")
        )
        .collect()
    )
    by_feature = [
        _fit_gaussians([row.moments[i] for row in classes])
        for i in range(len(features))
    ]
    model = []
    for row, gaussians in zip(classes, zip(*by_feature)):
        means, variances = zip(*gaussians)
        log_prior = math.log(row.n)
        model.append(
            {
                "label": row[label_col],
                "prior": log_prior,
                "mean": means,
                "var": variances,
            }
        )
    return model


def _fit_gaussians(moments: Sequence[Row]) -> list[tuple[float, float]]:
    """Estimate a feature's mean and variance per class, using global values if a class has none."""
    total_count = max(sum(m.n for m in moments), 1)
    global_mean = sum(m.n * m.mean for m in moments) / total_count
    within_var = sum(m.n * m.var for m in moments) / total_count + _MIN_VARIANCE
    between_var = sum(m.n * (m.mean - global_mean) ** 2 for m in moments) / total_count
    return [
        (
            (m.mean, (m.n * m.var + _PRIOR_ROWS * within_var) / (m.n + _PRIOR_ROWS))
            if m.n
            else (global_mean, within_var + between_var)
        )
        for m in moments
    ]


def predict(df: DataFrame, model: list[dict], features: Sequence[str]) -> DataFrame:
    """Add the most likely class as `prediction` and its probability as `confidence`.

    Both are null for an empty model.
    """
    terms = (
        f"coalesce(pow({name} - c.mean[{i}], 2) / c.var[{i}] + ln(c.var[{i}]), 0)"
        for i, name in enumerate(features)
    )
    score = f"c.prior - ({' + '.join(terms)}) / 2"
    normalizer = "aggregate(_scores, 0D, (total, other) -> total + exp(other.score - _best.score))"
    output_exprs = (
        "_best.label AS prediction",
        f"try_divide(1, {normalizer}) AS confidence",
    )
    return (
        df.withColumn("_model", from_json(lit(json.dumps(model)), _MODEL_TYPE))
        .withColumn(
            "_scores",
            expr(f"transform(_model, c -> struct({score} AS score, c.label))"),
        )
        .withColumn("_best", array_max("_scores"))
        .selectExpr(*df.columns, *output_exprs)
    )
