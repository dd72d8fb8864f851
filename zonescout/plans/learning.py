"""Fit scoring weights and success probabilities from observed outcomes, and cluster zones.

All functions expect the complete rows of the normalized indicators. Models are small tables with
one row per category, so they are stored like any other dataset and applied with a join.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import astuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from zonescout.functions.columns import is_finite
from zonescout.operators.kmeans import kmeans_per_group
from zonescout.operators.parameters import create_literal_df
from zonescout.operators.skew import lookup_join
from zonescout.plans.businesses import CATEGORIES
from zonescout.plans.indicators import INDICATORS
from zonescout.plans.scoring import EQUAL_WEIGHTS, WEIGHT_COLUMNS

# Indicators lie in [0, 1]; a covariance eigenvalue below this is treated as rounding error.
_MIN_VARIANCE = 1e-13
# Coefficients below this fraction of the largest absolute outcome are also rounding error.
_MIN_EFFECT = 1e-12
# Minimal L2 regularization to keep coefficients finite when the classes are perfectly separable.
_RIDGE_PENALTY = 1e-5
_TEST_FOLD_MODULUS = 5


def fit_weights(
    indicators: DataFrame, outcomes: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Fit scoring weights per category by regressing ``revenue_index`` on the indicators.

    Covariances are aggregated in one pass, reducing least squares to a 5x5 linear system. Negative
    coefficients are clipped to 0 and the rest are normalized to sum to 1. If there is no unique
    solution or no positive coefficient, equal weights are used and ``fitted`` is false.
    """
    variables = [*INDICATORS, "revenue_index"]
    pairs = itertools.combinations_with_replacement(variables, 2)
    stats = (
        indicators.join(
            outcomes.filter(is_finite("revenue_index")), ["zone_id", "category"]
        )
        .filter(F.col("category").isin(*categories))
        .groupBy("category")
        .agg(
            F.count("*").alias("examples"),
            F.max(F.abs("revenue_index")).alias("largest"),
            F.array(*itertools.starmap(F.covar_pop, pairs)).alias("covariances"),
        )
    )
    stats_by_category = {row.category: row for row in stats.collect()}
    schema = f"category string, examples bigint, {_double_fields_ddl(WEIGHT_COLUMNS)}, fitted boolean"
    weight_rows = [
        (category, *_solve_weights(stats_by_category.get(category)))
        for category in categories
    ]
    return create_literal_df(indicators.sparkSession, weight_rows, schema)


def with_folds(indicators: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the ``thrived`` label and a ``fold`` column: 'unlabelled', 'test' or 'train'.

    Folds are assigned by zone, so a zone cannot leak between train and test across categories.
    """
    labels = outcomes.select("zone_id", "category", "thrived")
    fold_sql = f"""CASE WHEN thrived IS NULL THEN 'unlabelled'
        WHEN zone_id % {_TEST_FOLD_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    return indicators.join(labels, ["zone_id", "category"], "left").withColumn(
        "fold", F.expr(fold_sql)
    )


def fit_potential_model(
    folds: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Fit a ``thrived`` classifier per category: ``intercept`` and ``b_<indicator>`` coefficients.

    Categories with both classes in their training rows use logistic regression. Those with one
    class use their smoothed base rate, and those with no training rows use the overall base rate.
    The result is empty unless the training set as a whole contains both classes.
    """
    train = folds.filter("fold = 'train'").filter(F.col("category").isin(*categories))
    stats = train.groupBy("category").agg(
        F.array(*map(F.avg, INDICATORS)).alias("means"),
        F.expr("count_if(thrived) AS good"),
        F.expr("count_if(NOT thrived) AS bad"),
    )
    stats_by_category = {row.category: row for row in sorted(stats.collect())}
    positives, negatives = (
        sum(row[label] for row in stats_by_category.values())
        for label in ("good", "bad")
    )
    means = {
        category: row.means
        for category, row in stats_by_category.items()
        if row.good and row.bad
    }

    def fit_base_rate(category: str) -> tuple:
        counts = stats_by_category.get(category, Row(good=positives, bad=negatives))
        return (
            category,
            math.log((counts.good + 0.5) / (counts.bad + 0.5)),
            *[0.0] * len(INDICATORS),
        )

    model_rows = _fit_logistic_models(train, means) if means else []
    model_rows += [
        fit_base_rate(name)
        for name in categories
        if positives and negatives and name not in means
    ]
    schema = f"category string, {_double_fields_ddl(['intercept', *(f'b_{name}' for name in INDICATORS)])}"
    return create_literal_df(folds.sparkSession, model_rows, schema)


def with_potential(indicators: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``probability`` and ``high_potential``; categories without a model default to 0.5."""
    log_odds = " + ".join(["intercept", *(f"b_{name} * {name}" for name in INDICATORS)])
    return (
        lookup_join(indicators, model, ["category"])
        .selectExpr(
            *indicators.columns,
            f"1 / (1 + exp(-coalesce({log_odds}, 0))) AS probability",
        )
        .withColumn("high_potential", F.col("probability") >= 0.5)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and MSE on the test fold, per category and overall (null ``category``)."""
    probability_bins = (
        predictions.filter("fold = 'test'")
        .withColumn("category", F.explode(F.array("category", F.lit(None))))
        .groupBy("category", F.expr("floor(probability * 1e6) AS level"))
        .agg(
            F.expr("count_if(thrived) AS good"),
            F.expr("count_if(NOT thrived) AS bad"),
            F.expr("sum(pow(probability - double(thrived), 2)) AS squared_error"),
        )
    )
    cumulative_negatives = F.sum("bad").over(
        Window.partitionBy("category").orderBy("level")
    )
    return (
        probability_bins.withColumn(
            "outranked", cumulative_negatives - F.col("bad") / 2
        )
        .groupBy("category")
        .agg(
            F.expr("sum(good + bad) AS test_rows"),
            F.expr(
                "try_divide(sum(good * outranked), double(sum(good)) * sum(bad)) AS roc_area"
            ),
            F.expr("sum(squared_error) / sum(good + bad) AS mean_squared_error"),
        )
    )


def zone_profiles(indicators: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster zones per category with K-Means and add each zone's ``distance`` to its centroid."""
    clustered = kmeans_per_group(
        indicators, "category", "zone_id", list(INDICATORS), num_clusters
    )
    centroids = clustered.groupBy("category", "cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in INDICATORS)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in INDICATORS
    )
    return lookup_join(clustered, centroids, ["category", "cluster"]).selectExpr(
        "zone_id",
        "category",
        "city_id",
        "cluster AS profile",
        f"sqrt({squared_distance}) AS distance",
    )


def _fit_logistic_models(
    train: DataFrame, means: dict[str, list[float]]
) -> list[tuple]:
    """Fit all categories in one logistic regression, with a separate feature block for each.

    Centring each block on its category's means lets the fit converge in far fewer iterations.
    """
    features = []
    for category, category_means in means.items():
        centred = (
            F.col(name) - mean
            for name, mean in zip(INDICATORS, category_means, strict=True)
        )
        in_category = F.col("category") == category
        features += [
            F.when(in_category, value).otherwise(0.0) for value in (1.0, *centred)
        ]
    examples = train.filter(F.col("category").isin(list(means))).select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(thrived) AS label"),
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(examples)
    coefficient_blocks = model.coefficients.toArray().reshape(len(means), -1).tolist()
    return [
        (
            category,
            float(model.intercept + offset - np.dot(slopes, category_means)),
            *slopes,
        )
        for (category, category_means), (offset, *slopes) in zip(
            means.items(), coefficient_blocks, strict=True
        )
    ]


def _solve_weights(stats: Row | None) -> tuple:
    """Solve the normal equations and return the example count, five weights and a fitted flag."""
    num_examples = stats.examples if stats else 0
    num_features = len(INDICATORS)
    if num_examples > num_features:
        covariance = np.zeros((num_features + 1, num_features + 1))
        upper_indices = np.triu_indices(num_features + 1)
        covariance[upper_indices] = covariance.T[upper_indices] = stats.covariances
        cov_xx = covariance[:num_features, :num_features]
        cov_xy = covariance[:num_features, num_features]
        if np.linalg.eigvalsh(cov_xx)[0] > _MIN_VARIANCE:
            signs = np.array(list(INDICATORS.values()))
            coefficients = signs * np.linalg.solve(cov_xx, cov_xy)
            coefficients[coefficients <= _MIN_EFFECT * stats.largest] = 0
            if coefficients.any():
                return (
                    num_examples,
                    *(coefficients / coefficients.sum()).tolist(),
                    True,
                )
    return (num_examples, *astuple(EQUAL_WEIGHTS), False)


def _double_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)
