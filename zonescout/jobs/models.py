"""Jobs that train and apply models using zone indicators and observed outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonescout.jobs.evidence import ZoneIndicatorSources
from zonescout.jobs.updates import DEFAULT_CUTOFF
from zonescout.plans import learning, scoring
from zonescout.plans.indicators import INDICATORS
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.scratch import materialize


def fit_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each category's five scoring weights to observed revenue.

    Publishes ``weights``.
    """
    tables = InputTables(spark, input_dir)
    return _fit_and_publish_weights(
        _build_scoring_input(tables), tables, OutputFolder(spark, output_dir)
    )


def rank_with_fitted_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank zones with the fitted weights and compare against the equal-weights baseline.

    Publishes ``weights`` and ``fitted_ranking``.
    """
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    features = _build_scoring_input(tables)
    ranking = scoring.compare_with_equal_weights(
        features, _fit_and_publish_weights(features, tables, output)
    )
    return output["fitted_ranking"].publish(ranking).read()


def predict_potential(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that a new business succeeds in each zone and category.

    Publishes ``potential_model``, which ``apply_stored_model`` uses to score new zones, and
    ``potential_model_quality``, evaluated on a 20% holdout set of zones.
    """
    tables = InputTables(spark, input_dir)
    predictions = _fit_and_publish_model(
        _build_scoring_input(tables), tables, OutputFolder(spark, output_dir)
    )
    return predictions.select(
        "zone_id", "category", "fold", "probability", "high_potential"
    )


def train_scoring_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Train and save the weights and model required by ``apply_stored_model``.

    If ``cutoff`` is set, only earlier sightings are used. Publishes the same datasets as
    ``fit_weights`` and ``predict_potential``, and returns each category's weights with its
    model's holdout metrics.
    """
    tables = InputTables(spark, input_dir, before=cutoff)
    output = OutputFolder(spark, output_dir)
    features = _build_scoring_input(tables)
    weights = _fit_and_publish_weights(features, tables, output)
    _fit_and_publish_model(features, tables, output)
    return weights.join(output["potential_model_quality"].read(), "category", "left")


def apply_stored_model(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and rank zones on current data using the saved weights and model, without retraining.

    Requires no outcome data and does not modify ``model_dir``. Publishes ``scored_zones``.
    """
    artifacts = OutputFolder(spark, model_dir)
    if missing := [
        name for name in ("weights", "potential_model") if not artifacts[name].current()
    ]:
        raise FileNotFoundError(
            f"{model_dir} lacks {' and '.join(missing)}; run train_scoring_model"
        )
    features = _build_scoring_input(InputTables(spark, input_dir))
    ranked = scoring.rank_by_category_weights(features, artifacts["weights"].read())
    scored = learning.with_potential(ranked, artifacts["potential_model"].read()).drop(
        *INDICATORS
    )
    return OutputFolder(spark, output_dir)["scored_zones"].publish(scored).read()


def score_with_stored_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train as of a cutoff, then score zones on current data with the saved weights and model."""
    model_dir = OutputFolder(spark, output_dir).folder
    train_scoring_model(spark, input_dir, model_dir, cutoff)
    return apply_stored_model(spark, input_dir, model_dir, model_dir)


def cluster_zone_profiles(
    spark: SparkSession, input_dir: str, count: int = 6
) -> DataFrame:
    """Cluster zones across all cities to find those similar to a successful location."""
    return learning.zone_profiles(
        _build_scoring_input(InputTables(spark, input_dir)), count
    )


def _build_scoring_input(tables: InputTables) -> DataFrame:
    indicators = materialize(ZoneIndicatorSources(tables).indicators())
    return materialize(scoring.complete(scoring.normalize(indicators)))


def _fit_and_publish_weights(
    features: DataFrame, tables: InputTables, output: OutputFolder
) -> DataFrame:
    return (
        output["weights"]
        .publish(learning.fit_weights(features, tables["site_outcomes"]))
        .read()
    )


def _fit_and_publish_model(
    features: DataFrame, tables: InputTables, output: OutputFolder
) -> DataFrame:
    """Fit the model, publish it with its metrics, and return rows with folds and predictions."""
    features_with_folds = materialize(
        learning.with_folds(features, tables["site_outcomes"])
    )
    model = (
        output["potential_model"]
        .publish(learning.fit_potential_model(features_with_folds))
        .read()
    )
    predictions = learning.with_potential(features_with_folds, model)
    output["potential_model_quality"].publish(
        learning.evaluate_predictions(predictions)
    )
    return predictions
