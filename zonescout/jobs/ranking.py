"""Jobs that combine all sources to score, rank and compare zones."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from zonescout.jobs.evidence import ZoneIndicatorSources
from zonescout.plans import market, scoring
from zonescout.plans.businesses import CATEGORIES
from zonescout.plans.indicators import summarize_coverage
from zonescout.plans.scoring import EQUAL_WEIGHTS, Weights
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.formats import LINES, SPREADSHEET_CSV
from zonescout.storage.scratch import materialize


def rank_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = CATEGORIES,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Rank each city's zones per category by population, night lights, roads, rent and competition.

    Publishes ``indicators`` and ``ranking``.
    """
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    indicators = (
        output["indicators"]
        .publish(ZoneIndicatorSources(tables, categories).indicators())
        .read()
    )
    ranking = scoring.ranking(indicators, tables["zones"], weights)
    return output["ranking"].publish(ranking, weights=asdict(weights)).read()


def zone_indicators(
    spark: SparkSession, input_dir: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute the five raw indicators for every zone and business category."""
    return ZoneIndicatorSources(InputTables(spark, input_dir), categories).indicators()


def indicator_coverage(
    spark: SparkSession, input_dir: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Report, per city, which missing indicators exclude zones from the ranking."""
    return summarize_coverage(zone_indicators(spark, input_dir, categories))


def normalize_indicators(
    spark: SparkSession, input_dir: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Normalize the five indicators to [0, 1] within each city and category."""
    return scoring.normalize(materialize(zone_indicators(spark, input_dir, categories)))


def recommend_zones(
    spark: SparkSession,
    input_dir: str,
    categories: Sequence[str] = CATEGORIES,
    weights: Weights = EQUAL_WEIGHTS,
    count: int = 5,
) -> DataFrame:
    """Recommend the top zones per city and category, with each indicator's score contribution."""
    normalized = normalize_indicators(spark, input_dir, categories)
    return scoring.recommendations(normalized, weights, count)


def score_scenarios(
    spark: SparkSession,
    input_dir: str,
    scenarios: DataFrame | None = None,
    baseline: str = "equal",
) -> DataFrame:
    """Score all zones under several weight scenarios and report rank changes from the baseline.

    ``scenarios`` must match ``scoring.SCENARIO_SCHEMA``. It defaults to an equal-weights scenario
    plus one scenario per indicator in which that indicator has the dominant weight.
    """
    if scenarios is None:
        scenarios = scoring.build_standard_scenarios(spark)
    else:
        scoring.validate_scenarios(scenarios, baseline)
    return scoring.compare_scenarios(
        normalize_indicators(spark, input_dir), scenarios, baseline
    )


def rank_stability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find zones that rank consistently well across all 126 weight combinations (step 0.2)."""
    return scoring.compute_rank_stability(normalize_indicators(spark, input_dir))


def rank_nationwide(
    spark: SparkSession, input_dir: str, weights: Weights = EQUAL_WEIGHTS
) -> DataFrame:
    """Rank zones across all cities."""
    return scoring.rank_nationally(
        materialize(zone_indicators(spark, input_dir)), weights
    )


def zone_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Aggregate each city's scores by district and category, with subtotals.

    Publishes ``zone_report`` as spreadsheet-compatible CSV.
    """
    tables = InputTables(spark, input_dir)
    report = materialize(
        scoring.report(_build_ranking(tables, weights), tables["zones"])
    )
    sorted_report = report.orderBy("city_id", "district", "category")
    OutputFolder(spark, output_dir)["zone_report"].publish(
        sorted_report, SPREADSHEET_CSV
    )
    return report


def export_zone_geojson(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Export the scored zones as GeoJSON features for web maps.

    Publishes ``zones_geojson`` with one feature per line, partitioned by category.
    """
    tables = InputTables(spark, input_dir)
    features = materialize(
        scoring.as_geojson(_build_ranking(tables, weights), tables["zones"])
    )
    OutputFolder(spark, output_dir)["zones_geojson"].publish(
        features.select("feature", "category"), LINES, partition_by=["category"]
    )
    return features


def shortlist_premises(
    spark: SparkSession,
    input_dir: str,
    weights: Weights = EQUAL_WEIGHTS,
    count: int = 3,
) -> DataFrame:
    """List the best-value shops for rent in each recommended zone."""
    sources = ZoneIndicatorSources(InputTables(spark, input_dir))
    normalized = scoring.normalize(materialize(sources.indicators()))
    recommended = scoring.recommendations(normalized, weights)
    return market.build_shortlist(
        sources.listings, recommended, count, sources.zone_rents
    )


def _build_ranking(tables: InputTables, weights: Weights) -> DataFrame:
    return scoring.ranking(
        materialize(ZoneIndicatorSources(tables).indicators()), tables["zones"], weights
    )
