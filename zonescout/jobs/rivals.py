"""Zone rankings that use competitor sources beyond the listing service."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.concurrency import run_concurrently
from zonescout.functions.tags import build_tag_queries
from zonescout.jobs.evidence import SITE_SOURCE_TABLES, ZoneIndicatorSources
from zonescout.jobs.inputs import all_pois, map_tables
from zonescout.operators.skew import get_parallelism
from zonescout.plans import businesses, features, indicators, pharmacies, pois, scoring
from zonescout.plans import zones as zoning
from zonescout.plans.scoring import EQUAL_WEIGHTS, Weights
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.formats import SPREADSHEET_CSV
from zonescout.storage.scratch import materialize

# (category, tag key, tag value); a value of None matches any value.
BUSINESS_TYPES = (
    ("pharmacy", "amenity", "pharmacy"),
    ("eatery", "amenity", "restaurant"),
    ("eatery", "amenity", "cafe"),
    ("eatery", "shop", "bakery"),
    ("retail", "shop", None),
    ("bank", "amenity", "bank"),
)

_KEY_COLUMNS = ["zone_id", "category"]


def rank_business_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    conditions: Sequence[Sequence[str | None]] = BUSINESS_TYPES,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Rank zones for business types defined by map tags, using map features as competitors.

    A named feature belongs to every category with a matching ``(category, key, value)`` condition.
    Publishes ``type_ranking``, plus ``type_businesses`` as spreadsheet-friendly CSV partitioned by
    category.
    """
    queries = build_tag_queries(conditions)
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    indicator_sources = ZoneIndicatorSources(
        tables, list(queries), sources=SITE_SOURCE_TABLES
    )

    def count_businesses() -> DataFrame:
        features_df = features.extract_named_features(*map_tables(tables), queries)
        categorized_df = features_df.select(
            F.explode("categories").alias("category"), "name", "latitude", "longitude"
        )
        businesses_df = materialize(categorized_df.distinct())
        partitioned_df = businesses_df.repartitionByRange(
            get_parallelism(businesses_df), "category", "latitude", "longitude"
        )
        output["type_businesses"].publish(
            partitioned_df, SPREADSHEET_CSV, partition_by=["category"]
        )
        return materialize(
            businesses.count_per_zone(
                zoning.locate_points(businesses_df, indicator_sources.zones)
            )
        )

    site_dfs, counts_df = run_concurrently(
        spark, indicator_sources.sites, count_businesses
    )
    ranking_df = _rank_by_competitor_counts(
        counts_df, site_dfs, indicator_sources.categories, weights
    ).select(
        *_KEY_COLUMNS, "city_id", "businesses", "competitors", "score", "zone_rank"
    )
    return output["type_ranking"].publish(ranking_df, weights=asdict(weights)).read()


def rank_with_merged_businesses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Rank zones against deduplicated businesses from the map, directory and listing service.

    ``rank_gain`` is relative to a ranking based only on the listing service. Publishes
    ``merged_ranking``, plus ``counted_businesses`` and ``businesses_without_zone``, both of which
    include each business's sources.
    """
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    indicator_sources = ZoneIndicatorSources(tables)

    def locate_pois() -> DataFrame:
        return materialize(
            zoning.locate_points(
                pois.merge_duplicate_businesses(all_pois(tables)),
                indicator_sources.zones,
            )
        )

    def locate_stores() -> DataFrame:
        stores_df = pharmacies.stores(tables["pharmacy_scrapes"])
        return materialize(pharmacies.assign_zones(stores_df, indicator_sources.zones))

    site_dfs, *business_dfs = run_concurrently(
        spark, indicator_sources.sites, locate_pois, locate_stores
    )
    baseline_counts_df = indicator_sources.business_counts()
    businesses_df = pois.append_unmatched_stores(*business_dfs)
    output["businesses_without_zone"].publish(
        businesses_df.filter("zone_id IS NULL").drop("zone_id")
    )
    zoned_df = (
        output["counted_businesses"]
        .publish(businesses_df.filter("zone_id IS NOT NULL"))
        .read()
    )
    merged_counts_df = zoned_df.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("businesses"), F.count("latitude").alias("located")
    )
    baseline_df, merged_df = run_concurrently(
        spark,
        lambda: _rank_by_competitor_counts(
            baseline_counts_df, site_dfs, indicator_sources.categories, weights
        ),
        lambda: _rank_by_competitor_counts(
            merged_counts_df, site_dfs, indicator_sources.categories, weights
        ),
    )
    comparison_df = merged_df.join(
        baseline_df.selectExpr(*_KEY_COLUMNS, "zone_rank AS listed_rank"), _KEY_COLUMNS
    ).selectExpr(
        *_KEY_COLUMNS,
        "city_id",
        "located",
        "businesses - located AS directory_only",
        "competitors",
        "score",
        "zone_rank",
        "listed_rank - zone_rank AS rank_gain",
    )
    return (
        output["merged_ranking"].publish(comparison_df, weights=asdict(weights)).read()
    )


def _rank_by_competitor_counts(
    counts_df: DataFrame,
    site_dfs: Sequence[DataFrame],
    categories: Sequence[str],
    weights: Weights,
) -> DataFrame:
    """Return counts, ``competitors`` per square km, score and rank for each zone and category."""
    indicators_df = materialize(
        indicators.combine_indicators(*site_dfs, counts_df, categories)
    )
    return (
        scoring.with_rank(indicators_df, weights)
        .join(indicators_df.select(*_KEY_COLUMNS, "competitors"), _KEY_COLUMNS)
        .join(counts_df, _KEY_COLUMNS, "left")
        .fillna(0, counts_df.drop(*_KEY_COLUMNS).columns)
    )
