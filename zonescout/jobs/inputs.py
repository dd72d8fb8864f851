"""Shared helpers that derive job inputs from the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonescout.functions.tags import CATEGORY_TAGS
from zonescout.plans import businesses, features, pharmacies, pois, rents
from zonescout.plans.businesses import CATEGORIES
from zonescout.sources.tables import InputTables
from zonescout.storage.scratch import materialize


def map_tables(tables: InputTables) -> tuple[DataFrame, DataFrame]:
    return tables["osm_elements"], tables["osm_way_nodes"]


def rent_tables(tables: InputTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables["rent_ads"], tables["zones"], tables["phrase_book"]


def business_positions(
    tables: InputTables, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return current businesses without their names, to reduce shuffle size in spatial jobs."""
    return businesses.current(tables["place_sightings"], categories, details=())


def materialize_listings(tables: InputTables) -> DataFrame:
    """Materialize the current rent listings, since computing medians takes multiple passes."""
    return materialize(rents.listings(*rent_tables(tables)))


def all_pois(tables: InputTables) -> DataFrame:
    """Union OSM cafes and gyms, directory pharmacies and listed businesses, keeping duplicates."""
    tag_queries = {category: CATEGORY_TAGS[category] for category in ("cafe", "gym")}
    return pois.union_sources(
        features.find_named_features_in_cities(
            *map_tables(tables), tables["cities"], tag_queries
        ),
        pharmacies.stores(tables["pharmacy_scrapes"]),
        businesses.current(tables["place_sightings"]),
    )
