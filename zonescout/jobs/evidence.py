"""Aggregation of each source to zone-level metrics, combined into the indicator table."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from zonescout.concurrency import run_concurrently
from zonescout.jobs.inputs import business_positions, map_tables, materialize_listings
from zonescout.plans import businesses, census, indicators, lights, market, roads
from zonescout.plans.businesses import CATEGORIES
from zonescout.sources.tables import InputTables
from zonescout.storage.scratch import materialize, materialize_together

SITE_SOURCE_TABLES = (
    "zones",
    "census_rows",
    "osm_elements",
    "osm_way_nodes",
    "light_strips",
    "rent_ads",
    "phrase_book",
)
RANKING_SOURCE_TABLES = (*SITE_SOURCE_TABLES, "place_sightings")


class ZoneIndicatorSources:
    """Compute zone-level indicators from the source tables.

    The sources are independent until they are aggregated to zone level, so they are processed
    concurrently. ``pixels``, ``places`` and ``listings`` are derived from the raw tables;
    subclasses can override them to read precomputed datasets.
    """

    def __init__(
        self,
        tables: InputTables,
        categories: Sequence[str] = CATEGORIES,
        sources: Sequence[str] = RANKING_SOURCE_TABLES,
    ):
        tables.check(*sources)
        self.tables = tables
        self.zones = tables["zones"]
        self.categories = categories
        self.sources = sources

    @property
    def pixels(self) -> DataFrame:
        return lights.composite(self.tables["light_strips"])

    @property
    def places(self) -> DataFrame:
        return business_positions(self.tables, self.categories)

    @cached_property
    def listings(self) -> DataFrame:
        return materialize_listings(self.tables)

    @cached_property
    def zone_rents(self) -> DataFrame:
        return materialize(self._zone_rents())

    def surroundings(self) -> DataFrame:
        """Return each zone's area and its population, night-light and road indicators."""
        aggregates = self._reduced
        return indicators.surroundings(
            aggregates["people"], aggregates["light"], aggregates["roads"]
        )

    def sites(self) -> list[DataFrame]:
        """Return the category-independent DataFrames: ``surroundings`` and ``zone_rents``."""
        return run_concurrently(
            self.tables.spark, self.surroundings, lambda: self.zone_rents
        )

    def business_counts(self) -> DataFrame:
        """Count businesses per zone and category. Requires ``place_sightings`` in ``sources``."""
        return self._reduced["businesses"]

    def indicators(self) -> DataFrame:
        """Return the five indicators for every zone and category."""
        return indicators.combine_indicators(
            *self.sites(), self.business_counts(), self.categories
        )

    @cached_property
    def _reduced(self) -> dict[str, DataFrame]:
        """Materialize the zone aggregates together.

        Pixels, roads and places all join to the zone edges, so they reuse one shuffle of the edges.
        """
        builders = {
            "people": self._zone_density,
            "light": self._zone_light,
            "roads": self._zone_roads,
        }
        if "place_sightings" in self.sources:
            builders["businesses"] = self._zone_businesses
        return dict(zip(builders, self._reduce(*builders.values()), strict=True))

    def _reduce(self, *sources: Callable[[], DataFrame]) -> list[DataFrame]:
        return materialize_together(*run_concurrently(self.tables.spark, *sources))

    def _zone_density(self) -> DataFrame:
        return census.density(self.tables["census_rows"], self.zones)

    def _zone_light(self) -> DataFrame:
        return lights.aggregate_per_zone(self.pixels, self.zones)

    def _zone_roads(self) -> DataFrame:
        return roads.sum_length_per_zone(
            roads.build_segments(*map_tables(self.tables)), self.zones
        )

    def _zone_businesses(self) -> DataFrame:
        # Extra zone columns would prevent reuse of the zone-edge shuffle shared with pixels and roads.
        zoned_businesses_df = businesses.in_zones(
            self.places, self.zones, zone_columns=()
        )
        return businesses.count_per_zone(zoned_businesses_df)

    def _zone_rents(self) -> DataFrame:
        return market.compute_zone_medians(self.listings)
