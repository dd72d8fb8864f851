"""Resumable end-to-end refresh, from raw sources to ranked zones."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from zonescout.concurrency import run_concurrently
from zonescout.functions.tags import CATEGORY_TAGS
from zonescout.jobs.evidence import RANKING_SOURCE_TABLES, ZoneIndicatorSources
from zonescout.operators.parameters import create_literal_df
from zonescout.plans import (
    businesses,
    features,
    lights,
    pharmacies,
    rents,
    scoring,
    zones,
)
from zonescout.plans.scoring import EQUAL_WEIGHTS, Weights
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.scratch import materialize


class _RefreshStep(NamedTuple):
    """A step that builds a dataset from source tables only, passed to ``plan`` in listed order."""

    name: str
    sources: Sequence[str]
    plan: Callable[..., DataFrame]


_MAP_TABLES = ["osm_elements", "osm_way_nodes", "cities"]
_SOURCE_STEPS = [
    _RefreshStep(
        "extract_cafes",
        _MAP_TABLES,
        partial(features.points_of_interest, query=CATEGORY_TAGS["cafe"]),
    ),
    _RefreshStep(
        "extract_gyms",
        _MAP_TABLES,
        partial(features.points_of_interest, query=CATEGORY_TAGS["gym"]),
    ),
    _RefreshStep(
        "normalize_pharmacy_listings",
        ["pharmacy_scrapes"],
        pharmacies.normalized_listings,
    ),
    _RefreshStep("clean_rent_ads", ["rent_ads", "phrase_book"], rents.cleaned_ads),
    _RefreshStep("current_businesses", ["place_sightings"], businesses.current),
    _RefreshStep("night_pixels", ["light_strips"], lights.composite),
]
_SOURCE_TABLES = sorted(
    {*RANKING_SOURCE_TABLES, *(name for step in _SOURCE_STEPS for name in step.sources)}
)


def refresh_all_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Build and publish the eight main datasets and return their row counts.

    Each is published under the name of the job that returns the same rows. Its commit metadata
    records its row count and a fingerprint of its source files. A rerun skips datasets whose
    fingerprints match the current input and rebuilds the rest. The row counts are published
    last, as ``run_record``.
    """
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    tables.check(*_SOURCE_TABLES)
    fingerprints = run_concurrently(
        spark, *(partial(tables.fingerprint, name) for name in _SOURCE_TABLES)
    )
    inputs = dict(zip(_SOURCE_TABLES, fingerprints, strict=True)) | {
        "weights": asdict(weights)
    }

    def rebuild_if_stale(
        name: str, dependencies: Sequence[str], build: Callable[[], DataFrame]
    ) -> tuple[str, int]:
        built_from = {dependency: inputs[dependency] for dependency in dependencies}
        version = output[name].current()
        if version is None or version.notes.get("built_from") != built_from:
            version = output[name].publish(build(), built_from=built_from)
        return name, version.read().count()

    def run_step(step: _RefreshStep) -> tuple[str, int]:
        sources = [tables[name] for name in step.sources]
        return rebuild_if_stale(step.name, step.sources, partial(step.plan, *sources))

    def build_ranking() -> DataFrame:
        return scoring.ranking(
            output["zone_indicators"].read(), tables["zones"], weights
        )

    row_counts = [
        *run_concurrently(spark, *(partial(run_step, step) for step in _SOURCE_STEPS)),
        rebuild_if_stale(
            "zone_indicators",
            RANKING_SOURCE_TABLES,
            _StoredIndicatorSources(tables, output).indicators,
        ),
        rebuild_if_stale(
            "rank_locations", [*RANKING_SOURCE_TABLES, "weights"], build_ranking
        ),
    ]
    summary = create_literal_df(spark, row_counts, "dataset string, row_count bigint")
    return output["run_record"].publish(summary, built_from=inputs).read()


class _StoredIndicatorSources(ZoneIndicatorSources):
    """Indicator sources that reuse the pixels, businesses and ads published by the refresh."""

    def __init__(self, tables: InputTables, output: OutputFolder):
        super().__init__(tables)
        self._output = output

    @property
    def pixels(self) -> DataFrame:
        return self._output["night_pixels"].read()

    @property
    def places(self) -> DataFrame:
        return self._output["current_businesses"].read()

    @cached_property
    def listings(self) -> DataFrame:
        ads = rents.with_rent_per_m2(self._output["clean_rent_ads"].read())
        ads_with_zones = zones.assign_zone_by_name(ads, "location", self.zones)
        return materialize(ads_with_zones.select("zone_id", "rent_per_m2"))
