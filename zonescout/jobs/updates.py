"""Incremental updates of a stored ranking from new rent and business sightings."""

from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.concurrency import run_concurrently
from zonescout.functions.rents import parse_rent, rent_per_m2
from zonescout.jobs.evidence import SITE_SOURCE_TABLES, ZoneIndicatorSources
from zonescout.plans import businesses, indicators, locations, market, rents, scoring
from zonescout.plans.scoring import EQUAL_WEIGHTS, Weights
from zonescout.sources.tables import FEED_TIMESTAMP_COLUMNS, InputTables
from zonescout.storage.datasets import OutputFolder, DatasetVersion
from zonescout.storage.merged import MergeOnReadTable
from zonescout.storage.scratch import materialize

DEFAULT_CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)

# In epoch microseconds; roughly a thousand years before 1970.
_MIN_WATERMARK = -(2**55)


def refresh_zone_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    weights: Weights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Refresh the stored ranking and return the zones' rank changes since a cutoff.

    The stored state may be missing, or older or newer than the cutoff. The ranking as of the cutoff
    is saved as ``ranking_at_cutoff``, so a rerun publishes the same ``rank_movements``.
    """
    current_tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    cutoff_tables = InputTables(spark, input_dir, before=cutoff)
    store = StoredRanking(output, weights)
    metadata = store.basis(cutoff_tables)
    snapshot = output["ranking_at_cutoff"].current()
    if snapshot is None or snapshot.notes != metadata:
        # Merged sightings cannot be rolled back, so a store past the cutoff cannot be reused.
        cutoff_store = (
            StoredRanking(OutputFolder(spark), weights)
            if store.is_past(metadata)
            else store
        )
        snapshot = output["ranking_at_cutoff"].publish(
            cutoff_store.catch_up(cutoff_tables).read(), **metadata
        )
    rank_changes_df = scoring.compute_rank_changes(
        snapshot.read(), store.catch_up(current_tables).read()
    )
    return output["rank_movements"].publish(rank_changes_df).read()


class StoredRanking:
    """A published ``ranking`` and the state needed to update it incrementally.

    ``surroundings`` holds the population, light and road indicators, which updates reuse.
    ``ads`` and ``businesses`` hold the latest sighting per entity with its zone already assigned,
    so an update translates, matches and locates only the new rows. Unpriced ads and closed places
    are retained as tombstones, so that a late-arriving older sighting cannot restore them.

    Both state tables record a watermark: the timestamp of the last merged sighting and the row
    count up to that time. If the feed's count no longer matches, the entire feed is merged again.
    """

    def __init__(self, output: OutputFolder, weights: Weights = EQUAL_WEIGHTS):
        self._output, self._weights = output, weights
        make_table = partial(MergeOnReadTable, output.spark)
        self._states = {
            "rent_ads": make_table(output.path("ads"), rents.latest_sightings),
            "place_sightings": make_table(
                output.path("businesses"), businesses.latest_sightings
            ),
        }

    def basis(self, tables: InputTables) -> dict:
        """Return the metadata for a ranking of these tables: the weights and feed watermarks."""
        watermarks = run_concurrently(
            tables.spark,
            *(
                partial(_compute_watermark, tables[feed], feed)
                for feed in FEED_TIMESTAMP_COLUMNS
            ),
        )
        return dict(zip(FEED_TIMESTAMP_COLUMNS, watermarks, strict=True)) | {
            "weights": asdict(self._weights)
        }

    def is_past(self, metadata: dict) -> bool:
        """Return whether any stored watermark is later than its counterpart in ``metadata``."""
        watermarks = {
            feed: _get_stored_watermark(state_table)
            for feed, state_table in self._states.items()
        }
        return any(
            watermark and watermark["last"] > metadata[feed]["last"]
            for feed, watermark in watermarks.items()
        )

    def catch_up(self, tables: InputTables) -> DatasetVersion:
        """Merge new sightings and return the up-to-date ranking.

        The ranking is published last, so an interrupted call is safe to retry.
        """
        metadata = self.basis(tables)
        ranking = self._output["ranking"]
        if (current_version := ranking.current()) and current_version.notes == metadata:
            return current_version
        merge_tasks = (
            partial(self._fold_in, tables, feed, metadata[feed])
            for feed in self._states
        )
        surroundings_df, ads_df, places_df = run_concurrently(
            tables.spark, partial(self._surroundings, tables), *merge_tasks
        )
        zone_rents_df = market.compute_zone_medians(
            materialize(ads_df.select("zone_id", "rent_per_m2"))
        )
        indicators_df = indicators.combine_indicators(
            surroundings_df, zone_rents_df, businesses.count_per_zone(places_df)
        )
        published_df = self._output["indicators"].publish(indicators_df).read()
        return ranking.publish(
            scoring.ranking(published_df, tables["zones"], self._weights), **metadata
        )

    def _surroundings(self, tables: InputTables) -> DataFrame:
        dataset = self._output["surroundings"]
        if current_version := dataset.current():
            return current_version.read()
        return dataset.publish(
            ZoneIndicatorSources(tables, sources=SITE_SOURCE_TABLES).surroundings()
        ).read()

    def _fold_in(self, tables: InputTables, feed: str, watermark: dict) -> DataFrame:
        state_table = self._states[feed]
        sightings = tables[feed]
        build_states = _build_ad_states if feed == "rent_ads" else _build_place_states
        if (stored_watermark := _get_stored_watermark(state_table)) is None:
            state_table.reset(build_states(sightings, tables), mark=watermark)
        elif stored_watermark != watermark:
            is_new = F.col(FEED_TIMESTAMP_COLUMNS[feed]) > F.timestamp_micros(
                F.lit(stored_watermark["last"])
            )
            if _compute_watermark(sightings.filter(~is_new), feed) == stored_watermark:
                sightings = sightings.filter(is_new)
            state_table.merge(build_states(sightings, tables), mark=watermark)
        return state_table.read()


def _compute_watermark(sightings: DataFrame, feed: str) -> dict[str, int]:
    max_timestamp = F.coalesce(
        F.unix_micros(F.max(FEED_TIMESTAMP_COLUMNS[feed])), F.lit(_MIN_WATERMARK)
    )
    return (
        sightings.agg(max_timestamp.alias("last"), F.count("*").alias("sightings"))
        .first()
        .asDict()
    )


def _get_stored_watermark(state_table: MergeOnReadTable) -> dict[str, int] | None:
    current_version = state_table.current()
    return current_version and current_version.notes.get("mark")


def _build_ad_states(sightings: DataFrame, tables: InputTables) -> DataFrame:
    latest_df = rents.latest_sightings(
        sightings, "city_id", "location_text", "rent_text", "area_m2"
    )
    ads_df = latest_df.withColumn(
        "rent_per_m2", rent_per_m2(parse_rent("rent_text"), "area_m2")
    )
    ads_df = materialize(ads_df.drop("rent_text", "area_m2"))
    priced_df = ads_df.filter("rent_per_m2 IS NOT NULL")
    matches_df = locations.match_zones(
        priced_df, tables["zones"], tables["phrase_book"]
    )
    return rents.assign_zones(ads_df, matches_df)


def _build_place_states(sightings: DataFrame, tables: InputTables) -> DataFrame:
    return businesses.get_latest_states(sightings, tables["zones"])
