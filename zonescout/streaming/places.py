"""Maintain the latest place records and per-zone counts from an unordered stream of sightings."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.operators.containment import AreaIndex
from zonescout.operators.parameters import create_literal_df
from zonescout.plans.businesses import is_active_business, latest_sightings
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.merged import MergeOnReadTable
from zonescout.storage.scratch import materialized
from zonescout.streaming import runner
from zonescout.streaming.messages import Feed

_DETAIL_COLUMNS = [
    "fetched_at",
    "place_name",
    "category",
    "latitude",
    "longitude",
    "business_status",
]
_PLACE_STATE_SCHEMA = """place_id string, fetched_at timestamp,
    standing struct<category: string, latitude: double, longitude: double>"""


def upsert_places(
    sightings: Feed, output: OutputFolder, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert each place's latest sighting and ``first_seen`` timestamp into ``latest_places``."""
    places_df = sightings.rows.selectExpr(
        "place_id", "fetched_at AS first_seen", *_DETAIL_COLUMNS
    )
    table = latest_places(output)
    if table.current() is None:
        table.reset(runner.create_empty_like(places_df))
    writer = places_df.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    runner.run_streaming_queries(
        output,
        trigger_interval,
        latest_places=writer,
        **sightings.quarantine(output, "latest_places"),
    )
    return table.read()


def latest_places(output: OutputFolder) -> MergeOnReadTable:
    """Open the table maintained by ``upsert_places``. Other applications may read it concurrently."""
    return MergeOnReadTable(
        output.spark, output.path("latest_places"), _merge_place_records
    )


def count_competitors(
    sightings: Feed,
    zones: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update business counts per zone and category in ``competitor_counts``.

    The ``competitor_standings`` state table tracks each place's category and coordinates, and the
    spatial index of zone edges is built once. Small batches scan both without shuffling them, and
    every batch writes only its changes.
    """
    counter = _CompetitorCounter(zones, output)
    writer = _standings(sightings.rows).writeStream.foreachBatch(counter.add)
    quarantine_writers = sightings.quarantine(output, "competitor_counts")
    runner.run_streaming_queries(
        output, trigger_interval, competitor_counts=writer, **quarantine_writers
    )
    return competitor_counts(output).read()


def competitor_counts(output: OutputFolder) -> MergeOnReadTable:
    """Open the table maintained by ``count_competitors``. Rows with a zero count are dropped."""
    return MergeOnReadTable(
        output.spark, output.path("competitor_counts"), _sum_changes
    )


class _CompetitorCounter:
    def __init__(self, zones: DataFrame, output: OutputFolder):
        self._zones = zones
        self._counts = competitor_counts(output)
        path = output.path("competitor_standings")
        self._standings = MergeOnReadTable(output.spark, path, latest_sightings)
        if self._standings.current() is None:
            if self._counts.current():
                raise FileNotFoundError(
                    f"the stored counts cannot be continued without {path}"
                )
            self._standings.reset(
                create_literal_df(output.spark, [], _PLACE_STATE_SCHEMA)
            )
        if self._counts.current() is None:
            schema = "zone_id bigint, category string, businesses bigint"
            self._counts.reset(create_literal_df(output.spark, [], schema))

    @cached_property
    def _index(self) -> AreaIndex:
        return AreaIndex(self._zones.selectExpr("zone_id", "boundary AS shape"))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the counts and the state table idempotently.

        A batch replayed after a restart is merged into the state table but not counted twice.
        Counts are written first because their deltas depend on the state before the batch.
        """
        with (
            materialized(latest_sightings(batch_df)) as latest_df,
            materialized(
                _get_state_updates(latest_df, self._standings.parts())
            ) as updates_df,
        ):
            if self._counts.current().notes.get("batch_id") != batch_id:
                self._count(updates_df, batch_id)
            self._standings.merge(updates_df.drop("before"))

    def _count(self, updates_df: DataFrame, batch_id: int) -> None:
        with materialized(_compute_net_changes(updates_df)) as changes_df:
            zone_changes_df = self._index.first_containing(changes_df)
            count_deltas_df = zone_changes_df.selectExpr(
                "zone_id", "category", "change AS businesses"
            )
            self._counts.merge(count_deltas_df, batch_id=batch_id)


def _standings(sightings_df: DataFrame) -> DataFrame:
    """Derive each sighting's ``standing``: its category and coordinates, or null if not active."""
    place_state = F.when(
        is_active_business(), F.struct("category", "latitude", "longitude")
    )
    return sightings_df.select("place_id", "fetched_at", place_state.alias("standing"))


def _get_state_updates(latest_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return records that are new or newer than the stored state, with that state in ``before``."""
    previous_df = latest_sightings(state_df.join(latest_df, "place_id", "semi"))
    previous_df = previous_df.selectExpr(
        "place_id", "fetched_at AS known_at", "standing AS before"
    )
    joined_df = latest_df.join(previous_df, "place_id", "left")
    return joined_df.filter("known_at IS NULL OR fetched_at > known_at").drop(
        "known_at"
    )


def _compute_net_changes(updates_df: DataFrame) -> DataFrame:
    """Return the nonzero net ``change`` in place count per category and coordinates."""
    return (
        updates_df.selectExpr("stack(2, before, -1, standing, 1) AS (standing, change)")
        .filter("standing IS NOT NULL")
        .select("standing.*", "change")
        .groupBy("category", "latitude", "longitude")
        .agg(F.expr("sum(change) AS change"))
        .filter("change != 0")
    )


def _sum_changes(changes: DataFrame) -> DataFrame:
    totals_df = changes.groupBy("zone_id", "category").agg(
        F.sum("businesses").alias("businesses")
    )
    return totals_df.filter("businesses != 0")


def _merge_place_records(rows: DataFrame) -> DataFrame:
    latest_details = F.max_by(F.struct(*_DETAIL_COLUMNS), "fetched_at").alias("latest")
    aggregated_df = rows.groupBy("place_id").agg(
        F.min("first_seen").alias("first_seen"), latest_details
    )
    return aggregated_df.select("place_id", "first_seen", "latest.*")
