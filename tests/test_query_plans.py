"""Test the physical plan properties that determine whether a job scales."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import BATCH_JOBS, physical_plan
from zonescout.concurrency import run_concurrently
from zonescout.jobs import competition, ingest, maps, ranking, rents
from zonescout.plans import locations, pharmacies
from zonescout.sources.tables import InputTables


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    captured_plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, path):
            captured_plans.append(physical_plan(writer._df))
            write(writer, path)

        return capture_and_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return captured_plans


def test_jobs_avoid_cross_joins_row_udfs_and_unpartitioned_windows(
    spark, odd_folder, plans
):
    results = run_concurrently(
        spark, *(partial(job, spark, odd_folder) for job in BATCH_JOBS.values())
    )
    assert len(plans) > len(results)
    unpartitioned_window = r"windowspecdefinition\((?:specified|[^,]+ (?:ASC|DESC))"
    forbidden_pattern = (
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{unpartitioned_window}"
    )
    for plan in [*plans, *map(physical_plan, results)]:
        assert not re.search(forbidden_pattern, plan), plan


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (rents.listing_rent_per_m2, "description"),
        (rents.match_rent_zones, "boundary"),
        (competition.assign_zones, "place_name"),
        (maps.road_segments, "boundary"),
    ],
)
def test_unused_large_columns_are_pruned(spark, settings, odd_folder, job, unread):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    read_schemas = re.findall("ReadSchema: .*", physical_plan(job(spark, odd_folder)))
    assert read_schemas
    assert not any(unread in schema for schema in read_schemas)


@pytest.mark.parametrize(("broadcast_bytes", "full_shuffles"), [(10**7, 0), (-1, 1)])
def test_osm_scans_are_filtered_by_semi_join_before_cafe_assembly(
    spark, settings, odd_folder, plans, broadcast_bytes, full_shuffles
):
    settings(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
        }
    )
    maps.extract_cafes(spark, odd_folder)
    plan_text = "\n".join(plans)
    tags_scan, way_nodes_scan, positions_scan = re.finditer(
        r".*FileScan.*/osm_.*ReadSchema: (.*)", plan_text
    )
    assert "tags" in tags_scan[1]
    assert (
        positions_scan[1]
        == "struct<osm_id:bigint,osm_type:string,latitude:double,longitude:double>"
    )
    for scan in (way_nodes_scan, positions_scan):
        below_semi_join = plan_text[: scan.start()].rpartition("LeftSemi")[2]
        assert "FileScan" not in below_semi_join
        assert below_semi_join.count("Exchange") == full_shuffles


def test_light_road_and_poi_joins_reuse_zone_edge_exchange(
    spark, settings, odd_folder, plans
):
    settings({"spark.sql.adaptive.enabled": False})
    ranking.rank_locations(spark, odd_folder)
    cell_exchanges = re.findall(
        r"(\w*Exchange) .*hashpartitioning\(cell#", "\n".join(plans)
    )
    assert sorted(cell_exchanges) == ["Exchange", "ReusedExchange", "ReusedExchange"]


def test_file_kind_filter_is_pushed_down_to_scan(spark, odd_folder):
    plan = physical_plan(ingest.extract_directory_listings(spark, odd_folder))
    assert "EqualTo(file_kind,directory_page)" in plan


def test_text_cleaning_does_not_shuffle(spark, odd_folder):
    tables = InputTables(spark, odd_folder)
    translated_df = locations.translate(tables["rent_ads"], tables["phrase_book"])
    for df in (
        translated_df,
        pharmacies.normalized_listings(tables["pharmacy_scrapes"]),
    ):
        assert "Exchange" not in physical_plan(df)
