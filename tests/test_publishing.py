"""Test the datasets that jobs publish, including after failures and reruns."""

import codecs
import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_town
from tests.support import (
    assert_rows,
    assert_same_rows,
    connect_duckdb,
    read_exported_rows,
    to_sorted_tuples,
)
from zonescout import cli
from zonescout.jobs import (
    competition,
    directory,
    ingest,
    lake,
    maps,
    ranking,
    rents,
)
from zonescout.jobs.sql import load_statement
from zonescout.plans import locations, scoring
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def read_csv_files(root_dir: str, encoding: str) -> dict[Path, list[list[str]]]:
    rows_by_path = {}
    for path in Path(root_dir).rglob("*.csv"):
        assert path.read_bytes().startswith(codecs.BOM_UTF8) == (
            encoding == "utf-8-sig"
        )
        with path.open(encoding=encoding, newline="") as csv_file:
            rows_by_path[path] = list(csv.reader(csv_file))
    return rows_by_path


def test_cafe_csv_files_match_returned_rows(spark, odd_folder, tmp_path):
    cafes_df = maps.extract_cafes(spark, odd_folder, tmp_path)
    version = OutputFolder(spark, tmp_path)["cafes"].current()
    written_rows = []
    for path, (header, *rows) in read_csv_files(version.path, "utf-8-sig").items():
        assert header == ["name", "latitude", "longitude"]
        city_id = int(path.parent.name.removeprefix("city_id="))
        written_rows += [
            (city_id, name, float(lat), float(lon)) for name, lat, lon in rows
        ]
    assert_rows(cafes_df, written_rows)
    assert version.rows == len(written_rows)
    assert {"", " padded ", "cr\r\nlf", 'Say "Ah", then\\'} < {
        row[1] for row in written_rows
    }


def test_stable_export_path_contains_only_latest_export(spark, tmp_path):
    tables = odd_town.tables()
    for names in ("abc", "cd"):
        cafes = [
            (n, "node", {"amenity": "cafe", "name": name}, 31.05, 30.01, None)
            for n, name in enumerate(names)
        ]
        input_dir = odd_town.write(tmp_path / "in", tables | {"osm_elements": cafes})
        maps.extract_cafes(spark, input_dir, tmp_path / "out [1]")
    exported = [
        (partition, row["name"])
        for partition, row in read_exported_rows(tmp_path / "out [1]" / "cafes")
    ]
    assert sorted(exported) == [("city_id=1", "c"), ("city_id=1", "d")]


def test_nothing_is_written_if_no_feature_matches(spark, odd_folder, tmp_path):
    banks_dataset = OutputFolder(spark, tmp_path)["banks"]
    banks_df = maps.publish_points_of_interest(
        InputTables(spark, odd_folder), {"amenity": "bank"}, banks_dataset
    )
    assert banks_df.isEmpty()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "dataset", "encoding"),
    [
        (directory.normalize_pharmacy_listings, "pharmacy_listings", "utf-8"),
        (maps.export_feature_wkt, "features_wkt", "utf-8"),
        (ranking.zone_report, "zone_report", "utf-8-sig"),
    ],
)
def test_csv_exports_round_trip(spark, odd_folder, tmp_path, job, dataset, encoding):
    result_df = job(spark, odd_folder, tmp_path)
    parsers = [
        {"bigint": int, "double": float}.get(dtype) for _, dtype in result_df.dtypes
    ]

    def parse_row(row: list[str]) -> tuple:
        pairs = zip(parsers, row, strict=True)
        return tuple(
            (parse(text) if text else None) if parse else text for parse, text in pairs
        )

    files = read_csv_files(
        OutputFolder(spark, tmp_path)[dataset].current().path, encoding
    ).values()
    assert all(rows[0] == result_df.columns for rows in files)
    assert_rows(
        result_df.fillna(""), [parse_row(row) for rows in files for row in rows[1:]]
    )


def test_cleaned_ads_keep_all_columns_and_report_dropped_count(
    spark, odd_folder, tmp_path
):
    cleaned_df = rents.clean_rent_ads(spark, odd_folder, tmp_path)
    version = OutputFolder(spark, tmp_path)["rent_ads"].current()
    raw_ads = odd_town.tables()["rent_ads"]
    assert "description" in version.schema.names
    assert (
        version.notes["unpriced_ads"]
        == len({row[1] for row in raw_ads}) - cleaned_df.count()
        > 0
    )


def test_upsert_place_responses_is_idempotent(spark, odd_folder, tmp_path):
    first_run_df = ingest.upsert_place_responses(spark, odd_folder, tmp_path)
    rerun_df = ingest.upsert_place_responses(spark, odd_folder, tmp_path)
    assert first_run_df.select("outcome").distinct().count() == 4
    assert_rows(rerun_df.select("outcome").distinct(), [("stale",), ("untouched",)])
    assert_same_rows(rerun_df.drop("outcome"), first_run_df.drop("outcome"))
    changed_count = first_run_df.filter("outcome IN ('inserted', 'updated')").count()
    written_counts = [
        version.rows for version in OutputFolder(spark, tmp_path)["places"].history()
    ]
    assert written_counts[:2] == [0, changed_count]


def test_unified_pois_are_partitioned_by_category(spark, odd_folder, tmp_path):
    counts_df = (
        competition.unify_pois(spark, odd_folder, tmp_path).groupBy("category").count()
    )
    partition_dirs = tmp_path.glob("pois/v*/category=*")
    assert_rows(
        counts_df,
        [
            (path.name.partition("=")[2], len(pq.read_table(path)))
            for path in partition_dirs
        ],
    )


def test_rent_lake_is_consistent_after_failed_replayed_and_out_of_order_batches(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = InputTables(spark, odd_folder)
    rent_lake = lake.RentLake(OutputFolder(spark, tmp_path), tables["phrase_book"])
    batches = list(lake.split_by_quarter(tables["rent_ads"]).items())
    with monkeypatch.context() as patched, pytest.raises(SimulatedFailure):
        patched.setattr(locations, "translate", stop)
        rent_lake.land(*batches[2])
    for batch in [*reversed(batches), batches[-1]]:
        rent_lake.land(*batch)
    assert_same_rows(
        rent_lake.summary(),
        connect_duckdb(odd_folder).sql(load_statement("land_rent_lake")),
    )
    raw_df = rent_lake.read("raw")
    assert_same_rows(raw_df.drop("batch", "scrape_month"), tables["rent_ads"])
    assert_rows(raw_df.select("batch").distinct(), [(name,) for name, _ in batches])
    with pytest.raises(ValueError, match="folder name"):
        rent_lake.land("../elsewhere", tables["rent_ads"])


def assert_matches_full_recompute(
    rank_changes_df, cutoff, tables: dict, input_dir: Path
) -> None:
    """Assert that the old and new rankings in ``rank_changes_df`` match a full recompute."""

    def recompute_ranks(rows_by_table: dict) -> list[tuple]:
        ranks = to_sorted_tuples(
            connect_duckdb(odd_town.write(input_dir, rows_by_table)).sql(
                load_statement("rank_locations")
            )
        )
        return [(*row[:2], *row[-2:]) for row in ranks]

    key_cols = ["zone_id", "category"]
    snapshot = odd_town.snapshot_as_of(tables, cutoff)
    assert_rows(
        rank_changes_df.select(*key_cols, "old_score", "old_rank"),
        recompute_ranks(snapshot),
    )
    assert_rows(
        rank_changes_df.select(*key_cols, "score", "zone_rank"), recompute_ranks(tables)
    )
    assert rank_changes_df.filter("NOT rank_gain <=> old_rank - zone_rank").isEmpty()
    assert not rank_changes_df.filter("rank_gain != 0").isEmpty()


def test_cli_ranks_locations_with_custom_categories_and_weights(
    spark, odd_folder, tmp_path
):
    dir_args = ["--input-dir", odd_folder, "--output-dir", str(tmp_path)]
    cli.main(
        ["rank_locations", *dir_args, "--categories", "Cafe", "--weights", *"00001"]
    )
    output = OutputFolder(spark, tmp_path)
    normalized_df = scoring.complete(scoring.normalize(output["indicators"].read()))
    scores_df = output["ranking"].read().select("zone_id", "category", "score").dropna()
    expected_df = normalized_df.selectExpr(
        "zone_id", "'Cafe' AS category", "0 - competitors AS score"
    )
    assert_same_rows(scores_df, expected_df)
    assert not scores_df.filter("score = -1").isEmpty()


def test_cli_publishes_query_result_and_lists_its_versions(
    spark, odd_folder, tmp_path, capsys
):
    for _ in range(2):
        cli.main(
            ["zone_measures", "--input-dir", odd_folder, "--output-dir", str(tmp_path)]
        )
    cli.main(["status", "--output-dir", str(tmp_path)])
    current, superseded = OutputFolder(spark, tmp_path)["zone_measures"].history()
    assert (
        capsys.readouterr().out
        == f"current\t{current.path}\t16\nsuperseded\t{superseded.path}\n"
    )


def test_cli_rejects_negative_weight(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            "rank_locations --input-dir in --output-dir out --weights 1 1 1 -1 1".split()
        )
    assert "w_rent must be a non-negative number" in capsys.readouterr().err
