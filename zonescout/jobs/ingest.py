"""Jobs that ingest files from the raw folder into tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonescout.concurrency import run_concurrently
from zonescout.functions.tags import CATEGORY_TAGS
from zonescout.plans import businesses, deliveries, features, file_figures, relations
from zonescout.plans.profiles import profile_nulls
from zonescout.sources import delimited, extracts, pages, responses, workbooks
from zonescout.sources.landed import filter_by_kind, get_rejected_files
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.merged import MergeOnReadTable
from zonescout.storage.scratch import materialize


def audit_landed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the landing area for empty, corrupt and duplicate files before loading."""
    return deliveries.audit_files(InputTables(spark, input_dir)["landed_files"])


def read_osm_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read overlapping OSM extracts, keeping the latest version of each element.

    Publishes ``map_elements`` (with all tags) and ``rejected_extracts`` (malformed files).
    """
    output = OutputFolder(spark, output_dir)
    decoded = extracts.open_extracts(_read_landed_files(spark, input_dir, "osm_xml"))
    elements = _decode_and_publish(
        decoded, extracts.newest_elements, output, "map_elements", "rejected_extracts"
    )
    return extracts.flatten_elements(elements)


def assemble_relations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each OSM relation's member ways into polygons, or report the failure reason.

    Publishes ``relation_boundaries`` (with the geometries) and ``rejected_extracts``.
    """
    *_, boundaries = _assemble_extracts(
        InputTables(spark, input_dir), OutputFolder(spark, output_dir)
    )
    return relations.compute_geometry_metrics(boundaries)


def pois_from_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each city's named cafes, gyms and pharmacies directly from landed OSM extracts.

    POIs may be nodes, ways or relations. Publishes the same datasets as ``assemble_relations``,
    plus ``unassembled_businesses`` (businesses omitted because they have no assembled boundary).
    """
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    elements, way_nodes, boundaries = _assemble_extracts(tables, output)
    elements_with_boundaries = relations.with_boundaries(elements, boundaries)
    output["unassembled_businesses"].publish(
        relations.find_unassembled_relations(elements, boundaries, CATEGORY_TAGS)
    )
    return features.find_named_features_in_cities(
        elements_with_boundaries, way_nodes, tables["cities"], CATEGORY_TAGS
    )


def read_workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all workbooks into one table of text cells with their file, row and header.

    Publishes ``workbook_cells`` and ``rejected_workbooks`` (unreadable files).
    """
    output = OutputFolder(spark, output_dir)
    decoded = workbooks.open_workbooks(
        _read_landed_files(spark, input_dir, *workbooks.WORKBOOK_KINDS)
    )
    return _decode_and_publish(
        decoded, workbooks.sheet_cells, output, "workbook_cells", "rejected_workbooks"
    )


def clean_rental_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse rent ad workbooks into priced listings with English locations.

    Publishes ``rental_listings`` (all sheet columns), ``rental_listing_nulls`` (missing values
    per column) and ``rejected_rent_workbooks`` (with rejection reasons).
    """
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    decoded = _open_rent_workbooks(tables["landed_files"])
    parse_listings = partial(
        deliveries.priced_sheet_rows, phrase_book=tables["phrase_book"]
    )
    published = _decode_and_publish(
        decoded, parse_listings, output, "rental_listings", "rejected_rent_workbooks"
    )
    listings = published.drop("other_cells")
    output["rental_listing_nulls"].publish(profile_nulls(listings))
    return listings


def union_scrape_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union scrape workbooks with differing schemas, recording each row's source file.

    Publishes ``scraped_listings`` and ``rejected_scrape_workbooks``.
    """
    output = OutputFolder(spark, output_dir)
    decoded = workbooks.open_workbooks(
        _read_landed_files(spark, input_dir, "scrape_workbook")
    )
    return _decode_and_publish(
        decoded,
        deliveries.stacked_scrapes,
        output,
        "scraped_listings",
        "rejected_scrape_workbooks",
    )


def load_census_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load census CSV files and return every record with its validation status.

    Publishes valid records as ``population``, invalid records with their raw fields as
    ``quarantined_census_records``, and files with unexpected headers as ``rejected_census_files``.
    """
    output = OutputFolder(spark, output_dir)
    decoded = materialize(
        delimited.open_census_files(_read_landed_files(spark, input_dir, "census_csv"))
    )
    records = delimited.parse_census_records(decoded)
    valid_records = records.filter("status = 'ok'").drop("fields", "status")
    invalid_records = records.filter("status != 'ok'").selectExpr(
        "file_path", "record_no", "status AS reason", "fields"
    )
    run_concurrently(
        spark,
        lambda: output["population"].publish(valid_records),
        lambda: output["quarantined_census_records"].publish(invalid_records),
        lambda: output["rejected_census_files"].publish(get_rejected_files(decoded)),
    )
    return records.drop("city_id", "landed_at", "fields")


def zone_figures_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each zone's population density and rents from landed census files and rent workbooks.

    Duplicate files are counted once. Publishes ``zone_figures``, plus ``unused_files`` and
    ``unused_records`` with the reason for each exclusion.
    """
    tables = InputTables(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    zones = tables["zones"]
    files = filter_by_kind(tables["landed_files"], "census_csv", "rent_workbook")
    duplicate_files = materialize(deliveries.find_duplicate_files(files))

    def drop_duplicate_files(decoded: DataFrame) -> DataFrame:
        return materialize(decoded.join(duplicate_files, "file_path", "anti"))

    def load_census() -> tuple[DataFrame, DataFrame]:
        decoded = drop_duplicate_files(
            delimited.open_census_files(filter_by_kind(files, "census_csv"))
        )
        records = delimited.parse_census_records(decoded).drop("fields")
        return materialize(
            file_figures.assign_census_zones(records, zones)
        ), get_rejected_files(decoded)

    def load_rents() -> tuple[DataFrame, DataFrame]:
        decoded = drop_duplicate_files(_open_rent_workbooks(files))
        rows = deliveries.parse_rent_sheets(decoded, tables["phrase_book"])
        ads_with_zones = file_figures.assign_rent_zones(
            materialize(rows.drop("title", "other_cells")), zones
        )
        return materialize(ads_with_zones), get_rejected_files(decoded)

    (records, rejected_csvs), (ads, rejected_workbooks) = run_concurrently(
        spark, load_census, load_rents
    )
    rejected_duplicates = duplicate_files.selectExpr(
        "file_path", "'copy of ' || copy_of"
    )
    metrics_version, *_ = run_concurrently(
        spark,
        lambda: output["zone_figures"].publish(
            file_figures.zone_figures(records, ads, zones)
        ),
        lambda: output["unused_records"].publish(
            file_figures.unused_records(records, ads)
        ),
        lambda: output["unused_files"].publish(
            rejected_csvs.union(rejected_workbooks).union(rejected_duplicates)
        ),
    )
    return metrics_version.read()


def tags_from_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot wide map exports with differing schemas into one long-format table of tags."""
    return delimited.unpivot_export_tags(
        _read_landed_files(spark, input_dir, "wide_csv")
    ).distinct()


def flag_out_of_area(
    spark: SparkSession, input_dir: str, country: str = "EG", dial_code: str = "20"
) -> DataFrame:
    """Classify exported businesses as inside the country, outside it or unknown."""
    tags = delimited.unpivot_export_tags(
        _read_landed_files(spark, input_dir, "wide_csv")
    )
    return deliveries.classify_by_country(tags, country, dial_code)


def extract_directory_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse saved directory pages into listing rows with their page URL and position."""
    files = _read_landed_files(spark, input_dir, "directory_page")
    return pages.directory_cards(files.select("file_path", "body"))


def read_place_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten saved places API responses into one row per business.

    Publishes ``place_responses`` and ``rejected_responses`` (unreadable or error responses).
    """
    output = OutputFolder(spark, output_dir)
    parsed = responses.parse_responses(
        _read_landed_files(spark, input_dir, "places_json")
    )
    return _decode_and_publish(
        parsed,
        responses.latest_results,
        output,
        "place_responses",
        "rejected_responses",
    )


def upsert_place_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed responses into the stored business table and return each place's outcome.

    If the output folder has no ``places`` table, it is initialized from each place's latest
    sighting. It is a ``MergeOnReadTable``, so each batch writes only the places that it changes.
    Invalid responses are quarantined in ``rejected_responses``.
    """
    table_path = OutputFolder(spark, output_dir).path("places")
    places = MergeOnReadTable(spark, table_path, businesses.latest_sightings)

    def read_or_initialize_places() -> DataFrame:
        if places.current() is None:
            places.reset(InputTables(spark, input_dir)["place_sightings"])
        return places.read()

    existing, incoming = run_concurrently(
        spark,
        read_or_initialize_places,
        lambda: read_place_responses(spark, input_dir, output_dir),
    )
    places.merge(businesses.filter_newer_than_stored(incoming, places.parts()))
    return businesses.with_upsert_outcome(places.read(), existing, incoming)


def _decode_and_publish(
    decoded: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    output: OutputFolder,
    dataset_name: str,
    rejected_dataset_name: str,
) -> DataFrame:
    """Decode the files once, publish their rows and the rejected files, and return the rows."""
    decoded = materialize(decoded)
    version, _ = run_concurrently(
        output.spark,
        lambda: output[dataset_name].publish(to_rows(decoded)),
        lambda: output[rejected_dataset_name].publish(get_rejected_files(decoded)),
    )
    return version.read()


def _assemble_extracts(
    tables: InputTables, output: OutputFolder
) -> tuple[DataFrame, ...]:
    """Return the elements, way nodes and assembled relations of all OSM extracts.

    Includes ``area_extracts`` if that table exists.
    """
    columns = ["file_path", "landed_at", "body"]
    files = filter_by_kind(tables["landed_files"], "osm_xml").select(*columns)
    if "area_extracts" in tables:
        files = files.union(tables["area_extracts"].select(*columns))
    decoded = materialize(extracts.open_extracts(files))
    output["rejected_extracts"].publish(get_rejected_files(decoded))
    latest_elements = materialize(extracts.newest_elements(decoded))
    elements, way_nodes, members = extracts.to_map_tables(latest_elements)
    boundaries = relations.assemble(elements, way_nodes, members)
    return elements, way_nodes, output["relation_boundaries"].publish(boundaries).read()


def _open_rent_workbooks(files: DataFrame) -> DataFrame:
    decoded = workbooks.open_workbooks(filter_by_kind(files, "rent_workbook"))
    return workbooks.validate_headers(
        decoded, deliveries.RENT_HEADER, deliveries.LOCATION_HEADER
    )


def _read_landed_files(spark: SparkSession, input_dir: str, *kinds: str) -> DataFrame:
    return filter_by_kind(InputTables(spark, input_dir)["landed_files"], *kinds)
