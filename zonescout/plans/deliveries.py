"""Validation and cleaning of files delivered to the raw folder."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.rents import parse_rent
from zonescout.functions.text import null_if_empty, strip_text
from zonescout.operators.skew import lookup_join
from zonescout.plans.locations import translate
from zonescout.sources.extracts import open_extracts
from zonescout.sources.landed import get_file_statuses, filter_by_kind
from zonescout.sources.responses import is_json
from zonescout.sources.workbooks import (
    WORKBOOK_KINDS,
    cell,
    open_workbooks,
    explode_sheet_rows,
)
from zonescout.storage.scratch import materialize

# Column headers in rent workbooks.
RENT_HEADER = "rent(EGP)"
LOCATION_HEADER = "location"
TITLE_HEADER, AREA_HEADER = "title", "area(m2)"

# Maps scrape workbook headers to output column names.
SCRAPE_COLUMNS = {
    "web_scraper_order": "web_scraper_order",
    "web_scraper_start_url": "web_scraper_start_url",
    "PharmacyName": "pharmacy_name",
    "Address": "address",
    "phone": "phone",
    "Website": "website",
}


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's size and status, and the earliest file it exactly duplicates, if any.

    Files are compared by SHA-256 digest, so their contents are never shuffled.
    """
    files = _with_digest(files)
    metadata_columns = ["file_path", "file_kind", "landed_at", "size_bytes", "digest"]
    other_files = files.filter(~F.col("file_kind").isin(*WORKBOOK_KINDS, "osm_xml"))
    json_error = F.when(
        (F.col("file_kind") == "places_json") & ~is_json("body"), "not valid JSON"
    )
    statuses_by_kind = [
        get_file_statuses(open_workbooks(filter_by_kind(files, *WORKBOOK_KINDS))),
        get_file_statuses(open_extracts(filter_by_kind(files, "osm_xml"))),
        other_files.withColumn("problem", json_error),
    ]
    statuses = materialize(
        reduce(
            DataFrame.union,
            (df.select(*metadata_columns, "problem") for df in statuses_by_kind),
        )
    )
    return _with_copy_of(statuses).selectExpr(
        "file_path",
        "file_kind",
        "size_bytes",
        "CASE WHEN size_bytes = 0 THEN 'empty' WHEN problem IS NULL THEN 'ok'"
        " ELSE 'unreadable' END AS status",
        "copy_of",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return ``(file_path, copy_of)`` for the duplicates ``audit_files`` reports, without parsing."""
    digests = materialize(_with_digest(files).drop("body"))
    return _with_copy_of(digests).select("file_path", "copy_of").dropna()


def priced_sheet_rows(workbooks: DataFrame, phrase_book: DataFrame) -> DataFrame:
    """Return the rows from ``parse_rent_sheets`` that have a non-null rent."""
    return (
        parse_rent_sheets(workbooks, phrase_book)
        .filter("rent_egp IS NOT NULL")
        .drop("city_id")
    )


def parse_rent_sheets(workbooks: DataFrame, phrase_book: DataFrame) -> DataFrame:
    """Extract rows from rent workbooks, parsing rents and translating locations to English.

    Cells under unrecognized headers are kept in the ``other_cells`` map.
    """
    known_headers = [RENT_HEADER, LOCATION_HEADER, TITLE_HEADER, AREA_HEADER]
    rows = explode_sheet_rows(workbooks).select(
        "file_path",
        "city_id",
        "row_no",
        parse_rent(cell(RENT_HEADER)).alias("rent_egp"),
        cell(LOCATION_HEADER).alias("location"),
        cell(TITLE_HEADER).alias("title"),
        cell(AREA_HEADER).alias("area_text"),
        F.map_filter("cells", lambda header, _: ~header.isin(known_headers)).alias(
            "other_cells"
        ),
    )
    return translate(rows, phrase_book, source="location")


def stacked_scrapes(workbooks: DataFrame) -> DataFrame:
    """Combine the rows of scrape workbooks into a common schema, with their source file names."""
    return explode_sheet_rows(workbooks).select(
        "file_path",
        "row_no",
        *(cell(header).alias(column) for header, column in SCRAPE_COLUMNS.items()),
        F.substring_index("file_path", "/", -1).alias("source_file"),
    )


def classify_by_country(
    tags: DataFrame, country: str = "EG", dial_code: str = "20"
) -> DataFrame:
    """Classify each exported element as 'inside' or 'outside' the country, or as 'unknown'.

    Searching by city name also returns same-named places in other countries, and wide-format
    exports have no coordinates. The address country is used if present, falling back to the dial
    code of an international phone number.
    """
    tag_columns = {
        "addr:country": "country",
        "phone": "phone",
        "contact:phone": "contact_phone",
    }
    elements = tags.groupBy("file_path", "osm_type", "osm_id").agg(
        *(
            F.min(F.when(F.col("tag_key") == key, F.col("tag_value"))).alias(column)
            for key, column in tag_columns.items()
        )
    )
    country_matches = F.upper(null_if_empty(strip_text("country"))) == country.upper()
    phone = F.regexp_replace(F.coalesce("phone", "contact_phone"), "[^-+0-9]", "")
    dial_code_matches = F.when(
        phone.rlike(r"^(\+|00)"), phone.rlike(rf"^(\+|00){dial_code}")
    )
    is_domestic = F.coalesce(country_matches, dial_code_matches)
    evidence = F.when(country_matches.isNotNull(), "country").when(
        dial_code_matches.isNotNull(), "phone"
    )
    return elements.select(
        "file_path",
        "osm_type",
        "osm_id",
        F.when(is_domestic, "inside")
        .when(~is_domestic, "outside")
        .otherwise("unknown")
        .alias("verdict"),
        evidence.alias("evidence"),
    )


def _with_digest(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"size_bytes": F.length("body").cast("bigint"), "digest": F.sha2("body", 256)}
    )


def _with_copy_of(digests: DataFrame) -> DataFrame:
    originals = (
        digests.filter("size_bytes > 0")
        .groupBy("file_kind", "digest")
        .agg(F.expr("min_by(file_path, struct(landed_at, file_path)) AS original"))
    )
    matched = lookup_join(digests, originals, ["file_kind", "digest"])
    return matched.withColumn("copy_of", F.nullif("original", "file_path"))
