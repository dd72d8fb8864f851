"""Readers for landed CSV files with per-file headers: census sheets and wide OSM exports.

Spark's CSV source requires files on disk that share one header, so it cannot be used here.
"""

import csv
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.census import activity_level, parse_grouped_int
from zonescout.functions.text import null_if_empty, strip_text
from zonescout.sources.landed import decode_bodies, chunk_records, record_index_in_file

# The expected header of a census sheet.
CENSUS_HEADER = [
    "Kism (District)",
    "Sub-District (Neighborhood)",
    "Estimated Population",
    "Relative Urban Activity",
]

_ELEMENT_ID_PATTERN = r"\A(node|way|relation)/([0-9]{1,18})\z"


def open_csv_files(files: DataFrame) -> DataFrame:
    """Parse files into ``content`` chunks of ``header`` and ``records``; errors set ``problem``."""
    content_schema = "struct<header: array<string>, records: array<array<string>>>"
    return decode_bodies(files, _table, content_schema)


def open_census_files(files: DataFrame) -> DataFrame:
    """Like ``open_csv_files``, but set ``problem`` if the header is not ``CENSUS_HEADER``."""
    header = F.col("content.header")
    mismatch_message = F.concat(F.lit("foreign header: "), F.array_join(header, ","))
    header_error = F.when(header.isNull(), "empty file").when(
        header != F.lit(CENSUS_HEADER), mismatch_message
    )
    return open_csv_files(files).withColumn(
        "problem", F.coalesce("problem", header_error)
    )


def parse_census_records(sheets: DataFrame) -> DataFrame:
    """Parse the records of valid sheets into typed columns, with ``status`` and raw ``fields``."""
    records = sheets.filter("problem IS NULL").select(
        "*", F.posexplode("content.records").alias("position", "fields")
    )
    is_well_formed = F.size("fields") == len(CENSUS_HEADER)
    district, neighborhood, population, activity = (
        F.when(is_well_formed, F.get("fields", i)) for i in range(4)
    )
    parsed = records.select(
        "file_path",
        (record_index_in_file("position") + 1).alias("record_no"),
        null_if_empty(strip_text(district)).alias("district"),
        null_if_empty(strip_text(neighborhood)).alias("neighborhood"),
        parse_grouped_int(population).alias("population"),
        activity_level(activity).alias("activity_level"),
        "city_id",
        "landed_at",
        "fields",
    )
    status = (
        F.when(~is_well_formed, "malformed")
        .when(F.isnull("district") | F.isnull("neighborhood"), "unnamed")
        .when(F.isnull("population"), "bad_population")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status)


def unpivot_export_tags(files: DataFrame) -> DataFrame:
    """Unpivot exports with an '@id' column and a column per tag into one row per non-empty tag.

    Records with a malformed ID or the wrong number of fields are skipped; duplicates are kept.
    """
    records = open_csv_files(files).selectExpr(
        "file_path", "content.header", "explode(content.records) AS fields"
    )
    element_id = F.expr("get(fields, int(array_position(header, '@id')) - 1)")
    return (
        records.filter("size(fields) = size(header)")
        .filter(element_id.rlike(_ELEMENT_ID_PATTERN))
        .select(
            "file_path",
            F.substring_index(element_id, "/", 1).alias("osm_type"),
            F.substring_index(element_id, "/", -1).try_cast("bigint").alias("osm_id"),
            F.arrays_zip("header", "fields").alias("tags"),
        )
        .selectExpr(
            "file_path", "osm_type", "osm_id", "inline(tags) AS (tag_key, tag_value)"
        )
        .filter("tag_value != '' AND tag_key NOT IN ('@id', 'FID')")
    )


def _table(body: bytes) -> Iterator[dict]:
    csv.field_size_limit(max(csv.field_size_limit(), len(body)))
    records = filter(
        None, csv.reader(io.TextIOWrapper(io.BytesIO(body), "utf-8-sig", newline=""))
    )
    header = next(records, None)
    for chunk in chunk_records(records):
        yield {"header": header, "records": chunk}
