"""Parse landed OpenStreetMap XML extracts."""

import io
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.tags import tag
from zonescout.operators.groups import latest_per_key
from zonescout.sources.landed import (
    decode_bodies,
    chunk_records,
    record_index_in_file,
    iter_xml_elements,
)

_ELEMENTS_SCHEMA = """array<struct<
    osm_type: string, id: string, version: string, lat: string, lon: string,
    tags: map<string,string>, tag_count: int,
    members: array<struct<ref: string, type: string, role: string>>>>"""

_OSM_TYPES = ("node", "way", "relation")

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def open_extracts(files: DataFrame) -> DataFrame:
    """Parse each file into chunks of elements in ``content``, or set ``problem`` if malformed.

    Spark's XML source is not used because it would return partial results for a truncated file.
    """
    return decode_bodies(files, _parse_elements, _ELEMENTS_SCHEMA)


def newest_elements(extracts: DataFrame) -> DataFrame:
    """Deduplicate elements across extracts, keeping the highest version, then the latest landed."""
    elements_df = extracts.select(
        "*", F.posexplode("content").alias("position", "element")
    ).select(
        "element.osm_type",
        _parse_number("element.id", _INTEGER_PATTERN, "bigint").alias("osm_id"),
        _parse_number("element.version", _INTEGER_PATTERN, "int").alias("osm_version"),
        _parse_number("element.lat", _DECIMAL_PATTERN, "double").alias("latitude"),
        _parse_number("element.lon", _DECIMAL_PATTERN, "double").alias("longitude"),
        "element.tags",
        "element.tag_count",
        "element.members",
        "file_path",
        "landed_at",
        record_index_in_file("position").alias("position"),
    )
    latest_df = latest_per_key(
        elements_df.dropna(subset=["osm_id", "osm_version"]),
        ["osm_type", "osm_id"],
        ["osm_version", "landed_at", "file_path", "position"],
    )
    return latest_df.drop("landed_at", "position")


def flatten_elements(elements_df: DataFrame) -> DataFrame:
    """Flatten ``newest_elements`` output, keeping only the name tag and comma-separated refs."""
    refs = F.array_compact("members.ref")
    return elements_df.select(
        "osm_type",
        "osm_id",
        "osm_version",
        "latitude",
        "longitude",
        tag("name").alias("name"),
        "tag_count",
        F.when(F.size(refs) > 0, F.array_join(refs, ",")).alias("refs"),
        "file_path",
    )


def to_map_tables(elements_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split ``newest_elements`` into elements (no boundaries), way nodes and relation members."""
    members_df = elements_df.select(
        "osm_type", "osm_id", F.posexplode("members").alias("seq", "member")
    )
    members_df = members_df.withColumn(
        "member_id", _parse_number("member.ref", _INTEGER_PATTERN, "bigint")
    )
    return (
        elements_df.select("osm_id", "osm_type", "tags", "latitude", "longitude"),
        members_df.filter("osm_type = 'way'").selectExpr(
            "osm_id way_id", "seq", "member_id node_id"
        ),
        members_df.filter("osm_type = 'relation'").selectExpr(
            "osm_id AS relation_id", "member.*", "member_id"
        ),
    )


def _parse_number(col_name: str, pattern: str, data_type: str) -> Column:
    return F.when(F.col(col_name).rlike(pattern), F.col(col_name).try_cast(data_type))


def _parse_elements(body: bytes) -> Iterator[list[dict]]:
    children = iter_xml_elements(io.BytesIO(body), depth=1)
    try:
        yield from chunk_records(
            _parse_element(child) for child in children if child.tag in _OSM_TYPES
        )
    except (ElementTree.ParseError, LookupError) as error:
        raise ValueError(f"not well-formed XML: {error}") from error


def _parse_element(element: ElementTree.Element) -> dict:
    tags = [child.attrib for child in element.findall("tag")]
    first_value_by_key = {
        attrs["k"]: attrs.get("v") for attrs in reversed(tags) if "k" in attrs
    }
    return {
        **element.attrib,
        "osm_type": element.tag,
        "tags": list(first_value_by_key.items()),
        "tag_count": len(tags),
        "members": [child.attrib for child in element if child.tag in ("nd", "member")],
    }
