"""Serialization of shapes to well-known text (WKT) and GeoJSON."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column, record
from zonescout.functions.geometry import signed_area


def to_wkt(kind: ColumnOrName, shape: ColumnOrName) -> Column:
    """Serialize a shape as a WKT POINT, LINESTRING or MULTIPOLYGON.

    Coordinates have seven decimals, matching the precision of OpenStreetMap (OSM).
    """
    kind, shape = as_column(kind), as_column(shape)

    def format_ring(vertices: Column) -> Column:
        return _to_wkt_list(
            vertices, lambda xy: F.format_string("%.7f %.7f", xy[0], xy[1])
        )

    polygons_wkt = _to_wkt_list(shape, lambda rings: _to_wkt_list(rings, format_ring))
    type_prefix = F.when(kind == "point", "POINT ").otherwise("LINESTRING ")
    return F.when(
        kind == "polygon", F.concat(F.lit("MULTIPOLYGON "), polygons_wkt)
    ).otherwise(F.concat(type_prefix, format_ring(shape[0][0])))


def apply_right_hand_rule(shape: ColumnOrName) -> Column:
    """Orient shells counter-clockwise and holes clockwise, as required by RFC 7946."""

    def orient_ring(ring: Column, index: Column) -> Column:
        return F.when((signed_area(ring) > 0) == (index == 0), ring).otherwise(
            F.reverse(ring)
        )

    return F.transform(shape, lambda polygon: F.transform(polygon, orient_ring))


def to_geojson(shape: ColumnOrName, properties: Sequence[str]) -> Column:
    """Serialize a shape as a one-line MultiPolygon Feature with the given columns as properties."""
    feature = record(
        type=F.lit("Feature"),
        geometry=record(type=F.lit("MultiPolygon"), coordinates=as_column(shape)),
        properties=F.struct(*properties),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def _to_wkt_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
    return F.concat(
        F.lit("("), F.array_join(F.transform(items, format_item), ", "), F.lit(")")
    )
