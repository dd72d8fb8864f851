"""Distance, area and centroid calculations.

A *shape* is an array of polygons, each an array of rings, each an array of
``[longitude, latitude]`` vertices; ring 0 is the shell and later rings are holes. Lines and
points are stored as single-ring shapes and distinguished by their geometry type, *kind*.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column, record

EARTH_RADIUS_M = 6_371_008.8
KM_PER_DEGREE = 111.19508

# Sources use (0, 0) as a placeholder for missing coordinates.
HAS_VALID_POSITION = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"

# Half the smallest area, in square degrees, that coordinates with seven decimals can enclose.
# Any smaller area is floating-point error.
_MIN_AREA = 2.5e-15


def distance_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(as_column(lat2) - as_column(lat1)) * 0.5)
    sin_half_dlon = F.sin(F.radians(as_column(lon2) - as_column(lon1)) * 0.5)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_M
    )


def to_square_km(square_degrees: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Convert a small planar area at the given latitude to square kilometres."""
    return as_column(square_degrees) * KM_PER_DEGREE**2 * F.cos(F.radians(latitude))


def perimeter_m(shape: ColumnOrName) -> Column:
    """Compute the total great-circle length of all rings in metres, including holes."""

    def ring_length(ring: Column) -> Column:
        def edge_length(end: Column, index: Column) -> Column:
            start = ring[F.greatest(index - 1, F.lit(0))]
            return distance_m(start[1], start[0], end[1], end[0])

        return _array_sum(F.transform(ring, edge_length))

    return _array_sum(F.transform(F.flatten(shape), ring_length))


def signed_area(ring: Column) -> Column:
    """Compute a ring's signed planar area, positive for counter-clockwise winding."""
    return _shoelace(ring)["twice_area"] / 2


def area_centroid(shape: ColumnOrName) -> Column:
    """Return a shape's planar area, excluding holes, and centroid as ``struct<weight, x, y>``."""

    def ring_centroid(ring: Column, index: Column) -> Column:
        def finish(sums: Column) -> Column:
            twice_area = sums["twice_area"]
            return record(
                weight=F.abs(twice_area) * F.when(index == 0, 0.5).otherwise(-0.5),
                x=ring[0][0] + F.try_divide(sums["x_moment"], twice_area * 3),
                y=ring[0][1] + F.try_divide(sums["y_moment"], twice_area * 3),
            )

        return _shoelace(ring, finish)

    ring_centroids = F.flatten(
        F.transform(shape, lambda polygon: F.transform(polygon, ring_centroid))
    )
    return _weighted_mean(ring_centroids)


def line_centroid(line: Column) -> Column:
    """Return a line's planar length and length-weighted centroid as ``struct<weight, x, y>``."""

    def midpoint(end: Column, index: Column) -> Column:
        start = line[F.greatest(index - 1, F.lit(0))]
        x1 = start[0]
        y1 = start[1]
        x2 = end[0]
        y2 = end[1]
        return record(
            weight=F.hypot(x2 - x1, y2 - y1), x=(x1 + x2) * 0.5, y=(y1 + y2) * 0.5
        )

    return _weighted_mean(F.transform(line, midpoint))


def centroid(kind: ColumnOrName, shape: ColumnOrName) -> Column:
    """Return the centroid as ``struct<weight, x, y>``, treating degrees as planar coordinates.

    A zero-area polygon falls back to its outline, and a zero-length line to its first vertex.
    """
    kind = as_column(kind)
    outline = as_column(shape)[0][0]

    def null_if_degenerate(candidate: Column, weight_threshold: float) -> Column:
        return F.get(
            F.filter(
                F.array(candidate), lambda point: point["weight"] > weight_threshold
            ),
            0,
        )

    return F.coalesce(
        F.when(kind == "polygon", null_if_degenerate(area_centroid(shape), _MIN_AREA)),
        F.when(kind != "point", null_if_degenerate(line_centroid(outline), 0.0)),
        record(weight=F.lit(0.0), x=outline[0][0], y=outline[0][1]),
    )


def _shoelace(ring: Column, finish=None) -> Column:
    """Compute shoelace sums relative to the first vertex to preserve precision on tiny rings."""
    x0, y0, zero = ring[0][0], ring[0][1], F.lit(0.0)

    def merge(acc: Column, vertex: Column) -> Column:
        x1 = acc["x"]
        y1 = acc["y"]
        x2 = vertex[0] - x0
        y2 = vertex[1] - y0
        cross = x1 * y2 - x2 * y1
        return record(
            x=x2,
            y=y2,
            twice_area=acc["twice_area"] + cross,
            x_moment=acc["x_moment"] + (x1 + x2) * cross,
            y_moment=acc["y_moment"] + (y1 + y2) * cross,
        )

    initial = record(x=zero, y=zero, twice_area=zero, x_moment=zero, y_moment=zero)
    return F.aggregate(ring, initial, merge, finish)


def _weighted_mean(points: Column) -> Column:
    """Reduce an array of ``struct<weight, x, y>`` to its weighted mean, skipping zero weights."""
    zero = F.lit(0.0)

    def merge(acc: Column, point: Column) -> Column:
        x = acc["x"]
        y = acc["y"]
        point_weight = point["weight"]
        total_weight = acc["weight"] + point_weight
        ratio = F.try_divide(point_weight, total_weight)
        updated = record(
            weight=total_weight,
            x=x + (point["x"] - x) * ratio,
            y=y + (point["y"] - y) * ratio,
        )
        return F.when(point_weight != 0, updated).otherwise(acc)

    return F.aggregate(points, record(weight=zero, x=zero, y=zero), merge)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
