"""Point-in-polygon and shape-intersection joins, treating degrees as planar coordinates.

Shapes are exploded into one row per edge and indexed by grid cell, so both joins are equi-joins
whose predicates run in generated code. A point is tested against only the few edges at its
latitude, regardless of how many vertices the boundary has.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.operators.skew import never_broadcast
from zonescout.storage.scratch import materialize


class Grid(NamedTuple):
    """Cells per degree, which affect only performance. Powers of two keep cell boundaries exact."""

    rows: int
    columns: int


# For many points in neighbourhood- or city-sized areas. Cells are about 430 m by 1.5 km.
FINE_GRID = Grid(rows=256, columns=64)
# For few points in shapes of any size, where the number of cells per shape matters more.
COARSE_GRID = Grid(rows=16, columns=1)
_INTERSECTION_GRID = Grid(rows=64, columns=32)

# Cast a ray east from the point. An edge includes its lower endpoint but not its upper one.
_RAY_CROSSES_EDGE = """
    ray_cell = cell AND y1 <= latitude AND latitude < y2 AND longitude >= west
    AND (x2 - x1) * (latitude - y1) > (longitude - x1) * (y2 - y1)
"""

# The edges' bounding boxes overlap, and neither edge lies entirely on one side of the other.
_EDGES_INTERSECT = """
    cell = area_cell AND y1 <= v2 AND v1 <= y2
    AND least(x1, x2) <= greatest(u1, u2) AND least(u1, u2) <= greatest(x1, x2)
    AND sign((x2 - x1) * (v1 - y1) - (u1 - x1) * (y2 - y1))
      * sign((x2 - x1) * (v2 - y1) - (u2 - x1) * (y2 - y1)) <= 0
    AND sign((u2 - u1) * (y1 - v1) - (x1 - u1) * (v2 - v1))
      * sign((u2 - u1) * (y2 - v1) - (x2 - u1) * (v2 - v1)) <= 0
"""


def join_containing_areas(
    points: DataFrame, areas: DataFrame, grid: Grid = FINE_GRID
) -> DataFrame:
    """Join each point to every area that contains it, returning the point and area key columns.

    ``points`` has distinct rows with ``latitude`` and ``longitude``; ``areas`` has a ``shape``
    and its key columns. A point on a boundary is treated as shifted infinitesimally east, and by
    far less north, so it falls in exactly one of two adjacent areas.
    """
    crossing_counts = _count_ray_crossings(points, areas, grid, "inner")
    return crossing_counts.filter("crossings % 2 = 1").drop("crossings")


def first_containing(
    points: DataFrame, areas: DataFrame, grid: Grid = FINE_GRID
) -> DataFrame:
    """Return every point with its first containing area and the number of matches, ``area_count``.

    Inputs are as for ``join_containing_areas``. Areas are ordered by their first column, which
    must be unique. The area columns are null for points outside every area.
    """
    is_inside = F.expr("crossings % 2 = 1")
    keys = _get_key_columns(areas)
    first_area_columns = [
        F.min_by(key, F.when(is_inside, F.col(keys[0]))).alias(key) for key in keys
    ]
    return (
        _count_ray_crossings(points, areas, grid, "left")
        .groupBy(*points.columns)
        .agg(*first_area_columns, F.count_if(is_inside).alias("area_count"))
    )


class AreaIndex:
    """A spatial index of area edges, built once and reused across streaming micro-batches."""

    def __init__(self, areas: DataFrame, grid: Grid = FINE_GRID):
        (self._key,), self._grid = _get_key_columns(areas), grid
        self._edges = materialize(_index_edges_by_ray_cell(areas, grid))

    def first_containing(self, points: DataFrame) -> DataFrame:
        """Return the distinct points inside any area, each with its minimum matching area key.

        If ``points`` is a small materialized table, it is broadcast and no edges are shuffled.
        """
        return (
            _with_ray_cell(points, self._grid)
            .join(self._edges, F.expr(_RAY_CROSSES_EDGE))
            .groupBy(*points.columns, self._key)
            .agg(F.count("*").alias("crossings"))
            .filter("crossings % 2 = 1")
            .groupBy(*points.columns)
            .agg(F.min(self._key).alias(self._key))
        )


def join_intersecting_areas(shapes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the distinct pairs of a shape and an area that intersect, boundaries included.

    Both tables have a ``shape`` and its key columns, and ``shapes`` also has a ``kind``. Each is
    scanned three times. If two boundaries do not intersect, every ring lies entirely inside or
    outside the other shape, so testing one vertex per ring is enough.
    """
    area_renames = {"cell": "area_cell", "x1": "u1", "y1": "v1", "x2": "u2", "y2": "v2"}
    area_edges = _index_edges_by_crossed_cell(
        areas, _INTERSECTION_GRID
    ).withColumnsRenamed(area_renames)
    edge_intersections = _index_edges_by_crossed_cell(shapes, _INTERSECTION_GRID).join(
        area_edges, F.expr(_EDGES_INTERSECT)
    )
    shapes_in_areas = join_containing_areas(_get_ring_start_points(shapes), areas)
    areas_in_shapes = join_containing_areas(
        _get_ring_start_points(areas), shapes.filter("kind = 'polygon'"), COARSE_GRID
    )
    key_columns = [*_get_key_columns(areas), *_get_key_columns(shapes)]
    return (
        edge_intersections.select(*key_columns)
        .union(shapes_in_areas.select(*key_columns))
        .union(areas_in_shapes.select(*key_columns))
        .distinct()
    )


def _count_ray_crossings(
    points: DataFrame, areas: DataFrame, grid: Grid, how: str
) -> DataFrame:
    """Count the edges of each nearby area that a point's ray crosses. An odd count means inside."""
    # A floating-point sum can differ in its last bit when a lost task is recomputed, so such
    # columns must not be used as partition keys.
    non_float_columns = [
        name
        for name, data_type in points.dtypes
        if data_type not in ("float", "double")
    ]
    return (
        _with_ray_cell(points, grid)
        .join(_index_edges_by_ray_cell(areas, grid), F.expr(_RAY_CROSSES_EDGE), how)
        # One shuffle by point serves both this aggregation and the callers' per-point aggregation.
        .repartition("latitude", "longitude", *non_float_columns)
        .groupBy(*points.columns, *_get_key_columns(areas))
        .agg(F.count("cell").alias("crossings"))
    )


def _with_ray_cell(points: DataFrame, grid: Grid) -> DataFrame:
    cell = _cell_id_sql(
        f"floor(latitude * {grid.rows})", f"floor(longitude * {grid.columns})"
    )
    return points.selectExpr("*", f"{cell} AS ray_cell")


def _index_edges_by_ray_cell(areas: DataFrame, grid: Grid) -> DataFrame:
    """Index each edge by the cells from which a ray can reach it.

    Cells west of the edge's ring are skipped, because a ray cast from there crosses the ring an
    even number of times.
    """
    passthrough_columns = [*_get_key_columns(areas), "west"]
    return _explode_edges_to_cells(
        _explode_edges_to_grid_rows(areas, grid),
        grid,
        "west",
        "greatest(x1, x2)",
        passthrough_columns,
    )


def _index_edges_by_crossed_cell(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Index each edge by the cells that it passes through."""

    def interpolate_x(y: str, if_horizontal: str) -> str:
        return (
            f"IF(y1 = y2, {if_horizontal}, x1 + (x2 - x1) * (({y} - y1) / (y2 - y1)))"
        )

    entry_x = interpolate_x(f"greatest(y1, cell_row / {grid.rows})", "x1")
    exit_x = interpolate_x(f"least(y2, (cell_row + 1) / {grid.rows})", "x2")
    west = f"least({entry_x}, {exit_x}) - 1e-9"
    east = f"greatest({entry_x}, {exit_x}) + 1e-9"
    return _explode_edges_to_cells(
        _explode_edges_to_grid_rows(shapes, grid),
        grid,
        west,
        east,
        _get_key_columns(shapes),
    )


def _explode_edges_to_cells(
    edges: DataFrame,
    grid: Grid,
    west: str,
    east: str,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    first, last = (f"floor(({x}) * {grid.columns})" for x in (west, east))
    return (
        edges.selectExpr("*", f"explode(sequence({first}, {last})) AS cell_column")
        .selectExpr(
            *passthrough_columns,
            f"{_cell_id_sql('cell_row', 'cell_column')} AS cell",
            "x1",
            "y1",
            "x2",
            "y2",
        )
        .transform(never_broadcast)
    )


def _explode_edges_to_grid_rows(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Explode shapes into one row per edge and grid row. A point becomes a zero-length edge.

    The lower endpoint comes first, so adjacent shapes evaluate an identical test on a shared edge.
    """
    keys = _get_key_columns(shapes)
    edge_count = "greatest(size(ring) - 1, 1)"
    grid_rows = f"sequence(floor(y1 * {grid.rows}), floor(y2 * {grid.rows}))"
    return (
        shapes.selectExpr(*keys, "explode(flatten(shape)) AS ring")
        .selectExpr(
            *keys,
            "array_min(ring)[0] AS west",
            f"slice(ring, 1, {edge_count}) AS a",
            f"slice(ring, -{edge_count}, {edge_count}) AS b",
        )
        .selectExpr(*keys, "west", "inline(arrays_zip(a, b))")
        .selectExpr(
            *keys,
            "west",
            "IF(a[1] <= b[1], a[0], b[0]) AS x1",
            "least(a[1], b[1]) AS y1",
            "IF(a[1] <= b[1], b[0], a[0]) AS x2",
            "greatest(a[1], b[1]) AS y2",
        )
        .selectExpr("*", f"explode({grid_rows}) AS cell_row")
    )


def _get_ring_start_points(shapes: DataFrame) -> DataFrame:
    keys = _get_key_columns(shapes)
    rings = shapes.selectExpr(*keys, "posexplode(flatten(shape)) AS (ring_no, ring)")
    return rings.selectExpr(
        *keys, "ring_no", "ring[0][1] AS latitude", "ring[0][0] AS longitude"
    )


def _cell_id_sql(row: str, column: str) -> str:
    return f"shiftleft({row}, 32) + {column}"


def _get_key_columns(shapes: DataFrame) -> list[str]:
    return [name for name in shapes.columns if name != "shape"]
