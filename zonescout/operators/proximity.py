"""Spatial joins on great-circle distance, implemented as equi-joins on grid cells.

All grid rows have the same height, and the number of columns varies by row to keep cells roughly
square, so a given radius behaves the same at every latitude.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import EARTH_RADIUS_M, distance_m
from zonescout.operators.skew import never_broadcast, salt_skewed_keys


def join_within_distance(
    origins: DataFrame,
    targets: DataFrame,
    metres: float,
    same: Sequence[str] = (),
    how: str = "inner",
    targets_per_task: int | None = None,
    cell_metres: float | None = None,
) -> DataFrame:
    """Join each origin to the targets within ``metres`` that match on the ``same`` columns.

    Both inputs have ``latitude`` and ``longitude`` and share no other columns except ``same``. The
    result has the columns of both, with the target's position renamed to ``target_latitude`` and
    ``target_longitude``, plus ``distance_m``. With a left join, any origin can also have rows with
    a null target.

    Adaptive query execution splits cells that are skewed on one side only. If both sides can be
    skewed, set ``targets_per_task`` to salt the join, which costs an extra pass over the targets.

    Cells are ``metres`` wide by default, so each origin is replicated to about nine cells. If the
    targets are sparse, a larger ``cell_metres`` gives the same pairs with less replication.
    """
    origin_cells = with_cells_in_reach(origins, metres, cell_metres or metres)
    target_cells = with_grid_cell(targets, cell_metres or metres).withColumnsRenamed(
        {"latitude": "target_latitude", "longitude": "target_longitude"}
    )
    join_keys = ["cell", *same]
    if targets_per_task:
        target_cells, origin_cells = salt_skewed_keys(
            target_cells, origin_cells, join_keys, targets_per_task
        )
        join_keys.append("salt")
    target_keys = {key: f"_target_{key}" for key in join_keys}
    predicates = [f"{key} = {target_key}" for key, target_key in target_keys.items()]
    predicates.append(
        f"abs(latitude - target_latitude) <= {_metres_to_degrees(metres)!r}D"
    )
    distance = distance_m(
        "latitude", "longitude", "target_latitude", "target_longitude"
    )
    join_condition = F.expr(" AND ".join(predicates)) & (distance <= metres)
    return (
        never_broadcast(origin_cells)
        .join(target_cells.withColumnsRenamed(target_keys), join_condition, how)
        .withColumn("distance_m", distance)
        .drop("cell", "salt", *target_keys.values())
    )


def with_grid_cell(points: DataFrame, cell_metres: float) -> DataFrame:
    """Add ``cell``, the ID of the grid cell that contains the point."""
    height_deg = _metres_to_degrees(cell_metres)
    return (
        points.selectExpr("*", f"floor(latitude / {height_deg!r}D) AS _row")
        .selectExpr("*", _column_count_sql(height_deg))
        .selectExpr(*points.columns, _cell_id_sql(_column_index_sql("longitude")))
    )


def with_cells_in_reach(
    points: DataFrame, metres: float, cell_metres: float
) -> DataFrame:
    """Explode each point into one row per ``cell`` that may contain a point within ``metres``."""
    radius_deg = _metres_to_degrees(metres)
    height_deg = _metres_to_degrees(cell_metres)
    south, north = (
        f"floor((latitude {sign} {radius_deg!r}D) / {height_deg!r}D)" for sign in "-+"
    )
    # The circle's half-width in longitude. A circle containing a pole spans all longitudes.
    half_width = (
        f"IF(abs(latitude) + {radius_deg!r}D >= 90, 180, degrees(asin("
        f"least(1, {math.sin(math.radians(radius_deg))!r}D / cos(radians(latitude)))))) AS _spread"
    )
    west = _column_index_sql("longitude - _spread")
    east = _column_index_sql("longitude + _spread")
    return (
        points.selectExpr("*", half_width)
        .selectExpr("*", f"explode(sequence({south}, {north})) AS _row")
        .selectExpr("*", _column_count_sql(height_deg))
        .selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + _columns - 1))) _column",
        )
        .selectExpr(*points.columns, _cell_id_sql("_column"))
    )


def _metres_to_degrees(metres: float) -> float:
    """Convert an arc length to degrees, padded so that rounding cannot drop a pair at the limit."""
    return math.degrees(metres / EARTH_RADIUS_M) + 1e-7


def _column_count_sql(height_deg: float) -> str:
    mid_latitude = f"(_row + 0.5D) * {height_deg!r}D"
    return f"greatest(1, floor({360 / height_deg!r}D * cos(radians({mid_latitude})))) AS _columns"


def _column_index_sql(longitude: str) -> str:
    return f"floor(({longitude}) / 360 * _columns)"


def _cell_id_sql(column_index: str) -> str:
    return f"shiftleft(_row, 32) + pmod({column_index}, _columns) AS cell"
