"""Fixed-radius neighbour queries that avoid enumerating all pairs in dense areas.

Counting or linking neighbours in a hotspot of n sites does not require all n^2 pairs. Sites are
aggregated into a hierarchy of boxes: a box entirely within a site's radius counts as one weighted
neighbour, a box entirely outside it is pruned, and only a box that crosses the boundary is
expanded. Only dense boxes are subdivided, so a hotspot adds no work for the rest of the map.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import KM_PER_DEGREE, distance_m
from zonescout.operators.components import connected_components
from zonescout.operators.proximity import join_within_distance
from zonescout.operators.skew import lookup_join, never_broadcast
from zonescout.storage.scratch import materialize, materialize_and_count

MAX_SITES_PER_BOX = 128

# Side length of the root boxes as a fraction of the radius. A value below 1/sqrt(2) guarantees that
# all sites in a box are neighbours of one another.
_ROOT_BOX_SIDE_RATIO = 0.7
# Each level divides the side length by four; at this depth it is a fraction of a millimetre.
_MAX_DEPTH = 12
_ROUNDING_TOLERANCE_M = 1e-6


def sum_weights_within_distance(
    sites: DataFrame,
    radius_m: float,
    group_cols: Sequence[str],
    max_sites: int = MAX_SITES_PER_BOX,
) -> DataFrame:
    """Return ``(site, total_weight)``, summing over sites within the radius, including itself.

    ``sites`` has the schema described in ``neighbourhoods``, and ``site`` must be unique.
    """
    neighbours = neighbourhoods(sites, radius_m, group_cols, max_sites)
    return neighbours.groupBy("site").agg(F.sum("other_weight").alias("total_weight"))


def with_spatial_component(
    points: DataFrame,
    radius_m: float,
    group_cols: Sequence[str],
    max_sites: int = MAX_SITES_PER_BOX,
    cell_metres: float | None = None,
) -> DataFrame:
    """Add ``group``, the connected component ID when points within ``radius_m`` are linked.

    ``points`` must be materialized and have ``latitude``, ``longitude`` and ``group_cols``. All
    points in a box are connected, so components are computed on a graph whose nodes are boxes.
    """
    box_id = F.to_json(F.struct(*group_cols, _box_key(radius_m, 0)))
    positions = points.select(*group_cols, "latitude", "longitude").distinct()
    sites = positions.withColumns({"site": box_id, "weight": F.lit(1)})
    edges = (
        neighbourhoods(sites, radius_m, group_cols, max_sites, cell_metres)
        .filter("site < other")
        .groupBy(F.col("site").alias("source"), F.col("other").alias("target"))
        .agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"))
    )
    components = connected_components(materialize(edges))
    labelled = lookup_join(points.withColumn("node", box_id), components, ["node"])
    return labelled.selectExpr(*points.columns, "coalesce(component, node) AS group")


def neighbourhoods(
    sites: DataFrame,
    radius_m: float,
    group_cols: Sequence[str],
    max_sites: int = MAX_SITES_PER_BOX,
    cell_metres: float | None = None,
) -> DataFrame:
    """Return each site's neighbours as ``(site, latitude, longitude, other, other_weight)``.

    ``sites`` has one row per ``group_cols`` and position, with ``site`` and ``weight`` columns, and
    is read several times. Each output row represents one or more mutually neighbouring sites within
    ``radius_m`` of ``site``: ``other`` is one of them, and ``other_weight`` is their total weight.
    Every neighbour, including the site itself, is represented exactly once.

    ``cell_metres`` is passed to ``join_within_distance`` for the sites outside dense boxes.
    """
    origins = sites.select(*group_cols, "site", "latitude", "longitude")
    targets = sites.selectExpr(
        *group_cols, "site AS other", "weight AS other_weight", "latitude", "longitude"
    )
    output_cols = ["site", "latitude", "longitude", "other", "other_weight"]
    distance = distance_m(
        "latitude", "longitude", "target_latitude", "target_longitude"
    )
    target_renames = {"latitude": "target_latitude", "longitude": "target_longitude"}

    def build_boxes(df: DataFrame, level: int) -> tuple[DataFrame, int]:
        is_dense = (F.col("sites") > max_sites) & F.lit(level < _MAX_DEPTH)
        boxes = _summarize_boxes(df, radius_m, group_cols, level).withColumn(
            "is_crowded", is_dense
        )
        return materialize_and_count(boxes, F.col("is_crowded"))

    def join_dense_boxes(
        df: DataFrame, boxes: DataFrame, level: int, how: str
    ) -> DataFrame:
        keyed = df.withColumn("box", _box_key(radius_m, level))
        return keyed.join(boxes.filter("is_crowded"), [*group_cols, "box"], how).drop(
            "box"
        )

    def expand_boxes(pairs: DataFrame, children: DataFrame) -> DataFrame:
        return (
            never_broadcast(
                pairs.select(*origins.columns, F.col("box").alias("parent"))
            )
            .join(children.withColumnsRenamed(target_renames), [*group_cols, "parent"])
            .withColumn("distance_m", distance)
        )

    boxes, num_dense = build_boxes(targets, 0)
    sparse_targets = (
        join_dense_boxes(targets, boxes, 0, "anti") if num_dense else targets
    )
    results = [
        join_within_distance(
            origins, sparse_targets, radius_m, group_cols, cell_metres=cell_metres
        )
    ]
    if not num_dense:
        return results[0].select(*output_cols)

    # A box's centre is less than half the radius away from each of its sites.
    pairs = join_within_distance(
        origins, boxes.filter("is_crowded"), 1.5 * radius_m, group_cols
    )
    for level in count():
        frontier = materialize(pairs.filter(f"distance_m - extent_m <= {radius_m}"))
        results.append(frontier.filter(f"distance_m + extent_m <= {radius_m}"))
        boundary_pairs = frontier.filter(f"distance_m + extent_m > {radius_m}")
        if level:
            leaf_sites = targets.withColumn("parent", _box_key(radius_m, level))
            candidates = expand_boxes(
                boundary_pairs.filter("NOT is_crowded"), leaf_sites
            )
            results.append(candidates.filter(f"distance_m <= {radius_m}"))
        if not num_dense:
            return reduce(DataFrame.union, (df.select(*output_cols) for df in results))
        targets = materialize(join_dense_boxes(targets, boxes, level, "semi"))
        boxes, num_dense = build_boxes(targets, level + 1)
        pairs = expand_boxes(boundary_pairs.filter("is_crowded"), boxes)


def _box_key(radius_m: float, level: int) -> Column:
    root_side_deg = _ROOT_BOX_SIDE_RATIO * radius_m / (1000 * KM_PER_DEGREE)
    row, column = (
        f"floor({axis} / {root_side_deg!r}D * {4.0**level!r}D)"
        for axis in ("latitude", "longitude")
    )
    return F.expr(f"struct({row} AS y, {column} AS x)")


def _summarize_boxes(
    targets: DataFrame, radius_m: float, group_cols: Sequence[str], level: int
) -> DataFrame:
    """Aggregate sites per box, with their centre and ``extent_m``, their bounding radius."""
    corner_distance = F.greatest(
        *(
            distance_m("latitude", "longitude", edge, "east")
            for edge in ("south", "north")
        )
    )
    return (
        targets.groupBy(
            *group_cols,
            _box_key(radius_m, level - 1).alias("parent"),
            _box_key(radius_m, level).alias("box"),
        )
        .agg(
            F.count("*").alias("sites"),
            F.min("other").alias("other"),
            F.sum("other_weight").alias("other_weight"),
            F.expr("(min(latitude) + max(latitude)) / 2 AS latitude"),
            F.expr("(min(longitude) + max(longitude)) / 2 AS longitude"),
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
            F.max("longitude").alias("east"),
        )
        .withColumn("extent_m", corner_distance + _ROUNDING_TOLERANCE_M)
        .drop("south", "north", "east")
    )
