"""Build geometries and centroids for tagged OSM elements and spatially join them to cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import centroid
from zonescout.functions.notation import to_wkt
from zonescout.functions.tags import CATEGORY_TAGS, TagQuery, has_any_tag, tag
from zonescout.operators.containment import join_intersecting_areas
from zonescout.operators.skew import lookup_join, never_broadcast
from zonescout.storage.scratch import materialize

# A closed way is an area unless it is a highway or barrier; an explicit area tag takes precedence.
_ENCLOSES_AREA = """
    tags['area'] <=> 'yes'
    OR NOT tags['area'] <=> 'no' AND tags['highway'] IS NULL AND tags['barrier'] IS NULL
"""
_POINT_SHAPE = "array(array(array(array(longitude, latitude))))"


def resolve_way_vertices(
    ways: DataFrame, elements: DataFrame, way_nodes: DataFrame, few: bool = False
) -> DataFrame:
    """Return one row per way and ``seq``, with the ``ways`` columns, ``node_id`` and coordinates.

    ``latitude`` and ``longitude`` are both null if the node is missing or lacks either coordinate.

    Set ``few`` if ``ways`` is a materialized, small subset of the map. Both large tables are then
    pre-filtered with semi joins: during the scan if the ids are small enough to broadcast, and
    otherwise in their only full shuffle.
    """
    nodes = elements.filter("osm_type = 'node'")
    positions = nodes.selectExpr("osm_id AS node_id", "latitude", "longitude").dropna()
    if few:
        way_nodes = materialize(way_nodes.join(ways, "way_id", "semi"))
        positions = positions.join(way_nodes, "node_id", "semi")
    node_refs = lookup_join(
        never_broadcast(way_nodes.distinct()), ways.distinct(), ["way_id"], "inner"
    )
    return lookup_join(node_refs, never_broadcast(positions.distinct()), ["node_id"])


def build_way_paths(
    ways: DataFrame, elements: DataFrame, way_nodes: DataFrame, few: bool = False
) -> DataFrame:
    """Return each distinct way with its ordered vertices as ``path`` and an ``is_broken`` flag.

    A way's vertices are deduplicated and collected into one row, whose size is bounded by the OSM
    limit of 2,000 nodes per way.
    """
    # Union in the ways themselves so that a way with no nodes still produces a row.
    vertex = "IF(seq IS NULL, NULL, struct(seq, node_id, longitude, latitude))"
    return (
        resolve_way_vertices(ways, elements, way_nodes, few)
        .unionByName(ways, allowMissingColumns=True)
        .groupBy(*ways.columns)
        .agg(
            F.expr(f"sort_array(collect_list({vertex})) AS path"),
            F.expr("count(seq) > count(latitude) OR count(seq) < 2 AS is_broken"),
        )
    )


def assemble_ways(elements: DataFrame, way_nodes: DataFrame) -> DataFrame:
    """Return each way as a 'line' or 'polygon' with ``coords``, or 'broken' if nodes are missing."""
    ways = elements.filter("osm_type = 'way'").selectExpr(
        "osm_id AS way_id", f"{_ENCLOSES_AREA} AS encloses_area"
    )
    return _with_geometry_kind(build_way_paths(ways, elements, way_nodes))


def build_shapes(
    elements: DataFrame,
    way_nodes: DataFrame,
    where: Column | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Return one ``(osm_type, osm_id, kind, shape)`` row per tagged element that has a geometry.

    ``where`` filters elements before ways are assembled. ``extra_columns`` are additional output
    columns derived from the element, such as its name. Tags are scanned only once.
    """
    selected = elements.filter(
        F.size("tags") > 0 if where is None else where
    ).withColumns(extra_columns)
    required_columns = [
        "osm_type",
        "osm_id",
        "latitude",
        "longitude",
        "boundary",
        *extra_columns,
    ]
    selected = materialize(
        selected.selectExpr(*required_columns, f"{_ENCLOSES_AREA} AS encloses_area")
    )
    node_and_relation_shapes = (
        selected.filter(
            "osm_type = 'node' AND latitude IS NOT NULL AND longitude IS NOT NULL"
            " OR osm_type = 'relation' AND boundary IS NOT NULL"
        )
        .dropDuplicates(["osm_id", "osm_type"])
        .selectExpr(
            "osm_type",
            "osm_id",
            "IF(osm_type = 'node', 'point', 'polygon') AS kind",
            f"IF(osm_type = 'node', {_POINT_SHAPE}, boundary) AS shape",
            *extra_columns,
        )
    )
    ways = selected.filter("osm_type = 'way'").selectExpr(
        "osm_id way_id", "encloses_area", *extra_columns
    )
    way_shapes = (
        _with_geometry_kind(
            build_way_paths(ways, elements, way_nodes, few=where is not None),
            *extra_columns,
        )
        .filter("kind != 'broken'")
        .selectExpr("'way'", "way_id", "kind", "array(array(coords))", *extra_columns)
    )
    return node_and_relation_shapes.union(way_shapes)


def with_centroid(features: DataFrame) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of each shape's centroid."""
    return features.withColumn("centre", centroid("kind", "shape")).selectExpr(
        *features.columns, "centre.y AS latitude", "centre.x AS longitude"
    )


def join_to_cities(features: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per intersecting city and feature, with a ``centroid_inside`` flag."""
    features = materialize(with_centroid(features))
    # Emit each line or polygon's centroid as an extra point, so one spatial join tests both.
    shapes_and_centroids = features.selectExpr(
        "osm_type",
        "osm_id",
        "kind AS feature_kind",
        "inline(slice(array("
        "  struct(kind, shape),"
        f"  struct('point' AS kind, {_POINT_SHAPE} AS shape)"
        "), 1, IF(kind = 'point', 1, 2)))",
    )
    return (
        join_intersecting_areas(shapes_and_centroids, _select_city_shapes(cities))
        .groupBy("city_id", "osm_type", "osm_id", "feature_kind")
        .agg(
            F.expr("bool_or(kind = feature_kind) AS touches"),
            F.expr("bool_or(kind = 'point') AS centroid_inside"),
        )
        .filter("touches")
        .selectExpr(
            "city_id", "osm_type", "osm_id", "feature_kind AS kind", "centroid_inside"
        )
    )


def extract_named_features(
    elements: DataFrame, way_nodes: DataFrame, queries: dict[str, TagQuery]
) -> DataFrame:
    """Return named features matching any tag query, with their ``categories`` and centroids."""
    category_matches = _category_match_columns(queries)
    named_features = build_shapes(
        elements,
        way_nodes,
        where=tag("name").isNotNull() & F.coalesce(*category_matches).isNotNull(),
        name=tag("name"),
        categories=F.array_compact(F.array(*category_matches)),
    )
    return with_centroid(named_features)


def find_named_features_in_cities(
    elements: DataFrame,
    way_nodes: DataFrame,
    cities: DataFrame,
    queries: dict[str, TagQuery],
) -> DataFrame:
    """Return one row per named feature, matching ``category`` and intersecting city."""
    named_features = materialize(extract_named_features(elements, way_nodes, queries))
    intersections = join_intersecting_areas(
        named_features.select("osm_type", "osm_id", "kind", "shape"),
        _select_city_shapes(cities),
    )
    return named_features.join(
        intersections.drop("kind"), ["osm_type", "osm_id"]
    ).select(
        F.explode("categories").alias("category"),
        "city_id",
        "osm_type",
        "osm_id",
        "name",
        "latitude",
        "longitude",
    )


def points_of_interest(
    elements: DataFrame, way_nodes: DataFrame, cities: DataFrame, query: TagQuery
) -> DataFrame:
    """Return each city's distinct ``(name, latitude, longitude)`` for features matching ``query``.

    A shop mapped twice at the same coordinates is deduplicated, while a chain's branches are kept.
    """
    named_features = find_named_features_in_cities(
        elements, way_nodes, cities, {"wanted": query}
    )
    return named_features.select("city_id", "name", "latitude", "longitude").distinct()


def export_named_features_as_wkt(
    elements: DataFrame, way_nodes: DataFrame
) -> DataFrame:
    """Return every feature that has a name tag, with its geometry as well-known text (WKT)."""
    named_features = build_shapes(
        elements, way_nodes, where=tag("name").isNotNull(), name=tag("name")
    )
    return named_features.select(
        "osm_type", "osm_id", "name", to_wkt("kind", "shape").alias("wkt")
    )


def compute_tag_fill_rates(elements: DataFrame) -> DataFrame:
    """Compute the count and share of each business category's elements that have each tag key."""
    categorized = (
        elements.select("osm_id", "osm_type", "tags")
        .withColumn(
            "category", F.explode(F.array(*_category_match_columns(CATEGORY_TAGS)))
        )
        .filter("category IS NOT NULL")
        .dropDuplicates(["osm_id", "osm_type", "category"])
    )
    tag_stats = (
        categorized.select(
            "category", F.posexplode("tags").alias("position", "tag_key", "value")
        )
        .groupBy("category", "tag_key")
        .agg(
            F.count("*").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
            F.expr("count_if(position = 0) AS listed_first"),
        )
    )
    # Each element has exactly one tag at position 0, so these counts sum to the element count.
    element_counts = tag_stats.groupBy("category").agg(
        F.sum("listed_first").alias("elements")
    )
    return (
        lookup_join(tag_stats, element_counts, ["category"])
        .select("category", "tag_key", "elements", "filled", "distinct_values")
        .withColumn("fill_share", F.col("filled") / F.col("elements"))
    )


def _with_geometry_kind(paths: DataFrame, *extra_columns: str) -> DataFrame:
    kind = """CASE
        WHEN is_broken THEN 'broken'
        WHEN encloses_area AND size(path) >= 4 AND path[0].node_id = element_at(path, -1).node_id
            THEN 'polygon'
        ELSE 'line'
    END"""
    return paths.withColumn("kind", F.expr(kind)).selectExpr(
        "way_id",
        "kind",
        "size(path) AS node_count",
        "IF(kind = 'broken', NULL, transform(path, v -> array(v.longitude, v.latitude))) AS coords",
        *extra_columns,
    )


def _category_match_columns(queries: dict[str, TagQuery]) -> list[Column]:
    """Return one column per category: its name if the element's tags match, otherwise null."""
    return [F.when(has_any_tag(query), category) for category, query in queries.items()]


def _select_city_shapes(cities: DataFrame) -> DataFrame:
    return cities.selectExpr("city_id", "boundary AS shape")
