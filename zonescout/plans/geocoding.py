"""Geocode free-text addresses using OSM data, an address register and zone boundaries.

The sources are combined into a gazetteer of house numbers, junctions and streets per zone and city.
Each address is expanded into match candidates, and the most precise gazetteer match is selected.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescout.concurrency import run_concurrently
from zonescout.functions.addresses import parse_address, street_key
from zonescout.functions.geometry import HAS_VALID_POSITION, distance_m
from zonescout.functions.tags import tag
from zonescout.functions.text import normalize_words
from zonescout.operators.proximity import join_within_distance
from zonescout.operators.skew import lookup_join
from zonescout.plans import zones as zoning
from zonescout.plans.features import resolve_way_vertices
from zonescout.storage.scratch import materialize

# Match candidates for an address, ordered from most to least precise.
_MATCH_CANDIDATES_SQL = """stack(6,
    1, 'house',            street, house,
    2, 'between_houses',   street, house,
    3, 'junction',         street, side_street,
    4, 'street',           street, NULL,
    5, 'street_near_zone', street, NULL,
    6, 'zone',             NULL,   NULL
) AS (preference, precision, street, detail)"""

# Gazetteer join key. A null zone_id denotes a city-wide entry.
_GAZETTEER_KEY = ["city_id", "zone_id", "precision", "street", "detail"]
_POSITION_COLUMNS = ["latitude", "longitude"]


def geocode(
    addresses: DataFrame,
    elements: DataFrame,
    way_nodes: DataFrame,
    zones: DataFrame,
    register: DataFrame | None = None,
    near_zone_m: float = 1500,
) -> DataFrame:
    """Add ``latitude``, ``longitude``, ``precision`` and ``radius_m`` to every address.

    ``addresses`` must have distinct rows with ``city_id``, ``address`` and a nullable ``zone_id``.
    An address is matched within its zone if the zone has a boundary, and city-wide otherwise.
    ``precision`` is the first of these levels that matches:

    - 'house': an OSM node or ``register`` point with the same street and house number;
    - 'between_houses': interpolated between the nearest lower and higher numbers known in the zone;
    - 'junction': a node shared by the street and the side street;
    - 'street': the street's most central node;
    - 'street_near_zone': the node closest to the zone centre, if the street is outside the zone;
    - 'zone': the zone centre;
    - 'none': no match, so the coordinates are null.

    Street names are not unique, so city-wide matches get a suffix, as in 'street_in_city'.

    ``radius_m`` is the positional uncertainty. It covers the farthest equally good candidate or,
    for the zone fallbacks, the distance to the zone centre or the zone's equal-area radius.
    """
    zone_centres = materialize(
        zoning.with_centre_and_area(zones.filter("boundary IS NOT NULL")).selectExpr(
            "city_id",
            "zone_id",
            *_POSITION_COLUMNS,
            "1000 * sqrt(area_km2 / pi()) AS radius_m",
        )
    )
    parsed, points = run_concurrently(
        addresses.sparkSession,
        lambda: materialize(_parse_addresses(addresses, zone_centres)),
        lambda: materialize(
            _extract_address_points(elements, way_nodes, zones, register)
        ),
    )
    street_nodes = points.filter("precision = 'street'").drop("precision", "detail")
    gazetteer_parts = [
        _select_central_points(
            _add_city_wide_rows(points).unionByName(
                _find_junctions(parsed, street_nodes)
            )
        ),
        _interpolate_house_numbers(parsed, points),
        _find_streets_near_zones(parsed, street_nodes, zone_centres, near_zone_m),
        zone_centres.withColumn("precision", F.lit("zone")),
    ]
    gazetteer = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), gazetteer_parts
    )
    candidates = parsed.selectExpr("given", "city_id", "zone_id", _MATCH_CANDIDATES_SQL)
    precision = F.expr("precision || nvl2(zone_id, '', '_in_city') AS precision")
    best_match = F.min_by(
        F.struct(*_POSITION_COLUMNS, precision, "radius_m"),
        F.when(F.isnotnull("latitude"), F.col("preference")),
    )
    return (
        lookup_join(candidates, gazetteer, _GAZETTEER_KEY)
        .groupBy("given")
        .agg(best_match.alias("best"))
        .select("given.*", "best.*")
        .fillna("none", "precision")
    )


def _parse_addresses(addresses: DataFrame, zone_centres: DataFrame) -> DataFrame:
    """Parse each address into components, keeping the input row in the ``given`` struct.

    ``zone_id`` is set to null if the zone has no boundary.
    """
    bounded_zones = zone_centres.selectExpr("zone_id", "zone_id AS outlined_zone")
    return lookup_join(addresses, bounded_zones, ["zone_id"]).select(
        F.struct(*addresses.columns).alias("given"),
        "city_id",
        F.col("outlined_zone").alias("zone_id"),
        *(
            component.alias(name)
            for name, component in parse_address("address").items()
        ),
    )


def _extract_address_points(
    elements: DataFrame,
    way_nodes: DataFrame,
    zones: DataFrame,
    register: DataFrame | None,
) -> DataFrame:
    """Extract the nodes of named roads and the address points that fall within a zone."""
    roads = elements.filter("osm_type = 'way' AND tags['highway'] IS NOT NULL").select(
        F.col("osm_id").alias("way_id"), street_key(tag("name")).alias("street")
    )
    road_points = (
        resolve_way_vertices(roads.dropna(), elements, way_nodes)
        .select("street", *_POSITION_COLUMNS)
        .dropna()
    )
    houses = elements.filter("osm_type = 'node'").select(
        street_key(tag("addr:street")).alias("street"),
        normalize_words(tag("addr:housenumber")).alias("detail"),
        *_POSITION_COLUMNS,
    )
    if register is not None:
        register_points = register.filter(HAS_VALID_POSITION).select(
            street_key("street").alias("street"),
            F.col("house_no").cast("string"),
            *_POSITION_COLUMNS,
        )
        # Many roads are unnamed in OSM, so register points are also used as street nodes.
        houses = houses.union(register_points)
        road_points = road_points.union(register_points.drop("house_no").dropna())
    points = (
        houses.dropna()
        .union(road_points.selectExpr("street", "NULL", *_POSITION_COLUMNS))
        .distinct()
    )
    return (
        zoning.locate_points(points, zones, "city_id")
        .filter("zone_id IS NOT NULL")
        .withColumn("precision", F.expr("IF(detail IS NULL, 'street', 'house')"))
        .select(*_GAZETTEER_KEY, *_POSITION_COLUMNS)
    )


def _interpolate_house_numbers(parsed: DataFrame, points: DataFrame) -> DataFrame:
    """Interpolate requested house numbers between the nearest known numbers on the same street."""
    street_cols = ["city_id", "zone_id", "street"]
    number = F.expr("try_cast(detail AS int) AS number")
    known_houses = (
        points.select("*", number)
        .filter("number IS NOT NULL")
        .groupBy(*street_cols, "number")
        .agg(
            F.expr(
                "struct(number, avg(latitude) latitude, avg(longitude) longitude) AS known"
            )
        )
    )
    requested_houses = (
        parsed.selectExpr(*street_cols, "house AS detail")
        .select("*", number)
        .dropna()
        .distinct()
    )

    def last_known_house(order: Column) -> Column:
        return F.last("known", ignorenulls=True).over(
            Window.partitionBy(*street_cols).orderBy(order)
        )

    fraction = F.expr("(number - below.number) / (above.number - below.number)")
    below, above = F.col("below"), F.col("above")
    gap_m = distance_m(
        "below.latitude", "below.longitude", "above.latitude", "above.longitude"
    )
    return (
        known_houses.unionByName(requested_houses, allowMissingColumns=True)
        .withColumns(
            {
                "below": last_known_house(F.asc("number")),
                "above": last_known_house(F.desc("number")),
            }
        )
        .filter("below.number < number AND number < above.number")
        .select(
            *street_cols,
            "detail",
            F.lit("between_houses").alias("precision"),
            *(
                (below[axis] + fraction * (above[axis] - below[axis])).alias(axis)
                for axis in _POSITION_COLUMNS
            ),
            (F.greatest(fraction, 1 - fraction) * gap_m).alias("radius_m"),
        )
    )


def _find_junctions(parsed: DataFrame, street_nodes: DataFrame) -> DataFrame:
    """Find the nodes shared by two streets, limited to street pairs that appear in an address."""
    junction_addresses = parsed.filter("street != side_street")
    street_pairs = junction_addresses.selectExpr(
        "city_id", "zone_id", "street", "side_street AS detail"
    ).distinct()
    scoped_nodes = _add_city_wide_rows(street_nodes)
    main_street_nodes = lookup_join(
        scoped_nodes, street_pairs, ["city_id", "zone_id", "street"], "inner"
    )
    side_street_nodes = street_nodes.withColumnRenamed("street", "detail")
    junctions = main_street_nodes.join(
        side_street_nodes, ["detail", *_POSITION_COLUMNS], "semi"
    )
    return junctions.withColumn("precision", F.lit("junction"))


def _add_city_wide_rows(points: DataFrame) -> DataFrame:
    return points.withColumn("zone_id", F.explode(F.array("zone_id", F.lit(None))))


def _select_central_points(points: DataFrame) -> DataFrame:
    """For each gazetteer key, select the point closest to the group's centroid."""
    centroids = points.groupBy(*_GAZETTEER_KEY).agg(
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    )
    centroid_distance = distance_m(
        *_POSITION_COLUMNS, "mean_latitude", "mean_longitude"
    )
    return (
        lookup_join(points, centroids, _GAZETTEER_KEY)
        .withColumn("offset_m", F.round(centroid_distance, 2))
        .groupBy(*_GAZETTEER_KEY)
        .agg(
            F.min(F.struct("offset_m", *_POSITION_COLUMNS)).alias("central"),
            F.expr("min(offset_m) + max(offset_m) AS radius_m"),
        )
        .select(*_GAZETTEER_KEY, "central.latitude", "central.longitude", "radius_m")
    )


def _find_streets_near_zones(
    parsed: DataFrame,
    street_nodes: DataFrame,
    zone_centres: DataFrame,
    max_distance_m: float,
) -> DataFrame:
    """Find each requested street's nearest node within ``max_distance_m`` of the zone centre.

    A branch may be named after a neighbouring zone, so its street can lie outside the named zone.
    """
    requested_streets = (
        parsed.select("city_id", "zone_id", "street").dropna().distinct()
    )
    origins = lookup_join(
        requested_streets, zone_centres.drop("radius_m"), ["city_id", "zone_id"]
    )
    return (
        join_within_distance(
            origins,
            street_nodes.drop("zone_id"),
            max_distance_m,
            same=["city_id", "street"],
        )
        .groupBy(*requested_streets.columns)
        .agg(
            F.min(F.struct("distance_m", "target_latitude", "target_longitude")).alias(
                "closest"
            )
        )
        .selectExpr(
            *requested_streets.columns,
            "'street_near_zone' AS precision",
            "closest.target_latitude AS latitude",
            "closest.target_longitude AS longitude",
            "closest.distance_m AS radius_m",
        )
    )
