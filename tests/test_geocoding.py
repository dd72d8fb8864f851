"""Tests for geocoding on a synthetic street grid with known positions. Addresses are fictional."""

import itertools
import statistics

import pytest

from tests import odd_town
from tests.support import assert_same_rows, box, haversine, records, sample_data_dir
from zonescout.jobs import directory
from zonescout.jobs.inputs import map_tables
from zonescout.plans import geocoding, zones
from zonescout.sources.tables import InputTables

GRID_STEP_DEGREES = 0.002


def intersection_position(row: int, column: int) -> tuple[float, float]:
    return 31.001 + GRID_STEP_DEGREES * row, 30.001 + GRID_STEP_DEGREES * column


@pytest.fixture(scope="module")
def geocoded(spark, tmp_path_factory) -> dict[tuple[str, str], dict]:
    """Geocode listings on two adjacent 5x5 grid zones, with a same-named street in another city."""
    grid = itertools.product(range(5), range(10))
    elements = [
        (100 * r + c, "node", None, *intersection_position(r, c), None) for r, c in grid
    ]
    elements += [(900 + n, "node", None, 41.0, 40 + n / 1000, None) for n in range(3)]
    house_tags = {"addr:street": "Row1 Street", "addr:housenumber": "12A"}
    elements.append((999, "node", house_tags, 31.0031, 30.0042, None))
    streets = {f"Row{r} Street": [100 * r + c for c in range(10)] for r in range(5)}
    streets |= {
        f"El-Column{c} Road": [100 * r + c for r in range(5)] for c in range(10)
    }
    ways = list(enumerate([*streets.items(), ("El Column2 Road", [900, 901, 902])]))
    for way_id, (name, _) in ways:
        elements.append(
            (way_id, "way", {"highway": "service", "name": name}, None, None, None)
        )

    listings = [
        ("East", f"row{r} st., off el column{c} rd. - by the school")
        for r in range(5)
        for c in range(5, 10)
    ]
    listings += [
        ("West", text)
        for text in ("12a  ROW1 rd. -", "km 3, row2 rd.", "el column6 st.")
    ]
    listings += [("West", "7 unknown st."), ("West", None), ("Unknown", "unknown st.")]
    listings += [
        ("Unknown", "4 el column2 rd."),
        ("Vague", "row0 st. off el column1 rd."),
    ]
    listings += [("West", f"{house_no} unmapped st.") for house_no in (10, 15, 90)]
    address_points = [
        (n, "Unmapped Rd", 10 * n + 10, *intersection_position(4, 2 * n))
        for n in range(3)
    ]
    tables = {
        "address_points": [*address_points, (9, "Unmapped Rd", 15, 0.0, 0.0)],
        "osm_elements": elements,
        "osm_way_nodes": [
            (way_id, index, node_id)
            for way_id, way in ways
            for index, node_id in enumerate(way[1])
        ],
        "zones": [
            (1, 1, "D", "West", None, [[box(30, 31, 30.01, 31.01)]]),
            (2, 1, "D", "East", None, [[box(30.01, 31, 30.02, 31.01)]]),
            (3, 1, "D", "Vague", None, None),
            (4, 2, "D", "West", None, [[box(39.99, 40.99, 40.01, 41.01)]]),
        ],
        "pharmacy_scrapes": [
            (
                f"1-{n}",
                "url",
                f"A Pharmacy {locality} Branch",
                address,
                None,
                None,
                "file",
                1,
            )
            for n, (locality, address) in enumerate(listings)
        ],
    }
    input_dir = odd_town.write(tmp_path_factory.mktemp("grid"), tables)
    results = records(directory.geocode_directory_listings(spark, input_dir))
    assert len(results) == len(listings)
    return {(row["name"].split()[2], row["address_key"]): row for row in results}


def position_error_m(row: dict, position: tuple[float, float]) -> float:
    return haversine(row["latitude"], row["longitude"], *position)


def test_cross_street_addresses_resolve_to_junctions(geocoded):
    for r in range(5):
        for c in range(5, 10):
            row = geocoded["East", f"row{r} st., off el column{c} rd. - by the school"]
            assert (row["precision"], row["zone_id"]) == ("junction", 2)
            assert position_error_m(row, intersection_position(r, c)) < 0.01


@pytest.mark.parametrize(
    ("locality", "address", "precision", "position"),
    [
        ("West", "12a row1 rd. -", "house", (31.0031, 30.0042)),
        ("West", "km 3, row2 rd.", "street", intersection_position(2, 2)),
        ("West", "el column6 st.", "street_near_zone", intersection_position(2, 6)),
        ("West", "7 unknown st.", "zone", (31.005, 30.005)),
        ("West", "", "zone", (31.005, 30.005)),
        ("Unknown", "4 el column2 rd.", "street_in_city", intersection_position(2, 2)),
        (
            "Vague",
            "row0 st. off el column1 rd.",
            "junction_in_city",
            intersection_position(0, 1),
        ),
        ("West", "10 unmapped st.", "house", intersection_position(4, 0)),
        ("West", "15 unmapped st.", "between_houses", intersection_position(4, 1)),
        ("West", "90 unmapped st.", "street", intersection_position(4, 2)),
    ],
)
def test_selects_most_precise_match(geocoded, locality, address, precision, position):
    row = geocoded[locality, address]
    assert row["precision"] == precision
    assert position_error_m(row, position) < 0.01


def test_radius_covers_street_within_zone(geocoded):
    row = geocoded["West", "km 3, row2 rd."]
    assert row["radius_m"] == pytest.approx(
        position_error_m(row, intersection_position(2, 0)), abs=0.1
    )


def test_unmatched_address_has_null_position(geocoded):
    row = geocoded["Unknown", "unknown st."]
    assert (row["precision"], row["latitude"], row["radius_m"]) == ("none", None, None)


def test_returns_one_row_per_listing_on_edge_case_data(spark, odd_folder):
    listings_df = directory.dedupe_pharmacy_listings(spark, odd_folder)
    geocoded_df = directory.geocode_directory_listings(spark, odd_folder)
    assert_same_rows(geocoded_df.select("listing_id"), listings_df.select("listing_id"))


def test_geocodes_holdout_addresses_from_sample_register(spark):
    tables = InputTables(spark, sample_data_dir("sf0.01"))
    register_df = tables["address_points"]
    holdout_df = zones.locate_points(
        register_df.filter("point_id % 10 = 0").dropna(), tables["zones"], "city_id"
    )
    addresses_df = holdout_df.dropna().selectExpr(
        "city_id",
        "zone_id",
        "house_no || ' ' || street AS address",
        "array(latitude, longitude) AS truth",
    )
    reference_df = register_df.filter("point_id % 10 != 0")
    results = records(
        geocoding.geocode(
            addresses_df, *map_tables(tables), tables["zones"], reference_df
        )
    )

    def median_error_m(precision: str) -> float:
        return statistics.median(
            position_error_m(r, r["truth"])
            for r in results
            if r["precision"] == precision
        )

    assert median_error_m("between_houses") < 30
    assert (
        median_error_m("between_houses")
        < median_error_m("street")
        < median_error_m("zone")
    )
