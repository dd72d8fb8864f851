"""A small synthetic dataset that covers every input table with edge-case rows."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.made_up_files import CENSUS_HEADER, make_workbook
from tests.support import box, parse_utc
from zonescout.sources.tables import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
ZONE_NAMES = [
    "Mira",
    "Miro",
    "Old Mira",
    "Tamar",
    "El Dobra",
    "Kesh",
    "Lunat",
    "Safi",
    "Orbel",
]
ARABIC_NAMES = [
    "ميرا",
    "ميرو",
    "ميرا القديمة",
    "تمار",
    "الدبرة",
    "كيش",
    "لونات",
    "صافى",
    "أربل",
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    elements, way_nodes = _make_osm_rows(rng)
    return {
        "cities": _make_cities(),
        "zones": _zones(),
        "census_rows": _make_census_rows(rng),
        "osm_elements": elements,
        "osm_way_nodes": way_nodes,
        "light_strips": _make_light_strips(rng),
        "rent_ads": _make_rent_ads(rng),
        "place_sightings": _make_place_sightings(rng),
        "pharmacy_scrapes": _make_directory_scrapes(),
        "landed_files": _make_landed_files(),
        "area_extracts": [],
        "address_points": _make_register_rows(),
        "phrase_book": _make_phrase_book(),
        "site_outcomes": _make_site_outcomes(rng),
    }


def snapshot_as_of(
    rows_by_table: dict[str, list[tuple]], cutoff: datetime
) -> dict[str, list[tuple]]:
    """Return the tables, excluding ads sent and places fetched at or after the cutoff."""
    timestamp_indexes = {"rent_ads": 4, "place_sightings": 1}
    filtered_tables = {
        name: [r for r in rows_by_table[name] if r[index] < cutoff]
        for name, index in timestamp_indexes.items()
    }
    return rows_by_table | filtered_tables


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file with its declared schema."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in rows_by_table.items():
        schema = _arrow_schema(name)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _arrow_schema(table_name: str) -> pa.Schema:
    ddl = SCHEMAS[table_name].replace("map<string,string>", "map(string, string)")
    ddl = (
        ddl.replace("array<", "").replace(">", "[]").replace("timestamp", "timestamptz")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({ddl})")
        return pa.table(connection.sql("FROM shape")).schema


def _make_cities() -> list[tuple]:
    polygon_with_hole = [box(30, 31, 30.1, 31.1), box(30.07, 31.07, 30.09, 31.09)]
    return [
        (1, "Twin", [polygon_with_hole, [box(30.2, 31, 30.21, 31.01)[::-1]]]),
        (
            2,
            "Twin",
            [[[[30.05, 30.98], [30.15, 31.0], [30.05, 31.03], [30.05, 30.98]]]],
        ),
        (3, "South West", [[box(-0.02, -0.02, 0.02, 0.02)]]),
        (4, "Far North", [[box(19, 69.6, 19.1, 69.7)]]),
    ]


def _zones() -> list[tuple]:
    edges = [round(0.02 * step, 2) for step in range(4)]
    grid = [
        box(30 + edges[x], 31 + edges[y], 30 + edges[x + 1], 31 + edges[y + 1])[
            :: (-1) ** x
        ]
        for y in range(3)
        for x in range(3)
    ]
    aliases = [
        None,
        [],
        ["", None, "--", "Mira Old"],
        [" tamar ", "طمار"],
        ["Dobra"],
        ["Dobra"],
    ]
    rows = [
        (
            n + 1,
            1,
            f"District {n % 2}",
            ZONE_NAMES[n],
            aliases[n % 6] if n < 6 else [],
            [[ring]],
        )
        for n, ring in enumerate(grid)
    ]
    polygon_with_hole = [box(30.06, 31.06, 30.1, 31.1), box(30.07, 31.07, 30.09, 31.09)]
    return rows + [
        (10, 2, "Overlap", "Mira", None, [[box(30.05, 31.0, 30.08, 31.015)]]),
        (
            11,
            1,
            "district 0",
            "Atoll",
            ["X"],
            [polygon_with_hole, [box(30.075, 31.075, 30.08, 31.08)]],
        ),
        (
            12,
            1,
            "District 1",
            "Speck",
            None,
            [[box(30.2001, 31.0001, 30.20013, 31.00013)]],
        ),
        (13, 1, "District 1", "Nowhere 2", None, None),
        (14, 3, "Equator", "Origin", None, [[box(-0.01, -0.01, 0.01, 0.01)]]),
        (15, 4, "Arctic", "Fjord", None, [[box(19, 69.6, 19.05, 69.62)]]),
        (16, 9, "Absent city", "Lost", None, None),
    ]


def _make_census_rows(rng: random.Random) -> list[tuple]:
    activity_labels = ["Low", "medium ", "HIGH", "Very High"]
    rows = [
        (
            1,
            f"District {n % 2}",
            name,
            f"{rng.randrange(10, 400) * 100:,}",
            activity_labels[n % 4],
        )
        for n, name in enumerate([*ZONE_NAMES, "Atoll", "Speck", "Nowhere 2"])
    ]
    edge_case_populations = [
        "n/a",
        "9.5k",
        "-8,100",
        "",
        None,
        "1234567890123",
        "١٢٣",
        "1 000",
        ",",
    ]
    return [
        *rows,
        *rows[:3],
        *(
            (1, "District 0", "Kesh", population, "very  high")
            for population in edge_case_populations
        ),
        (1, " district 1", f"\tMIRA{NBSP}", " 77,000 ", None),
        (1, None, "dobra", "90000", "Low"),
        (1, "District 0", " ", "500", "Low"),
        (1, "District 0", "Unknown Place", "0", ""),
        (2, "Overlap", "Mira", "0", "Low"),
        (3, "Equator", "Origin", "900", "High"),
        (4, "Arctic", "Fjord", "1,200", "Low"),
        (5, None, None, None, None),
    ]


def _make_osm_rows(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    elements, way_nodes = [], []

    def add_node(lon, lat, **tags) -> int:
        elements.append(
            (len(elements) + 1, "node", tags or rng.choice([None, {}]), lat, lon, None)
        )
        return len(elements)

    def add_way(node_ids: list[int], **tags) -> None:
        way_id = 1 + sum(row[1] == "way" for row in elements)
        elements.append((way_id, "way", tags, None, None, None))
        way_nodes.extend(
            (way_id, 10 * index - 20, node_id) for index, node_id in enumerate(node_ids)
        )

    def add_ring_nodes(ring: list[list[float]]) -> list[int]:
        node_ids = [add_node(*vertex) for vertex in ring[:-1]]
        return [*node_ids, node_ids[0]]

    offsets = [0.003 + 0.0091 * step for step in range(9)]
    grid = [
        [add_node(30 + x + rng.random() / 999, 31 + y) for x in offsets]
        for y in offsets
    ]
    for n, row in enumerate(grid):
        highway = ["primary", "residential", "trunk"][n % 3]
        oneway = ["yes", "-1", "no", "Yes"][n % 4]
        add_way(row, highway=highway, oneway=oneway, name=f"Row{n} Street")
        add_way(
            [grid_row[n] for grid_row in grid[: 3 + n % 6]],
            highway="service",
            name=f"Column{n} Road",
        )
    null_lon_node = add_node(None, 31.0, amenity="cafe", name="Unplaced")
    add_way(
        [grid[0][0], grid[1][1], 99_999, grid[2][2], null_lon_node, grid[3][3]],
        highway="",
    )
    add_way([grid[4][4], grid[4][4], grid[5][5]], highway="footway")
    add_way(grid[0][:2], highway="motorway")
    add_way(
        add_ring_nodes(box(30.011, 31.011, 30.0115, 31.0115)),
        highway="service",
        amenity="cafe",
        name="O",
    )
    add_way([add_node(19.01, 69.61), add_node(19.015, 69.611)], highway="residential")
    add_way([], highway="service", name="No nodes")
    add_way([grid[0][0]], amenity="cafe", name="One node")

    names = [
        'Say "Ah", then\\',
        " padded ",
        "",
        "two\nlines",
        "cr\r\nlf",
        "مقهى",
        "Café 9",
    ]
    for n, name in enumerate(names):
        add_node(30.005 + n / 100, 31.005, amenity="cafe", name=name)
    for name in ["Twin Cafe", "Twin Cafe", "twin-cafe"]:
        add_node(30.031, 31.031, amenity="cafe", name=name, sport="fitness")
    add_node(30.1, 31.05, amenity="cafe", name="On the eastern border")
    add_node(30.1, 31.1, leisure="sports_centre", name="On the corner")
    add_node(30.085, 31.085, amenity="cafe", name="In the hole")
    add_node(30.09, 31.08, amenity="cafe", name="On the hole's edge")
    add_node(-0.001, -0.001, leisure="fitness_centre", sport="fitness", name="Negative")
    add_node(30.03, 31.03, amenity="Cafe", sport="fitness;yoga", name="Near misses")
    add_node(30.03, 31.04, amenity="pharmacy", phone="")
    add_node(30.03, 31.05, amenity="cafe")
    add_way(
        [add_node(29.9, 31.05), add_node(30.3, 31.06)],
        sport="fitness",
        name="Right across",
    )
    add_way(
        add_ring_nodes(box(29, 30, 31, 32)), leisure="sports_centre", name="All around"
    )
    add_way(
        add_ring_nodes(box(30.082, 31.082, 30.084, 31.084)),
        amenity="cafe",
        name="Polygon in the hole",
    )
    add_way(
        add_ring_nodes(box(30.099, 31.05, 30.11, 31.06)), amenity="cafe", name="Astride"
    )
    add_way(
        add_ring_nodes(box(30.04, 31.04, 30.04002, 31.04001)),
        amenity="cafe",
        name="Kiosk",
    )
    add_way(
        add_ring_nodes(box(30.05, 31.04, 30.051, 31.042)),
        barrier="fence",
        area="yes",
        name="Yard",
    )
    add_way(add_ring_nodes(box(30.05, 31.05, 30.051, 31.052)), area="no", name="Loop")
    a = add_node(30.0211, 31.0213)
    b = add_node(30.0217, 31.0219)
    c = add_node(30.0231, 31.0222)
    add_way([a, b, c, b, a], amenity="cafe", name="Flat")
    add_way([a, a], amenity="cafe", name="No length")
    add_way([a, b])
    polygon_with_hole = [box(18.9, 69.5, 19.3, 69.8), box(18.95, 69.55, 19.15, 69.75)]
    multipolygon = [
        [box(30.205, 31.002, 30.207, 31.004)[::-1]],
        [box(30.5, 31.5, 30.51, 31.51)],
    ]
    elements += [
        (
            1,
            "relation",
            {"amenity": "cafe", "name": "City in its hole"},
            None,
            None,
            [polygon_with_hole],
        ),
        (
            2,
            "relation",
            {"sport": "fitness", "name": "Two pieces"},
            None,
            None,
            multipolygon,
        ),
        (3, "relation", {"amenity": "cafe", "name": "No boundary"}, None, None, None),
    ]
    return elements + elements[::3], way_nodes + way_nodes[::4] + [
        (777, 0, 1),
        (777, 1, 2),
    ]


def _make_light_strips(rng: random.Random) -> list[tuple]:
    def random_radiance() -> float | None:
        edge_cases = [None, -999.0, math.nan, math.inf, -0.4]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else round(rng.uniform(0, 60), 2)
        )

    months = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 4, 1)]
    rows = [
        (month, row, 50_398, [random_radiance() for _ in range(27)])
        for month in months
        for row in range(10_536, 10_561)
    ]
    dark = [
        (months[0], row, 43_198, [0.0, -0.2, None, -999.0]) for row in (17_999, 18_000)
    ]
    northern = [(months[1], 1_293, 47_760, [3.0] * 12)]
    revised = [(months[0], 10_550, 50_403, [99.0, -999.0, 0.5])]
    empty = [(months[0], -3, -5, [1.0]), (months[0], 1, 1, []), (months[0], 2, 1, None)]
    return rows + rows[:5] + dark + northern + revised + empty


def _make_phrase_book() -> list[tuple]:
    english_names = [name.replace("El ", "El-") for name in ZONE_NAMES]
    common_terms = [
        ("شارع", "Street"),
        ("المحطة", "Station"),
        ("المحطه", "Stop"),
        ("غرب", "West"),
    ]
    edge_cases = [(" ", "Blank"), ("ش.", "St."), ("top", "TOP")]
    pairs = [*zip(ARABIC_NAMES, english_names, strict=True), *common_terms, *edge_cases]
    return [(index, *pair) for index, pair in enumerate(pairs, start=1)]


def _make_rent_ads(rng: random.Random) -> list[tuple]:
    edge_case_rents = [
        None,
        "",
        "EGP",
        "0",
        "اتصل 0100",
        "السعر 900",
        "٢٥٬٠٠٠",
        "2,500.50",
        "9" * 19,
    ]
    edge_case_locations = [
        *(
            None,
            "",
            f" {NBSP}",
            "Mirx",
            "Tamarr",
            "El Dobra",
            "Eldobra",
            "Lun at",
            "dobra",
        ),
        *(
            "طمار",
            "طمر",
            "الغربية",
            "Old  Mira/Kesh",
            "nowhere-2",
            "y",
            "المحطة-\tميرا",
            "Atoll",
        ),
    ]
    edge_case_areas = [None, 0.0, -5.0, 1.0, math.nan, math.inf]

    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    rows = []
    for ad_id in range(1, 260):
        scraped_at = parse_utc("2025-09-30T23:30") + timedelta(days=rng.randrange(50))
        location = maybe_edge_case(
            edge_case_locations,
            rng.choice(["", "شارع ", "ش. "]) + rng.choice(ARABIC_NAMES),
        )
        city_id = rng.choice([1] * 12 + [2, 9])
        price = rng.randrange(4, 40) * 500
        for _ in range(rng.randrange(1, 6)):
            scraped_at += timedelta(days=rng.choice([0, 1, 31]))
            delay = timedelta(
                hours=rng.choice([0, 1, 1, 168, 400]), microseconds=rng.randrange(2)
            )
            rent = maybe_edge_case(
                edge_case_rents, f"{price + rng.choice([0, 0, 500]):,} ج.م"
            )
            area = maybe_edge_case(edge_case_areas, float(rng.randrange(20, 90)))
            unit_type = rng.choice(["shop", "shop", "Shop", "office", None])
            rows.append(
                (
                    len(rows),
                    ad_id,
                    city_id,
                    scraped_at,
                    scraped_at + delay,
                    rent,
                    location,
                    area,
                    unit_type,
                    None,
                )
            )
    timestamp = parse_utc("2025-06-01T00:00")
    rows.append(
        (9001, 900, 3, timestamp, timestamp, "700", "Origin", 7.0, "shop", "x" * 20_000)
    )
    rows.append((9002, 901, 4, timestamp, timestamp, "0", "Fjord", 7.0, "shop", ""))
    rng.shuffle(rows)
    return rows + rows[:40]


def _make_place_sightings(rng: random.Random) -> list[tuple]:
    categories = ["cafe", "cafe", "gym", "pharmacy", "pharmacy", "Cafe", None]
    statuses = ["OPERATIONAL"] * 5 + ["CLOSED_TEMPORARILY", "CLOSED_PERMANENTLY", None]
    rows = []
    for index in range(200):
        for day in rng.sample(range(60), rng.randrange(1, 4)):
            stddev = rng.choice([0.002, 0.03])
            position = rng.gauss(31.03, stddev), rng.gauss(30.03, stddev)
            fetched_at = parse_utc("2025-11-01T00:00") + timedelta(days=day)
            name = rng.choice(["A", "a.", "B", "", None])
            review_count = rng.choice([None, 3, 40])
            details = (
                name,
                rng.choice(categories),
                *position,
                rng.choice(statuses),
                4.5,
                review_count,
            )
            rows.append((f"p{index}", fetched_at, *details))
    positions = [
        *(
            (None, 30.0),
            (0.0, 0.0),
            (0.0, 0.005),
            (91.0, 30.0),
            (math.nan, 30.0),
            (-0.004, -0.004),
        ),
        *(
            (31.02, 30.02),
            (31.04, 30.03),
            (31.03, 30.06),
            (31.06, 30.01),
            (31.005, 30.055),
        ),
        *((31.072, 30.072), (31.077, 30.077), (69.61, 19.01), (69.61, 19.022)),
        *[(31.05, 30.01)] * 6,
        *((31.031, 30.031 + 0.0004 * step) for step in range(1, 8)),
    ]
    timestamp = parse_utc("2025-03-01T00:00")
    for index, position in enumerate(positions):
        rows.append(
            (f"é{index}", timestamp, "TWIN cafe", "cafe", *position, None, None, None)
        )
    return rows + rows[:30]


def _make_directory_scrapes() -> list[tuple]:
    listings = [
        ("Nour Pharmacies Mira Branch", "12 row1 st. - near the school", "30012345.0"),
        (
            "NOUR  pharmacies mira branch ",
            f"12{NBSP}row1 st. - near the school",
            "19000.0",
        ),
        ("Nour Pharmacies Old-Mira Branch", "row1 st., off column5 rd. -", " 19000.0 "),
        ("Nour Pharmacies Tamaar Branch", "km 3, row3 rd.  -\t", "١٩٠٠٠"),
        ("Nour Pharmacies Mirx Branch", None, "-5339"),
        ("Pharmacy Pharmacy Kesh Branch", "", "03 555-01.0.0"),
        ("Sun Pharmacy Branch", "5 nowhere st.", "n/a"),
        ("Sunpharmacy Kesh Branch", "row7 st.", None),
        ("Sun Pharmacy Safi Branches", "row2 st.", ""),
        ("Sun Pharmacy ... Branch", "row2 st.", ""),
        (" \t", "blank name", "1"),
        (None, None, None),
    ]
    scrape_orders = [
        "1740000000-1",
        "1740000000-10",
        "999-2",
        "x-1",
        "17400000000-1",
        "1750000000",
    ]
    rows = [
        (
            scrape_orders[n % 6],
            "https://pages.example/",
            *listing,
            None,
            f"crawl ({n // 6}) .xlsx",
            city_id,
        )
        for n, (city_id, listing) in enumerate(
            (c, entry) for c in (1, 1, 2) for entry in listings[c:]
        )
    ]
    return (
        rows
        + rows[:4]
        + [("5-5", "https://pages.example/", *listings[0], None, "first", 1)]
    )


def _make_register_rows() -> list[tuple]:
    positions = [
        (31.0121, 30.004),
        (31.0122, 30.004),
        (0.0, 0.0),
        (None, 30.0),
        (math.nan, 200.0),
    ]
    points = [("ROW1  St.", 10, *position) for position in positions]
    points += [
        ("Row1 Street", 20, 31.0121, 30.014),
        (None, 1, 31.01, 30.01),
        ("", None, 31.01, 30.01),
    ]
    return [(point_id, *point) for point_id, point in enumerate(points)]


def _make_landed_files() -> list[tuple]:
    def make_response(*results: dict, status: str = "OK") -> bytes:
        return json.dumps({"status": status, "results": results}, indent=1).encode()

    place_details = {
        "geometry": {"location": {"lat": 31, "lng": 30.5}},
        "types": ["gym", "store"],
    }
    rent_workbook = make_workbook(
        {1: ["rent(EGP)", "location"], 2: ["5,000", "ميرا"], 3: ["اتصل", None]}
    )
    cafe_tags = '<tag k="amenity" v="cafe"/><tag k="name" v="From XML"/>'
    osm_xml = f'<osm><node id="1" version="1" lat="31.01" lon="30.01">{cafe_tags}</node></osm>'
    early = parse_utc("2025-03-01T00:00")
    late = parse_utc("2026-01-01T00:00")
    files = [
        (
            "places_json",
            late,
            make_response({"place_id": "p1"}, {"place_id": "p1", **place_details}),
        ),
        (
            "places_json",
            late,
            make_response({"place_id": "new", "name": "مقهى", "types": []}, {}),
        ),
        ("places_json", early, make_response({"place_id": "é0"}, {"place_id": "p2"})),
        (
            "places_json",
            late,
            make_response({"place_id": "refused"}, status="OVER_QUERY_LIMIT"),
        ),
        ("places_json", late, make_response({"place_id": "cut off"})[:-3]),
        ("rent_workbook", early, rent_workbook),
        ("scrape_workbook", early, make_workbook({1: ["PharmacyName"], 2: ["Nour"]})),
        ("census_csv", early, f'{CENSUS_HEADER}\nA,B,"1,000",Low\n'.encode()),
        ("wide_csv", early, b"@id,name\nnode/1,A\n"),
        ("directory_page", early, b'<li class="listing"><b class="name">Nour</b></li>'),
        ("osm_xml", early, osm_xml.encode()),
    ]
    files += [(kind, late, b"") for kind in sorted({kind for kind, _, _ in files})]
    return [
        (f"raw/{n} (a).dat", kind, 1, timestamp, body)
        for n, (kind, timestamp, body) in enumerate(files)
    ]


def _make_site_outcomes(rng: random.Random) -> list[tuple]:
    return [
        (
            zone_id,
            category,
            rng.choice([None, math.nan, *[rng.uniform(90, 140)] * 9]),
            label,
        )
        for zone_id in range(1, 19)
        for category, label in [
            ("cafe", zone_id % 3 == 0),
            ("gym", True),
            ("bakery", None),
        ]
    ]
