"""Small test cases with hand-calculated expected results. All places and values are synthetic.

The zones are on the equator, where a night-light pixel is a square with 463 m sides.
"""

from datetime import date, timedelta

import pytest

from tests import odd_town
from tests.made_up_files import CENSUS_HEADER, make_workbook
from tests.support import (
    assert_rows,
    box,
    read_exported_rows,
    sample_data_dir,
    to_sorted_tuples,
    parse_utc,
)
from zonescout import cli
from zonescout.jobs import competition, demand, directory, ingest, rents, rivals
from zonescout.plans import scoring
from zonescout.plans.indicators import INDICATORS
from zonescout.sources.tables import SCHEMAS
from zonescout.storage.datasets import OutputFolder

DAY = parse_utc("2025-06-01")
JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)

# Grid indices of the pixel whose south-western corner is at longitude and latitude 0.
ROW, COLUMN = 17_999, 43_200
PIXEL_KM2 = (111.19508 / 240) ** 2


@pytest.fixture
def town(tmp_path):
    """Return a factory that writes the given tables to an input directory; other tables are empty."""
    return lambda **tables: odd_town.write(
        tmp_path / "in", dict.fromkeys(SCHEMAS, []) | tables
    )


def zone(
    zone_id: int, name: str, first_pixel: float, width_pixels: float, city_id: int = 1
) -> tuple:
    boundary = box(first_pixel / 240, 0, (first_pixel + width_pixels) / 240, 1 / 240)
    return zone_id, city_id, "District", name, None, [[boundary]]


def centre(pixel: float) -> tuple[float, float]:
    return 0.5 / 240, (pixel + 0.5) / 240


def place(place_id: str, category: str, pixel: float, name: str = "Corner") -> tuple:
    return place_id, DAY, name, category, *centre(pixel), None, None, None


def make_ad(
    ad_id: int, location: str, rent: str, area: float | None, day: int = 0
) -> tuple:
    scraped_at = DAY + timedelta(days=day)
    return (
        100 * ad_id + day,
        ad_id,
        1,
        scraped_at,
        scraped_at,
        rent,
        location,
        area,
        "shop",
        None,
    )


def store(store_number: int, name: str, address: str = "") -> tuple:
    return f"1-{store_number}", "url", name, address, None, None, "file", 1


# West has 1,000 people on pixels with radiance 1, 3, 0 and 6. East has 90 on three dark pixels.
# Speck has 7 and is too small to contain the centre of any pixel.
PEOPLE = {
    "zones": [zone(1, "West", 0, 4), zone(2, "East", 4, 3), zone(3, "Speck", 7, 0.25)],
    "census_rows": [
        (1, "D", *row, None)
        for row in [("West", "1,000"), ("East", "90"), ("Speck", "7")]
    ],
    "light_strips": [
        (JUNE, ROW, COLUMN, [1.0, 3.0, -0.5, 6.0, 0.0, None, -999.0, 9.0])
    ],
}


def test_tied_scores_share_a_rank_and_skip_the_next(spark):
    indicator_rows = [
        (10, 5, 1, 0, 3),
        (0, 5, 3, 0, 3),
        (5, 5, 2, 8, 3),
        (10, 5, 3, 0, 1),
        (None, 5, 1, 0, 1),
    ]
    rows = [
        (zone_id, "cafe", 1, *values)
        for zone_id, values in enumerate(indicator_rows, start=1)
    ]
    df = spark.createDataFrame(rows, ["zone_id", "category", "city_id", *INDICATORS])
    assert_rows(
        scoring.with_rank(df).select("zone_id", "score", "zone_rank"),
        [(1, 0.0, 2), (2, 0.0, 2), (3, -0.2, 4), (4, 0.4, 1), (5, None, None)],
    )


def test_population_rollup_does_not_double_count(spark, town):
    raw_rows = [("A", "Mill", "1,000")] * 2 + [
        ("B", " mill", "1,200"),
        ("B", "Dock", "300"),
    ]
    input_dir = town(
        census_rows=[(1, *row, None) for row in [*raw_rows, ("B", "Fen", "n/a")]]
    )
    assert_rows(
        demand.population_rollup(spark, input_dir).select(
            "district", "neighborhood", "population"
        ),
        [
            ("a", "mill", 600.0),
            ("b", "mill", 600.0),
            ("b", "dock", 300.0),
            ("a", None, 600.0),
            ("b", None, 900.0),
            (None, None, 1500.0),
        ],
    )
    assert_rows(
        demand.census_double_counts(spark, input_dir),
        [(1, 5, 1, 3500, 2500, 1500, 1, 1)],
    )


def test_radiance_is_mean_of_monthly_maximums(spark, town):
    strips = [(JUNE, [2.0, -999.0, None]), (JUNE, [4.0]), (JULY, [8.0, 3.0, -999.0])]
    input_dir = town(
        zones=PEOPLE["zones"][:2], light_strips=[(m, ROW, COLUMN, v) for m, v in strips]
    )
    assert_rows(
        demand.night_pixels(spark, input_dir).select("grid_col", "months", "radiance"),
        [(COLUMN, 2, 6.0), (COLUMN + 1, 1, 3.0), (COLUMN + 2, 0, None)],
    )
    expected_stats = [(1, 3, 2, 4.5, 9.0, 6.0), (2, 0, 0, None, None, None)]
    assert_rows(demand.zonal_nightlight(spark, input_dir), expected_stats)
    assert_rows(
        demand.nightlight_trend(spark, input_dir),
        [(1, 2, 4.0, 5.5, 1.5), (2, 0, *[None] * 3)],
    )


def test_population_is_allocated_in_proportion_to_radiance(spark, town):
    weighted_rows = [
        (1, COLUMN + n, population, "light")
        for n, population in enumerate([100.0, 300.0, 0.0, 600.0])
    ]
    uniform_rows = [(2, COLUMN + n, 30.0, "even") for n in (4, 5, 6)]
    allocated = demand.redistribute_population(spark, town(**PEOPLE)).drop("grid_row")
    assert_rows(
        allocated, [*weighted_rows, *uniform_rows, (3, None, 7.0, "unallocated")]
    )


def test_competitors_split_population_of_overlapping_catchments(spark, town):
    places = [
        place("a", "cafe", 0),
        place("b", "cafe", 3),
        place("c", "gym", 3),
        place("d", "gym", 50),
    ]
    input_dir = town(**PEOPLE, place_sightings=places)
    assert_rows(
        demand.catchment_population(spark, input_dir).drop("category"),
        [
            ("a", 3, 400.0, 250.0),
            ("b", 5, 960.0, 810.0),
            ("c", 5, 960.0, 960.0),
            ("d", 0, 0.0, 0.0),
        ],
    )
    gaps = (
        demand.service_gaps(spark, input_dir)
        .filter("category = 'gym'")
        .drop("category")
    )
    assert_rows(gaps, [(1, 1000.0, 2, 400.0, 0.4), (2, 90.0, 2, 60.0, 2 / 3)])


def test_population_totals_are_preserved_on_sample_data(spark):
    input_dir = sample_data_dir("sf0.01")
    census = demand.population_density(spark, input_dir).selectExpr(
        "zone_id", "double(population)"
    )
    allocated = (
        demand.redistribute_population(spark, input_dir)
        .groupBy("zone_id")
        .sum("population")
    )
    assert_rows(allocated, to_sorted_tuples(census.dropna()))

    gaps = demand.service_gaps(spark, input_dir, metres=1000)
    served = gaps.selectExpr("category", "population - unserved_population AS served")
    shares = (
        demand.catchment_population(spark, input_dir)
        .groupBy("category")
        .sum("fair_share")
    )
    assert_rows(shares, to_sorted_tuples(served.groupBy("category").sum("served")))


def test_new_branches_greedily_cover_most_unserved_population(spark, town):
    input_dir = town(**PEOPLE, place_sightings=[place("a", "gym", 3)])
    branches = demand.plan_new_branches(spark, input_dir).filter(
        "category != 'pharmacy'"
    )
    assert_rows(
        branches.drop("city_id", "grid_row"),
        [
            ("cafe", 1, COLUMN + 2, 1, 900.0, 190.0),
            ("cafe", 2, COLUMN, 1, 100.0, 90.0),
            ("cafe", 3, COLUMN + 5, 2, 90.0, 0.0),
            ("gym", 1, COLUMN, 1, 400.0, 60.0),
            ("gym", 2, COLUMN + 5, 2, 60.0, 0.0),
        ],
    )


def test_rent_statistics(spark, town):
    ads = [
        make_ad(1, "West", "9,999", 10.0),
        make_ad(1, "West", "1,000", 10.0, day=1),
        make_ad(2, "West", "3,000", 10.0),
        make_ad(3, "East", "8,000", 20.0),
        make_ad(4, "East", "5,000", 10.0),
        make_ad(4, "East", "اتصل", 10.0, day=1),
        make_ad(5, "East", "700", 0.0),
        make_ad(6, "Elsewhere", "5000 - 7000", 10.0),
    ]
    input_dir = town(zones=PEOPLE["zones"], rent_ads=ads)
    assert_rows(
        rents.affordability_index(spark, input_dir).drop("city_id"),
        [
            (1, 2, 200.0, 350.0, 1.75),
            (2, 1, 400.0, 350.0, 0.875),
            (3, 0, None, 350.0, None),
        ],
    )
    outliers = rents.rent_outliers(spark, input_dir).select(
        "ad_id", "rent_per_m2", "basis", "direction"
    )
    assert_rows(outliers, [(6, 5_000_700.0, "city", "high")])


def test_duplicate_pois_are_merged_transitively(spark, town):
    # A twelfth of a pixel is 39 m, so 'a' and 'b' are linked only through the OSM cafe.
    osm_cafe = (
        7,
        "node",
        {"amenity": "cafe", "name": "Blue-Cup"},
        *centre(1 / 12),
        None,
    )
    places = [place("a", "cafe", 0, "blue cup"), place("b", "cafe", 2 / 12, "BLUECUP")]
    places += [place("c", "cafe", 4 / 12, "Blue Cup"), place("d", "gym", 0, "Blue Cup")]
    places += [place("e", "cafe", 0, "--"), place("f", "cafe", 0, "--")]
    input_dir = town(
        cities=[(1, "Town", [[box(0, 0, 1, 1)]])],
        osm_elements=[osm_cafe],
        place_sightings=places,
    )
    assert_rows(
        competition.merge_duplicate_pois(spark, input_dir).drop("source", "category"),
        [(poi, "a", 3, 2) for poi in ("a", "b", "node/7")]
        + [(poi, poi, 1, 1) for poi in "cdef"],
    )


# Two single-pixel zones with identical indicators, so only competitors affect the ranking.
TWO_ZONE_TABLES = {
    "cities": [(1, "Town", [[box(0, 0, 1, 1)]])],
    "zones": [zone(1, "West", 0, 1), zone(2, "East", 1, 1)],
    "census_rows": [(1, "D", name, "0", None) for name in ("West", "East")],
    "light_strips": [(JUNE, ROW, COLUMN, [1.0, 1.0])],
    "rent_ads": [make_ad(1, "West", "100", 1.0), make_ad(2, "East", "100", 1.0)],
}


def test_ranks_business_types_from_conditions_file(spark, town, tmp_path):
    shops = [("A", {"shop": "bakery"}, 0)] * 2
    shops += [("", {"shop": "x"}, 0), ("C", {"amenity": "bar"}, 1)]
    shops += [("D", {"amenity": "Bar"}, 1), ("E", {"shop": "bakery"}, 9)]
    elements = [
        (n, "node", tags | {"name": name}, *centre(pixel), None)
        for n, (name, tags, pixel) in enumerate(shops)
    ]
    input_dir = town(
        **TWO_ZONE_TABLES,
        osm_elements=[*elements, (99, "node", {"shop": "x"}, *centre(1), None)],
    )
    conditions_path = tmp_path / "types.csv"
    output = OutputFolder(spark, tmp_path / "out")
    lines = [
        "retail,shop,",
        "food,shop,bakery",
        "food,amenity,bar",
        "food,amenity,bar",
        "bank,atm,yes",
    ]
    conditions_path.write_text("\n".join(["category,key,value", *lines]))
    cli_args = [
        "--input-dir",
        input_dir,
        "--output-dir",
        output.folder,
        "--conditions",
        str(conditions_path),
    ]
    cli.main(["rank_business_types", *cli_args])

    ranking = output["type_ranking"].read()
    ranks = ranking.select("zone_id", "businesses", "score", "zone_rank")
    assert_rows(ranks.filter("category = 'retail'"), [(1, 2, -0.2, 2), (2, 0, 0.0, 1)])
    assert_rows(ranks.filter("category = 'bank'"), [(1, 0, 0.0, 1), (2, 0, 0.0, 1)])
    for (density,) in to_sorted_tuples(
        ranking.filter("category = 'food'").select("competitors")
    ):
        assert density == pytest.approx(1 / PIXEL_KM2)
    names = [
        (partition, row["name"])
        for partition, row in read_exported_rows(output.path("type_businesses"))
    ]
    expected = {"category=food": ["A", "C", "E"], "category=retail": ["", "A", "E"]}
    assert sorted(names) == [
        (partition, name) for partition in expected for name in expected[partition]
    ]
    with pytest.raises(ValueError, match="needs a category and a key"):
        rivals.rank_business_types(
            spark, "never read", conditions=[("bank", None, "atm")]
        )


def test_directory_store_is_counted_unless_its_chain_has_a_poi_in_the_zone(
    spark, town, tmp_path
):
    places = [
        place("a", "pharmacy", 0, "Nour Pharmacy"),
        place("b", "pharmacy", 0.01, "nour pharmacy"),
    ]
    places += [place("c", "pharmacy", 1, ""), place("d", "cafe", 9)]
    names = [
        "Nour Pharmacies West",
        "Nour Pharmacies East",
        "Sun Pharmacy East",
        "Sun Pharmacy Moon",
    ]
    stores = [store(n, f"{name} Branch") for n, name in enumerate(names)]
    input_dir = town(**TWO_ZONE_TABLES, place_sightings=places, pharmacy_scrapes=stores)
    output = OutputFolder(spark, tmp_path / "out")
    ranking = rivals.rank_with_merged_businesses(spark, input_dir, output.folder)
    ranking = ranking.drop("city_id", "competitors")
    non_pharmacy_rows = [
        (zone_id, category, 0, 0, 0.0, 1, 0)
        for zone_id in (1, 2)
        for category in ("cafe", "gym")
    ]
    assert_rows(
        ranking,
        [
            (1, "pharmacy", 1, 0, 0.0, 1, 1),
            (2, "pharmacy", 1, 2, -0.2, 2, -1),
            *non_pharmacy_rows,
        ],
    )
    without_zone = (
        output["businesses_without_zone"].read().select("business_id", "sources")
    )
    assert_rows(without_zone, [("d", ["places"]), ("file#1-3", ["directory"])])


def test_computes_zone_metrics_from_landed_files(spark, town, tmp_path):
    def make_csv(*lines: str) -> bytes:
        return "\n".join([CENSUS_HEADER, *lines]).encode()

    offers = [
        ["1,000", "غرب", " 10 "],
        ["3000", "West", "10.0"],
        ["900", "Nowhere", 1],
        ["500", "East", "5 m"],
    ]
    offers += [["اتصل", "East", 5], ["500", None, 0]]
    rent_workbook = make_workbook(
        dict(enumerate([["rent(EGP)", "location", "area(m2)"], *offers], start=1))
    )
    files = {
        "old": (
            "census_csv",
            0,
            make_csv("D,West,900,Low", "D,East,80,Low", "D,Fen,5,Low"),
        ),
        "new": (
            "census_csv",
            1,
            make_csv("D,WEST,500,Low", "E,West,400,Low", "D,East,n/a,Low"),
        ),
        "old again": (
            "census_csv",
            2,
            make_csv("D,West,900,Low", "D,East,80,Low", "D,Fen,5,Low"),
        ),
        "foreign": ("census_csv", 0, b"a,b"),
        "rents": ("rent_workbook", 0, rent_workbook),
        "rents again": ("rent_workbook", 0, rent_workbook),
    }
    landed_files = [
        (path, kind, 1, DAY + timedelta(day), body)
        for path, (kind, day, body) in files.items()
    ]
    input_dir = town(
        zones=PEOPLE["zones"],
        landed_files=landed_files,
        phrase_book=[(1, "غرب", "West")],
    )
    output = OutputFolder(spark, tmp_path / "out")

    zone_metrics = ingest.zone_figures_from_files(spark, input_dir, output.folder)
    assert_rows(
        zone_metrics.drop("city_id", "pop_density"),
        [
            (1, "new", 500, 2, 200.0, 300.0, 1.5),
            (2, "old", 80, 0, None, 300.0, None),
            (3, None, None, 0, None, 300.0, None),
        ],
    )
    assert zone_metrics.filter("zone_id = 1").first().pop_density == pytest.approx(
        125 / PIXEL_KM2
    )
    assert dict(to_sorted_tuples(output["unused_files"].read())) == {
        "old again": "copy of old",
        "rents again": "copy of rents",
        "foreign": "foreign header: a,b",
    }
    reasons_by_file = {
        "old": {1: "later_file", 3: "no_zone"},
        "new": {2: "greater_figure", 3: "bad_population"},
        "rents": {4: "no_zone", 5: "bad_area", 6: "no_rent", 7: "bad_area"},
    }
    expected_unused = [
        (path, *entry)
        for path, reasons in reasons_by_file.items()
        for entry in reasons.items()
    ]
    assert_rows(output["unused_records"].read(), expected_unused)


def test_parses_store_addresses(spark, town):
    cases = {
        "12 el-bahr st., off nile rd. - by the school - 2nd": (
            12,
            None,
            "el bahr street",
            "nile road",
            "by the school - 2nd",
        ),
        "km 21.5, coast rd.": (None, 21.5, "coast road", None, None),
        "km 3. offal st intersection of stone sq off x": (
            None,
            3.0,
            "offal street",
            "stone square off x",
            None,
        ),
        "1234567 first st -": (None, None, "1234567 first street", None, None),
        "007 -(north)": (7, None, None, None, "(north)"),
        "12a off": (None, None, "12a", None, None),
        "off شارع النيل": (None, None, None, "شارع النيل", None),
        "": (None, None, None, None, None),
    }
    input_dir = town(
        pharmacy_scrapes=[store(n, "A", text.upper()) for n, text in enumerate(cases)]
    )
    parsed = directory.parse_store_addresses(spark, input_dir).drop(
        "city_id", "name_key"
    )
    assert_rows(parsed, [(text, *parts) for text, parts in cases.items()])
