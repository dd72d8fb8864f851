"""Unit tests for the column expressions."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import box, parse_utc
from zonescout.functions import (
    arabic,
    census,
    dates,
    geometry,
    listings,
    notation,
    rents,
    text,
)
from zonescout.functions.tags import CATEGORY_TAGS, has_any_tag

SHAPE_TYPE = "array<array<array<array<double>>>>"
NBSP = "\N{NO-BREAK SPACE}"


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression for each input value, exposed as column ``v``."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"v {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def assert_cases(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def test_parse_rent(spark):
    cases = {
        "15,000 ج.م": 15_000,
        "٢٥٬٠٠٠ جنيه": 25_000,
        "۱۲۳": 123,
        "1,500.50": 150_050,
        "5000 - 7000": 50_007_000,
        "-300": 300,
        "0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "السعر 9000": None,
        "EGP": None,
        None: None,
    }
    assert_cases(spark, rents.parse_rent("v"), cases)


def test_unpriced_reason(spark):
    cases = {
        "اتصل 0100": "on_request",
        "9" * 19: "too_large",
        "": "no_digits",
        None: "no_digits",
    }
    assert_cases(spark, rents.unpriced_reason("v"), cases)


def test_whitespace_definition_matches_python(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    expected = [character.strip() for character in characters]
    assert evaluate(spark, text.strip_text("v"), characters) == expected
    assert evaluate(spark, text.to_single_spaces("v"), characters) == expected


def test_collapse_spaces_preserves_single_whitespace_characters(spark):
    cases = {f" a\tb {NBSP}c\n\n": " a\tb c ", None: None}
    assert_cases(spark, text.collapse_spaces("v"), cases)


def test_normalize_arabic_folds_variants_and_is_idempotent(spark):
    cases = {" أإآ  ىة ": "ااا يه", "": "", None: None}
    assert_cases(spark, arabic.normalize_arabic("v"), cases)
    assert_cases(spark, arabic.normalize_arabic(arabic.normalize_arabic("v")), cases)


@settings(max_examples=20, deadline=None, derandomize=True)
@given(
    phrases=st.lists(
        st.tuples(
            st.text("بت😀a\n", min_size=1, max_size=5), st.text("aX", max_size=2)
        ),
        max_size=8,
    ),
    pieces=st.lists(st.text("بت😀a\n", max_size=12), min_size=1, max_size=8),
)
def test_replace_phrases_matches_sequential_str_replace(spark, phrases, pieces):
    texts = pieces + [
        piece + phrase + piece for piece in pieces for phrase, _ in phrases
    ]
    expected = texts
    for phrase, replacement in phrases:
        expected = [value.replace(phrase, replacement) for value in expected]
    assert evaluate(spark, arabic.replace_phrases("v", phrases), texts) == expected


@pytest.mark.parametrize(
    "phrases",
    [[("تتت", "ب"), ("ببب", "made")], [("تتت", ""), ("بب", "ببب"), ("ببب", "made")]],
)
def test_replace_phrases_matches_output_of_earlier_replacements(spark, phrases):
    assert_cases(
        spark, arabic.replace_phrases("v", phrases), {"بتتتب": "made", None: None}
    )


def test_normalize_phone(spark):
    # These phone numbers are synthetic.
    cases = {
        "31234567.0": "31234567",
        " 03 555-01 ": "0355501",
        "١٩٠.0": "190",
        " -5339": None,
    }
    assert_cases(
        spark, listings.normalize_phone("v"), cases | {"n/a": None, "10.0.0": "100"}
    )


def test_split_branch(spark):
    cases = {
        "El  Nour PHARMACIES Old Town branch ": ("El Nour PHARMACIES", "Old Town"),
        "Pharmacy A Pharmacy B Branch": ("Pharmacy", "A Pharmacy B"),
        "Nour Pharmacy Branch": ("Nour Pharmacy Branch", None),
        "Biopharmacy Town Branch": ("Biopharmacy Town Branch", None),
        " ": (None, None),
    }
    assert_cases(spark, F.struct(*listings.split_branch("v")), cases)


def test_parses_census_population_and_activity_level(spark):
    population_cases = {
        " 18,500 ": 18_500,
        "18500": 18_500,
        "0": 0,
        "9.5k": None,
        "1" * 13: None,
    }
    assert_cases(spark, census.parse_grouped_int("v"), population_cases)
    assert_cases(
        spark, census.activity_level("v"), {" low": 1, "VERY HIGH": 4, "busy": None}
    )


def test_date_truncation_uses_utc(spark):
    timestamps = [
        parse_utc("2025-03-31T23:59:59.999999"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]
    periods = F.concat_ws(
        " ", dates.utc_day("v"), dates.utc_month("v"), dates.utc_quarter("v")
    )
    assert evaluate(spark, periods, timestamps, "timestamp") == [
        "2025-03-31 2025-03-01 2025-01-01",
        "1969-12-31 1969-12-01 1969-10-01",
    ]


def test_has_any_tag_matches_on_a_single_gym_tag(spark):
    tags = [
        {"leisure": "sports_centre"},
        {"sport": "fitness"},
        {"sport": "fitness;yoga"},
        {},
        None,
    ]
    elements_df = spark.createDataFrame(
        list(enumerate(tags)), "id int, tags map<string,string>"
    )
    gyms_df = elements_df.filter(has_any_tag(CATEGORY_TAGS["gym"]))
    assert [row.id for row in gyms_df.collect()] == [0, 1]


def test_distance_along_meridian_and_to_antipode(spark):
    zero = F.lit(0.0)
    distances_m = evaluate(
        spark, geometry.distance_m(zero, zero, "v", zero), [1.0, 180.0], "double"
    )
    assert distances_m == pytest.approx([111_195.08, math.pi * geometry.EARTH_RADIUS_M])


L_SHAPE = [
    [0.0, 0.0],
    [2.0, 0.0],
    [2.0, 1.0],
    [1.0, 1.0],
    [1.0, 2.0],
    [0.0, 2.0],
    [0.0, 0.0],
]
ZERO_AREA_RING = [[30.1, 31.1], [30.102, 31.102], [30.11, 31.11], [30.1, 31.1]]


@pytest.mark.parametrize(
    ("kind", "shape", "expected"),
    [
        ("polygon", [[L_SHAPE]], (5 / 6, 5 / 6)),
        ("polygon", [[L_SHAPE[2::-1] + L_SHAPE[-2:1:-1]]], (5 / 6, 5 / 6)),
        ("polygon", [[box(0, 0, 4, 4), box(1, 1, 2, 2)]], (61 / 30, 61 / 30)),
        ("polygon", [[box(0, 0, 1, 1)], [box(2, 0, 5, 1)[::-1]]], (2.75, 0.5)),
        ("polygon", [[box(170, 60, 170.00002, 60.00002)]], (170.00001, 60.00001)),
        ("polygon", [[ZERO_AREA_RING]], (30.105, 31.105)),
        ("line", [[L_SHAPE[:3]]], (4 / 3, 1 / 6)),
        ("line", [[[[3.0, 4.0], [3.0, 4.0]]]], (3, 4)),
        ("point", [[[[3.0, 4.0]]]], (3, 4)),
    ],
)
def test_centroid(spark, kind, shape, expected):
    (centroid,) = evaluate(
        spark, geometry.centroid(F.lit(kind), "v"), [shape], SHAPE_TYPE
    )
    assert (centroid.x, centroid.y) == pytest.approx(expected, rel=0, abs=1e-12)


def test_to_wkt(spark):
    ring = [[1e-7, -2.0], [3.123456789, 4.0]]
    ring_wkt = "(0.0000001 -2.0000000, 3.1234568 4.0000000)"
    wkt = notation.to_wkt(F.lit("polygon"), "v")
    assert evaluate(spark, wkt, [[[ring, ring], [ring]]], SHAPE_TYPE) == [
        f"MULTIPOLYGON (({ring_wkt}, {ring_wkt}), ({ring_wkt}))"
    ]


def test_geojson_winds_shells_counterclockwise_and_holes_clockwise(spark):
    shell, hole = box(0, 0, 4, 4), box(1, 1, 2, 2)
    feature = notation.to_geojson(notation.apply_right_hand_rule("v"), [])
    for line in evaluate(
        spark, feature, [[[shell[::-1], hole]], [[shell, hole[::-1]]]], SHAPE_TYPE
    ):
        assert json.loads(line)["geometry"]["coordinates"] == [[shell, hole[::-1]]]
