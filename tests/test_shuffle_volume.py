"""Tests that bound the shuffle volume of the ranking pipeline's steps relative to input size."""

import itertools
import math
import random
from bisect import bisect_right
from datetime import date

from pyspark.sql import DataFrame

from tests.support import assert_rows
from zonescout.operators import proximity
from zonescout.operators.groups import exact_median, latest_per_key
from zonescout.operators.names import match_names
from zonescout.operators.sequences import with_next_row
from zonescout.plans import lights, locations, market, pois, scoring
from zonescout.plans.indicators import INDICATORS
from zonescout.sources.tables import SCHEMAS
from zonescout.storage.scratch import materialize

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NORMALIZED_SCHEMA = "zone_id bigint, category string, city_id bigint, " + ", ".join(
    f"{name} double" for name in INDICATORS
)
LISTINGS_SCHEMA = """ad_id bigint, city_id bigint, zone_id bigint, unit_type string, rent_egp bigint,
    area_m2 double, rent_per_m2 double"""
CHOICES_SCHEMA = "zone_id bigint, category string, choice int"


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric over the Exchange nodes of its physical plan."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_match_names_shuffles_whole_texts_not_phrases(spark, settings):
    settings(STATIC_PLAN_CONF)
    texts = spark.range(200).selectExpr(
        "id", "1L AS s", "'a shop to let in the old towne' AS text"
    )
    names = spark.createDataFrame([(1, "Old Town", 7)], ["s", "name", "target"])
    matches = match_names(texts, names, scope="s")
    assert 0 < sum_shuffle_metric(matches) < 250
    assert_rows(matches, [(n, 1, 7, "fuzzy") for n in range(200)])


def test_light_composite_shuffles_strips_not_pixels(spark, settings):
    settings(STATIC_PLAN_CONF)
    strips = [
        (date(2025, 1, 1), 5, -3, [float(column) for column in range(-3, 600)]),
        (date(2025, 1, 1), 5, 255, [1000.0, 1000.0]),
        (date(2025, 2, 1), 5, 256, [0.0, -999.0]),
        (date(2025, 2, 1), 5, 768, []),
        (date(2025, 3, 1), 5, 0, None),
    ]
    pixels = lights.composite(spark.createDataFrame(strips, SCHEMAS["light_strips"]))
    assert 0 < sum_shuffle_metric(pixels) < 10
    expected = {n: (1, float(n)) for n in range(-3, 600)} | {
        255: (1, 1000.0),
        256: (2, 500.0),
    }
    actual = pixels.select("grid_col", "months", "radiance")
    assert_rows(actual, [(column, *stats) for column, stats in expected.items()])


def test_latest_per_key_shuffles_ordering_column_once(spark, settings):
    settings(STATIC_PLAN_CONF)
    df = spark.range(100).selectExpr("-id AS id", "lpad(id, 1000, '0') AS version")
    assert (
        100_000
        < sum_shuffle_metric(latest_per_key(df, ["id"], ["version"]), "dataSize")
        < 150_000
    )


def test_business_deduplication_replicates_records_to_few_cells(spark, monkeypatch):
    original_with_cells = proximity.with_cells_in_reach
    probe_counts = []

    def spy_with_cells(*args) -> DataFrame:
        probes = original_with_cells(*args)
        probe_counts.append(probes.count())
        return probes

    monkeypatch.setattr(proximity, "with_cells_in_reach", spy_with_cells)
    # The second record is 44 m from the first, and the third is 59 m from the second.
    records = [
        (
            "map",
            "cafe",
            f"{n}{suffix}",
            "Nour",
            30 + n * 0.0031 + offset,
            31 + n * 0.0043 + offset,
        )
        for n in range(100)
        for suffix, offset in {"a": 0, "b": 0.0003, "c": 0.0007}.items()
    ]
    columns = ["source", "category", "poi_id", "name", "latitude", "longitude"]
    merged = pois.merge_duplicate_businesses(spark.createDataFrame(records, columns))
    assert 0 < sum(probe_counts) < 3 * len(records)
    assert_rows(
        merged.select("business_id"),
        [(f"{n}{suffix}",) for n in range(100) for suffix in "ac"],
    )


def make_normalized_zones(city_id: int | None, count: int) -> list[tuple]:
    """Generate normalized indicator rows for one city, with values coarse enough to cause many ties."""
    rng = random.Random(count)
    return [
        (n, "cafe", city_id, *(rng.randrange(5) / 4 for _ in INDICATORS))
        for n in range(count)
    ]


def expected_rank_stability(zones: list[tuple]) -> list[tuple]:
    """Return the expected ``compute_rank_stability`` output for one city and category.

    The input rows must have no null indicators.
    """
    ranks = {zone[:3]: [] for zone in zones}
    for weight_units in itertools.product(range(6), repeat=5):
        if sum(weight_units) == 5:
            weights = [
                sign * n / 5
                for sign, n in zip(INDICATORS.values(), weight_units, strict=True)
            ]
            terms = [zip(weights, zone[3:], strict=True) for zone in zones]
            scores = [round(sum(map(math.prod, pairs)), 6) for pairs in terms]
            sorted_scores = sorted(scores)
            for zone, score in zip(zones, scores, strict=True):
                ranks[zone[:3]].append(
                    1 + len(zones) - bisect_right(sorted_scores, score)
                )
    return [
        (
            *key,
            min(zone_ranks),
            max(zone_ranks),
            sum(zone_ranks) / len(zone_ranks),
            sum(rank <= 3 for rank in zone_ranks),
        )
        for key, zone_ranks in ranks.items()
    ]


def test_rank_stability_shuffles_zones_before_exploding_weight_sets(spark, settings):
    settings(STATIC_PLAN_CONF)
    cities = [
        make_normalized_zones(1, 40),
        make_normalized_zones(None, 7),
        make_normalized_zones(2, 5) * 2,
    ]
    rows = [*itertools.chain(*cities), (99, "cafe", 1, 1.0, 1.0, None, 0.0, 0.0)]
    actual = scoring.compute_rank_stability(
        spark.createDataFrame(rows, NORMALIZED_SCHEMA)
    )
    assert 0 < sum_shuffle_metric(actual) < 5 * len(rows)
    assert_rows(
        actual, [row for city in cities for row in expected_rank_stability(city)]
    )
    assert_rows(
        scoring.compute_rank_stability(spark.createDataFrame([], NORMALIZED_SCHEMA)), []
    )


def test_rank_stability_repartitions_only_large_cities_by_weight_set(spark, settings):
    settings(STATIC_PLAN_CONF)
    large_city = make_normalized_zones(1, 800)
    small_city = make_normalized_zones(2, 400)
    actual = scoring.compute_rank_stability(
        spark.createDataFrame(large_city + small_city, NORMALIZED_SCHEMA)
    )
    assert 126 * len(large_city) < sum_shuffle_metric(actual) < 150 * len(large_city)
    assert_rows(
        actual,
        expected_rank_stability(large_city) + expected_rank_stability(small_city),
    )


def test_exact_median_shuffles_values_of_small_groups_once(spark, settings):
    settings(STATIC_PLAN_CONF)
    df = spark.range(3000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "id AS v"
    )
    medians = exact_median(df, ["key"], "v")
    assert 0 < sum_shuffle_metric(medians, "dataSize") < 3000 * 10
    assert_rows(medians, [(None, 1000, 1498.5), (1, 1000, 1499.5), (2, 1000, 1500.5)])


def test_match_zones_does_not_repartition_distinct_texts_of_multi_file_input(
    spark, settings
):
    settings(STATIC_PLAN_CONF)
    ads = spark.range(
        1000, numPartitions=spark.sparkContext.defaultParallelism
    ).selectExpr("1L AS city_id", "'old town ' || nullif(id, 0) AS location_text")
    zones = spark.createDataFrame(
        [(7, 1, "Centre", "Old Town", None, None)], SCHEMAS["zones"]
    )
    phrase_book = spark.createDataFrame([], SCHEMAS["phrase_book"])
    matches = locations.match_zones(materialize(ads), zones, phrase_book)
    assert 0 < sum_shuffle_metric(matches) < 2100
    assert_rows(matches, [(1, f"old town {n}", 7, "exact") for n in range(1, 1000)])


def listing(
    ad_id: int, zone_id: int | None, rent: int, unit_type: str | None = "shop"
) -> tuple:
    return ad_id, 1, zone_id, unit_type, rent, 1.0, float(rent)


def test_shortlist_evaluates_only_shops_in_recommended_zones(spark, settings):
    settings(STATIC_PLAN_CONF)
    listings = spark.createDataFrame(
        [listing(n, n // 50, 1000 + n) for n in range(2000)], LISTINGS_SCHEMA
    )
    offers = market.build_shortlist(
        listings, spark.createDataFrame([(2, "gym", 1)], CHOICES_SCHEMA)
    )
    assert 0 < sum_shuffle_metric(offers) < 1.3 * 2000
    assert_rows(offers.select("offer_no", "ad_id"), [(1, 100), (2, 101), (3, 102)])


def test_shortlist_compares_shops_against_all_listings_including_edge_cases(spark):
    # Offices determine the median of zone 1; listings without a zone determine the city median.
    ads = [listing(100 + n, 1, 100, "office") for n in range(10)]
    ads += [listing(200 + n, None, 8000) for n in range(40)]
    ads += [
        listing(1, 1, 5),
        listing(2, 1, 50),
        listing(2, 1, 50),
        listing(3, 1, 20, None),
    ]
    ads += [
        listing(4, 2, 0),
        listing(5, 2, 500),
        listing(6, 2, 2000),
        listing(7, 3, 2000),
    ]
    listings = materialize(spark.createDataFrame(ads, LISTINGS_SCHEMA))
    choices = [
        (1, "gym", 1),
        (2, "gym", 2),
        (2, "cafe", 1),
        (None, "gym", 3),
        (9, "gym", 4),
    ]
    recommended = spark.createDataFrame(choices, CHOICES_SCHEMA)
    expected = [(1, "gym", 1, 2), (1, "gym", 2, 2), (2, "gym", 1, 6), (2, "cafe", 1, 6)]
    for zone_rents in (None, market.compute_zone_medians(listings)):
        offers = market.build_shortlist(listings, recommended, zone_rents=zone_rents)
        assert_rows(offers.select("zone_id", "category", "offer_no", "ad_id"), expected)
    assert_rows(market.build_shortlist(listings.limit(0), recommended), [])


def test_with_next_row_shuffles_each_row_once(spark, settings):
    settings(STATIC_PLAN_CONF)
    df = spark.range(100).selectExpr(
        "id % 5 AS key", "id", "lpad(id, 1000, '0') AS text"
    )
    assert (
        100_000
        < sum_shuffle_metric(with_next_row(df, "key", ["id"], None), "dataSize")
        < 150_000
    )


def test_next_row_is_null_only_for_last_row_per_key(spark):
    rows = [(None, None, 5), (None, 1, None), (None, 2, 7), (1, 1, None)]
    df = spark.createDataFrame(rows, "key int, at int, v int")
    actual = {
        (row.key, row.at): row.next
        for row in with_next_row(df, "key", ["at"], None).collect()
    }
    assert actual == {
        (None, None): (1, None),
        (None, 1): (2, 7),
        (None, 2): None,
        (1, 1): None,
    }
