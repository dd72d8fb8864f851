"""Tests that the sketch-based jobs stay within their error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    sample_data_dir,
    to_sorted_tuples,
)
from zonescout.jobs import rents
from zonescout.jobs.sql import with_dependencies
from zonescout.plans import market


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else sample_data_dir(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    query = """-- uses: current_ads
        SELECT ['unit_type', 'city', NULL, 'all'][grouping(city_id, unit_type) + 1] AS tier,
            city_id, unit_type, list_sort(list(rent_egp / area_m2)) AS rents
        FROM current_ads WHERE isfinite(area_m2) AND area_m2 > 0
        GROUP BY ROLLUP (city_id, unit_type)"""
    exact = {
        row[:3]: row[3]
        for row in connect_duckdb(folder).sql(with_dependencies(query)).fetchall()
    }
    approx = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(rents.approx_rent_quantiles(spark, folder))
    }
    assert approx.keys() == exact.keys()
    for group, (ad_count, *estimates) in approx.items():
        values = exact[group]
        rank_tolerance = 0.002 * ad_count + 1
        assert ad_count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            min_rank = values.index(estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * ad_count
                <= max_rank + rank_tolerance
            )


def test_approx_distinct_ads_is_within_three_percent(spark, folder):
    query = """
        SELECT ['city_month', 'city', 'month', 'all'][grouping(city_id, scrape_month) + 1] AS tier,
            city_id, scrape_month, count(*) AS row_count, count(DISTINCT ad_id) AS ads
        FROM (SELECT *, date_trunc('month', scraped_at)::DATE AS scrape_month FROM rent_ads)
        GROUP BY CUBE (city_id, scrape_month)"""
    exact = {
        row[:4]: row[4] for row in to_sorted_tuples(connect_duckdb(folder).sql(query))
    }
    approx = {
        row[:4]: row[4]
        for row in to_sorted_tuples(rents.approx_distinct_ads(spark, folder))
    }
    assert approx == pytest.approx(exact, rel=0.03)


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    ads_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS ad_id", "1L AS city_id", "timestamp_seconds(0) AS scraped_at"
    )
    duplicated_df = ads_df.union(ads_df).repartition(5)
    expected_df = market.estimate_supply(ads_df).withColumn(
        "row_count", F.expr("2 * row_count")
    )
    assert_same_rows(market.estimate_supply(duplicated_df), expected_df)
