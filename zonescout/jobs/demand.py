"""Demand analysis jobs: population and economic activity from census and night-light data."""

from pyspark.sql import DataFrame, SparkSession

from zonescout.jobs.inputs import business_positions, map_tables
from zonescout.plans import census, driving, expansion, lights, population
from zonescout.sources.tables import InputTables
from zonescout.storage.scratch import materialize


def population_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up census population by neighbourhood, district and city without double counting."""
    return census.rollup(InputTables(spark, input_dir)["census_rows"])


def census_double_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much duplicate rows and duplicate neighbourhoods inflate each city's census."""
    return census.audit_double_counting(InputTables(spark, input_dir)["census_rows"])


def population_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join census data to zones and compute population per square kilometre."""
    tables = InputTables(spark, input_dir)
    return census.density(tables["census_rows"], tables["zones"]).drop("city_id")


def night_pixels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Georeference night-light pixels, mask missing data and average across months."""
    return lights.composite(InputTables(spark, input_dir)["light_strips"])


def zonal_nightlight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute night-light statistics per zone."""
    return lights.compute_zonal_statistics(
        night_pixels(spark, input_dir), InputTables(spark, input_dir)["zones"]
    )


def zone_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate activity from night light, falling back to census labels for zones with no pixels."""
    tables = InputTables(spark, input_dir)
    zone_census_df = census.aggregate_per_zone(tables["census_rows"], tables["zones"])
    return lights.activity(
        night_pixels(spark, input_dir), tables["zones"], zone_census_df
    )


def nightlight_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each zone's night-light trend as a proxy for rising or falling economic activity."""
    tables = InputTables(spark, input_dir)
    return lights.compute_trend(tables["light_strips"], tables["zones"])


def redistribute_population(spark: SparkSession, input_dir: str) -> DataFrame:
    """Disaggregate each zone's census population to pixels, weighted by night light."""
    tables = InputTables(spark, input_dir)
    zone_census_df = census.aggregate_per_zone(tables["census_rows"], tables["zones"])
    return population.redistribute(
        zone_census_df, night_pixels(spark, input_dir), tables["zones"]
    )


def population_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute population density on a regular grid, for a heatmap independent of zone boundaries."""
    return population.build_heatmap(redistribute_population(spark, input_dir))


def catchment_population(
    spark: SparkSession, input_dir: str, metres: float = 1000.0
) -> DataFrame:
    """Estimate each business's catchment population and its competition-adjusted share."""
    population_df = redistribute_population(spark, input_dir)
    return population.catchments(
        population_df, business_positions(InputTables(spark, input_dir)), metres
    )


def service_gaps(
    spark: SparkSession, input_dir: str, metres: float = 500.0
) -> DataFrame:
    """Count each zone's residents who have no business of a category within walking distance."""
    population_df = redistribute_population(spark, input_dir)
    return population.compute_service_gaps(
        population_df, business_positions(InputTables(spark, input_dir)), metres
    )


def plan_new_branches(
    spark: SparkSession, input_dir: str, count: int = 10, metres: float = 500.0
) -> DataFrame:
    """Select sites in each city to improve coverage of unserved residents within walking distance."""
    tables = InputTables(spark, input_dir)
    population_df = redistribute_population(spark, input_dir)
    businesses_df = business_positions(tables)
    return expansion.select_branch_sites(
        population_df, businesses_df, tables["zones"], count, metres
    )


def driving_catchments(
    spark: SparkSession, input_dir: str, metres: float = 5000.0
) -> DataFrame:
    """Count the residents within driving distance of each zone, respecting one-way streets."""
    tables = InputTables(spark, input_dir)
    segments_df = materialize(driving.build_drivable_segments(*map_tables(tables)))
    zone_census_df = census.aggregate_per_zone(tables["census_rows"], tables["zones"])
    return driving.compute_catchments(
        segments_df, tables["zones"], zone_census_df, metres
    )
