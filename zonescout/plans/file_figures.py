"""Zone metrics computed directly from landed census sheets and rent workbooks.

Every record excluded from the metrics is reported with a ``reason``, so none is dropped silently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.census import normalize_census_name
from zonescout.functions.text import strip_text
from zonescout.operators.skew import lookup_join
from zonescout.plans import census, market
from zonescout.plans import zones as zoning

_AREA_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def assign_census_zones(census_records: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_id`` to the output of ``delimited.parse_census_records``; null if invalid or unmatched."""
    normalized_name = F.when(
        F.col("status") == "ok", normalize_census_name("neighborhood")
    )
    zone_lookup = (
        census.map_names_to_zones(zones)
        .withColumnRenamed("neighborhood", "name")
        .dropna()
    )
    return lookup_join(
        census_records.withColumn("name", normalized_name),
        zone_lookup,
        ["city_id", "name"],
    ).drop("name")


def get_latest_census(census_records: DataFrame) -> DataFrame:
    """Return each zone's most recently landed ``census_file`` and its maximum ``population`` there."""
    return (
        census_records.filter("zone_id IS NOT NULL")
        .groupBy("zone_id")
        .agg(F.max(F.struct("landed_at", "file_path", "population")).alias("latest"))
        .selectExpr("zone_id", "latest.file_path AS census_file", "latest.population")
    )


def assign_rent_zones(sheet_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_id``, ``method`` and ``rent_per_m2`` to materialized ``parse_rent_sheets`` output."""
    area_text = strip_text("area_text")
    area_m2 = F.when(area_text.rlike(_AREA_PATTERN), area_text.try_cast("double"))
    zoned_rents = zoning.assign_zone_by_name(sheet_rows, "location", zones)
    return zoned_rents.withColumn("rent_per_m2", F.try_divide("rent_egp", area_m2))


def zone_figures(
    census_records: DataFrame, rents: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each zone's population and density, and the zone and city median rent per square metre."""
    population_metrics = (
        zoning.with_centre_and_area(zones)
        .join(get_latest_census(census_records), "zone_id", "left")
        .withColumn("pop_density", F.try_divide("population", "area_km2"))
        .select("zone_id", "city_id", "census_file", "population", "pop_density")
    )
    rent_metrics = market.affordability(rents.filter("rent_per_m2 IS NOT NULL"), zones)
    return population_metrics.join(rent_metrics.drop("city_id"), "zone_id")


def unused_records(census_records: DataFrame, rents: DataFrame) -> DataFrame:
    """Return ``(file_path, record_no, reason)`` for census and rent rows excluded from the metrics."""
    latest_census = get_latest_census(census_records).withColumnRenamed(
        "population", "chosen"
    )
    census_reason = """CASE
        WHEN status != 'ok' THEN status
        WHEN zone_id IS NULL THEN 'no_zone'
        WHEN file_path != census_file THEN 'later_file'
        WHEN population < chosen THEN 'greater_figure'
    END AS reason"""
    rent_reason = """CASE
        WHEN rent_egp IS NULL THEN 'no_rent'
        WHEN rent_per_m2 IS NULL THEN 'bad_area'
        WHEN zone_id IS NULL THEN 'no_zone'
    END"""
    return (
        lookup_join(census_records, latest_census, ["zone_id"])
        .selectExpr("file_path", "record_no", census_reason)
        .union(rents.selectExpr("file_path", "row_no", rent_reason))
        .filter("reason IS NOT NULL")
    )
