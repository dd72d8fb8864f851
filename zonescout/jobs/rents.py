"""Jobs that clean and analyze the rent feed."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonescout.jobs.inputs import rent_tables, materialize_listings
from zonescout.plans import locations, market, profiles, rents
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.scratch import materialize_and_count


def parse_rents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse free-text rents into whole Egyptian pounds, with a reason for each unpriced row."""
    rent_texts = (
        InputTables(spark, input_dir)["rent_ads"]
        .select("sighting_id", "rent_text")
        .distinct()
    )
    return rents.with_outcome(rent_texts).drop("rent_text")


def translate_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each distinct Arabic location text and translate it into English."""
    tables = InputTables(spark, input_dir)
    return locations.translations(tables["rent_ads"], tables["phrase_book"])


def untranslated_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the words missing from the phrase book, by number of affected ads."""
    tables = InputTables(spark, input_dir)
    return locations.find_untranslated_words(tables["rent_ads"], tables["phrase_book"])


def match_rent_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match ad locations to zones across language and spelling variants, or report no match."""
    return locations.match_zones(*rent_tables(InputTables(spark, input_dir)))


def clean_rent_ads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to the current, priced ads with English locations.

    Publishes ``rent_ads`` with all of the feed's columns. The commit metadata records how many
    ads were dropped because their latest sighting has no price.
    """
    tables = InputTables(spark, input_dir)
    dataset = OutputFolder(spark, output_dir)["rent_ads"]
    observation = Observation()
    priced_ads = (
        rents.with_rent(rents.latest_sightings(tables["rent_ads"]))
        .observe(observation, F.expr("count_if(rent_egp IS NULL) AS unpriced_ads"))
        .filter("rent_egp IS NOT NULL")
    )
    version = dataset.write(locations.translate(priced_ads, tables["phrase_book"]))
    return (
        dataset.commit(version, **observation.get).read().select(*rents.CLEANED_COLUMNS)
    )


def rent_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the missing values in each column of the feed's priced rows."""
    priced_ads = rents.priced(InputTables(spark, input_dir)["rent_ads"])
    return profiles.profile_nulls(priced_ads.drop("rent_egp"))


def preview_rentals(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """Preview the first and last cleaned ads with row numbers, for spot checks between steps."""
    tables = InputTables(spark, input_dir)
    latest_ads = rents.latest_sightings(
        tables["rent_ads"], "rent_text", "location_text"
    )
    priced_ads = rents.priced(latest_ads).select("ad_id", "rent_egp", "location_text")
    ads, row_count = materialize_and_count(priced_ads)
    preview = profiles.get_head_and_tail(ads, "ad_id", row_count, count)
    return locations.translate(preview, tables["phrase_book"]).drop("location_text")


def rent_price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each ad's asking price history, with a validity period for each price."""
    return rents.build_price_history(InputTables(spark, input_dir)["rent_ads"])


def listing_rent_per_m2(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each current ad's rent per square metre and assign the ad to a zone."""
    return rents.listings(*rent_tables(InputTables(spark, input_dir)))


def affordability_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each zone's median rent per square metre with the city median."""
    tables = InputTables(spark, input_dir)
    return market.affordability(materialize_listings(tables), tables["zones"])


def rent_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag ads whose rent per square metre differs from the typical value by a factor above 8."""
    return market.find_outliers(materialize_listings(InputTables(spark, input_dir)))


def monthly_rent_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly trend in each zone's median rent per square metre."""
    return market.compute_monthly_trend(*rent_tables(InputTables(spark, input_dir)))


def approx_rent_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of rent per square metre by city and unit type, and overall."""
    return market.estimate_rent_quantiles(InputTables(spark, input_dir)["rent_ads"])


def approx_distinct_ads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct ad count per city and month, and overall."""
    return market.estimate_supply(InputTables(spark, input_dir)["rent_ads"])
