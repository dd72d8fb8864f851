"""Streaming jobs that read an inbox folder. See ``zonescout.streaming`` for Kafka and other sources.

The inbox contains JSON Lines files or, for directory pages, is a raw landing folder.
The output folder must stay the same across restarts for a job to resume from its checkpoint.
Malformed messages are written to a folder named after the job's table, suffixed ``_quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession

from zonescout.sources.landed import read_raw_folder
from zonescout.sources.tables import InputTables
from zonescout.storage.datasets import OutputFolder
from zonescout.streaming import directory, places, rents
from zonescout.streaming.messages import Feed


def stream_ingest_rents(
    spark: SparkSession,
    input_dir: str,
    inbox: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Clean rent messages as they arrive and append them to the processed layer."""
    messages_df = spark.readStream.text(inbox)
    phrase_book_df = InputTables(spark, input_dir)["phrase_book"]
    return rents.ingest_rents(
        messages_df, phrase_book_df, OutputFolder(spark, output_dir), every
    )


def stream_dedup_rents(
    spark: SparkSession, inbox: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Deduplicate redelivered rent messages using bounded state."""
    feed = Feed.of_messages(spark.readStream.text(inbox), "rent_ads")
    return rents.deduplicate_rents(feed, OutputFolder(spark, output_dir), every)


def stream_daily_rents(
    spark: SparkSession, inbox: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Monitor the rent feed per city and day, routing very late messages to a separate output."""
    feed = Feed.of_messages(spark.readStream.text(inbox), "rent_ads")
    return rents.monitor_daily_rents(feed, OutputFolder(spark, output_dir), every)


def stream_upsert_places(
    spark: SparkSession, inbox: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert place sightings into a table holding the latest state of each business."""
    feed = Feed.of_messages(spark.readStream.text(inbox), "place_sightings")
    return places.upsert_places(feed, OutputFolder(spark, output_dir), every)


def stream_competitor_counts(
    spark: SparkSession,
    input_dir: str,
    inbox: str,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain competitor counts per zone and category as businesses open, move and close."""
    feed = Feed.of_messages(spark.readStream.text(inbox), "place_sightings")
    zones_df = InputTables(spark, input_dir)["zones"]
    return places.count_competitors(
        feed, zones_df, OutputFolder(spark, output_dir), every
    )


def stream_directory_pages(
    spark: SparkSession, inbox: str, output_dir: str, every: str | None = None
) -> DataFrame:
    """Parse each directory page that lands in a raw folder into listings, exactly once."""
    files_df = read_raw_folder(spark, inbox, streaming=True)
    return directory.process_directory_pages(
        files_df, OutputFolder(spark, output_dir), every
    )
