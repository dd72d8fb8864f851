"""Streaming ingestion of directory pages from the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.listings import normalize_phone
from zonescout.sources.landed import filter_by_kind
from zonescout.sources.pages import directory_cards
from zonescout.storage.datasets import OutputFolder
from zonescout.streaming import runner


def process_directory_pages(
    landed_files: DataFrame, output: OutputFolder, trigger_interval: str | None = None
) -> DataFrame:
    """Parse each new directory page exactly once and return all listings stored so far.

    Cards are appended to ``directory_cards``, partitioned by ``status``: 'listed', or 'quarantined'
    if the name is null. Use ``read_raw_folder`` to create the input stream.
    """
    cards_df = directory_cards(
        filter_by_kind(landed_files, "directory_page")
    ).withColumns(
        {
            "phone": normalize_phone("phone"),
            "status": F.expr("IF(name IS NULL, 'quarantined', 'listed')"),
        }
    )
    path = output.path("directory_cards")
    runner.run_streaming_queries(
        output,
        trigger_interval,
        directory_cards=runner.build_append_writer(cards_df, path).partitionBy(
            "status"
        ),
    )
    return (
        runner.read_appended_rows(cards_df, path)
        .filter("status = 'listed'")
        .select(
            "file_path", "card_no", "city_id", "landed_at", "name", "address", "phone"
        )
    )
