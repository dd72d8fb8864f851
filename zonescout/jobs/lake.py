"""Batch ingestion of the rent feed into the data lake's raw and processed layers."""

import re
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.concurrency import run_concurrently
from zonescout.functions.dates import utc_month, utc_quarter
from zonescout.operators.parameters import create_literal_df
from zonescout.plans import locations, rents
from zonescout.sources.tables import InputTables
from zonescout.storage import files
from zonescout.storage.datasets import OutputFolder

LAYERS = ("raw", "processed")


def land_rent_lake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the full rent feed in quarterly batches by send time and return a lake summary."""
    tables = InputTables(spark, input_dir)
    lake = RentLake(OutputFolder(spark, output_dir), tables["phrase_book"])
    lake.land_all(split_by_quarter(tables["rent_ads"]))
    return lake.summary()


def split_by_quarter(feed: DataFrame) -> dict[str, DataFrame]:
    """Split the feed by UTC quarter of ``sent_at``, oldest first, with keys such as '2025-Q1'."""

    def to_utc_midnight(day: Column) -> Column:
        return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)

    batches = {}
    for (quarter_start,) in sorted(
        feed.select(utc_quarter("sent_at")).distinct().collect()
    ):
        # A plain range predicate can be pushed down, so the scan skips other quarters' files.
        start_ts = to_utc_midnight(F.lit(quarter_start))
        end_ts = to_utc_midnight(F.add_months(F.lit(quarter_start), 3))
        batch_name = f"{quarter_start.year}-Q{quarter_start.month // 3 + 1}"
        batches[batch_name] = feed.filter(
            (F.col("sent_at") >= start_ts) & (F.col("sent_at") < end_ts)
        )
    return batches


class RentLake:
    """Rent data lake with one dataset per layer and batch, partitioned by ``scrape_month``.

    'raw' holds every message as received; 'processed' holds deduplicated, priced sightings with
    English locations. Late-arriving rows are added to an earlier month without modifying other
    batches' data. Ingestion is idempotent: rerunning a complete or partial batch overwrites only
    its own rows. Batches must be split by ``sent_at`` so that a message and its duplicates fall
    in the same batch.
    """

    def __init__(self, output: OutputFolder, phrase_book: DataFrame):
        self._output = output
        self._phrase_book = phrase_book

    def land(self, batch_name: str, messages: DataFrame) -> None:
        if not re.fullmatch(r"[0-9A-Za-z][\w-]*", batch_name):
            raise ValueError(
                f"a batch's name must be usable as a folder name, unlike {batch_name!r}"
            )
        raw = messages.withColumns(
            {"batch": F.lit(batch_name), "scrape_month": utc_month("scraped_at")}
        )
        raw_version = self._output[f"raw/{batch_name}"].publish(
            raw, partition_by=["scrape_month"]
        )
        processed = locations.translate(
            rents.priced(raw_version.read().distinct()), self._phrase_book
        )
        self._output[f"processed/{batch_name}"].publish(
            processed, partition_by=["scrape_month"]
        )

    def land_all(self, batches: dict[str, DataFrame]) -> None:
        run_concurrently(
            self._output.spark,
            *(partial(self.land, *batch) for batch in batches.items()),
        )

    def read(self, layer: str) -> DataFrame | None:
        """Return the union of a layer's committed batches, or None if there are none."""
        batch_names = files.list_names(self._output.spark, self._output.path(layer))
        versions = (
            self._output[f"{layer}/{batch_name}"].current()
            for batch_name in batch_names
        )
        batch_dfs = [version.read() for version in versions if version]
        return reduce(DataFrame.unionByName, batch_dfs) if batch_dfs else None

    def summary(self) -> DataFrame:
        """Return the row count, distinct ad count and latest ``sent_at`` per layer and month."""
        schema = "layer string, scrape_month date, ad_id bigint, sent_at timestamp"
        combined_df = create_literal_df(self._output.spark, [], schema)
        for layer in LAYERS:
            if (layer_df := self.read(layer)) is not None:
                combined_df = combined_df.union(
                    layer_df.select(F.lit(layer), "scrape_month", "ad_id", "sent_at")
                )
        return combined_df.groupBy("layer", "scrape_month").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ad_id").alias("ads"),
            F.max("sent_at").alias("last_sent_at"),
        )
