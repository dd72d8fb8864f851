"""Streaming jobs that clean, deduplicate and compute daily statistics for the rent feed."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.dates import utc_day
from zonescout.operators.groups import latest_per_key
from zonescout.operators.skew import deduplicate_locally
from zonescout.plans import locations, rents
from zonescout.storage.datasets import OutputFolder
from zonescout.storage.merged import MergeOnReadTable
from zonescout.streaming import runner
from zonescout.streaming.messages import Feed, parse_messages

DEFAULT_WATERMARK_DELAY = timedelta(days=7)


def ingest_rents(
    messages_df: DataFrame,
    phrase_book: DataFrame,
    output: OutputFolder,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Clean incoming JSON rent messages and return all priced records stored so far.

    Every message is appended to ``rents``, partitioned by ``outcome``: 'priced', 'unreadable', or
    the reason it has no price. All outcomes share one sink, so each batch commits atomically.
    """
    classified_df = rents.with_outcome(parse_messages(messages_df, "rent_ads"))
    classified_df = classified_df.withColumn(
        "outcome", F.expr("IF(unreadable IS NULL, outcome, 'unreadable')")
    )
    cleaned_df = locations.translate(classified_df, phrase_book)
    path = output.path("rents")
    runner.run_streaming_queries(
        output,
        trigger_interval,
        rents=runner.build_append_writer(cleaned_df, path).partitionBy("outcome"),
    )
    return (
        runner.read_appended_rows(cleaned_df, path)
        .filter("outcome = 'priced'")
        .select(
            "sighting_id",
            "ad_id",
            "city_id",
            "scraped_at",
            "rent_egp",
            "location",
            "area_m2",
        )
    )


def deduplicate_rents(
    sightings: Feed,
    output: OutputFolder,
    trigger_interval: str | None = None,
    watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Deduplicate redelivered sightings and append each one once to ``distinct_rents``.

    Messages may arrive out of order by up to ``watermark_delay``. Those whose ``sent_at`` falls
    behind the watermark are evicted from the state store, which bounds its size.
    """
    sightings_df = sightings.rows.select(
        "sighting_id",
        "ad_id",
        "city_id",
        "scraped_at",
        "sent_at",
        "rent_text",
        "location_text",
    )
    path = output.path("distinct_rents")
    quarantine_writers = sightings.quarantine(output, "distinct_rents")
    writer = runner.build_append_writer(
        _deduplicate_sightings(sightings_df, "sent_at", watermark_delay), path
    )
    runner.run_streaming_queries(
        output, trigger_interval, distinct_rents=writer, **quarantine_writers
    )
    return runner.read_appended_rows(sightings_df, path)


def monitor_daily_rents(
    sightings: Feed,
    output: OutputFolder,
    trigger_interval: str | None = None,
    watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Maintain sighting counts and rent statistics per city and UTC day in ``daily_rents``.

    Sightings are assumed to arrive in ``sent_at`` order. Those sent more than ``watermark_delay``
    after being scraped are routed to ``late_rents``, so older days are final and their state can
    be evicted.
    """
    send_delay_micros = F.unix_micros("sent_at") - F.unix_micros("scraped_at")
    is_late = send_delay_micros > watermark_delay // timedelta(microseconds=1)
    late_df = _deduplicate_sightings(
        sightings.rows.filter(is_late), "sent_at", watermark_delay
    )
    # Cap event time at sent_at so that one crawler's clock skew cannot advance the watermark
    # past the other crawlers' rows.
    on_time_df = rents.with_rent(sightings.rows.filter(~is_late)).select(
        "sighting_id",
        "city_id",
        utc_day("scraped_at").alias("scrape_day"),
        "rent_egp",
        F.least("scraped_at", "sent_at").alias("seen_at"),
    )
    daily_stats_df = (
        _deduplicate_sightings(on_time_df, "seen_at", watermark_delay)
        .groupBy("city_id", "scrape_day", F.window("seen_at", "1 day"))
        .agg(
            F.count("*").alias("sightings"),
            F.count("rent_egp").alias("priced"),
            F.min("rent_egp").alias("min_rent"),
            F.max("rent_egp").alias("max_rent"),
            F.expr("sum(double(rent_egp)) AS total_rent"),
        )
    )
    table = _open_daily_table(output)
    if table.current() is None:
        table.reset(runner.create_empty_like(daily_stats_df))
    runner.run_streaming_queries(
        output,
        trigger_interval,
        daily_rents=daily_stats_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.merge(batch_df)
        ),
        late_rents=runner.build_append_writer(late_df, output.path("late_rents")),
        **sightings.quarantine(output, "daily_rents"),
    )
    return daily_rents(output)


def daily_rents(output: OutputFolder) -> DataFrame:
    """Return the statistics per city and day stored so far by ``monitor_daily_rents``."""
    return (
        _open_daily_table(output)
        .read()
        .groupBy("city_id", "scrape_day")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.sum("priced").alias("priced"),
            F.min("min_rent").alias("min_rent"),
            F.max("max_rent").alias("max_rent"),
            F.expr("try_divide(sum(total_rent), sum(priced)) AS mean_rent"),
        )
    )


def _deduplicate_sightings(
    sightings_df: DataFrame, event_time_col: str, watermark_delay: timedelta
) -> DataFrame:
    # Add one second because Spark drops rows that fall exactly on the watermark.
    delay_threshold = f"{int(watermark_delay.total_seconds()) + 1} seconds"
    locally_deduplicated_df = deduplicate_locally(sightings_df, "sighting_id")
    return locally_deduplicated_df.withWatermark(
        event_time_col, delay_threshold
    ).dropDuplicates(["sighting_id", event_time_col])


def _open_daily_table(output: OutputFolder) -> MergeOnReadTable:
    """Open the ``daily_rents`` table, keeping the latest version of each aggregate.

    Sighting counts only increase, so the version with the highest count is the latest.
    """
    merge_fn = partial(
        latest_per_key, keys=["city_id", "scrape_day", "window"], order=["sightings"]
    )
    return MergeOnReadTable(output.spark, output.path("daily_rents"), merge_fn)
