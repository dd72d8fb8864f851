"""Tests that streaming jobs match the batch results when restarted after each input file."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    assert_same_rows,
    connect_duckdb,
    records,
    parse_utc,
)
from zonescout.jobs import streams
from zonescout.jobs.sql import with_dependencies
from zonescout.storage.datasets import OutputFolder
from zonescout.streaming import places


class StreamHarness:
    """Input and output directories for one streaming job under test."""

    def __init__(self, base_dir: Path):
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.folders = str(self.inbox), str(self.output)
        self.inbox.mkdir()

    def deliver(self, messages: list[dict | str]) -> None:
        lines = (
            (
                message
                if isinstance(message, str)
                else json.dumps(message, default=datetime.isoformat)
            )
            for message in messages
        )
        (self.inbox / f"{len(list(self.inbox.iterdir()))}.json").write_text(
            "\n".join(lines)
        )


@pytest.fixture
def feed(tmp_path) -> StreamHarness:
    return StreamHarness(tmp_path)


@pytest.fixture
def ask(odd_folder):
    return lambda query: connect_duckdb(odd_folder).sql(with_dependencies(query))


def split_into_thirds(messages: list) -> list[list]:
    return [
        messages[len(messages) * n // 3 : len(messages) * (n + 1) // 3]
        for n in range(3)
    ]


def shuffled_sighting_batches(run_query) -> list[list[dict]]:
    sightings = records(run_query("FROM place_sightings"))
    random.Random(1).shuffle(sightings)
    return split_into_thirds(sightings)


def make_sighting(sighting_id: int, scraped_at: datetime, sent_at: datetime) -> dict:
    ids = {"sighting_id": sighting_id, "ad_id": 1, "city_id": 1}
    return ids | {"scraped_at": scraped_at, "sent_at": sent_at, "rent_text": "100"}


def test_ingest_returns_priced_messages_and_stores_the_rest_by_outcome(
    spark, odd_folder, feed, ask
):
    # The malformed messages are synthetic.
    malformed = ['{"sighting_id": 1, "rent_text": "5"}', '{"sighting_id": ']
    for batch in split_into_thirds([*malformed, *records(ask("FROM rent_ads"))]):
        feed.deliver(batch)
        result = streams.stream_ingest_rents(spark, odd_folder, *feed.folders)
    expected_sql = """-- uses: parse_rents, translate_locations
        SELECT sighting_id, ad_id, city_id, scraped_at, rent_egp, location, area_m2
        FROM rent_ads JOIN parse_rents USING (sighting_id)
        LEFT JOIN translate_locations USING (location_text) WHERE outcome = 'priced'"""
    assert_same_rows(result, ask(expected_sql))
    all_rents = spark.read.parquet(f"{feed.output}/rents")
    assert all_rents.select("outcome").distinct().count() == 5
    unreadable = all_rents.filter("outcome = 'unreadable'").select("unreadable")
    assert_rows(unreadable, [(text,) for text in malformed])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_dedup_rents, "distinct_rents"),
        (streams.stream_daily_rents, "daily_rents"),
        (streams.stream_upsert_places, "latest_places"),
        (streams.stream_competitor_counts, "competitor_counts"),
    ],
)
def test_malformed_messages_are_quarantined_once(spark, odd_folder, feed, job, table):
    timestamp = parse_utc("2025-05-01")
    valid_message = {
        "place_id": "a",
        "fetched_at": timestamp,
        "category": "gym",
        "latitude": 31.01,
        "longitude": 30.01,
    }
    numeric_field, key_field = "latitude", "place_id"
    if "rents" in table:
        valid_message = make_sighting(1, timestamp, timestamp)
        numeric_field = "area_m2"
        key_field = "ad_id"
    # The malformed messages are synthetic.
    malformed = {
        json.dumps(
            valid_message | {numeric_field: "45 m"}, default=datetime.isoformat
        ): "a value has the wrong type",
        json.dumps(
            valid_message | {key_field: None}, default=datetime.isoformat
        ): f"no {key_field}",
        '{"cut off": ': "not valid JSON",
    }
    input_args = [odd_folder] if table == "competitor_counts" else []
    for batch in [valid_message, *malformed], [valid_message]:
        feed.deliver(batch)
        result = job(spark, *input_args, *feed.folders)
    assert result.count() == 1
    assert_rows(
        spark.read.parquet(f"{feed.output}/{table}_quarantine"), list(malformed.items())
    )


def test_deduplicates_within_inclusive_seven_day_watermark(spark, feed):
    start = parse_utc("2025-05-01")
    old_scrape_time = parse_utc("2024-01-01")
    first = make_sighting(1, start, start)
    latest = make_sighting(2, start, start + timedelta(days=7))
    for batch in (
        [first, first, latest],
        [latest],
        [first, make_sighting(3, old_scrape_time, start)],
    ):
        feed.deliver(batch)
        result = streams.stream_dedup_rents(spark, *feed.folders)
    assert_rows(result.select("sighting_id"), [(1,), (2,), (3,)])
    assert result.columns == [*first, "location_text"]

    feed.deliver([make_sighting(4, start, start + timedelta(days=8))])
    streams.stream_dedup_rents(spark, *feed.folders)
    state = spark.read.format("statestore").load(
        f"{feed.output}/_checkpoints/distinct_rents"
    )
    assert_rows(state.select("key.sighting_id"), [(2,), (4,)])


def test_daily_aggregates_exclude_late_sightings_and_evict_old_state(spark, feed, ask):
    for batch in split_into_thirds(records(ask("FROM rent_ads ORDER BY sent_at"))):
        feed.deliver(batch)
        result = streams.stream_daily_rents(spark, *feed.folders)
    expected_sql = """-- uses: parse_rents
        SELECT city_id, scraped_at::DATE AS scrape_day, count(*) AS sightings,
            count(rent_egp) AS priced, min(rent_egp) AS min_rent, max(rent_egp) AS max_rent,
            avg(rent_egp) AS mean_rent
        FROM (SELECT DISTINCT * FROM rent_ads) JOIN parse_rents USING (sighting_id)
        WHERE sent_at <= scraped_at + INTERVAL 168 HOURS GROUP BY ALL"""
    assert_same_rows(result, ask(expected_sql))
    expected_late = ask(
        "SELECT DISTINCT * FROM rent_ads WHERE sent_at > scraped_at + INTERVAL 168 HOURS"
    )
    assert_same_rows(spark.read.parquet(f"{feed.output}/late_rents"), expected_late)
    state = spark.read.format("statestore").load(
        f"{feed.output}/_checkpoints/daily_rents"
    )
    assert state.count() < result.count() / 5


def test_future_scrape_timestamp_does_not_drop_other_sightings(spark, feed):
    now = parse_utc("2025-05-01T12:00")
    future = parse_utc("2026-05-01")
    for sighting_id, scraped_at in enumerate([future, now, now - timedelta(days=7)]):
        feed.deliver([make_sighting(sighting_id, scraped_at, now)])
        result = streams.stream_daily_rents(spark, *feed.folders)
    daily_counts = result.selectExpr("string(scrape_day)", "sightings")
    assert_rows(daily_counts, [("2025-04-24", 1), ("2025-05-01", 1), ("2026-05-01", 1)])


def test_upsert_keeps_latest_place_record_regardless_of_arrival_order(spark, feed, ask):
    batches = shuffled_sighting_batches(ask)
    for batch in [*batches, batches[0]]:
        feed.deliver(batch)
        result = streams.stream_upsert_places(spark, *feed.folders)
    expected_sql = """
        SELECT place_id, min(fetched_at) OVER place AS first_seen, fetched_at, place_name, category,
            latitude, longitude, business_status
        FROM place_sightings WINDOW place AS (PARTITION BY place_id)
        QUALIFY row_number() OVER (place ORDER BY fetched_at DESC) = 1"""
    assert_same_rows(result, ask(expected_sql))


def test_competitor_counts_fail_to_resume_without_standings_table(
    spark, odd_folder, feed
):
    counts = spark.createDataFrame(
        [(1, "cafe", 2)], ["zone_id", "category", "businesses"]
    )
    places.competitor_counts(OutputFolder(spark, feed.output)).reset(counts)
    with pytest.raises(FileNotFoundError, match="competitor_standings"):
        streams.stream_competitor_counts(spark, odd_folder, *feed.folders)


def test_each_landed_page_is_processed_once(spark, feed):
    # The listing is synthetic.
    page = """<li class="listing"><b class="name">Nour</b><i class="phone">03 555.0</i></li>
        <li class="listing"><i class="phone">1</i></li>"""
    partition_dir = feed.inbox / "file_kind=directory_page" / "city_id=4"
    partition_dir.mkdir(parents=True)
    for name, body in {"a (1).html": page, "empty.html": "", "b.html": page}.items():
        (partition_dir / name).write_text(body)
        result = streams.stream_directory_pages(spark, *feed.folders)
    paths = [
        f"file_kind=directory_page/city_id=4/{name}"
        for name in ("a (1).html", "b.html")
    ]
    assert_rows(
        result.drop("landed_at"),
        [(path, 1, 4, "Nour", None, "03555") for path in paths],
    )
    cards = spark.read.parquet(f"{feed.output}/directory_cards")
    assert cards.filter("status = 'quarantined'").count() == 2
