"""Parse and validate JSON messages from the ``value`` column of a Kafka or text source."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from zonescout.functions.columns import with_pushdown_barrier
from zonescout.sources.responses import is_json
from zonescout.sources.tables import SCHEMAS
from zonescout.storage.datasets import OutputFolder
from zonescout.streaming import runner

# Required fields per feed. A message is rejected if any of them is null.
_REQUIRED_COLUMNS = {
    "rent_ads": ["sighting_id", "ad_id", "city_id", "scraped_at", "sent_at"],
    "place_sightings": ["place_id", "fetched_at"],
}


class Feed(NamedTuple):
    """An input table's stream of valid ``rows`` and optional stream of ``rejected`` messages."""

    rows: DataFrame
    rejected: DataFrame | None = None

    @classmethod
    def of_messages(cls, messages_df: DataFrame, table_name: str) -> Self:
        parsed_df = parse_messages(messages_df, table_name)
        return cls(
            parsed_df.filter("unreadable IS NULL").drop("unreadable", "reason"),
            parsed_df.filter("unreadable IS NOT NULL").selectExpr(
                "unreadable AS message", "reason"
            ),
        )

    def quarantine(
        self, output: OutputFolder, stream_name: str
    ) -> dict[str, DataStreamWriter]:
        """Build the writer that appends rejected messages to ``<stream_name>_quarantine``.

        Returns keyword arguments for ``runner.run_streaming_queries``, or an empty dict if
        ``rejected`` is None.
        """
        sink_name = f"{stream_name}_quarantine"
        if self.rejected is None:
            return {}
        return {
            sink_name: runner.build_append_writer(self.rejected, output.path(sink_name))
        }


def parse_messages(messages_df: DataFrame, table_name: str) -> DataFrame:
    """Parse JSON messages using the input table's schema.

    Invalid messages keep their raw text in ``unreadable`` and the validation error in ``reason``.
    """
    raw_text = F.col("value").cast("string")
    schema = f"{SCHEMAS[table_name]}, broken string"
    options = {"columnNameOfCorruptRecord": "broken"}
    missing_fields = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in _REQUIRED_COLUMNS[table_name])
    )
    parse_error = F.when(is_json("text"), "a value has the wrong type").otherwise(
        "not valid JSON"
    )
    missing_fields_error = F.when(
        missing_fields != "", F.concat(F.lit("no "), missing_fields)
    )
    rejection_reason = F.when(F.isnotnull("broken"), parse_error).otherwise(
        missing_fields_error
    )
    return (
        messages_df.select(raw_text.alias("text"))
        .withColumn(
            "message", with_pushdown_barrier(F.from_json("text", schema, options))
        )
        .select("text", "message.*")
        .withColumn("reason", rejection_reason)
        .withColumn("unreadable", F.expr("nvl2(reason, coalesce(text, ''), NULL)"))
        .drop("text", "broken")
    )
