"""Corpus tables and their required schemas."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.sources.tables import conform_to_schema

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet`` and validate it against its schema."""
    df = spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")
    return conform_to_schema(df, name, SCHEMAS[name])


class HoldoutFold(NamedTuple):
    """The fold held out from training: fold ``number`` of ``parts``, by CRC32 of ``doc_id``."""

    number: int
    parts: int

    def holds(self) -> Column:
        """Return whether a document is in this fold; false for a null id."""
        fold = F.crc32(F.col("doc_id").cast("string")) % self.parts
        return F.equal_null(fold, F.lit(self.number))
