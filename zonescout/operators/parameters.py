"""Helpers for embedding parameter tables, such as a dictionary or weight sets, in a query plan."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonescout.functions.columns import constant


def paginate(
    df: DataFrame, order: Sequence[str], page_size: int
) -> Iterator[list[Row]]:
    """Yield pages of up to ``page_size`` rows in ascending ``order``, which must be unique."""
    remaining, dtypes = df, dict(df.dtypes)
    while page := remaining.orderBy(*order).limit(page_size).collect():
        yield page
        if len(page) < page_size:
            return
        last_key = [
            F.lit(page[-1][name]).cast(dtypes[name]).alias(name) for name in order
        ]
        remaining = df.filter(F.struct(*order) > F.struct(*last_key))


def explode_literal_rows(rows: Sequence[tuple], schema: str) -> Column:
    """Return a generator expression that cross joins its input with a small list of ``rows``."""
    field_names = StructType.fromDDL(schema).names
    records = [dict(zip(field_names, row, strict=True)) for row in rows]
    return F.inline(constant(records, f"array<struct<{schema}>>"))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame without starting a Python worker, unlike ``createDataFrame``."""
    return spark.range(1, numPartitions=1).select(explode_literal_rows(rows, schema))
