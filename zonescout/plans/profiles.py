"""Data profiling helpers for inspecting a table between cleaning steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import record


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count null and NaN values in a single pass, returning one row per column."""
    float_columns = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }
    counts = [
        record(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_count=F.count_if(
                F.isnull(name) | (F.isnan(name) if name in float_columns else False)
            ),
        )
        for name in df.columns
    ]
    return (
        df.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
    )


def get_head_and_tail(df: DataFrame, key: str, row_count: int, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows ordered by a unique ``key``, with their ``row_no``.

    ``row_count`` is the total number of rows. The table is scanned twice but never fully sorted.
    """

    def take_ordered(ascending: bool, limit: int) -> DataFrame:
        top_rows = df.orderBy(key, ascending=ascending).limit(limit)
        sorted_rows = F.sort_array(
            F.collect_list(F.struct(key, *df.drop(key).columns)), ascending
        )
        return top_rows.agg(sorted_rows.alias("rows")).select(
            F.posexplode("rows").alias("position", "row")
        )

    position = F.col("position").cast("bigint")
    head = take_ordered(True, n).withColumn("row_no", position + 1)
    tail = take_ordered(False, min(n, max(row_count - n, 0)))
    combined = head.union(tail.withColumn("row_no", row_count - position))
    return combined.select("row_no", *(f"row.{name}" for name in df.columns))
