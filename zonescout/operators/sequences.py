"""Skew-tolerant window operations on ordered rows, such as a way's nodes or an ad's sightings.

Most keys use a window function. A key too large for one task is instead range-partitioned,
numbered across partitions, and self-joined on the row number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescout.operators.skew import lookup_join, split_large_groups
from zonescout.storage.scratch import materialize


def with_running_total(
    df: DataFrame, key: str, order: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of ``amount`` per key, without sorting a key in one task."""
    partitioned = materialize(
        df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    )
    preceding_ranges = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(key, "_range")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            key,
            "_range",
            F.zeroifnull(F.sum("_amount").over(preceding_ranges)).alias("_offset"),
        )
    )
    range_window = Window.partitionBy(key, "_range").orderBy(*order)
    local_total = F.sum(amount).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(partitioned, offsets, [key, "_range"])
        .withColumn(output_col, F.col("_offset") + local_total)
        .drop("_range", "_offset")
    )


def with_row_number(
    df: DataFrame, key: str, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, without sorting a key in one task."""
    return with_running_total(df, key, order, F.lit(1), output_col)


def with_next_row(
    df: DataFrame, key: str, order: Sequence[str], large_keys: DataFrame | None
) -> DataFrame:
    """Add ``next``, the key's following row as a struct, or null for its last row.

    ``order`` must be unique within a key, and ``large_keys`` comes from ``skew.find_large_groups``.
    """
    fields = [name for name in df.columns if name != key]
    small_df, large_df = split_large_groups(df, large_keys)
    window = Window.partitionBy(key).orderBy(*order)
    # Apply lead per field: a struct passed to it is built before the shuffle, duplicating each value.
    next_row = F.struct(*(F.lead(name).over(window).alias(name) for name in fields))
    windowed = small_df.withColumn(
        "next", F.when(F.lead(F.lit(True)).over(window), next_row)
    )
    if large_df is None:
        return windowed
    numbered = with_row_number(large_df, key, order, "_position")
    following = _shift_positions(
        numbered, key, "_position", -1, F.struct(*fields).alias("next")
    )
    joined = numbered.join(following, [key, "_position"], "left")
    return windowed.unionByName(joined.drop("_position"))


def find_consecutive_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_col: str,
    large_keys: DataFrame | None,
) -> DataFrame:
    """Return one row per maximal run of a key's rows with the same non-null ``value_col``.

    Each output row is the run's first row plus a 1-based ``run_no``, ``run_length``,
    ``previous_value``, and ``next_start``, the first ``order`` column of the following run.
    ``order`` must be unique within a key, and ``large_keys`` comes from ``skew.find_large_groups``.
    """
    small_df, large_df = split_large_groups(df, large_keys)
    run_starts = _find_run_starts_by_window(small_df, key, order, value_col)
    if large_df is not None:
        run_starts = run_starts.unionByName(
            _find_run_starts_by_position(large_df, key, order, value_col)
        )
    run_length = F.expr("coalesce(_next_position, _rows + 1) - _position AS run_length")
    return run_starts.select(
        *df.columns, "run_no", run_length, "previous_value", "next_start"
    )


def _find_run_starts_by_window(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_columns = {
        "_position": F.row_number().over(window),
        "_rows": F.count("*").over(unbounded_window),
        "previous_value": F.lag(value_col).over(window),
    }
    run_columns = {
        "run_no": F.row_number().over(window),
        "_next_position": F.lead("_position").over(window),
        "next_start": F.lead(order[0]).over(window),
    }
    run_starts = df.withColumns(row_columns).filter(
        ~F.equal_null(value_col, "previous_value")
    )
    return run_starts.withColumns(run_columns)


def _find_run_starts_by_position(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    numbered = with_row_number(df, key, order, "_position")
    row_counts = numbered.groupBy(key).agg(F.count("*").alias("_rows"))
    previous = _shift_positions(
        numbered, key, "_position", 1, F.col(value_col).alias("previous_value")
    )
    changes = numbered.join(previous, [key, "_position"], "left").filter(
        ~F.equal_null(value_col, "previous_value")
    )
    run_starts = with_row_number(changes, key, ["_position"], "run_no")
    next_columns = F.col("_position").alias("_next_position"), F.col(order[0]).alias(
        "next_start"
    )
    following = _shift_positions(run_starts, key, "run_no", -1, *next_columns)
    return lookup_join(
        run_starts.join(following, [key, "run_no"], "left"), row_counts, [key]
    )


def _shift_positions(
    df: DataFrame, key: str, position_col: str, offset: int, *columns
) -> DataFrame:
    return df.select(key, (F.col(position_col) + offset).alias(position_col), *columns)
