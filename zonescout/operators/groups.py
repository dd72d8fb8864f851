"""Per-group latest rows, top N, ranks and medians, without sending a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName
from zonescout.operators.skew import find_skewed_keys, lookup_join, split_large_groups
from zonescout.storage.scratch import materialize_and_count

# The quantile sketch's rank error is at most the group size divided by this value.
_SKETCH_ACCURACY = 10_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, using map-side aggregation.

    Rows that tie on ``order`` must be exact duplicates. Select only the required columns first:
    they are shuffled as a single struct, which the optimizer cannot prune.
    """
    row_struct = F.struct(
        *order, *(name for name in rows.columns if name not in [*keys, *order])
    )
    # max_by shuffles the ordering columns twice, but is needed because maps are not orderable.
    has_map = any("map<" in data_type for _, data_type in rows.dtypes)
    latest = (
        F.max_by(row_struct, F.struct(*order)) if has_map else F.max(row_struct)
    ).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_column: str,
    large_groups: DataFrame | None,
) -> DataFrame:
    """Add ``rank_column``, the rank in the group by descending ``value_column`` (null if no value).

    ``large_groups`` holds the values of the first key that ``skew.find_large_groups`` flagged as
    too large for a window function. Those groups are ranked with ``rank_by_counts``.
    """
    regular_df, large_df = split_large_groups(rows, large_groups)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(value_column)))
    ranked_df = regular_df.withColumn(
        rank_column, F.when(F.isnotnull(value_column), rank.cast("bigint"))
    )
    if large_df is None:
        return ranked_df
    return ranked_df.unionByName(
        rank_by_counts(large_df, keys, value_column, rank_column).drop("ranked_rows")
    )


def rank_by_counts(
    rows: DataFrame, keys: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Add ``rank_column`` by descending ``value_column``, and the group's ``ranked_rows`` count.

    Both are null where the value is null. Only the counts per distinct value are sorted, so the
    work for one group is bounded by the cardinality of ``value_column``, not by its row count.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(value_column))
    preceding_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_df = (
        rows.filter(F.isnotnull(value_column))
        .groupBy(*keys, value_column)
        .count()
        .select(
            *keys,
            value_column,
            (F.zeroifnull(preceding_count) + 1).alias(rank_column),
            F.sum("count").over(full_window).alias("ranked_rows"),
        )
    )
    return lookup_join(rows, ranks_df, [*keys, value_column])


def exact_median(
    rows: DataFrame, keys: Sequence[str], column: str, accuracy: int = _SKETCH_ACCURACY
) -> DataFrame:
    """Return each group's ``count`` of non-null values and their exact ``median``.

    Spark's built-in median holds all of a group's values in one task. Here only groups of at most
    ``accuracy`` values are collected, since a sketch of them would be about the same size. Larger
    groups use a quantile sketch. ``rows`` is scanned several times and should be materialized.
    """
    values_df = rows.select(*keys, F.col(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    skewed_keys_df, skewed_key_count = materialize_and_count(
        find_skewed_keys(values_df, keys, accuracy)
    )
    if not skewed_key_count:
        return _median_by_sorting(values_df, keys)
    joined_df = lookup_join(values_df, skewed_keys_df, keys)
    regular_df = joined_df.filter("count IS NULL")
    large_df = joined_df.filter("count IS NOT NULL")
    large_medians_df = _median_by_brackets(large_df.drop("count"), keys, accuracy)
    return _median_by_sorting(regular_df, keys).union(large_medians_df)


def _median_by_sorting(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.sort_array(F.collect_list("value")).alias("sorted"),
    )
    median_sql = "(sorted[(count - 1) DIV 2] + sorted[count DIV 2]) / 2 AS median"
    return grouped_df.select(*keys, "count", F.expr(median_sql))


def _median_by_brackets(
    values_df: DataFrame, keys: Sequence[str], accuracy: int
) -> DataFrame:
    """Compute exact medians for groups of any size.

    The first pass brackets the median with a quantile sketch. The second counts the values below
    the bracket and sorts only the distinct values inside it.
    """
    margin = 2 / accuracy
    brackets_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
    )
    # Map values below the bracket to null so they aggregate into one row that sorts first.
    value_counts_df = (
        lookup_join(values_df, brackets_df, keys)
        .filter("value <= bracket[1]")
        .groupBy(
            *keys, "count", F.expr("IF(value >= bracket[0], value, NULL) AS value")
        )
        .agg(F.count("*").alias("times"))
    )
    cumulative_count = F.sum("times").over(Window.partitionBy(*keys).orderBy("value"))
    lower_median = F.expr("min(value) FILTER (WHERE 2 * reached >= count)")
    upper_median = F.expr("min(value) FILTER (WHERE 2 * reached > count)")
    return (
        value_counts_df.withColumn("reached", cumulative_count)
        .groupBy(*keys, "count")
        .agg(((lower_median + upper_median) / 2).alias("median"))
    )
