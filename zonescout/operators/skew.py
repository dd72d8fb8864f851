"""Utilities for balancing partitions and mitigating data skew."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.storage.scratch import is_local_mode, materialize, materialize_and_count

# Maximum number of rows per key that a single task should process.
MAX_GROUP_ROWS = 100_000

# Approximate number of bytes that one task reads when scanning a large file.
_BYTES_PER_SCAN = 2**27


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin ahead of a step that is expensive relative to its input size."""
    return rows.repartition(get_parallelism(rows))


def spread_if_few_files(table: DataFrame) -> DataFrame:
    """Repartition a stored table unless it has enough files or bytes to use every core."""
    if table.isStreaming:
        return table
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    # Count files in the JVM; DataFrame.inputFiles would transfer every file name to Python.
    if len(table._jdf.inputFiles()) >= num_cores:
        return table
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        table
        if size_bytes >= num_cores * _BYTES_PER_SCAN
        else repartition_evenly(table)
    )


def get_parallelism(rows: DataFrame) -> int:
    """Return the target number of partitions.

    This is the core count in local mode. A cluster may still scale up, so there it is at least
    the number of shuffle partitions.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint the next join to use sort-merge, regardless of the planner's size estimate.

    The estimate is based on compressed size on disk and ignores ``explode``, so it can be too low
    by orders of magnitude.
    """
    return rows.hint("merge")


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_table`` on ``keys`` using null-safe equality.

    Unmatched rows get nulls, or are dropped if ``how`` is 'inner'.

    Adaptive query execution (AQE) broadcasts ``lookup_table`` if it is small and otherwise splits
    skewed partitions, but only if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. A plain join to a ``groupBy`` on the same keys meets neither
    condition. Null-safe keys hash differently from the grouping keys, so this join meets both,
    unless it is immediately followed by another lookup on the same keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_table.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def deduplicate_locally(
    rows: DataFrame, key: str, order_column: str | None = None
) -> DataFrame:
    """Deduplicate on a non-null ``key`` within each Arrow batch, without a shuffle.

    If ``order_column`` is given, the row with its highest value is kept. Unlike a batch
    aggregation, a stateful streaming operator has no map-side partial aggregation, and would send
    every row of a hot key to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = (
                batch.sort_by([(order_column, "descending")]) if order_column else batch
            )
            yield ordered.take(pc.index_in(pc.unique(ordered[key]), ordered[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def find_skewed_keys(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys that have more than ``max_rows`` rows, with their ``count``."""
    return rows.groupBy(*keys).count().filter(F.col("count") > max_rows)


def find_large_groups(
    rows: DataFrame, key: str, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame | None:
    """Return the values of a non-null ``key`` with over ``max_rows`` rows, or None if none exist."""
    skewed_keys = find_skewed_keys(rows, [key], max_rows).select(key)
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def split_large_groups(
    rows: DataFrame, skewed_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed and skewed rows, given the output of ``find_large_groups``.

    The second result is None if ``skewed_keys`` is None.
    """
    if skewed_keys is None:
        return rows, None
    non_skewed_rows, skewed_rows = (
        rows.join(skewed_keys, skewed_keys.columns, how) for how in ("anti", "semi")
    )
    return non_skewed_rows.select(*rows.columns), skewed_rows.select(*rows.columns)


def salt_skewed_keys(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key that splits the hot keys of ``skewed_side`` into bounded buckets.

    Intended for many-to-many joins, where the work per key grows much faster than the byte sizes
    AQE uses to detect skew. Rows of ``replicated_side`` are repeated once per salt of their key.
    Salts are hashed from the row contents, so they are deterministic across task retries.
    """
    salt_counts = find_skewed_keys(skewed_side, keys, rows_per_salt).select(
        *keys, F.ceil(F.col("count") / rows_per_salt).alias("_slices")
    )
    salt_counts, num_skewed_keys = materialize_and_count(salt_counts)
    if not num_skewed_keys:
        return skewed_side.withColumn("salt", F.lit(0)), replicated_side.withColumn(
            "salt", F.lit(0)
        )
    num_salts = F.coalesce("_slices", F.lit(1))
    hashed_salt = F.pmod(F.xxhash64(*skewed_side.columns), num_salts)
    exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        skewed_side.join(salt_counts, list(keys), "left").select(
            *skewed_side.columns, hashed_salt.alias("salt")
        ),
        replicated_side.join(salt_counts, list(keys), "left").select(
            *replicated_side.columns, exploded_salt.alias("salt")
        ),
    )
