"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss. Unlike a cached one, it also gives the planner
accurate size statistics and allows column pruning in downstream steps.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonescout.storage import files

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process, with no separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that is deleted on application exit."""
    return f"{_get_or_create_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, truncating its lineage."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one action, so that shared shuffles are written once.

    Columns with the same name must have the same type.
    """
    tagged_dfs = (df.withColumn("_table", F.lit(i)) for i, df in enumerate(dfs))
    union_df = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    )
    return [
        union_df.filter(f"_table = {i}").select(*df.columns) for i, df in enumerate(dfs)
    ]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame and delete it when the block exits, for long-running jobs."""
    path = new_scratch_path(rows.sparkSession, "table")
    try:
        yield _write_and_reload(rows, path)
    finally:
        files.remove(rows.sparkSession, path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows, or those matching ``condition``, in one pass."""
    return _write_and_count(
        rows, new_scratch_path(rows.sparkSession, "table"), condition
    )


class IterationState:
    """Materialized state of an iterative algorithm; each update deletes the previous state."""

    def __init__(self):
        self._path: str | None = None

    def replace(self, rows: DataFrame, condition: str) -> tuple[DataFrame, int]:
        """Update the state like ``materialize_and_count``; ``rows`` may read the current state."""
        previous_path, self._path = self._path, new_scratch_path(
            rows.sparkSession, "state"
        )
        result = _write_and_count(rows, self._path, F.expr(condition))
        if previous_path:
            files.remove(rows.sparkSession, previous_path)
        return result


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action finishes instead of waiting for garbage collection.

    Use for shuffle-heavy steps that end in a materialized table, so the files are not read again.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


def _write_and_count(
    rows: DataFrame, path: str, condition: Column | None
) -> tuple[DataFrame, int]:
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if condition is None else condition).alias(
        "rows"
    )
    return (
        _write_and_reload(rows.observe(observation, count_expr), path),
        observation.get["rows"],
    )


def _get_or_create_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, created on first use and deleted on exit."""
    with _lock:
        root = _get_shared_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _run_folders:
            folder = f"{root.rstrip('/')}/zonescout-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_folders[key] = folder
        return _run_folders[key]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonescout-"))
    return sc.getCheckpointDir()
