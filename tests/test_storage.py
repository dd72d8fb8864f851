"""Tests for versioned datasets, merge-on-read tables, intermediate tables and schema validation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows
from zonescout.sources.tables import SourceSchemaError, InputTables
from zonescout.storage import scratch
from zonescout.storage.datasets import VersionedDataset
from zonescout.storage.merged import MergeOnReadTable


def test_publish_replaces_current_version_only_on_success(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dataset.read()
    first = dataset.publish(spark.range(3), source="first")
    with pytest.raises(PySparkException, match="stopped midway"):
        dataset.publish(
            spark.range(9).filter("id < 8 OR raise_error('stopped midway')")
        )
    assert dataset.current() == first
    assert (first.rows, first.notes) == (3, {"source": "first"})

    second = dataset.publish(dataset.read().filter("id > 0"))
    assert_rows(dataset.read(), [(1,), (2,)])
    assert first.path in dataset.superseded()
    assert second.path not in dataset.superseded()


def test_empty_partitioned_dataset_is_readable(spark, tmp_path):
    df = spark.range(0).selectExpr("id AS part", "id")
    assert_rows(
        VersionedDataset(spark, str(tmp_path))
        .publish(df, partition_by=["part"])
        .read(),
        [],
    )


def test_dataset_path_is_not_treated_as_glob_pattern(spark, tmp_path):
    dataset = VersionedDataset(spark, f"{tmp_path}/results [a] {{b}}")
    df = spark.range(1).selectExpr("id AS part", "id")
    assert_rows(dataset.publish(df, partition_by=["part"]).read(), [(0, 0)])


def test_merge_on_read_table_compacts_parts_and_deletes_only_those_it_wrote(
    spark, tmp_path
):
    def open_table() -> MergeOnReadTable:
        def max_per_key(df):
            return df.groupBy("key").agg(F.max("v").alias("v"))

        return MergeOnReadTable(spark, str(tmp_path), max_per_key, max_parts=3)

    def make_batch(key: int, value: int):
        return spark.range(1).selectExpr(f"{key} AS key", f"{value} AS v")

    previous_run_version = open_table().reset(make_batch(1, 5))
    table = open_table()
    for key, value in [(1, 2), (2, 1), (2, 7), (2, 7), (3, 0)]:
        table.merge(make_batch(key, value))
        assert len(table.in_use()) <= 3
    assert_rows(open_table().read(), [(1, 5), (2, 7), (3, 0)])
    assert table.superseded() == [previous_run_version.path]
    assert Path(previous_run_version.path).is_dir()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df, odd_count = scratch.materialize_and_count(spark.range(5), F.expr("id % 2 = 1"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert odd_count == 2
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_iteration_state_deletes_previous_state(spark):
    state = scratch.IterationState()
    first, _ = state.replace(spark.range(3), "true")
    first_dir = Path(first.inputFiles()[0].removeprefix("file:")).parent
    second, match_count = state.replace(first.selectExpr("2 * id AS id"), "id > 1")
    assert_rows(second, [(0,), (2,), (4,)])
    assert match_count == 2
    assert first_dir.parent.exists() and not first_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_schema_validation_reports_all_errors_at_once(spark, tmp_path):
    single_row_df = spark.range(1)
    single_row_df.selectExpr("id AS way_id", "'1' AS seq").write.parquet(
        f"{tmp_path}/osm_way_nodes.parquet"
    )
    single_row_df.selectExpr("1 AS entry_no", "'' AS arabic").write.parquet(
        f"{tmp_path}/phrase_book.parquet"
    )
    with pytest.raises(SourceSchemaError) as exc_info:
        InputTables(spark, tmp_path).check("osm_way_nodes", "phrase_book")
    assert str(exc_info.value).splitlines() == [
        "osm_way_nodes: seq is string, expected int; node_id is missing, expected bigint",
        "phrase_book: english is missing, expected string",
    ]


def test_materialize_together_preserves_rows_and_schema_of_each_table(spark):
    rows = [(1, "a"), (1, "a"), (None, None)]
    input_dfs = [
        spark.createDataFrame(rows, "key int, label string"),
        spark.createDataFrame([], "key int"),
        spark.createDataFrame([(0.5, 1)], "share double, key int"),
    ]
    materialized_dfs = scratch.materialize_together(*input_dfs)
    for actual, input_df, expected in zip(
        materialized_dfs, input_dfs, [rows, [], [(0.5, 1)]], strict=True
    ):
        assert actual.dtypes == input_df.dtypes
        assert_rows(actual, expected)
