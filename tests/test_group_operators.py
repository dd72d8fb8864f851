"""Test grouped and ordered operators against plain Python, on both regular and skew paths."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, assert_same_rows, physical_plan, to_sorted_tuples
from zonescout.operators import groups, sequences, skew
from zonescout.operators.names import match_names
from zonescout.operators.parameters import paginate
from zonescout.plans import locations
from zonescout.sources.tables import InputTables

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_lookup_join_allows_aqe_skew_split_against_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id"
    )
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("top"))
    joined_df = skew.lookup_join(df, max_ids_df, ["key"])
    gaps_df = joined_df.groupBy("key").agg(F.expr("sum(top - id) AS gap"))
    hot_key_df = gaps_df.filter("gap > 0")
    assert to_sorted_tuples(hot_key_df) == [
        (None, sum(89_997 - n for n in range(0, 90_000, 3)))
    ]
    assert "skew=true" in physical_plan(hot_key_df)


def test_salting_handles_any_number_of_skewed_keys(spark):
    df = spark.range(60_000).selectExpr("id % 20000 AS key", "id")
    assert skew.find_large_groups(df, "key", max_rows=2).count() == 20_000
    _, replicated_df = skew.salt_skewed_keys(df, df, ["key"], rows_per_salt=2)
    assert replicated_df.count() == 2 * 60_000


def test_salting_splits_only_skewed_keys_and_preserves_join_result(spark):
    left_df = spark.range(300).selectExpr("IF(id < 200, -1, id) AS key", "id AS a")
    right_df = spark.range(300).selectExpr("IF(id < 3, -1, id) AS key", "id AS b")
    salted_df, replicated_df = skew.salt_skewed_keys(
        left_df, right_df, ["key"], rows_per_salt=20
    )
    assert salted_df.filter("key = -1").select("salt").distinct().count() == 10
    assert replicated_df.count() == 297 + 3 * 10
    assert_same_rows(
        salted_df.join(replicated_df, ["key", "salt"]).drop("salt"),
        left_df.join(right_df, "key"),
    )


def test_local_deduplication_keeps_one_row_per_key_and_partition(spark):
    df = spark.range(900, numPartitions=3).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    deduplicated_df = skew.deduplicate_locally(df, "key")
    assert_same_rows(deduplicated_df.distinct(), df.distinct())
    assert deduplicated_df.filter("key = -1").count() == 3


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = groups.top_n_per_group(df, ["key"], ["id"], 2, "n")
    assert "Partial" in physical_plan(top_df)
    assert_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


@pytest.mark.parametrize("accuracy", [8, 100, 10_000])
def test_median_is_exact_at_any_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    values = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)] for size in range(1, 120)
    }
    values[-1] = [float(rng.randrange(3)) for _ in range(20_000)]
    values[-2] = [1.0] * 500 + [2.0] * 500
    values[None] = [rng.random() for _ in range(60_000)]
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (0, None)], "key int, v double")
    expected = [
        (key, len(group), statistics.median(group)) for key, group in values.items()
    ]
    assert_rows(groups.exact_median(df, ["key"], "v", accuracy), expected)


@pytest.mark.parametrize("large", [[], [1], [0, 1, 2]])
def test_rank_is_equal_for_ties_and_skips_nulls(spark, large):
    rng = random.Random(1)
    rows = [(rng.randrange(3), rng.choice([None, *range(-5, 9)])) for _ in range(150)]

    def expected_rank(key, level):
        group_levels = [other for k, other in rows if k == key and other is not None]
        return (
            None if level is None else 1 + sum(other > level for other in group_levels)
        )

    df = spark.createDataFrame(rows, "key int, level int")
    large_keys_df = (
        df.select("key").filter(F.col("key").isin(large)).distinct() if large else None
    )
    ranked_df = groups.rank_within_groups(df, ["key"], "level", "rank", large_keys_df)
    assert_rows(ranked_df, [(*row, expected_rank(*row)) for row in rows])


@pytest.fixture
def series(spark, settings):
    """Return sorted rows for three keys, skewed to key 0, and a randomly ordered DataFrame of them."""
    settings(NO_COALESCE_CONF)
    rng = random.Random(2)
    rows = [
        (key, 7 * step, rng.choice([1, 1, 1, 2]))
        for key, length in enumerate([400, 1, 30])
        for step in range(length)
    ]
    return rows, spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, at int, v int"
    )


@pytest.mark.parametrize("max_rows", [1000, 100, 0])
def test_with_next_row_pairs_consecutive_rows_per_key(series, max_rows):
    rows, df = series
    expected = [
        (*row, next_row[1] if next_row[0] == row[0] else None)
        for row, next_row in itertools.pairwise([*rows, (None,)])
    ]
    paired_df = sequences.with_next_row(
        df, "key", ["at"], skew.find_large_groups(df, "key", max_rows)
    )
    assert_rows(paired_df.selectExpr("key", "at", "v", "next.at AS next_at"), expected)


@pytest.mark.parametrize("max_rows", [1000, 100, 0])
def test_consecutive_runs_match_itertools_groupby(series, max_rows):
    rows, df = series
    expected = []
    for _, key_rows in itertools.groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])]
        run_starts = [(None,) * 3, *(run[0] for run in runs), (None,) * 3]
        for n, run in enumerate(runs, start=1):
            expected.append(
                (*run[0], n, len(run), run_starts[n - 1][2], run_starts[n + 1][1])
            )
    large_keys_df = skew.find_large_groups(df, "key", max_rows)
    assert_rows(
        sequences.find_consecutive_runs(df, "key", ["at"], "v", large_keys_df), expected
    )


def test_paginate_returns_all_rows_in_order(spark):
    df = spark.range(6).selectExpr("int(id % 2) AS a", "id AS b")
    pages = [[row.b for row in page] for page in paginate(df, ["a", "b"], 2)]
    assert pages == [[0, 2], [4, 1], [3, 5]]


def test_multi_pass_translation_matches_single_pass(spark, odd_folder):
    tables = InputTables(spark, odd_folder)
    texts_df = tables["rent_ads"].select("location_text").distinct()
    phrase_book_df = tables["phrase_book"]
    multi_pass_df = locations.translate(texts_df, phrase_book_df, phrases_per_pass=4)
    assert_same_rows(multi_pass_df, locations.translate(texts_df, phrase_book_df))


def test_name_matching_agrees_with_brute_force(spark):
    rng = random.Random(3)
    alphabet = "abcم "

    def single_edit_variants(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            a + c + b[skip:]
            for a, b in splits
            for c in ["", *alphabet]
            for skip in (0, 1)
        }

    def random_text(length: int) -> str:
        return " ".join("".join(rng.choices(alphabet, k=length)).split())

    names = [
        (rng.randrange(2), random_text(rng.randrange(3, 15)), rng.randrange(25))
        for _ in range(40)
    ]
    names += [(2, "a", 1), (2, "", 2)]
    texts = [
        (scope, f"{random_text(2)} {variant} {random_text(3)}")
        for scope, name, _ in names
        for variant in [name, *rng.sample(sorted(single_edit_variants(name)), 6)]
    ]
    texts += [(2, ""), (2, "b"), (2, "ab"), (2, "abc")]

    def brute_force_match(scope: int, text: str) -> tuple:
        spans = itertools.combinations(range(len(text.split()) + 1), 2)
        phrases = {" ".join(text.split()[start:end]) for start, end in spans}
        candidates = [
            (name, target)
            for name_scope, name, target in names
            if name_scope == scope and name
        ]
        if exact_matches := [
            (-len(name), target) for name, target in candidates if name in phrases
        ]:
            return min(exact_matches)[1], "exact"
        fuzzy_targets = {
            target
            for name, target in candidates
            if single_edit_variants(name) & phrases
        }
        return (
            (fuzzy_targets.pop(), "fuzzy")
            if len(fuzzy_targets) == 1
            else (None, "none")
        )

    expected = [
        (n, scope, *brute_force_match(scope, text))
        for n, (scope, text) in enumerate(texts)
    ]
    assert {row[-1] for row in expected} == {"exact", "fuzzy", "none"}
    matches_df = match_names(
        spark.createDataFrame(
            [(n, *row) for n, row in enumerate(texts)], ["n", "s", "text"]
        ),
        spark.createDataFrame(names, "s int, name string, target int"),
        scope="s",
    )
    assert_rows(matches_df, expected)
    for max_listed in 0, 5:
        matches_df = match_names(
            spark.createDataFrame(
                [(n, *row) for n, row in enumerate(texts)], ["n", "s", "text"]
            ),
            spark.createDataFrame(names, "s int, name string, target int"),
            scope="s",
            max_listed=max_listed,
        )
        assert_rows(matches_df, expected)


def test_matches_name_at_end_of_very_long_text(spark):
    filler = " ".join(f"word{n}" for n in range(50_000))
    texts = [(1, f"{filler} Old Town"), (1, f"{filler} Old Towne")]
    matches_df = match_names(
        spark.createDataFrame(texts, ["s", "whole"]).withColumn("text", F.col("whole")),
        spark.createDataFrame([(1, "Old Town", 7)], ["s", "name", "target"]),
        scope="s",
    )
    assert_rows(matches_df.select("target", "method"), [(7, "exact"), (7, "fuzzy")])
