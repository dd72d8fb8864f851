"""Tests for source mixing: hand-computed targets and sampling statistics."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import documents, junk, edge_case_rows, prose, split
from tests.support import assert_rows, assert_same_rows, records
from zonescout.llm.mixing import Mixture, lexical_quality

SOURCE_COLUMN_DDL = "source string"


def targets(plan):
    return plan.select("source", "source_size", "target").distinct()


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code-point order the weights are 5, 2, 1, 5 and 2. 'é' and 'B' are capped first. Their
    # excess pushes the null source over its cap too, so 'a' and 'b' share the remaining 820 words.
    sizes = {"B": 10, "a": 500, "b": 440, "é": 0, None: 50}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    expected = {"B": 30.0, "a": 820 * 2 / 3, "b": 820 / 3, "é": 0.0, None: 150.0}
    plan = Mixture().plan(documents(spark, rows, SOURCE_COLUMN_DDL))
    assert_rows(
        targets(plan), [(source, sizes[source], expected[source]) for source in sizes]
    )
    assert_rows(plan.select("doc_id", "taken"), list(enumerate([30, 500, 440, 0, 150])))


def test_plan_takes_full_epochs_first_and_approximates_source_targets(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(14)
    rows = [
        (n, prose(rng, rng.randrange(300)), rng.choice([*"abbbbbbcd", None]))
        for n in range(900)
    ]
    rows += [(*row, "b") for row in edge_case_rows()]
    plan = Mixture().plan(documents(spark, rows, SOURCE_COLUMN_DDL))
    assert_rows(
        plan.select("doc_id", "size"), [(row[0], len(split(row[1]))) for row in rows]
    )

    by_source = defaultdict(list)
    for row in records(plan):
        by_source[row["source"]].append(row)
    for source_rows in by_source.values():
        epochs = source_rows[0]["target"] // source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} <= {epochs, min(3, epochs + 1)}
        deviation = abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        )
        assert deviation <= max(row["size"] for row in source_rows) / 2
    assert_same_rows(
        Mixture().plan(documents(spark, rows[::-1], SOURCE_COLUMN_DDL)), plan
    )


def test_sampling_is_weighted_by_quality(spark):
    rows = [
        (n, "w", "a", [1.0, 4.0, None, -1.0, float("nan")][n % 5])
        for n in range(10_000)
    ]
    docs = documents(spark, rows, SOURCE_COLUMN_DDL, "quality double")
    plan = Mixture(budget=0.04, quality="quality").plan(docs)
    sample_counts = Counter(row["doc_id"] % 5 for row in records(plan) if row["taken"])
    assert sample_counts[0] + sample_counts[1] == sample_counts.total() == 400
    # A document is excluded from the sample with probability exp(-quality * cutoff).
    assert (1 - sample_counts[0] / 2_000) ** 4 == pytest.approx(
        1 - sample_counts[1] / 2_000, abs=0.05
    )


def test_apply_replicates_rows_according_to_plan(spark):
    rng = random.Random(15)
    rows = [(n, prose(rng, 9), rng.choice("abbbc")) for n in range(100)]
    docs = documents(spark, [*rows, rows[0], (None, None, "a")], SOURCE_COLUMN_DDL)
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0), ("z", 9.0)], "source string, weight double"
    )
    mixed = Mixture(weights).apply(docs)
    plan = records(Mixture(weights).plan(docs))
    assert mixed.dtypes == docs.dtypes
    assert_rows(
        mixed.select("doc_id"),
        [(row["doc_id"],) for row in plan for _ in range(row["copies"])],
    )
    assert {(row["source"], row["copies"]) for row in plan} == {
        ("a", 2),
        ("a", 3),
        ("b", 0),
        ("b", 1),
        ("c", 0),
    }


def test_lexical_quality_ranks_prose_above_junk(spark):
    rng = random.Random(16)
    docs = documents(
        spark, list(enumerate([prose(rng, 200), junk(rng, 200), "same " * 200, None]))
    )
    ranked = docs.orderBy(F.desc(lexical_quality("text"))).select("doc_id")
    assert [row["doc_id"] for row in ranked.collect()] == [0, 1, 2, 3]


def test_handles_empty_input_and_null_text(spark):
    assert not Mixture().apply(documents(spark, [], SOURCE_COLUMN_DDL)).collect()
    plan = Mixture().plan(documents(spark, [(1, None, None)], SOURCE_COLUMN_DDL))
    assert_rows(plan, [(1, 0, 0, 0.0, 0, 0, None)])
