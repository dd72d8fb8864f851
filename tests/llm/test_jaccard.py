"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import shingles
from tests.llm.made_up_corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    split,
)
from tests.support import assert_rows
from zonescout.llm import tiles
from zonescout.llm.jaccard import JaccardJoin
from zonescout.llm.prefixes import choose_match_count


def make_near_duplicates(rng: random.Random) -> list[tuple]:
    """Build clusters near the threshold, a chain of cumulative edits and small-vocabulary texts."""
    original, chain_text, boilerplate = prose(rng, 100), prose(rng, 80), prose(rng, 44)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(90)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [f"{boilerplate} {prose(rng, rng.randrange(5, 18))}" for _ in range(40)]
    texts += [" ".join(rng.choices("abAB", k=rng.randrange(45))) for _ in range(70)]
    return [
        *zip(rng.sample(range(5_000), len(texts)), texts, strict=True),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "pack_weight"), [(0.75, 5, 512), (0.75, 5, 12), (0.5, 2, 30)]
)
def test_groups_match_brute_force(spark, threshold, width, pack_weight):
    rows = make_near_duplicates(random.Random(2))
    join = JaccardJoin(threshold, width, pack_weight, block_bytes=30_000)
    assert_rows(
        join.groups(documents(spark, rows)), brute_force.groups(rows, threshold, width)
    )


def test_finds_all_links_between_distinct_shingle_sets(spark):
    rows = [
        row
        for row in make_near_duplicates(random.Random(3))
        if row[0] is not None and split(row[1])
    ]
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    duplicate_links = {
        (min_id_by_shingles[shingles(text)], doc_id, 1.0) for doc_id, text in rows
    }
    expected = brute_force.links(
        [row for row in set(rows) if row[0] in min_id_by_shingles.values()]
    )
    expected += [link for link in duplicate_links if link[0] != link[1]]
    assert_rows(JaccardJoin(pack_weight=20).links(documents(spark, rows)), expected)


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicates(random.Random(5))
    rows += [(10_000 + n, rows[n % 3][1]) for n in range(20)]
    indexed_rows = [
        (n, text) for n, (doc_id, text) in enumerate(rows) if doc_id is not None
    ]
    degrees = Counter(
        node for *pair, _ in brute_force.links(indexed_rows) for node in pair
    )
    expected = [
        (doc_id, len(shingles(text)), degrees[n])
        for n, (doc_id, text) in enumerate(rows)
    ]
    assert_rows(
        JaccardJoin(pack_weight=20).link_counts(documents(spark, rows)), expected
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A B c d\te f g h"),
        (3, "a b c d e f x"),
        (4, "É"),
        (5, "é"),
    ]
    expected = [(1, 3, 1), (2, 4, 1), (3, 3, 3), (4, 1, 4), (5, 1, 5)]
    assert_rows(JaccardJoin().groups(documents(spark, rows)), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original = prose(rng, 80)
    docs = documents(
        spark,
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(4_000)],
    )
    tile_row_count = spark.sparkContext.accumulator(0)
    real_spanning_links = tiles.spanning_links
    monkeypatch.setattr(
        tiles,
        "spanning_links",
        lambda tile, ratio: tile_row_count.add(len(tile))
        or real_spanning_links(tile, ratio),
    )
    groups = JaccardJoin(pack_weight=30).groups(docs)
    assert_rows(groups.select("component_id").distinct(), [(0,)])
    assert 4_000 <= tile_row_count.value < 4 * 4_000


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    assert (
        choose_match_count(np.array([2] * 13 + [90_000] * 20), plain_prefix=10, size=40)
        == 4
    )
    assert (
        choose_match_count(np.array([2] * 10 + [90_000] * 20), plain_prefix=10, size=40)
        == 1
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (5, ""),
        (6, ""),
        (None, "a b"),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(2, "A b"), (5, ""), (6, ""), (None, "a b"), (7, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert not JaccardJoin().groups(documents(spark, [])).collect()
    assert not JaccardJoin().link_counts(documents(spark, [])).collect()
