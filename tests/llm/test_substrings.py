"""Tests for duplicate substring removal against a brute-force index of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up_corpus import documents, edge_case_rows, prose
from tests.support import assert_rows, records
from zonescout.llm.recompression import (
    compute_core_symbols,
    compress_pairs,
    compress_runs,
)
from zonescout.llm.substrings import remove_duplicate_substrings
from zonescout.llm.words import hash_pairs

LETTER_LISTS = st.lists(st.integers(0, 2), max_size=25)


def hash_letters(letters) -> np.ndarray:
    return hash_pairs(np.array(letters, dtype=np.uint64), 7)


@settings(deadline=None, max_examples=300)
@given(LETTER_LISTS.filter(len), LETTER_LISTS, LETTER_LISTS, st.integers(1, 6))
def test_core_symbol_is_independent_of_context(window, prefix, suffix, min_core_length):
    standalone = compute_core_symbols(
        hash_letters(window), np.array([0]), len(window), min_core_length
    )
    in_context = compute_core_symbols(
        hash_letters(prefix + window + suffix),
        np.array([len(prefix)]),
        len(window),
        min_core_length,
    )
    assert standalone == in_context


def test_compression_shortens_input_and_wide_windows_share_cores():
    tokens = hash_letters(np.random.default_rng(0).integers(0, 1000, 20_000))
    assert len(compress_runs(hash_letters([1, 1, 1, 2, 1, 1])).symbols) == 3
    assert len(set(compress_runs(hash_letters([1, 1, 1, 2, 1, 1, 2, 1])).symbols)) == 4
    assert len(compress_pairs(tokens, 1).symbols) == pytest.approx(15_000, rel=0.03)
    narrow_cores, wide_cores = (
        set(compute_core_symbols(tokens, np.arange(19_000), n, n // 3))
        for n in (13, 200)
    )
    assert 2 * len(wide_cores) < len(narrow_cores) < 19_000


@pytest.mark.parametrize(("window", "core_words"), [(13, 5), (4, 1), (60, 8)])
def test_substring_removal_matches_brute_force(spark, window, core_words):
    rng = random.Random(1)
    passages = [
        prose(rng, length) for length in (window - 1, window, window + 1, 3 * window)
    ]
    rows = edge_case_rows()
    for doc_id in rng.sample(range(-100, 100), 90):
        parts = [
            prose(rng, rng.randrange(9)),
            rng.choice(passages),
            prose(rng, rng.randrange(3)),
        ]
        rows.append((doc_id, "\n ".join(parts * rng.randint(1, 2))))
    rows += [
        (n, " ".join(rng.choices("aaab", k=rng.randrange(150))))
        for n in range(200, 240)
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), window, core_words, block_bytes=20_000
    )
    assert_rows(
        deduped_df.drop("removed"), brute_force.remove_repeated_substrings(rows, window)
    )


def test_first_document_is_unchanged_and_later_documents_report_removed_spans(spark):
    rows = [(1, "a b c a b c"), (2, "x a b c a y A b c b c a"), (3, "x a b")]
    docs_by_id = {
        row.pop("doc_id"): row
        for row in records(remove_duplicate_substrings(documents(spark, rows), 3))
    }
    assert [docs_by_id[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "a b c a b c",
        "x y A b c",
        "",
    ]
    assert docs_by_id[2]["removed"] == [{"start": 1, "end": 5}, {"start": 9, "end": 12}]


def test_empty_input_returns_no_rows(spark):
    assert not remove_duplicate_substrings(documents(spark, [])).collect()
