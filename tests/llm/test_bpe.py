"""Tests for byte-pair encoding against the tokenizers library and a naive merge search."""

import os
import random
import sys
from pathlib import Path

import pytest
import regex
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.made_up_corpus import documents, edge_case_rows
from tests.support import assert_rows
from zonescout.llm.bpe import Tokenizer, merge
from zonescout.llm.jobs import TOKENIZER_FILE

PAIRS = [(0, 0), (0, 1), (3, 3), (1, 2), (3, 0), (4, 2), (2, 5), (0, 6), (4, 4)]
MERGES = {pair: (rank, 2 + rank) for rank, pair in enumerate(PAIRS, start=1)}


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def ours(spark, path) -> Tokenizer:
    return Tokenizer.load(spark, path)


@pytest.fixture(scope="module")
def library(path) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(path))


@given(st.lists(st.integers(0, 2), max_size=40))
def test_heap_merge_matches_naive_search(symbols):
    expected = list(symbols)
    while candidates := [
        (MERGES[pair], i)
        for i, pair in enumerate(zip(expected, expected[1:], strict=False))
        if pair in MERGES
    ]:
        (_, merged), i = min(candidates)
        expected[i : i + 2] = [merged]
    ranks = [
        {b: rank for (a, b), (rank, _) in MERGES.items() if a == left}
        for left in range(20)
    ]
    assert merge(symbols, ranks, [2 + rank for rank in range(20)]) == expected


def test_encode_matches_library_and_round_trips(spark, ours, library):
    rng = random.Random(9)
    fragments = [
        *" \n\t\x1c\x85\xa0\u0301\u200b\ufeff'.1²٣aAéß漢😀",
        "'s",
        "'LL",
        "  ",
        " the",
    ]
    fragments += ["<|endoftext|>", "<|", "endoftext|>"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(300)
    ]
    encoded = documents(spark, rows).withColumn("ids", ours.encode("text"))
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert_rows(encoded.select("doc_id", "ids", ours.decode("ids")), expected)


def test_pretokenization_matches_library_for_all_letters_and_digits(
    spark, ours, library
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # After a letter or digit, "'s" is one token; otherwise "'" joins the preceding character.
    starts = range(0, len(characters), 2_000)
    rows = [
        (start, "'s ".join(characters[start : start + 2_000]) + "'s")
        for start in starts
    ]
    actual = dict(
        documents(spark, rows).select("doc_id", ours.encode("text")).collect()
    )
    expected = {
        n: library.encode(text, add_special_tokens=False).ids for n, text in rows
    }
    assert not [n for n in starts if actual[n] != expected[n]]


def test_decode_matches_library_for_arbitrary_ids(spark, ours, library):
    rng = random.Random(10)
    rows = [
        (n, [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)])
        for n in range(300)
    ]
    expected = [(n, library.decode(ids, skip_special_tokens=False)) for n, ids in rows]
    df = spark.createDataFrame(
        [*rows, (-1, None), (-2, [None, -5, 64])], "n int, ids array<int>"
    )
    assert_rows(df.select("n", ours.decode("ids")), [*expected, (-1, ""), (-2, "a")])


def test_load_rejects_non_byte_level_tokenizer(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(spark, path.with_name("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, ours):
    assert not documents(spark, []).select(ours.decode(ours.encode("text"))).collect()
