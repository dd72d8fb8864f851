"""Tests for winnowing fingerprints against a brute-force scan of every n-gram and window."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import documents, edge_case_rows, prose
from tests.support import assert_rows, physical_plan, records
from zonescout.llm import winnowing
from zonescout.llm.winnowing import (
    HASH_BASE,
    CHARACTER_PATTERN,
    CODE_MASK,
    HASH_MODULUS,
    WORD_PATTERN,
    fingerprint,
)


def brute_force_fingerprints(
    codes: list[int], ngram_size: int, window_size: int
) -> list[dict]:
    if not codes:
        return []
    codes = codes + [0] * (ngram_size - len(codes))
    hashes = [
        sum(
            code * HASH_BASE**power
            for power, code in enumerate(codes[pos : pos + ngram_size][::-1])
        )
        % HASH_MODULUS
        for pos in range(len(codes) - ngram_size + 1)
    ]
    selected_positions = {
        min(
            range(len(hashes))[start : start + window_size],
            key=lambda pos: (hashes[pos], -pos),
        )
        for start in range(max(1, len(hashes) - window_size + 1))
    }
    return [
        {"position": pos, "hash": hashes[pos]} for pos in sorted(selected_positions)
    ]


@pytest.mark.parametrize(
    ("gram", "window", "token", "piece"),
    [
        (4, 8, WORD_PATTERN, 10_000),
        (1, 1, WORD_PATTERN, 10_000),
        (2, 3, WORD_PATTERN, 50),
        (5, 4, CHARACTER_PATTERN, 1_000),
    ],
)
def test_fingerprints_match_brute_force(spark, gram, window, token, piece):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("ab", k=n))) for n in range(70)] + edge_case_rows()
    tokens = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(token), 0)
    codes = F.transform(tokens, lambda x: F.xxhash64(x).bitwiseAND(CODE_MASK))
    fingerprints = fingerprint("text", gram, window, token, piece)
    for row in records(
        documents(spark, rows).select(codes.alias("codes"), fingerprints.alias("marks"))
    ):
        assert row["marks"] == brute_force_fingerprints(row["codes"], gram, window)


def test_hash_ties_select_rightmost_position(spark):
    fingerprints = fingerprint(F.lit("a a a a a a a"), gram=2, window=4)
    assert spark.range(1).select(fingerprints["position"]).first()[0] == [3, 4, 5]


def test_shared_passage_of_guaranteed_length_is_detected_at_correct_position(spark):
    rng = random.Random(6)
    length = winnowing.NGRAM_SIZE + winnowing.WINDOW_SIZE - 1
    rows = []
    for offset in range(60):
        passage = prose(rng, length, "bb")
        rows.append(
            (
                offset,
                f"{prose(rng, offset)} {passage} x",
                f"{prose(rng, 9, 'cc')} {passage}",
            )
        )
    shared_positions = winnowing.find_shared_hashes(
        fingerprint("text"), fingerprint("other")
    )["position"]
    result_df = documents(spark, rows, "other string").select(
        "doc_id", shared_positions
    )
    for offset, positions in result_df.collect():
        assert positions
        assert all(
            offset <= pos <= offset + length - winnowing.NGRAM_SIZE for pos in positions
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (prose(random.Random(seed), 3_000) for seed in range(3))
    rows = [
        (0, first, first.replace(" ", "\n")),
        (1, f"{first} {second}", f"{first} {third}"),
        (2, first, second),
        (3, None, " "),
        (4, None, "word"),
        (5, "一二三四五六七八九十百千万", "一二三四五六七 八九十百千万"),
    ]
    similarity = winnowing.jaccard_similarity(fingerprint("text"), fingerprint("other"))
    result_df = documents(spark, rows, "other string").select(
        "doc_id", F.round(similarity, 1)
    )
    assert_rows(result_df, list(enumerate([1.0, 0.3, 0.0, 1.0, 0.0, 1.0])))
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        not documents(spark, [])
        .select(winnowing.format_fingerprint(fingerprint("text")))
        .collect()
    )
