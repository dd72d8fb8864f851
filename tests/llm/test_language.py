"""Tests for language identification: phrase counts against substring search, and accuracy."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import SYLLABLES, documents, edge_case_rows, prose
from tests.support import assert_rows, records
from zonescout.llm.arrays import ByteChunks
from zonescout.llm.language import LanguageIdentifier, SuffixAutomaton

LANG_COLUMN_DDL = "lang string"


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = random.Random(17)
    languages = ["aa"] * 400 + ["bb"] * 30 + ["cc"] * 3
    rows = [
        (n, prose(rng, 80, language), language) for n, language in enumerate(languages)
    ]
    rows += [(*row, None) for row in edge_case_rows()] + [
        (-1, "123", "digits"),
        (-2, None, "none"),
    ]
    return LanguageIdentifier.fit(
        documents(spark, rows, LANG_COLUMN_DDL), per_language=50
    )


@settings(deadline=None)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=60))
def test_phrase_count_matches_greedy_substring_search(reference, text):
    phrase_count, start = 0, 0
    while start < len(text):
        ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if text[start:end] in reference
        ]
        phrase_count, start = phrase_count + 1, max(ends, default=start + 1)
    automaton = SuffixAutomaton.of(reference.encode())
    assert automaton.count_phrases(ByteChunks(pa.array([text]), 64, 64)).tolist() == [
        phrase_count
    ]
    assert len(automaton.targets) <= 3 * len(reference)


def test_identifies_unseen_short_texts_despite_class_imbalance(spark, identifier):
    rng = random.Random(18)
    rows = [
        (0, prose(rng, 4, language).upper(), language) for language in [*SYLLABLES] * 50
    ]
    predictions = documents(spark, rows, LANG_COLUMN_DDL).withColumn(
        "found", identifier.predict("text")
    )
    assert predictions.filter("found.lang = lang AND found.score > 0.5").count() >= 148


def test_prediction_uses_entire_text(spark, identifier):
    rng = random.Random(19)
    docs = documents(
        spark, [(0, f"{prose(rng, 3_000, 'aa')} {prose(rng, 6_000, 'bb')}")]
    )
    assert docs.select(identifier.predict("text")["lang"]).first()[0] == "bb"


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = documents(spark, [*edge_case_rows(), (0, "\N{COMBINING ACUTE ACCENT} 1 !")])
    for row in records(docs.select("text", identifier.predict("text").alias("found"))):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["found"]["lang"] in (SYLLABLES if has_letter else ["und"])
        assert (
            1 / 3 <= row["found"]["score"] <= 1
            if has_letter
            else row["found"]["score"] == 0
        )


def test_empty_training_set_predicts_undetermined(spark):
    predict = LanguageIdentifier.fit(documents(spark, [], LANG_COLUMN_DDL)).predict
    predictions = documents(spark, [(0, "kalo")]).select(predict("text"))
    assert_rows(predictions, [({"lang": "und", "score": 0.0},)])
