"""Tests for finding words that distinguish positive documents. All insults are synthetic."""

import random
from string import ascii_lowercase

from tests.llm.made_up_corpus import words
from zonescout.llm.lexicon import find_discriminative_words

SCHEMA = "doc_id long, label long, words array<string>"


def found(spark, insults: list[list[str]], num_negatives: int = 100) -> list[list[str]]:
    """Return the discriminative words of each document built from shared prose plus one list."""
    shared_words = words(random.Random(30), 20)
    rows = [(n, 1, shared_words + doc_insults) for n, doc_insults in enumerate(insults)]
    rows += [(-n, 0, shared_words) for n in range(1, num_negatives + 1)]
    words_by_doc = dict(
        find_discriminative_words(spark.createDataFrame(rows, SCHEMA)).collect()
    )
    return [words_by_doc.get(n, []) for n in range(len(insults))]


def test_single_occurrence_forms_are_detected_by_shared_stem(spark):
    forms = [[f"grozzle{suffix}"] for suffix in ascii_lowercase[:8]]
    assert found(spark, [*forms, ["fumpkin"]]) == [*forms, []]


def test_rare_word_is_detected_alongside_frequent_word(spark):
    insults = [["snarfy"]] * 100 + [["drixel"]] * 3
    assert found(spark, insults) == insults


def test_words_from_few_duplicate_documents_are_not_discriminative(spark):
    insults = [["snarfy"]] * 60
    duplicate_words = ["quiet", "harbour", "lantern"]
    assert found(spark, insults + [duplicate_words] * 4) == insults + [[]] * 4


def test_empty_input_returns_no_rows(spark):
    assert find_discriminative_words(spark.createDataFrame([], SCHEMA)).isEmpty()
