"""Builders for small test corpora. All words, insults and keys are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.storage.scratch import materialize

SYLLABLES = {
    "aa": "ka lo mi ta ru ne so pi".split(),
    "bb": "sch ung ei ber ach tz pf ö".split(),
    "cc": "да но ли ст ве ры ко жи".split(),
}

LONG_TEXT_WORD_COUNT = 30_000

# Column names that operators use internally. Operators must not confuse them with input columns
# of the same name.
CONFLICTING_COLUMNS = "score label block key size row ids component_id n_shingles words copies weight".split()


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def junk(rng: random.Random, count: int) -> str:
    return rng.choice([" | ", "!! ", "### "]).join(words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    edited_words = text.split()
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"x{rng.randrange(10**9)}"
    return " ".join(edited_words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null or duplicate ids and null, empty, blank, unusual or very long texts."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 30)
    texts = [
        None,
        "",
        " \t\r\n\f\v",
        "7",
        "a\N{NO-BREAK SPACE}b\0 É 😀 漢字",
        "z" * 70_000,
    ]
    texts.append(prose(rng, LONG_TEXT_WORD_COUNT))
    return [
        *enumerate(texts, start=9_000),
        *[(9_100, duplicate_text)] * 2,
        (None, duplicate_text),
        (None, None),
        (-(2**63), "least id"),
        (2**63 - 1, "greatest id"),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_columns`` and ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(
        rows, ", ".join(["doc_id long", "text string", *extra_columns])
    )
    conflicting = {
        name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return materialize(df.withColumns(conflicting).coalesce(2))


def labels(spark: SparkSession, label_by_id: dict[int, int | None]) -> DataFrame:
    return materialize(
        spark.createDataFrame(
            [*label_by_id.items()], "doc_id long, label int"
        ).coalesce(1)
    )
