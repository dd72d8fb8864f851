"""Telling random strings from ordinary identifiers with character Markov models, in plain SQL.

Each family of strings, such as base64 keys or camel-case names, has a first-order chain. A token's
evidence is the log-likelihood ratio between the random and the ordinary family that explain it
best.
"""

import math
import string
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import constant, record
from zonescout.llm.expressions import bind_once, empty_if_null

# What tokens are made of; any other character takes the place of the last.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

MAX_FAMILIES = 32

# Common parts of names in source code and paths, which a corpus of prose may never show.
CODE_WORDS = """
    abstract account adapter add address admin amount api application array async attribute auth
    backup batch binary block body buffer build builder button byte cache callback change channel
    check child class client close cluster code column command component config connection container
    content context controller convert count create current customer data database date debug
    default delete deploy description device directory display document download driver element
    email enable encoding engine entry environment error event exception execute export extension
    factory field file filter folder format frame function get global graph group handler header
    helper history host http image import index initialize input instance interface internal item
    java job json key label layout length library limit list listener load local lock logger login
    manager map max memory message method model module name network next node number object offset
    option output package page parser password path payment plugin policy process product project
    property provider proxy public query queue read record remove report repository request resource
    response result review schema search secret security server service session set size source
    start status storage stream string system table task template test text thread timeout token
    type update user util validate value version view widget window worker write
""".split()

_SYNTHETIC_SAMPLE_COUNT = 2_000

# The shares of a transition's probability that follow the family's characters alone, and chance.
_BACKOFF_WEIGHT = 0.1
_UNIFORM_WEIGHT = 0.02


@dataclass(frozen=True)
class RandomnessModel:
    """Per family, the base-2 logarithms of its transition probabilities, row after row."""

    random: list[list[float]]
    ordinary: list[list[float]]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Count the transitions in all rows of ``token``, ``is_random`` and ``family``.

        Rows with a null are skipped. A side without samples gets the chain in which every
        character is equally likely.
        """
        steps = samples.select(
            "is_random", "family", F.explode(_transition_indices(F.col("token")))
        )
        most_rows = MAX_FAMILIES * len(ALPHABET) ** 2
        counted = steps.dropna().groupBy(*steps.columns).count().limit(most_rows + 1)
        families = defaultdict(Counter)
        for is_random, family, transition, count in sorted(counted.collect()):
            families[is_random, family][transition] = count
        if len(families) > MAX_FAMILIES:
            raise ValueError(f"more than {MAX_FAMILIES} families of samples")

        def chains(side: bool) -> list[list[float]]:
            own = [
                counts
                for (is_random, _), counts in families.items()
                if is_random == side
            ]
            return [
                _smoothed_log_probabilities(counts) for counts in own or [Counter()]
            ]

        return cls(chains(True), chains(False))

    def evidence(self, token: Column) -> Column:
        """The log-likelihood ratio in bits; positive speaks for a random string."""

        def best(chains: list[list[float]], transitions: Column) -> Column:
            def likelihood(chain: Column) -> Column:
                return F.aggregate(
                    transitions, F.lit(0.0), lambda bits, step: bits + chain[step]
                )

            return F.array_max(
                F.transform(constant(chains, "array<array<double>>"), likelihood)
            )

        return bind_once(
            _transition_indices(token),
            lambda t: best(self.random, t) - best(self.ordinary, t),
        )


def generate_labelled_samples(docs: DataFrame, tokens_per_text: int = 4) -> DataFrame:
    """Samples for a corpus that has none, to pass to ``RandomnessModel.fit``.

    Ordinary ones are the plain words among ``tokens_per_text`` tokens from all over each text, and
    names built from common words. Random ones are digests in the alphabets that keys are written
    in.
    """

    def drawn(tokens: Column) -> Column:
        step = F.greatest(F.ceil(F.size(tokens) / tokens_per_text), F.lit(1))
        return F.filter(
            tokens, lambda _, place: (F.size(tokens) - 1 - place) % step == 0
        )

    def labelled(
        rows: DataFrame, is_random: bool, families: dict[str, Column]
    ) -> DataFrame:
        samples = (
            record(token=token, is_random=F.lit(is_random), family=F.lit(name))
            for name, token in families.items()
        )
        return rows.select(F.inline(F.array(*samples)))

    tokens = F.regexp_extract_all(
        empty_if_null("text"), F.lit(f"{TOKEN_CHARACTER}{{4,}}"), 0
    )
    prose = docs.select(F.explode(bind_once(tokens, drawn)).alias("token"))
    prose = prose.filter(F.col("token").rlike("^[A-Z]?[a-z-]+$"))
    seeds = docs.sparkSession.range(0, _SYNTHETIC_SAMPLE_COUNT, numPartitions=1)
    return (
        labelled(prose, False, {"prose": F.col("token"), "shouted": F.upper("token")})
        .union(labelled(seeds, False, _generate_identifiers(F.col("id"))))
        .union(labelled(seeds, True, _generate_keys(F.col("id"))))
    )


def _generate_identifiers(seed: Column) -> dict[str, Column]:
    def one_of(choices: list[str], turn: int) -> Column:
        return constant(choices, "array<string>")[
            F.pmod(F.hash(seed, F.lit(turn)), len(choices))
        ]

    first, second, third = (one_of(CODE_WORDS, turn) for turn in range(3))
    separator, other = (one_of(["_", "-", "/"], turn) for turn in (3, 4))
    digits = F.shiftrightunsigned(F.hash(seed), 1).cast("string")
    number = F.left(digits, F.lit(2))
    return {
        "camel case": F.concat(*map(F.initcap, (first, second, third))),
        "separated": F.concat(first, separator, second, separator, third),
        "constant": F.upper(F.concat_ws("_", first, second, third)),
        "number": F.concat(number, separator, digits),
        "mixed": F.concat(
            F.upper(first), F.initcap(second), other, third, number, other, first
        ),
        "ruled line": F.concat(
            *(F.repeat(one_of([*"+/_-"], turn), 6) for turn in (5, 6, 7))
        ),
    }


def _generate_keys(seed: Column) -> dict[str, Column]:
    digest = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    return {
        "hex": digest,
        "upper hex": F.upper(digest),
        "base64": base64,
        "base64 for URLs": F.translate(base64, "+/", "-_"),
        "lower case": F.regexp_replace(base64, "[^a-z0-9]", ""),
        "upper case": F.regexp_replace(base64, "[^A-Z0-9]", ""),
    }


def _transition_indices(token: Column) -> Column:
    """For each character but the first, its cell in a chain's table."""
    size = len(ALPHABET)

    def cells(codes: Column) -> Column:
        return F.transform(
            F.slice(codes, 2, F.size(codes)), lambda code, i: codes[i] * size + code
        )

    codes = F.transform(
        F.split(token, ""), lambda c: F.pmod(F.instr(F.lit(ALPHABET), c) - 1, size)
    )
    return bind_once(codes, cells)


def _smoothed_log_probabilities(counts: Counter) -> list[float]:
    """Smoothed, so that no single odd transition outweighs all the others."""
    size = len(ALPHABET)
    rows = [
        [counts[first * size + second] for second in range(size)]
        for first in range(size)
    ]
    anywhere = [
        (sum(column) + 1 / size) / (counts.total() + 1)
        for column in zip(*rows, strict=True)
    ]
    floors = [_BACKOFF_WEIGHT * usual + _UNIFORM_WEIGHT / size for usual in anywhere]
    return [
        round(
            math.log2(
                floor
                + (1 - _BACKOFF_WEIGHT - _UNIFORM_WEIGHT)
                * (count + usual)
                / (sum(row) + 1)
            ),
            3,
        )
        for row in rows
        for count, usual, floor in zip(row, anywhere, floors, strict=True)
    ]
