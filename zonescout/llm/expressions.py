"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(WORD_PATTERN), 0)


def letters_only(text: ColumnOrName) -> Column:
    """Normalize text to lowercase letter runs separated by single spaces; empty for null."""
    return F.trim(
        F.regexp_replace(F.lower(empty_if_null(text)), r"[^\p{L}\p{M}]+", " ")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)
