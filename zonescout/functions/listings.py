"""Parsing of phone numbers, branch names and crawl times in directory listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName
from zonescout.functions.text import (
    digits_only,
    null_if_empty,
    to_single_spaces,
    strip_text,
)

# "<chain> Pharmacies <locality> Branch"; the chain ends at the first Pharmacy or Pharmacies.
_BRANCH_NAME_PATTERN = r"(?i)\A(.*?(?<![^ ])pharmac(?:y|ies)) (.+) branch\z"


def normalize_phone(phone: ColumnOrName) -> Column:
    """Normalize a phone number to digits, removing spreadsheet formatting artifacts.

    A trailing '.0' is stripped before other non-digits to avoid adding an extra zero. Negative
    values were evaluated as a subtraction and cannot be recovered, so they become null.
    """
    phone = strip_text(phone)
    digits = digits_only(F.regexp_replace(phone, r"\.0\z", ""))
    return null_if_empty(F.when(~phone.startswith("-"), digits))


def split_branch(name: ColumnOrName) -> tuple[Column, Column]:
    """Split a listing name into ``chain`` and ``locality`` columns.

    If the name has no branch suffix, the whole name is used as the chain.
    """
    normalized_name = to_single_spaces(name)
    chain = F.regexp_replace(normalized_name, _BRANCH_NAME_PATTERN, "$1")
    locality = F.regexp_extract(normalized_name, _BRANCH_NAME_PATTERN, 2)
    return null_if_empty(chain).alias("chain"), null_if_empty(locality).alias(
        "locality"
    )


def parse_crawl_time(scraper_order: ColumnOrName) -> Column:
    """Parse the timestamp from a scraper row ID, '<epoch seconds>-<counter>'; null if absent."""
    epoch_seconds = F.regexp_extract(scraper_order, r"\A([0-9]{1,10})(?:-|\z)", 1)
    return F.timestamp_seconds(epoch_seconds.try_cast("bigint"))
