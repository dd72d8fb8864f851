"""Parsing of manually entered numbers, names and activity labels in census sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName
from zonescout.functions.text import null_if_empty, strip_text

# Census urban activity labels, ordered from level 1 to level 4.
ACTIVITY_LABELS = ["low", "medium", "high", "very high"]


def parse_grouped_int(text: ColumnOrName) -> Column:
    """Parse an unsigned integer with optional thousands separators, such as '14,300'.

    Returns null for anything else, such as 'n/a', '9.5k' or '-8,100'.
    """
    without_commas = F.replace(strip_text(text), F.lit(","))
    return F.regexp_extract(without_commas, r"\A[0-9]{1,12}\z", 0).try_cast("bigint")


def normalize_census_name(text: ColumnOrName) -> Column:
    """Trim and lowercase a district or neighbourhood name for matching; null if blank."""
    return null_if_empty(F.lower(strip_text(text)))


def activity_level(label: ColumnOrName) -> Column:
    """Map the labels Low through Very High to 1-4, ignoring case; null for any other label."""
    level = F.array_position(F.lit(ACTIVITY_LABELS), F.lower(strip_text(label)))
    return F.nullifzero(level).cast("int")
