"""Normalization of whitespace, words and digits in scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName

# Unicode whitespace, as a regex and as literal characters. Spark's trim() removes only ASCII spaces.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_WHITESPACE_CHARACTERS = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# The digits 0 to 9 in their Arabic-Indic and Eastern Arabic-Indic forms.
ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹"

_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"


def strip_text(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARACTERS))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Replace runs of two or more whitespace characters with a space; single tabs are preserved."""
    return F.regexp_replace(text, WHITESPACE_PATTERN + "{2,}", " ")


def clean_whitespace(text: ColumnOrName) -> Column:
    """Collapse runs of whitespace, then trim both ends."""
    return strip_text(collapse_spaces(text))


def to_single_spaces(text: ColumnOrName) -> Column:
    """Replace all whitespace between words with a single ASCII space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN + "+", " "))


def pad_separators(text: ColumnOrName) -> Column:
    """Put one space on each side of every slash and hyphen."""
    return F.regexp_replace(
        text, f"{WHITESPACE_PATTERN}*+([/-]){WHITESPACE_PATTERN}*", " $1 "
    )


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def digits_only(text: ColumnOrName) -> Column:
    """Remove non-digit characters and convert Arabic digits to ASCII."""
    digits = F.regexp_replace(text, f"[^0-9{ARABIC_DIGITS}]+", "")
    return F.translate(digits, ARABIC_DIGITS, "0123456789" * 2)


def normalize_words(text: ColumnOrName) -> Column:
    """Normalize text to lowercase alphanumeric tokens separated by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, _NON_WORD_PATTERN, " ")))


def alphanumeric_key(text: ColumnOrName) -> Column:
    """Build a match key that ignores case, whitespace and punctuation."""
    return F.regexp_replace(F.lower(text), _NON_WORD_PATTERN, "")
