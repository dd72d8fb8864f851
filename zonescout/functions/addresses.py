"""Parsing and normalization of street addresses in directory listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName
from zonescout.functions.text import (
    null_if_empty,
    to_single_spaces,
    strip_text,
    normalize_words,
)

# Street type suffixes. Directories use them inconsistently, so they are excluded from street keys.
_STREET_TYPES = "st|street|rd|road|ave|avenue|sq|square|ln|lane"

_ABBREVIATIONS = {"st": "street", "rd": "road", "sq": "square"}

_HOUSE_NUMBER = "[0-9]+[a-z]?"
_KILOMETRE_MARK = "km ?[0-9.]+"
_CROSS_STREET_PREFIX = "(?:off|intersection of)"


def street_key(name: ColumnOrName) -> Column:
    """Normalize a street name to a join key, or null if it is blank.

    For example, 'El-Bahr Street' and 'el bahr rd.' both become 'el bahr'.
    """
    return null_if_empty(
        F.regexp_replace(normalize_words(name), rf" ({_STREET_TYPES})( .*)?\z", "")
    )


def parse_address(address: ColumnOrName) -> dict[str, Column]:
    """Parse an address into ``house``, ``street`` and ``side_street`` columns, null when missing.

    Expected format: '<house number or km mark> <street>, off <side street> - <landmark>'.
    """
    street_address = F.regexp_replace(
        F.lower(to_single_spaces(address)), r" -( .*)?\z", ""
    )
    street_pattern = rf"\A(?:(?:{_KILOMETRE_MARK}|{_HOUSE_NUMBER}),? )?([^,]*?)(?:,| {_CROSS_STREET_PREFIX} |\z)"
    return {
        "house": null_if_empty(
            F.regexp_extract(street_address, rf"\A({_HOUSE_NUMBER}),? ", 1)
        ),
        "street": street_key(F.regexp_extract(street_address, street_pattern, 1)),
        "side_street": street_key(
            F.regexp_extract(street_address, rf"[ ,]{_CROSS_STREET_PREFIX} ([^,]*)", 1)
        ),
    }


def normalize_address_text(text: ColumnOrName) -> Column:
    """Normalize text to lowercase words and expand common street abbreviations."""
    normalized = normalize_words(text)
    for abbreviation, expansion in _ABBREVIATIONS.items():
        normalized = F.regexp_replace(
            normalized, rf"(?<![^ ]){abbreviation}(?![^ ])", expansion
        )
    return normalized


def address_fields(address: ColumnOrName) -> dict[str, Column]:
    """Extract nullable ``house_no``, ``km_mark``, ``street``, ``cross_street`` and ``landmark``.

    Unlike the join keys from ``parse_address``, these columns are meant for display. Streets are
    normalized with ``normalize_address_text``. The landmark, which follows the first hyphen
    preceded by a space, is kept as written.
    """
    parts = F.split(address, "(?<= )-", 2)
    street_address = F.lower(parts[0])
    house_pattern = r"\A([0-9]{1,6}) "
    km_pattern = r"\Akm ([0-9]+(?:\.[0-9]+)?)"
    street_text = normalize_address_text(
        F.regexp_replace(street_address, f"{house_pattern}|{km_pattern}", "")
    )
    streets = F.split(street_text, "(?<![^ ])(?:off|intersection of)(?![^ ])", 2)
    return {
        "house_no": F.regexp_extract(street_address, house_pattern, 1).try_cast("int"),
        "km_mark": F.regexp_extract(street_address, km_pattern, 1).try_cast("double"),
        "street": null_if_empty(F.trim(streets[0])),
        "cross_street": null_if_empty(F.trim(F.get(streets, 1))),
        "landmark": null_if_empty(strip_text(F.get(parts, 1))),
    }
