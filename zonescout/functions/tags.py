"""Filtering of OpenStreetMap (OSM) elements by tag."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps tag keys to their accepted values; None is a wildcard.
TagQuery = Mapping[str, str | Sequence[str | None]]

# OSM tags that identify each business category; an element needs to match only one.
CATEGORY_TAGS: dict[str, TagQuery] = {
    "cafe": {"amenity": "cafe"},
    "gym": {"leisure": ["fitness_centre", "sports_centre"], "sport": "fitness"},
    "pharmacy": {"amenity": "pharmacy"},
}


def tag(key: str) -> Column:
    """Look up a key in the ``tags`` map column; null if it is absent."""
    return F.try_element_at("tags", F.lit(key))


def has_any_tag(query: TagQuery) -> Column:
    """Check whether any tag in the query exactly matches one of its accepted values."""

    def has_tag(key: str, values: Sequence[str | None]) -> Column:
        return tag(key).isNotNull() if None in values else tag(key).isin(list(values))

    predicates = (
        has_tag(key, [value] if isinstance(value, str) else value)
        for key, value in query.items()
    )
    return reduce(operator.or_, predicates, F.lit(False))


def build_tag_queries(
    conditions: Iterable[Sequence[str | None]],
) -> dict[str, TagQuery]:
    """Each category's query, from ``(category, key, value)`` conditions; any one suffices."""
    queries = {}
    for category, key, value in conditions:
        if not category or not key:
            raise ValueError(
                f"a condition needs a category and a key: {(category, key, value)}"
            )
        queries.setdefault(category, {}).setdefault(key, []).append(value)
    if not queries:
        raise ValueError("at least one condition is needed")
    return queries
