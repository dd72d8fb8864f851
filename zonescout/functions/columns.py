"""Small helpers for building column expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def constant(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal to keep the query plan small."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters do not recompute it.

    The optimizer pushes filters below a projection by inlining its expressions, regardless of
    their cost, but it cannot push them below a generator.
    """
    return F.explode(F.array(value))


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def tier(names_by_grouping_id: dict[int, str]) -> Column:
    """Label each row with its aggregation level, based on the ``grouping_id()`` bitmask."""
    cases = " ".join(
        f"WHEN {grouping_id} THEN '{name}'"
        for grouping_id, name in names_by_grouping_id.items()
    )
    return F.expr(f"CASE grouping_id() {cases} END AS tier")
