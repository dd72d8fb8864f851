"""Skew-resistant joins, aggregations and graph operators."""
