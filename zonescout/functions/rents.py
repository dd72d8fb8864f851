"""Parsing of monthly rents from the price text of rental ads."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column, is_finite
from zonescout.functions.text import digits_only

# Arabic keywords that identify a price-on-request ad: "call", "to find out" and "the price".
ON_REQUEST_WORDS = ("اتصل", "لمعرفة", "السعر")


def is_price_on_request(text: ColumnOrName) -> Column:
    """Check whether the ad is price-on-request, in which case digits are likely a phone number."""
    return reduce(
        operator.or_, (F.contains(text, F.lit(word)) for word in ON_REQUEST_WORDS)
    )


def parse_rent(text: ColumnOrName) -> Column:
    """Parse the rent in whole pounds, or return null if the text has no price.

    All digits are concatenated, so '2,500.50' becomes 250050 and '4000 - 6000' becomes
    40006000. These outliers are detected downstream by comparison with the zone median.
    """
    return F.when(~is_price_on_request(text), digits_only(text).try_cast("bigint"))


def unpriced_reason(text: ColumnOrName) -> Column:
    """Return the reason code for a text for which ``parse_rent`` returns null."""
    return (
        F.when(is_price_on_request(text), "on_request")
        .when(digits_only(text) != "", "too_large")
        .otherwise("no_digits")
    )


def rent_per_m2(rent: ColumnOrName, area: ColumnOrName) -> Column:
    """Divide rent by floor area; null unless the area is finite and positive."""
    area = as_column(area)
    return F.when(is_finite(area) & (area > 0), F.try_divide(rent, area))
