"""Greedy maximum-coverage site selection for new branches, targeting unserved residents.

Sites are selected sequentially, but without a full pass over the pixels per site. Selecting a site
only reduces the gain of the few pixels within twice the walking distance, so every selection comes
from a shortlist of the pixels with the highest initial gain, regardless of the city's size.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.geometry import EARTH_RADIUS_M
from zonescout.operators.groups import top_n_per_group
from zonescout.operators.skew import lookup_join
from zonescout.plans import lights, population
from zonescout.plans.businesses import CATEGORIES
from zonescout.plans.lights import PIXEL_KEY, PIXELS_PER_DEGREE
from zonescout.storage.scratch import materialize

_MARKET_KEY = ["city_id", "category"]
_SITE_COLUMNS = [*PIXEL_KEY, "zone_id"]
_SELECTION_SCHEMA = """city_id bigint, category string, grid_row int, grid_col int, zone_id bigint,
    choice int, gain double, gained double"""


def select_branch_sites(
    residents: DataFrame,
    businesses: DataFrame,
    zones: DataFrame,
    count: int = 10,
    metres: float = 500,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Select up to ``count`` pixel centres per city and category, numbered in order by ``choice``.

    A site's ``gain`` is the city's population within ``metres`` that is not served by an existing
    business or a previously selected site. Gains are rounded to three decimals for comparison, ties
    are broken by northernmost and then westernmost pixel, and sites with zero gain are skipped.
    ``still_unserved`` is the unserved population remaining after each selection.
    """
    allocated = residents.filter("grid_row IS NOT NULL").drop("basis")
    pixels = materialize(
        lookup_join(allocated, zones.select("zone_id", "city_id"), ["zone_id"])
    )
    unserved = materialize(
        population.with_service_coverage(pixels, businesses, metres, categories)
        .filter("NOT served AND population > 0")
        .select(*_MARKET_KEY, *PIXEL_KEY, "population")
    )
    sites = lights.with_centre(pixels).select(
        "city_id", F.struct(*_SITE_COLUMNS).alias("site"), "latitude", "longitude"
    )
    covered_pixel = F.expr(
        "struct(shiftleft(bigint(grid_row), 32) + grid_col AS pixel, population)"
    )
    candidates = (
        population.explode_nearby_pixels(sites, metres)
        .join(unserved, ["city_id", *PIXEL_KEY])
        .groupBy(*_MARKET_KEY, "site")
        .agg(
            F.sort_array(F.collect_list(covered_pixel)).alias("reach"),
            F.sum("population").alias("gain"),
        )
        .select(*_MARKET_KEY, "site.*", "reach", "gain")
    )
    order_by = [F.expr("floor(gain * 1000 + 0.5D)").desc(), *PIXEL_KEY]
    shortlist_size = count * _max_pixels_within(sites, 2 * metres)
    selected_sites = (
        top_n_per_group(candidates, _MARKET_KEY, order_by, shortlist_size, "place")
        .groupBy(*_MARKET_KEY)
        .applyInArrow(
            lambda shortlist: _select_sites_greedily(shortlist, count),
            _SELECTION_SCHEMA,
        )
    )
    unserved_totals = unserved.groupBy(*_MARKET_KEY).agg(
        F.sum("population").alias("unserved")
    )
    return lookup_join(selected_sites, unserved_totals, _MARKET_KEY).selectExpr(
        *_MARKET_KEY,
        "choice",
        *_SITE_COLUMNS,
        "gain",
        "greatest(unserved - gained, 0D) AS still_unserved"
    )


def _max_pixels_within(sites: DataFrame, metres: float) -> int:
    """Return an upper bound on the number of pixels within ``metres`` of any one site.

    Pixels narrow towards the poles, so the bound uses the highest absolute latitude.
    """
    lat_radius = math.degrees(metres / EARTH_RADIUS_M)
    max_abs_latitude = sites.agg(F.max(F.abs("latitude"))).first()[0] or 0
    lon_radius = min(
        180, lat_radius / math.cos(math.radians(min(90, max_abs_latitude + lat_radius)))
    )
    return math.prod(
        2 * math.ceil(degrees * PIXELS_PER_DEGREE) + 1
        for degrees in (lat_radius, lon_radius)
    )


def _select_sites_greedily(sites: pa.Table, count: int) -> pa.Table:
    sites = sites.sort_by([(name, "ascending") for name in PIXEL_KEY]).combine_chunks()
    site_indices = pc.list_parent_indices(sites["reach"]).to_numpy()
    pixel_ids, unserved = (
        field.to_numpy() for field in pc.list_flatten(sites["reach"]).flatten()
    )
    selected, gains = [], []
    for _ in range(count):
        marginal_gains = np.bincount(site_indices, unserved)
        rounded_gains = np.floor(marginal_gains * 1000 + 0.5)
        if not rounded_gains.any():
            break
        selected.append(rounded_gains.argmax())
        gains.append(marginal_gains[selected[-1]])
        unserved = np.where(
            np.isin(pixel_ids, pixel_ids[site_indices == selected[-1]]), 0, unserved
        )
    return (
        sites.select([*_MARKET_KEY, *_SITE_COLUMNS])
        .take(pa.array(selected, pa.int64()))
        .append_column("choice", pa.array(range(1, len(selected) + 1), pa.int32()))
        .append_column("gain", pa.array(gains, pa.float64()))
        .append_column("gained", pa.array(np.cumsum(gains), pa.float64()))
    )
