"""Score and rank zones from their indicators.

    score = w_pop * pop_density + w_light * nightlight + w_access * accessibility
            - w_rent * rent - w_competitors * competitors

Indicators are scaled to [0, 1]. Scores are compared at six decimal places so that floating-point
error does not break ties. Tied zones share a rank and leave a gap, as with SQL ``RANK``.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescout.functions.columns import tier
from zonescout.functions.notation import apply_right_hand_rule, to_geojson
from zonescout.operators.groups import (
    rank_by_counts,
    rank_within_groups,
    top_n_per_group,
)
from zonescout.operators.parameters import (
    explode_literal_rows,
    paginate,
    create_literal_df,
)
from zonescout.operators.skew import (
    MAX_GROUP_ROWS,
    find_skewed_keys,
    find_large_groups,
    lookup_join,
    repartition_evenly,
    get_parallelism,
)
from zonescout.plans.indicators import INDICATORS
from zonescout.storage.scratch import materialize, materialize_and_count


@dataclass(frozen=True)
class Weights:
    """Indicator weights, in the order of ``INDICATORS``."""

    w_pop: float = 0.2
    w_light: float = 0.2
    w_access: float = 0.2
    w_rent: float = 0.2
    w_competitors: float = 0.2

    def __post_init__(self):
        for name, weight in asdict(self).items():
            if weight is None or not 0 <= weight < math.inf:
                raise ValueError(f"{name} must be a non-negative number, not {weight}")


EQUAL_WEIGHTS = Weights()
WEIGHT_COLUMNS = [weight.name for weight in fields(Weights)]
SCENARIO_SCHEMA = ", ".join(
    ["scenario string", *(f"{name} double" for name in WEIGHT_COLUMNS)]
)
SCENARIOS_PER_PASS = 1_000

_ROW_KEY = ["zone_id", "category", "city_id"]
_MARKET_KEY = ["city_id", "category"]
_TERM_NAMES = ["pop_term", "light_term", "access_term", "rent_term", "competitor_term"]
_TERMS = [
    f"{sign} * {weight} * {indicator}"
    for weight, (indicator, sign) in zip(
        WEIGHT_COLUMNS, INDICATORS.items(), strict=True
    )
]
# The score rounded to an integer number of millionths.
_QUANTIZED_SCORE = "floor(score * 1e6 + 0.5D)"
# Target number of scores sorted per task, regardless of the number of zones and weight sets.
_SCORES_PER_TASK = 2 * MAX_GROUP_ROWS


def normalize(
    indicators: DataFrame, within: Sequence[str] = tuple(_MARKET_KEY)
) -> DataFrame:
    """Min-max scale each indicator to [0, 1] per group; constants become 0, nulls stay null."""
    ranges = indicators.groupBy(*within).agg(
        *(
            F.expr(f"{agg}({name}) AS {agg}_{name}")
            for name in INDICATORS
            for agg in ("min", "max")
        )
    )
    scaled_exprs = (
        f"({name} - min_{name}) / IF(max_{name} = min_{name}, 1, max_{name} - min_{name}) AS {name}"
        for name in INDICATORS
    )
    return lookup_join(indicators, ranges, within).selectExpr(*_ROW_KEY, *scaled_exprs)


def complete(normalized: DataFrame) -> DataFrame:
    """Keep the rows that have all five indicators and can therefore be scored."""
    return normalized.dropna(subset=list(INDICATORS))


def with_score(normalized: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add ``score`` using ``weights``, or each row's ``WEIGHT_COLUMNS`` if none are given."""
    if weights is not None:
        weight_literals = {
            name: F.lit(float(weight)) for name, weight in asdict(weights).items()
        }
        normalized = normalized.withColumns(weight_literals)
    return normalized.withColumn("score", F.expr(" + ".join(_TERMS)))


def with_rank(indicators: DataFrame, weights: Weights = EQUAL_WEIGHTS) -> DataFrame:
    """Return ``(zone_id, category, city_id, score, zone_rank)`` from materialized indicators."""
    scored = with_score(normalize(indicators), weights)
    ranked = _with_zone_rank(scored, find_large_groups(indicators, "city_id"))
    return ranked.select(*_ROW_KEY, "score", "zone_rank")


def ranking(
    indicators: DataFrame, zones: DataFrame, weights: Weights = EQUAL_WEIGHTS
) -> DataFrame:
    """Return each zone's name, score and rank within its city, per category."""
    ranked = with_rank(indicators, weights).join(
        zones.select("zone_id", "zone_name"), "zone_id"
    )
    return ranked.select(*_ROW_KEY, "zone_name", "score", "zone_rank")


def rank_nationally(
    indicators: DataFrame, weights: Weights = EQUAL_WEIGHTS
) -> DataFrame:
    """Normalize and rank zones across all cities; ``top_share`` is rank over ranked zone count."""
    scored = with_score(complete(normalize(indicators, within=["category"])), weights)
    quantized = scored.withColumn("level", F.expr(_QUANTIZED_SCORE))
    return rank_by_counts(quantized, ["category"], "level", "national_rank").selectExpr(
        *_ROW_KEY, "score", "national_rank", "national_rank / ranked_rows AS top_share"
    )


def recommendations(
    normalized: DataFrame, weights: Weights = EQUAL_WEIGHTS, top_n: int = 5
) -> DataFrame:
    """Return the top zones per city and category, with each indicator's score contribution."""
    scored = with_score(complete(normalized), weights)
    top_zones = top_n_per_group(
        scored,
        _MARKET_KEY,
        [F.expr(_QUANTIZED_SCORE).desc(), "zone_id"],
        top_n,
        "choice",
    )
    # Adding 0 normalizes -0.0 to 0.0.
    terms = (
        f"{term} + 0 AS {name}" for term, name in zip(_TERMS, _TERM_NAMES, strict=True)
    )
    return top_zones.selectExpr(*_MARKET_KEY, "choice", "zone_id", "score", *terms)


def build_standard_scenarios(spark: SparkSession) -> DataFrame:
    """Build the equal-weights scenario plus one per indicator in which that indicator dominates."""
    names = ["residents", "activity", "access", "budget", "niche"]
    dominant_scenarios = [
        (name, *(0.6 if other == name else 0.1 for other in names)) for name in names
    ]
    return create_literal_df(
        spark,
        [("equal", *astuple(EQUAL_WEIGHTS)), *dominant_scenarios],
        SCENARIO_SCHEMA,
    )


def validate_scenarios(scenarios: DataFrame, baseline: str) -> None:
    """Raise ValueError unless weights are valid, names are unique and the baseline is present."""
    valid_predicate = " AND ".join(
        f"{name} >= 0 AND {name} < double('inf')" for name in WEIGHT_COLUMNS
    )
    invalid_scenario, has_unique_names, has_baseline = scenarios.agg(
        F.expr(f"min(scenario) FILTER (WHERE ({valid_predicate}) IS NOT TRUE)"),
        F.expr("count(DISTINCT scenario) = count(*)"),
        F.bool_or(F.col("scenario") == baseline),
    ).first()
    if invalid_scenario is not None:
        raise ValueError(
            f"scenario {invalid_scenario!r} has a weight that is not a non-negative number"
        )
    if not has_unique_names:
        raise ValueError("every scenario needs a name of its own")
    if not has_baseline:
        raise ValueError(f"the baseline scenario {baseline!r} is missing")


def compare_scenarios(
    normalized: DataFrame,
    scenarios: DataFrame,
    baseline: str = "equal",
    batch_size: int = SCENARIOS_PER_PASS,
) -> DataFrame:
    """Score and rank zones under each scenario, with the rank gain relative to the baseline.

    Weight sets are embedded in the query plan as literals, at most ``batch_size`` at a time.
    """
    validate_scenarios(scenarios, baseline)
    weight_sets = scenarios.selectExpr(
        "scenario", *(f"double({w}) AS {w}" for w in WEIGHT_COLUMNS)
    )
    ranked = reduce(
        DataFrame.union,
        (
            materialize(_rank_by_weight_sets(normalized, batch))
            for batch in paginate(weight_sets, ["scenario"], batch_size)
        ),
    )
    baseline_ranks = ranked.filter(F.col("scenario") == baseline).selectExpr(
        "zone_id", "category", "zone_rank AS baseline_rank"
    )
    return ranked.join(baseline_ranks, ["zone_id", "category"]).selectExpr(
        *ranked.columns, "baseline_rank - zone_rank AS rank_gain"
    )


def compute_rank_stability(normalized: DataFrame, steps: int = 5) -> DataFrame:
    """Summarize each scored zone's ranks over all weight sets that sum to 1 in ``1 / steps`` units."""
    allocations = itertools.combinations_with_replacement(WEIGHT_COLUMNS, steps)
    weight_grid = [
        (str(index), *(allocation.count(name) / steps for name in WEIGHT_COLUMNS))
        for index, allocation in enumerate(allocations)
    ]
    return (
        _rank_by_weight_sets(normalized, weight_grid)
        .groupBy(*_ROW_KEY)
        .agg(
            F.min("zone_rank").alias("best_rank"),
            F.max("zone_rank").alias("worst_rank"),
            F.avg("zone_rank").alias("mean_rank"),
            F.expr("int(count_if(zone_rank <= 3)) AS top_three_sets"),
        )
    )


def rank_by_category_weights(df: DataFrame, category_weights: DataFrame) -> DataFrame:
    """Add ``score`` and ``zone_rank`` using per-category weights.

    ``df`` should be materialized and contain only rows with all indicators present.
    """
    scored = with_score(lookup_join(df, category_weights, ["category"]))
    ranked = _with_zone_rank(scored, find_large_groups(df, "city_id"))
    return ranked.select(*df.columns, "score", "zone_rank")


def compare_with_equal_weights(
    normalized: DataFrame, category_weights: DataFrame
) -> DataFrame:
    """Score and rank zones using per-category weights, with the rank gain over equal weights."""
    complete_rows = complete(normalized)
    large_cities = find_large_groups(complete_rows, "city_id")
    equal_ranked = _with_zone_rank(
        with_score(complete_rows, EQUAL_WEIGHTS), large_cities
    )
    baseline_ranks = equal_ranked.selectExpr(
        *complete_rows.columns, "zone_rank AS equal_rank"
    )
    scored = with_score(lookup_join(baseline_ranks, category_weights, ["category"]))
    return _with_zone_rank(scored, large_cities).selectExpr(
        *_ROW_KEY,
        "score",
        "zone_rank",
        "equal_rank",
        "equal_rank - zone_rank AS rank_gain",
    )


def compute_rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two rankings, returning each zone's old and new score and rank, and its rank gain."""
    old_ranks = before.selectExpr(
        "zone_id", "category", "score AS old_score", "zone_rank AS old_rank"
    )
    return (
        after.join(old_ranks, ["zone_id", "category"], "left")
        .select("zone_id", "category", "old_score", "old_rank", "score", "zone_rank")
        .withColumn("rank_gain", F.expr("old_rank - zone_rank"))
    )


def report(ranked: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate each city's scores by district and category, by each alone, and overall."""
    subtotals = (["district", "category"], ["district"], ["category"], [])
    grouping_sets = [["city_id", *columns] for columns in subtotals]
    sort_key = F.expr(f"IF(score IS NULL, NULL, struct(-{_QUANTIZED_SCORE}, zone_id))")
    summary = (
        ranked.join(zones.select("zone_id", "district"), "zone_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            tier(
                {
                    0b00: "district_category",
                    0b01: "district",
                    0b10: "category",
                    0b11: "city",
                }
            ),
            F.count_distinct("zone_id").alias("zone_count"),
            F.count("score").alias("scored_rows"),
            F.avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.min_by("zone_id", sort_key).alias("best_zone_id"),
        )
    )
    return summary.select("city_id", "tier", *summary.drop("city_id", "tier").columns)


def as_geojson(ranked: DataFrame, zones: DataFrame) -> DataFrame:
    """Serialize ranked zones that have a boundary to a GeoJSON ``feature`` column.

    The result also includes the score, rank, and polygon, ring and vertex counts.
    """
    boundaries = zones.filter("boundary IS NOT NULL").select(
        "zone_id", apply_right_hand_rule("boundary").alias("shape")
    )
    properties = ["zone_id", "zone_name", "category", "score", "zone_rank"]
    return ranked.join(boundaries, "zone_id").select(
        "zone_id",
        "category",
        to_geojson("shape", properties).alias("feature"),
        "score",
        "zone_rank",
        F.expr("size(shape) AS polygons"),
        F.expr("size(flatten(shape)) AS rings"),
        F.expr("size(flatten(flatten(shape))) AS vertices"),
    )


def _with_zone_rank(
    scored: DataFrame, large_cities: DataFrame | None, *within: str
) -> DataFrame:
    """Add ``zone_rank`` within each city and category; it is null where the score is null."""
    quantized = scored.withColumn("level", F.expr(_QUANTIZED_SCORE))
    ranked = rank_within_groups(
        quantized, [*_MARKET_KEY, *within], "level", "zone_rank", large_cities
    )
    return ranked.selectExpr(*scored.columns, "int(zone_rank) AS zone_rank")


def _rank_by_weight_sets(
    normalized: DataFrame, weight_sets: Sequence[tuple]
) -> DataFrame:
    """Score and rank every complete row under each weight set.

    Rows are partitioned by city and category before being exploded per weight set, so ranking
    needs no further shuffle. Only skewed keys, which would put too many scores in one task, are
    also distributed by weight set.
    """

    def score_and_rank(zones: DataFrame, large_cities: DataFrame | None) -> DataFrame:
        scored = with_score(
            zones.select("*", explode_literal_rows(weight_sets, SCENARIO_SCHEMA))
        )
        return _with_zone_rank(
            scored.select("scenario", *_ROW_KEY, "score"), large_cities, "scenario"
        )

    complete_rows, row_count = materialize_and_count(complete(normalized))
    skewed_keys = materialize(
        find_skewed_keys(complete_rows, _MARKET_KEY, MAX_GROUP_ROWS // len(weight_sets))
    )
    flagged = lookup_join(complete_rows, skewed_keys, _MARKET_KEY)
    num_partitions = max(
        get_parallelism(complete_rows),
        math.ceil(row_count * len(weight_sets) / _SCORES_PER_TASK),
    )
    unskewed = flagged.filter("count IS NULL").repartition(num_partitions, *_MARKET_KEY)
    skewed = repartition_evenly(flagged.filter("count IS NOT NULL"))
    return score_and_rank(unskewed, None).union(
        score_and_rank(skewed, find_large_groups(complete_rows, "city_id"))
    )
