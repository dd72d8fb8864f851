"""Parse saved JSON responses from a business-listing API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.operators.groups import latest_per_key

_RESPONSE_SCHEMA = """struct<
    status: string,
    results: array<struct<
        place_id: string,
        name: string,
        geometry: struct<location: struct<lat: double, lng: double>>,
        types: array<string>,
        business_status: string,
        rating: double,
        user_ratings_total: int>>>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body_col: str) -> Column:
    """Check that a binary column holds exactly one valid JSON value, with no trailing content.

    ``from_json`` stops after the first value and returns partial results for malformed input.
    Wrapping the text in an array with a trailing sentinel element forces it to parse all of it.
    """
    text = F.col(body_col).cast("string")
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.is_valid_utf8(text) & F.equal_null(
        F.slice(parsed_array, 2, 2), F.lit(["end"])
    )


def parse_responses(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``results``, setting ``problem`` for invalid JSON or a non-OK status."""
    parsed_df = files_df.select(
        "file_path",
        "landed_at",
        is_json("body").alias("is_json"),
        F.from_json(
            F.col("body").cast("string"), _RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS
        ).alias("response"),
    )
    problem_expr = """CASE
        WHEN NOT is_json THEN 'not valid JSON'
        WHEN response.status IS DISTINCT FROM 'OK'
            THEN 'refused: ' || coalesce(response.status, 'no status')
    END AS problem"""
    return parsed_df.selectExpr(
        "file_path", "landed_at", "response.results", problem_expr
    )


def latest_results(responses: DataFrame) -> DataFrame:
    """Return the latest record per place from valid responses, in ``place_sightings`` schema."""
    results_df = responses.selectExpr(
        "file_path",
        "landed_at",
        "posexplode(IF(problem IS NULL, results, NULL)) AS (position, result)",
    )
    places_df = results_df.filter("result.place_id IS NOT NULL").selectExpr(
        "result.place_id",
        "landed_at AS fetched_at",
        "result.name AS place_name",
        "get(result.types, 0) AS category",
        "result.geometry.location.lat AS latitude",
        "result.geometry.location.lng AS longitude",
        "result.business_status",
        "result.rating",
        "result.user_ratings_total AS review_count",
        "file_path",
        "position",
    )
    latest_df = latest_per_key(
        places_df, ["place_id"], ["fetched_at", "file_path", "position"]
    )
    return latest_df.drop("file_path", "position")
