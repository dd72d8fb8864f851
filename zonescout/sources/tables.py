"""Input table schemas, loading and schema validation."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonescout.concurrency import run_concurrently
from zonescout.sources.landed import read_raw_folder
from zonescout.storage import files

_MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"

SCHEMAS = {
    "cities": f"city_id bigint, city_name string, boundary {_MULTIPOLYGON_TYPE}",
    "zones": f"""zone_id bigint, city_id bigint, district string, zone_name string,
        aliases array<string>, boundary {_MULTIPOLYGON_TYPE}""",
    "census_rows": """city_id bigint, district string, neighborhood string,
        estimated_population string, urban_activity string""",
    "osm_elements": f"""osm_id bigint, osm_type string, tags map<string,string>,
        latitude double, longitude double, boundary {_MULTIPOLYGON_TYPE}""",
    "osm_way_nodes": "way_id bigint, seq int, node_id bigint",
    "light_strips": "light_month date, grid_row int, first_col int, radiance array<double>",
    "rent_ads": """sighting_id bigint, ad_id bigint, city_id bigint, scraped_at timestamp,
        sent_at timestamp, rent_text string, location_text string, area_m2 double,
        unit_type string, description string""",
    "place_sightings": """place_id string, fetched_at timestamp, place_name string,
        category string, latitude double, longitude double, business_status string,
        rating double, review_count int""",
    "pharmacy_scrapes": """web_scraper_order string, web_scraper_start_url string,
        pharmacy_name string, address string, phone string, website string,
        source_file string, city_id bigint""",
    "landed_files": """file_path string, file_kind string, city_id bigint, landed_at timestamp,
        body binary""",
    "area_extracts": "file_path string, city_id bigint, landed_at timestamp, body binary",
    "address_points": """point_id bigint, street string, house_no int, latitude double,
        longitude double""",
    "phrase_book": "entry_no bigint, arabic string, english string",
    "site_outcomes": "zone_id bigint, category string, revenue_index double, thrived boolean",
}

# Append-only feed tables, mapped to the column that records when each row became available.
FEED_TIMESTAMP_COLUMNS = {"rent_ads": "sent_at", "place_sightings": "fetched_at"}

# (stored type, expected type) pairs that can be cast losslessly.
_ALLOWED_UPCASTS = {
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("float", "double"),
    ("array<float>", "array<double>"),
}


class SourceSchemaError(ValueError):
    """Raised when an input table has a missing column or a column of the wrong type."""


def conform_to_schema(df: DataFrame, name: str, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, or raise listing every mismatch."""
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
        and (actual_types.get(column), dtype) not in _ALLOWED_UPCASTS
    ]
    if mismatches:
        raise SourceSchemaError(f"{name}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in expected_types.items())
    )


class InputTables:
    """Reader for a folder with one Parquet file or folder, ``<name>.parquet``, per input table.

    If ``landed_files.parquet`` is absent, the files are read from the ``raw`` subfolder, using the
    layout described in ``landed.read_raw_folder``. If ``before`` is set, feed tables are filtered
    to rows with an earlier timestamp.
    """

    def __init__(
        self, spark: SparkSession, folder: str, before: datetime | None = None
    ):
        self.spark = spark
        self.before = before
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table, validating its schema on first access."""
        if name not in self._opened:
            df = conform_to_schema(self._read(name), name, SCHEMAS[name])
            if self.before and name in FEED_TIMESTAMP_COLUMNS:
                df = df.filter(F.col(FEED_TIMESTAMP_COLUMNS[name]) < self.before)
            self._opened[name] = df
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self._path(name))

    def check(self, *names: str) -> None:
        """Validate the tables' schemas up front, reporting all errors in a single exception."""

        def get_schema_error(name: str) -> str | None:
            try:
                self[name]
            except SourceSchemaError as error:
                return str(error)
            return None

        errors = run_concurrently(
            self.spark, *(partial(get_schema_error, name) for name in names)
        )
        if any(errors):
            raise SourceSchemaError("\n".join(filter(None, errors)))

    def fingerprint(self, name: str) -> str:
        """Return a digest that changes when a file of the table is added, removed or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        file_hash = F.xxhash64("path", "length", "modificationTime")
        files_df = reader.load(self._path(name))
        count, digest = files_df.agg(F.count("*"), F.bit_xor(file_hash)).first()
        return f"{count}:{digest}"

    def _read(self, name: str) -> DataFrame:
        if name == "landed_files" and name not in self:
            return read_raw_folder(self.spark, f"{self.folder}/raw")
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
