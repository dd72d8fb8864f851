"""Versioned output datasets that a rerun replaces atomically.

Each write goes to a new version folder and becomes visible only once its commit record exists::

    <output>/cafes/v000002-9f3c41d7/part-....csv
    <output>/cafes/_commits/v000002-9f3c41d7.json

The latest commit record identifies the dataset's files. A job that fails midway therefore leaves
the previous version readable, and a job can read the dataset it is replacing. Versions from earlier
runs are never deleted here; ``VersionedDataset.superseded`` lists them for a retention policy.

External consumers of exports need a stable path, so every non-Parquet dataset also has a manifest,
``<output>/cafes/manifest.txt``, which lists its current files, one per line.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonescout.storage import files, scratch
from zonescout.storage.formats import FORMATS, PARQUET, FileFormat

log = logging.getLogger(__name__)

MANIFEST_FILENAME = "manifest.txt"

_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>[0-9]+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class DatasetVersion:
    """A fully written version of a dataset and its commit metadata."""

    spark: SparkSession
    path: str
    file_format: FileFormat
    schema: StructType
    rows: int
    notes: dict[str, Any] = field(default_factory=dict)
    folder_levels: int = field(default=0, compare=False)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def read(self) -> DataFrame:
        return self.file_format.read(self.spark, self.path, self.schema)


class VersionedDataset:
    """A dataset stored as a folder of versions, where the latest committed version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._written_here: list[DatasetVersion] = []

    def publish(
        self,
        rows: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> DatasetVersion:
        """Write the rows as a new version and commit it."""
        return self.commit(self.write(rows, file_format, partition_by), **notes)

    def write(
        self,
        rows: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DatasetVersion:
        """Write a new version, which is not visible to readers until it is committed."""
        committed_names = self._committed_names()
        version_number = (
            _parse_version_number(committed_names[-1]) + 1 if committed_names else 1
        )
        path = f"{self.folder}/v{version_number:06d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        file_format.write(
            rows.observe(observation, F.count("*").alias("rows")), path, partition_by
        )
        row_count = observation.get["rows"]
        version = DatasetVersion(
            self.spark, path, file_format, rows.schema, row_count, {}, len(partition_by)
        )
        self._written_here.append(version)
        return version

    def commit(self, version: DatasetVersion, **notes: Any) -> DatasetVersion:
        """Make a written version current. ``notes`` are saved with it and must be JSON values."""
        record = {
            "rows": version.rows,
            "notes": notes,
            "format": version.file_format.name,
            "schema": version.schema.jsonValue(),
        }
        files.create_text_atomically(
            self.spark, self._record_path(version.name), json.dumps(record)
        )
        if version.file_format is not PARQUET:
            self._write_manifest(version)
        log.info("published %d rows to %s %s", version.rows, version.path, notes or "")
        return replace(version, notes=notes)

    def history(self) -> Iterator[DatasetVersion]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._committed_names()):
            record = json.loads(files.read_text(self.spark, self._record_path(name)))
            yield DatasetVersion(
                self.spark,
                f"{self.folder}/{name}",
                FORMATS[record["format"]],
                StructType.fromJson(record["schema"]),
                record["rows"],
                record["notes"],
            )

    def current(self) -> DatasetVersion | None:
        return next(self.history(), None)

    def in_use(self) -> list[DatasetVersion]:
        """Return the active versions: the latest full snapshot and any later partial versions."""
        versions = []
        for version in self.history():
            versions.append(version)
            if not version.notes.get("partial"):
                break
        return versions

    def read(self) -> DataFrame:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder}")
        if current.notes.get("partial"):
            raise ValueError(
                f"{self.folder} is stored in parts; open it as a MergedTable"
            )
        return current.read()

    def superseded(self) -> list[str]:
        """Return the version folders older than the active versions, committed or not."""
        oldest_active = min(
            (_parse_version_number(version.name) for version in self.in_use()),
            default=0,
        )
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.folder)
        )
        return [
            f"{self.folder}/{name}"
            for name in names
            if _parse_version_number(name) < oldest_active
        ]

    def prune(self) -> None:
        """Delete superseded versions written by this instance, as long-running streams need to."""
        superseded_paths = set(self.superseded()) if self._written_here else set()
        for version in [v for v in self._written_here if v.path in superseded_paths]:
            files.remove(self.spark, self._record_path(version.name))
            files.remove(self.spark, version.path)
            self._written_here.remove(version)

    def _write_manifest(self, version: DatasetVersion) -> None:
        pattern = (
            f"{files.escape_glob(version.path)}{'/*' * version.folder_levels}/part-*"
        )
        relative_paths = (
            path.partition(version.name)[2]
            for path in files.glob_paths(self.spark, pattern)
        )
        manifest = "".join(f"{version.name}{path}\n" for path in sorted(relative_paths))
        files.write_text(self.spark, f"{self.folder}/{MANIFEST_FILENAME}", manifest)

    def _committed_names(self) -> list[str]:
        commit_files = files.list_names(self.spark, f"{self.folder}/_commits")
        names = [
            name.removesuffix(".json")
            for name in commit_files
            if name.endswith(".json")
        ]
        return sorted(names, key=_parse_version_number)

    def _record_path(self, name: str) -> str:
        return f"{self.folder}/_commits/{name}.json"


class OutputFolder:
    """A job's output datasets by name. Defaults to a scratch folder deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else scratch.new_scratch_path(spark, "output")
        )

    def __getitem__(self, name: str) -> VersionedDataset:
        return VersionedDataset(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def datasets(self, max_depth: int = 2) -> Iterator[VersionedDataset]:
        """Yield the datasets published in this folder, searching up to ``max_depth`` levels."""
        for name in files.list_names(self.spark, self.folder):
            if files.exists(self.spark, self.path(f"{name}/_commits")):
                yield self[name]
            elif max_depth > 1:
                yield from OutputFolder(self.spark, self.path(name)).datasets(
                    max_depth - 1
                )


def _parse_version_number(version_name: str) -> int:
    return int(_VERSION_NAME_PATTERN.fullmatch(version_name)["number"])
