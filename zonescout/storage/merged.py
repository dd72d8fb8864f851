"""A merge-on-read table that merges in batches without a full rewrite each time."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zonescout.storage import files
from zonescout.storage.datasets import VersionedDataset, DatasetVersion


class MergeOnReadTable(VersionedDataset):
    """A full snapshot plus incremental batches, which ``combine`` reduces to one row per key.

    ``combine`` must be commutative and associative. If it is also insensitive to duplicates (for
    example, keeping the latest row per key), merging a batch is idempotent. Once ``max_parts``
    versions are active, the next merge compacts them into a new full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        super().__init__(spark, folder)
        self._combine = combine
        self._max_parts = max_parts

    def reset(self, rows: DataFrame, **notes: Any) -> DatasetVersion:
        """Overwrite the table with a full snapshot of the combined rows."""
        return self.publish(self._combine(rows), **notes)

    def merge(self, rows: DataFrame, **notes: Any) -> None:
        self.prune()
        if len(self.in_use()) < self._max_parts:
            self.publish(self._combine(rows), partial=True, **notes)
        else:
            self.reset(self.parts().unionByName(rows), **notes)

    def parts(self) -> DataFrame:
        """Return the active versions' rows uncombined, so readers can filter by key first."""
        versions = self.in_use()
        if not versions:
            raise FileNotFoundError(f"nothing has been merged into {self.folder}")
        paths = (files.escape_glob(version.path) for version in versions)
        return self.spark.read.schema(versions[0].schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._combine(self.parts()) if len(self.in_use()) > 1 else self.parts()
