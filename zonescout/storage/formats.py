"""File formats for published datasets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonescout.storage import files

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Follow RFC 4180. By default, Spark trims values and escapes quotes with a backslash.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileFormat:
    name: str
    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    byte_order_mark: bool = False

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        if self.byte_order_mark:
            # Spark has no UTF-8-with-BOM encoding, so prepend the BOM to the first CSV header.
            first_column = next(name for name in df.columns if name not in partition_by)
            df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        df.write.format(self.source).options(**self.options).partitionBy(
            *partition_by
        ).save(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        reader = spark.read.format(self.source).options(**self.options).schema(schema)
        return reader.load(files.escape_glob(path)).select(*schema.names)


PARQUET = FileFormat("parquet", "parquet")
CSV = FileFormat("csv", "csv", _CSV_OPTIONS)
# Spreadsheet applications garble Arabic text unless the file starts with a byte-order mark.
SPREADSHEET_CSV = FileFormat(
    "spreadsheet_csv", "csv", _CSV_OPTIONS, byte_order_mark=True
)
LINES = FileFormat("lines", "text")

FORMATS = {fmt.name: fmt for fmt in (PARQUET, CSV, SPREADSHEET_CSV, LINES)}
