"""Read and decode landed files, represented as one row per file with its bytes in ``body``."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import IO, Any
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from zonescout.operators.skew import spread_if_few_files

RECORDS_PER_CHUNK = 2_000

Decoder = Callable[[bytes], Iterator[Any]]

_BATCH_BYTES = 8_000_000
# Slice in stages of decreasing size to avoid copying a large body once per final slice.
_SLICE_BYTES = (2**20, 2**15, 2**9)

_FOLDER_SCHEMA = """path string, modificationTime timestamp, length bigint, content binary,
    file_kind string, city_id bigint"""


def read_raw_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read landed files from a folder partitioned as ``file_kind=<kind>/city_id=<id>/<file>``."""
    reader = spark.readStream if streaming else spark.read
    relative_path = F.regexp_extract("path", r"(?s).*/(file_kind=[^/]*/city_id=.*)", 1)
    return (
        reader.format("binaryFile")
        .schema(_FOLDER_SCHEMA)
        .load(folder)
        .select(
            relative_path.alias("file_path"),
            "file_kind",
            "city_id",
            F.col("modificationTime").alias("landed_at"),
            F.col("content").alias("body"),
        )
    )


def filter_by_kind(files_df: DataFrame, *kinds: str) -> DataFrame:
    return files_df.filter(F.col("file_kind").isin(*kinds))


def decode_bodies(files_df: DataFrame, decode: Decoder, content_type: str) -> DataFrame:
    """Decode each file, replacing ``body`` with ``piece_no`` (0-based), ``content``, ``problem``.

    Each file produces one row per chunk that ``decode`` yields, and at least one row, so no row or
    worker holds the full decoded content of a large file. If ``decode`` raises a ValueError at any
    point, the file produces a single row with the error message in ``problem``. A corrupt file
    therefore neither fails the job nor emits partial records.
    """
    content_data_type = DataType.fromDDL(content_type)
    schema = StructType(list(files_df.drop("body").schema)).add("piece_no", "integer")
    return _split_into_slices(spread_if_few_files(files_df)).mapInArrow(
        partial(_decode_batches, decode, to_arrow_type(content_data_type)),
        schema.add("content", content_data_type).add("problem", "string"),
    )


def get_file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per decoded file, without its content."""
    return decoded_df.filter("piece_no = 0").drop("piece_no", "content")


def get_rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return ``(file_path, reason)`` for each decoded file with a non-null ``problem``."""
    rejected_df = decoded_df.filter("problem IS NOT NULL")
    return rejected_df.selectExpr("file_path", "problem AS reason").distinct()


def record_index_in_file(chunk_position_col: str) -> Column:
    """Return the 0-based index within its file of a record chunked by ``chunk_records``."""
    return F.col("piece_no") * RECORDS_PER_CHUNK + F.col(chunk_position_col)


def chunk_records(records: Iterable) -> Iterator[list]:
    """Yield lists of up to ``RECORDS_PER_CHUNK`` records, or one empty list for empty input."""
    records = iter(records)
    yield list(islice(records, RECORDS_PER_CHUNK))
    while chunk := list(islice(records, RECORDS_PER_CHUNK)):
        yield chunk


def iter_xml_elements(stream: IO[bytes], depth: int) -> Iterator[ElementTree.Element]:
    """Yield each complete element ``depth`` levels below the root, then remove it from the tree."""
    stack = []
    for event, element in ElementTree.iterparse(stream, ("start", "end")):
        if event == "start":
            stack.append(element)
            continue
        stack.pop()
        if len(stack) == depth:
            yield element
            stack[-1].remove(element)


def _split_into_slices(files_df: DataFrame) -> DataFrame:
    """Split each ``body`` into consecutive rows of slices, flagging the final one ``_is_last``.

    Spark sends 10,000 rows per batch to Python, so slicing caps a batch at about 5 MB regardless
    of file size.
    """
    length_expr = "greatest(length(body), 1)"
    slices_df = files_df.withColumn("_is_last", F.lit(True))
    for size in _SLICE_BYTES:
        offsets_df = slices_df.selectExpr(
            "*", f"explode(sequence(1L, {length_expr}, {size})) AS _start"
        )
        slice_columns = {
            "body": F.expr(f"substring(body, int(_start), {size})"),
            "_is_last": F.expr(f"_is_last AND _start + {size} > {length_expr}"),
        }
        slices_df = offsets_df.withColumns(slice_columns).drop("_start")
    return slices_df


def _reassemble_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """For each batch of slices, yield the metadata and bodies of the files that end in it."""
    pending_slices = []
    for batch in batches:
        bodies, is_last_mask = [], batch["_is_last"]
        for body_slice, is_last in zip(
            batch["body"].to_pylist(), is_last_mask.to_pylist(), strict=True
        ):
            pending_slices.append(body_slice)
            if is_last:
                bodies.append(None if body_slice is None else b"".join(pending_slices))
                pending_slices = []
        yield batch.drop_columns(["body", "_is_last"]).filter(is_last_mask), bodies


def _decode_batches(
    decode: Decoder, content_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_metadata, bodies in _reassemble_files(batches):
        buffer, buffer_bytes = [], 0
        for file_index, body in enumerate(bodies):
            chunks, error_message = _decode_all_or_nothing(decode, body)
            for chunk_index, chunk in enumerate(chunks):
                content = pa.array([chunk], content_type)
                buffer.append((file_index, chunk_index, content, error_message))
                buffer_bytes += content.get_total_buffer_size()
                if buffer_bytes >= _BATCH_BYTES:
                    yield _build_record_batch(file_metadata, buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield _build_record_batch(file_metadata, buffer)


def _decode_all_or_nothing(decode: Decoder, body: bytes) -> tuple[Iterable, str | None]:
    """Return ``(chunks, error message)``. A multi-chunk file is validated, then decoded again."""
    try:
        validation_pass = decode(body)
        first_chunk = next(validation_pass, None)
        has_more = bool(deque(validation_pass, maxlen=1))
    except ValueError as error:
        return [None], str(error)
    return decode(body) if has_more else [first_chunk], None


def _build_record_batch(
    file_metadata: pa.RecordBatch, chunks: list[tuple]
) -> pa.RecordBatch:
    file_indices, chunk_indices, contents, error_messages = zip(*chunks, strict=True)
    return (
        file_metadata.take(list(file_indices))
        .append_column("piece_no", pa.array(chunk_indices, pa.int32()))
        .append_column("content", pa.concat_arrays(contents))
        .append_column("problem", pa.array(error_messages, pa.string()))
    )
