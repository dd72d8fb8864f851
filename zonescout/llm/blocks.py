"""Corpus-wide aggregation by word sequence, with the result joined back to every occurrence.

The naive approach (``explode``, ``groupBy``, join back) shuffles one row per word three times,
about ten times the corpus size in total. Instead, documents are hash-partitioned into blocks of
bounded size. Each block pre-aggregates its occurrences and sends one row of packed keys to each
hash bucket. The bucket responds only for keys whose global value differs from the block's local
one. A passage found in a third of all documents therefore costs one entry per block, and a unique
passage costs four bytes.

Block and bucket assignments are derived from content hashes, so lost tasks are safe to recompute.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.llm.arrays import (
    ValueGroups,
    to_binary_array,
    flatten_bytes,
    segment_ids,
    concat_ranges,
    is_run_start,
)
from zonescout.llm.expressions import empty_if_null
from zonescout.operators.skew import get_parallelism

# A task needs about forty times this much memory. Larger blocks pack more keys into a row.
BLOCK_BYTES = 3_000_000

_ROW_BYTES = 32


class AggregationRequest(NamedTuple):
    """One block's partial aggregates, submitted to a corpus-wide aggregation.

    ``names`` are sorted, distinct hashes whose high bits determine the bucket. Within a bucket,
    entries are identified by ``keys``, which are unsigned integers of any single width.
    """

    names: np.ndarray
    keys: np.ndarray
    values: np.ndarray


class AggregationResponse(NamedTuple):
    """The corpus-wide ``values`` for the request ``entries`` whose local value differs."""

    entries: np.ndarray
    values: np.ndarray

    def applied_to(self, request: AggregationRequest) -> np.ndarray:
        """Return the corpus-wide value of every entry in the request."""
        values = request.values.astype(np.int64)
        values[self.entries] = self.values
        return values


class DocumentBlocks:
    """Documents (``doc_id``, ``text``) partitioned into blocks; null texts become empty strings.

    Callbacks receive a block as an Arrow table, followed by its ``AggregationResponse`` from each
    aggregation passed in. Texts are shuffled once per query, regardless of the number of passes.
    """

    def __init__(self, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        rows = docs_df.select(
            F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
        )
        total_bytes = (
            rows.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        self._count = max(get_parallelism(rows), math.ceil(total_bytes / block_bytes))
        self._rows = rows.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), self._count)
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows."""
        blocks = self._rows.select("block", "doc_id", "text").groupBy("block")
        if not response_dfs:
            return blocks.applyInArrow(lambda block: func(block), schema)
        num_rounds = len(response_dfs)
        union_df = response_dfs[0].withColumn("round", F.lit(0))
        for round_id in range(1, num_rounds):
            union_df = union_df.unionByName(
                response_dfs[round_id].withColumn("round", F.lit(round_id))
            )

        def apply_with_responses(block: pa.Table, rows: pa.Table) -> pa.Table:
            rows_by_round = (
                rows.filter(pc.equal(rows["round"], round_id))
                for round_id in range(num_rounds)
            )
            return func(block, *map(_deserialize_response, rows_by_round))

        return blocks.cogroup(union_df.groupBy("block")).applyInArrow(
            apply_with_responses, schema
        )

    def aggregate(
        self,
        build_request: Callable[..., AggregationRequest],
        ufunc: np.ufunc,
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Reduce values by key across all blocks' requests and return responses for ``apply``."""
        num_buckets = self._count
        requests_df = self.apply(
            lambda block, *responses: _serialize_request(
                build_request(block, *responses), block["block"][0], num_buckets
            ),
            "bucket long, block long, first long, keys binary, values binary",
            *response_dfs,
        )
        return requests_df.groupBy("bucket").applyInArrow(
            lambda rows: _aggregate_bucket(rows, ufunc),
            "block long, entries binary, values binary",
        )


def _serialize_request(
    request: AggregationRequest, block_id: pa.Scalar, num_buckets: int
) -> pa.Table:
    shift = np.uint64(32)
    bucket_ids = (((request.names >> shift) * np.uint64(num_buckets)) >> shift).astype(
        np.int64
    )
    starts = np.flatnonzero(is_run_start(bucket_ids))
    offsets = np.append(starts, len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[starts],
            "block": pa.repeat(block_id, len(starts)),
            "first": starts,
            "keys": to_binary_array(request.keys, offsets),
            "values": to_binary_array(request.values.astype(np.int64), offsets),
        }
    )


def _aggregate_bucket(rows: pa.Table, ufunc: np.ufunc) -> pa.Table:
    value_bytes, byte_offsets = flatten_bytes(rows["values"])
    local_values = value_bytes.view(np.int64)
    lengths = np.diff(byte_offsets) // 8
    key_bytes, _ = flatten_bytes(rows["keys"])
    groups = ValueGroups(key_bytes.view(f"u{len(key_bytes) // len(local_values)}"))
    global_values = groups.reduce(ufunc, local_values)[groups.number]

    changed_indices = np.flatnonzero(global_values != local_values)
    entries = concat_ranges(rows["first"].to_numpy(), lengths)[changed_indices].astype(
        np.uint32
    )
    row_indices = segment_ids(lengths)[changed_indices]
    starts = np.flatnonzero(is_run_start(row_indices))
    offsets = np.append(starts, len(row_indices))
    return pa.table(
        {
            "block": rows["block"].take(row_indices[starts]),
            "entries": to_binary_array(entries, offsets),
            "values": to_binary_array(global_values[changed_indices], offsets),
        }
    )


def _deserialize_response(rows: pa.Table) -> AggregationResponse:
    (entries, _), (values, _) = flatten_bytes(rows["entries"]), flatten_bytes(
        rows["values"]
    )
    return AggregationResponse(entries.view(np.uint32), values.view(np.int64))
