"""Connected components of a graph.

Label propagation needs as many shuffles as the longest street has nodes. Instead, edges are sorted
so that neighbours stay close together, and each task computes the local components of a contiguous
chunk. Only nodes shared by several chunks still need to be linked, and they form a much smaller
graph for the next pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescout.operators.skew import lookup_join
from zonescout.storage.scratch import materialize_and_count

EDGES_PER_CHUNK = 1_000_000

# Sorts west to east within quarter-degree latitude bands.
SPATIAL_SORT_KEY = "floor(latitude * 4) * 360 + longitude"


def connected_components(
    edges: DataFrame,
    edges_per_stretch: int = EDGES_PER_CHUNK,
    place: str = SPATIAL_SORT_KEY,
) -> DataFrame:
    """Return ``(node, component)`` for all edge endpoints. A component's ID is its minimum node.

    ``edges`` has numeric or string ``source`` and ``target`` columns. ``place`` is the sort key, a
    numeric SQL expression with similar values for nearby edges; by default it uses ``latitude``
    and ``longitude``. It affects only partitioning, never the result.
    """
    edges = edges.select(
        "source", "target", F.expr(place).cast("double").alias("place")
    )
    edges = _range_partition_and_sort(edges)
    labels_by_pass = []
    while True:
        is_link = F.expr("root != component")
        memberships, link_count = materialize_and_count(
            _contract_edges(edges, edges_per_stretch), is_link
        )
        labels_by_pass.append(
            memberships.filter("is_first").select("node", "component")
        )
        if not link_count:
            break
        edges = (
            memberships.filter(is_link)
            .groupBy(F.col("root").alias("source"), F.col("component").alias("target"))
            .agg(F.min("place").alias("place"))
        )
        edges = (
            edges.repartition(1)
            if link_count <= edges_per_stretch
            else _range_partition_and_sort(edges)
        )

    labels = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = lookup_join(
            previous_labels, component_mapping, ["component"]
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return labels


def _range_partition_and_sort(edges: DataFrame) -> DataFrame:
    sort_columns = ["place", "source", "target"]
    return edges.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _contract_edges(edges: DataFrame, edges_per_stretch: int) -> DataFrame:
    """Return a row per node and chunk with its local ``root`` and minimum root, ``component``."""
    node_type = edges.schema["source"].dataType.simpleString()
    # A node has at most one row per chunk, so the window is small even for high-degree nodes.
    node_window = Window.partitionBy("node").orderBy("root")
    memberships = edges.mapInArrow(
        partial(_find_components_per_chunk, edges_per_stretch=edges_per_stretch),
        f"node {node_type}, root {node_type}, place double",
    )
    return memberships.withColumns(
        {
            "component": F.min("root").over(node_window),
            "is_first": F.row_number().over(node_window) == 1,
        }
    )


def _find_components_per_chunk(
    batches: Iterator[pa.RecordBatch], edges_per_stretch: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_per_stretch:
            yield from _find_local_components(
                pa.Table.from_batches(buffer)
            ).to_batches()
            buffer = []
    if buffer:
        yield from _find_local_components(pa.Table.from_batches(buffer)).to_batches()


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Map each node to the minimum node it is connected to, using a vectorized union-find."""
    endpoints = pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    node_indices = (
        pc.rank(endpoints, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    )
    first_seen = np.unique(node_indices, return_index=True)[1]
    root = np.arange(len(first_seen))
    src, dst = np.split(node_indices, 2)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
    nodes = endpoints.take(first_seen)
    sort_keys = edges["place"].take(first_seen % len(edges))
    return pa.table({"node": nodes, "root": nodes.take(root), "place": sort_keys})
