"""Multi-source shortest-path distances on a road network, up to a distance limit.

A path no longer than the limit always stays within that distance of its start. One task per map
tile, holding the tile's start nodes and the edges within the limit of the tile, can therefore find
all such paths in a single pass, regardless of how many edges they have.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.operators.proximity import with_grid_cell, with_cells_in_reach
from zonescout.operators.sequences import with_row_number
from zonescout.operators.skew import find_large_groups, split_large_groups
from zonescout.storage.scratch import IterationState, materialize

MAX_EDGES_PER_TASK = 2_000_000

# With tiles eight times as wide as the limit, an edge is replicated to 1.6 tiles on average.
_TILE_SIDE_FACTOR = 8

_EDGE_COLUMNS = ["source", "target", "length_m", "forward", "backward"]


def compute_shortest_distances(
    edges: DataFrame,
    start_nodes: DataFrame,
    limit_m: float,
    max_edges: int = MAX_EDGES_PER_TASK,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Return ``(node, label, distance_m)`` for nodes within ``limit_m`` of a start with that label.

    ``edges`` must be materialized and have ``(source, target, length_m)``, the direction flags
    ``forward`` and ``backward``, and the ``latitude`` and ``longitude`` of ``source``. No edge may
    be shorter than the straight-line distance between its endpoints. ``start_nodes`` has distinct
    ``(node, label)`` pairs with each node's position. If ``ends`` (nodes with their positions) is
    given, only those nodes are returned.
    """
    tile_m = _TILE_SIDE_FACTOR * limit_m
    edges = with_cells_in_reach(
        edges.filter(F.col("length_m") <= limit_m), limit_m, tile_m
    )
    start_nodes = with_grid_cell(start_nodes, tile_m).selectExpr(
        "cell", "node", "label", "0D AS distance_m"
    )
    large_cells = find_large_groups(edges, "cell", max_edges)
    edges, large_cell_edges = split_large_groups(edges, large_cells)
    start_nodes, large_cell_starts = split_large_groups(start_nodes, large_cells)
    if ends is not None:
        end_nodes = with_cells_in_reach(ends, limit_m, tile_m).select("cell", "node")
        start_nodes = start_nodes.unionByName(end_nodes, allowMissingColumns=True)
    distances = _search_cells(edges, start_nodes, limit_m, everywhere=ends is None)
    if large_cells is not None:
        block_distances = _search_in_blocks(
            large_cell_edges, large_cell_starts, limit_m, max_edges
        )
        distances = distances.union(
            block_distances
            if ends is None
            else block_distances.join(ends, "node", "semi")
        )
    return distances.groupBy("node", "label").agg(
        F.min("distance_m").alias("distance_m")
    )


def _search_in_blocks(
    edges: DataFrame, start_nodes: DataFrame, limit_m: float, max_edges: int
) -> DataFrame:
    """Split tiles too large for one task into blocks, and search until no distance improves."""
    numbered = with_row_number(
        edges, "cell", ["longitude", "source", "target"], "position"
    )
    block_id = F.expr(f"xxhash64(cell, (position - 1) DIV {max_edges}) AS cell")
    blocks = materialize(numbered.select(block_id, *_EDGE_COLUMNS))
    node_blocks = materialize(
        blocks.selectExpr("cell", "explode(array(source, target)) AS node").distinct()
    )
    state = IterationState()
    distances, num_improved = state.replace(
        start_nodes.drop("cell").withColumn("is_new", F.lit(True)), "is_new"
    )
    while num_improved:
        frontier = distances.filter("is_new").join(node_blocks, "node")
        reached = _search_cells(blocks, frontier, limit_m).withColumn(
            "is_new", F.lit(True)
        )
        shortest = (
            distances.withColumn("is_new", F.lit(False))
            .unionByName(reached)
            .groupBy("node", "label")
            .agg(F.min(F.struct("distance_m", "is_new")).alias("best"))
            .select("node", "label", "best.*")
        )
        distances, num_improved = state.replace(shortest, "is_new")
    return distances.drop("is_new")


def _search_cells(
    edges: DataFrame, start_nodes: DataFrame, limit_m: float, everywhere: bool = True
) -> DataFrame:
    """Run the shortest-path search separately in each cell.

    If ``everywhere`` is false, return only the nodes that have a null label in ``start_nodes``.
    """
    schema = (
        f"node bigint, label {dict(start_nodes.dtypes)['label']}, distance_m double"
    )
    start_nodes = start_nodes.selectExpr(
        "cell AS start_cell", "node", "label", "distance_m"
    )
    return (
        edges.select("cell", *_EDGE_COLUMNS)
        .groupBy("cell")
        .cogroup(start_nodes.groupBy("start_cell"))
        .applyInArrow(partial(_search, limit_m, everywhere), schema)
    )


def _search(
    limit_m: float, everywhere: bool, edges: pa.Table, listed: pa.Table
) -> pa.Table:
    """Compute the shortest distances from each label's start nodes over one task's edges."""
    listed = listed.sort_by("label")
    start_nodes = listed.drop_null()
    ids = [
        column.to_numpy()
        for column in (edges["source"], edges["target"], listed["node"])
    ]
    nodes, node_indices = np.unique(np.concatenate(ids), return_inverse=True)
    source, target, start_idx, end_idx = np.split(
        node_indices, np.cumsum([len(edges), len(edges), len(start_nodes)])
    )
    graph = _CsrGraph(edges, source, target, len(nodes))
    is_requested = np.full(len(nodes), everywhere)
    is_requested[end_idx] = True

    label_offsets = pc.index_in(
        pc.unique(start_nodes["label"]), start_nodes["label"]
    ).to_pylist()
    initial_distances = start_nodes["distance_m"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for lo, hi in pairwise([*label_offsets, len(start_nodes)]):
        reached, distances = graph.reach(
            start_idx[lo:hi], initial_distances[lo:hi], limit_m
        )
        mask = is_requested[reached]
        results.append((reached[mask], np.full(mask.sum(), lo), distances[mask]))
    node_idx, label_idx, distance = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "node": nodes[node_idx],
            "label": start_nodes["label"].take(label_idx),
            "distance_m": distance,
        }
    )


class _CsrGraph:
    """Directed graph in compressed sparse row (CSR) format.

    The outgoing arcs of node ``n`` have indices ``_first_arc[n]:_first_arc[n + 1]``.
    """

    def __init__(
        self, edges: pa.Table, source: np.ndarray, target: np.ndarray, num_nodes: int
    ):
        is_traversable = np.concatenate(
            [edges["forward"].to_numpy(), edges["backward"].to_numpy()]
        )
        tails = np.concatenate([source, target])
        arc_order = np.flatnonzero(is_traversable)[np.argsort(tails[is_traversable])]
        self._first_arc = np.searchsorted(tails[arc_order], np.arange(num_nodes + 1))
        self._heads = np.concatenate([target, source])[arc_order]
        self._lengths = np.tile(edges["length_m"].to_numpy(), 2)[arc_order]
        self._distance = np.full(num_nodes, np.inf)

    def reach(
        self, frontier: np.ndarray, initial_distances: np.ndarray, limit_m: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes reachable within ``limit_m`` and their distances.

        Uses Bellman-Ford, relaxing only the arcs of nodes whose distance has just improved.
        """
        distance, visited = self._distance, [frontier]
        distance[frontier] = initial_distances
        while len(frontier):
            degree = self._first_arc[frontier + 1] - self._first_arc[frontier]
            tails = np.repeat(frontier, degree)
            arc_offsets = np.arange(len(tails)) - np.repeat(
                np.cumsum(degree) - degree, degree
            )
            arcs = self._first_arc[tails] + arc_offsets
            tentative = distance[tails] + self._lengths[arcs]
            heads = self._heads[arcs]
            is_shorter = (tentative <= limit_m) & (tentative < distance[heads])
            np.minimum.at(distance, heads[is_shorter], tentative[is_shorter])
            frontier = np.unique(heads[is_shorter])
            visited.append(frontier)
        reached = np.unique(np.concatenate(visited))
        reached_distances, distance[reached] = distance[reached], np.inf
        return reached, reached_distances
