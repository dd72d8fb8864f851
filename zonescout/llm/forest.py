"""Approximate maximum inner product search with an LSH Forest (Bawa et al., 2005).

Each tree hashes every vector to a string of random-hyperplane bits and stores the hashes in a
sorted array, so vectors that share a prefix form a contiguous range. A query descends to its
longest matching prefix in every tree. All trees then ascend in lockstep, one bit at a time, and the
candidates that enter their ranges are scored exactly.

The search stops once a vector that beats the worst current result would have been found with
probability ``recall`` (Aumueller et al., 2019). The recall guarantee therefore holds for any data:
clustered vectors need only a few levels, while unstructured ones scan a large part of the array.

Vectors are hash-partitioned into shards of bounded size, each with its own forest. Queries are
partitioned into blocks, and every block is searched against every shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescout.llm.arrays import segment_ids, concat_ranges

HASH_BITS = 32

# Minimum number of queries needed to amortize the cost of building a shard's forest.
_MIN_BLOCK_SIZE = 256
_QUERY_BATCH_SIZE = 256

_RESULT_COLUMNS = ["query_id", "vec_id", "score"]


@dataclass(frozen=True)
class ForestSearch:
    """Distributed top-k search that finds each true neighbour with probability at least ``recall``.
    Each task holds one shard and one query block, of about ``shard_bytes`` each."""

    trees: int = 64
    recall: float = 0.95
    shard_bytes: int = 32_000_000
    seed: int = 0

    def __post_init__(self):
        if self.trees < 1 or not 0 < self.recall <= 1:
            raise ValueError("trees must be positive, and recall above 0 and at most 1")

    def nearest(self, queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
        """Return the top ``count`` neighbours per query as ``(query_id, rank, vec_id, score)``.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query is only
        compared with vectors of the same dimension and never matches its own id. Rows are skipped
        if the id is null or the vector is null, empty, zero, or has a null or non-finite element.
        Duplicate ids are deduplicated, keeping the highest score. Ties go to the smaller id.
        """
        if count < 1:
            raise ValueError("count must be positive")
        queries = _filter_valid_vectors(queries)
        vectors = _filter_valid_vectors(vectors)
        (_, vector_bytes), (query_rows, query_bytes) = self._size(vectors), self._size(
            queries
        )
        num_shards = max(1, math.ceil(vector_bytes / self.shard_bytes))
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        parallel_blocks = min(
            math.ceil(num_cores / num_shards), query_rows // _MIN_BLOCK_SIZE
        )
        num_blocks = max(1, math.ceil(query_bytes / self.shard_bytes), parallel_blocks)

        def group_by_partition(df: DataFrame, **partition_cols: Column):
            df = df.withColumn("length", F.size("embedding")).withColumns(
                partition_cols
            )
            return df.groupBy("length", "shard", "block")

        candidates = (
            group_by_partition(
                vectors,
                shard=_hash_partition_id(num_shards),
                block=_explode_partition_ids(num_blocks),
            )
            .cogroup(
                group_by_partition(
                    queries,
                    shard=_explode_partition_ids(num_shards),
                    block=_hash_partition_id(num_blocks),
                )
            )
            .applyInArrow(
                lambda shard, block: self._search(shard, block, count),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= count)

    def _size(self, df: DataFrame) -> tuple[int, int]:
        """Return the row count and estimated bytes (per row, 8 per element and 12 per tree)."""
        row_bytes = 8 * F.size("embedding") + 12 * self.trees
        return tuple(df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())

    def _search(self, shard: pa.Table, block: pa.Table, count: int) -> pa.Table:
        ids = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        counts = []
        query_ids = block["vec_id"].to_numpy()
        if len(shard) and len(block):
            forest = Forest(
                shard["vec_id"].to_numpy(),
                _to_embedding_matrix(shard),
                self.trees,
                self.seed,
            )
            queries = _to_embedding_matrix(block)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                paths = forest.descend(queries[batch])
                for query_id, query, path in zip(
                    query_ids[batch], queries[batch], paths, strict=True
                ):
                    top_ids, top_scores, _ = forest.ascend(
                        query, path, query_id, count, self.recall
                    )
                    ids.append(top_ids)
                    scores.append(top_scores)
                    counts.append(len(top_ids))
        result_query_ids = query_ids[segment_ids(np.array(counts, dtype=np.int64))]
        results = pa.table(
            [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
            _RESULT_COLUMNS,
        )
        return (
            results.group_by(_RESULT_COLUMNS[:2])
            .aggregate([("score", "max")])
            .rename_columns(_RESULT_COLUMNS)
        )


class Forest:
    """In-memory LSH Forest index over the vectors of one shard.

    Random hyperplanes approximate angles, not inner products. The vectors are therefore divided by
    the maximum norm and mapped onto the unit sphere with an extra coordinate, which is 0 for
    queries (Neyshabur and Srebro, 2015). A larger inner product then means a smaller angle.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._has_repeats = len(np.unique(ids)) < len(ids)
        shape = trees, vectors.shape[1] + 1, HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape)
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._longest = norms.max()
        extra_coord = np.sqrt(1 - (norms / self._longest) ** 2)
        augmented = np.column_stack([vectors / self._longest, extra_coord])
        self._coarse = augmented[:, :-1].astype(np.float32, order="C")
        hashes = self._hashes(augmented)
        self._order = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, self._order, axis=1)

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the range of hashes that share each query's first ``depth`` bits.

        The result is indexed by ``[query, depth, bound, tree]`` and holds offsets into all trees
        concatenated. Ranges are empty at depths beyond a tree's longest matching prefix.
        """
        hashes = self._hashes(np.pad(queries, ((0, 0), (0, 1))))
        suffix_masks = (2 ** np.arange(HASH_BITS, -1, -1) - 1).astype(np.uint32)
        paths = np.empty((len(queries), HASH_BITS + 1, 2, len(hashes)), dtype=np.int64)
        for tree, (tree_hashes, query_hashes) in enumerate(
            zip(self._sorted, hashes[:, :, None], strict=True)
        ):
            paths[:, :, 0, tree] = np.searchsorted(
                tree_hashes, query_hashes & ~suffix_masks, side="left"
            )
            paths[:, :, 1, tree] = np.searchsorted(
                tree_hashes, query_hashes | suffix_masks, side="right"
            )
        return paths + np.arange(len(hashes)) * len(self._ids)

    def ascend(
        self,
        query: np.ndarray,
        path: np.ndarray,
        query_id: int,
        count: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``count`` ids, their scores, and the number of vectors visited."""
        visited = self._ids == query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        max_depth = np.flatnonzero((path[:, 1] > path[:, 0]).any(axis=1))[-1]
        prev_low = prev_high = path[max_depth, 0]
        norm = np.hypot.reduce(query, initial=0)
        scale = self._longest * norm
        unit_query = (query / norm).astype(np.float32)
        for depth in range(max_depth, -1, -1):
            low, high = path[depth]
            new_positions = concat_ranges(
                np.append(low, prev_high), np.append(prev_low - low, high - prev_high)
            )
            prev_low, prev_high = low, high
            if len(new_positions):
                next_visited = visited.copy()
                next_visited[self._order.take(new_positions)] = True
                candidates = np.flatnonzero(next_visited != visited)
                visited = next_visited
                if len(ids) == count:
                    # Prune most candidates in float32, with a margin for rounding error.
                    min_cosine = scores[-1] / scale - (len(query) + 2) * 2.0**-23
                    candidates = candidates[
                        self._coarse.take(candidates, axis=0) @ unit_query >= min_cosine
                    ]
                new_scores = np.einsum(
                    "vd,d->v", self._vectors.take(candidates, axis=0), query
                )
                ids, scores = self._best(
                    np.append(ids, self._ids[candidates]),
                    np.append(scores, new_scores),
                    count,
                )
            if len(ids) == count and self._chance(scores[-1] / scale, depth) >= recall:
                break
        return ids, scores, np.count_nonzero(visited)

    def _chance(self, cosine: float, depth: int) -> float:
        """Return the probability of a ``depth``-bit collision in any tree, given the cosine."""
        bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** len(self._planes)

    def _best(
        self, ids: np.ndarray, scores: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        if len(ids) > count and not self._has_repeats:
            top_k_mask = scores >= np.partition(scores, -count)[-count]
            ids, scores = ids[top_k_mask], scores[top_k_mask]
        order = np.lexsort((ids, -scores))
        if self._has_repeats:
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        return ids[order[:count]], scores[order[:count]]

    def _hashes(self, points: np.ndarray) -> np.ndarray:
        """Return hashes indexed by ``[tree, point]``; the first hyperplane sets the highest bit."""
        bits = [np.packbits(points @ planes > 0, axis=1) for planes in self._planes]
        return np.stack(bits).view(">u4")[:, :, 0].astype(np.uint32)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero embedding of finite, non-null elements.

    Spark sorts NaN above infinity, so checking the min and max catches all non-finite values.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    return df.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
