"""K-Means fitted independently for many groups, such as the businesses of each city.

MLlib fits one model per job, which does not scale to thousands of groups. Here each iteration
aggregates a group's points by nearest centroid for several restarts, then moves the centroids to
the cluster means. While a restart is missing centroids, during initialization or after a cluster
becomes empty, the iteration also samples one more from all points, with probability proportional
to squared distance as in k-means++.

Partial aggregates can be merged over any partitioning of the points. A large group is therefore
aggregated in slices by many tasks, while a group that fits in one slice runs all its iterations in
a single task, with the same result.
"""

import logging
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.operators.skew import (
    find_large_groups,
    lookup_join,
    split_large_groups,
    get_parallelism,
)
from zonescout.storage.scratch import IterationState, materialize, materialize_and_count

log = logging.getLogger(__name__)

RESTARTS = 10
MAX_STEPS = 200
POINTS_PER_SLICE = 50_000

# A fit has converged once at most this fraction of its points is reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.01

_FIT_SCHEMA = "centres array<double>, previous array<double>, best int, settled boolean"
_PARTIAL_SUMS_SCHEMA = (
    "slice long, centres array<double>, previous array<double>, tally array<double>"
)


def kmeans_per_group(
    df: DataFrame,
    group_col: str,
    id_col: str,
    feature_cols: Sequence[str],
    k: int,
    max_steps: int = MAX_STEPS,
    points_per_slice: int = POINTS_PER_SLICE,
) -> DataFrame:
    """Cluster each group on the non-null ``feature_cols`` and add a 1-based ``cluster`` column.

    A group gets ``k`` non-empty clusters, or one per distinct point if it has fewer. Groups that
    have not converged ``max_steps`` iterations after initialization keep their best fit, and their
    count is logged as a warning. The result does not depend on row order. ``df`` should be
    materialized.
    """
    if min(k, max_steps) < 1:
        raise ValueError("k and max_steps must be positive")
    point_hash = F.min(F.shiftrightunsigned(F.xxhash64(id_col), 12)).alias("lot")
    keyed = df.select(F.col(group_col).alias("key"), id_col, *feature_cols)
    distinct = keyed.groupBy("key", *feature_cols).agg(
        point_hash, F.count("*").alias("weight")
    )
    point = F.array("lot", "weight", *feature_cols).cast("array<double>")
    points = distinct.select("key", "lot", point.alias("point"))
    initial_state = _KMeansState.empty(k, len(feature_cols))
    max_iter = k + max_steps

    small_df, large_df = split_large_groups(
        points, find_large_groups(keyed, "key", points_per_slice)
    )
    fits = _fit_small_groups(small_df, initial_state, max_iter)
    if large_df is not None:
        fits = fits.union(
            _fit_large_groups(large_df, initial_state, max_iter, points_per_slice)
        )
    best_centroids = F.slice(
        "previous", F.col("best") * k * len(feature_cols) + 1, k * len(feature_cols)
    ).alias("_centres")
    best_fits = fits.select(F.col("key").alias(group_col), best_centroids, "settled")
    best_fits, num_unconverged = materialize_and_count(best_fits, ~F.col("settled"))
    if num_unconverged:
        log.warning(
            "K-Means has not settled for %d groups after %d steps",
            num_unconverged,
            max_steps,
        )
    with_centroids = lookup_join(df, best_fits.drop("settled"), [group_col])
    return with_centroids.withColumn(
        "cluster", _nearest_centre_index("_centres", feature_cols, k)
    ).drop("_centres")


class _KMeansState(NamedTuple):
    """K-Means state, with centroids indexed ``[restart, cluster, feature]`` and infinite if missing.

    The current result is the ``previous`` centroids of the ``best`` restart. If ``settled`` is
    true, those are the centroids whose clusters passed the convergence check.
    """

    centres: np.ndarray
    previous: np.ndarray
    best: int = 0
    settled: bool = False

    @classmethod
    def empty(cls, k: int, num_features: int) -> Self:
        missing = np.full((RESTARTS, k, num_features), np.inf)
        return cls(missing, missing)

    def read(self, row: pa.Table | pa.RecordBatch) -> Self:
        """Deserialize the centroids from an ``as_row`` row of a state with the same shape."""
        return _KMeansState(
            *(
                _numbers(row[field][:1]).reshape(self.centres.shape)
                for field in self._fields[:2]
            )
        )

    def as_row(self, key: pa.ChunkedArray) -> pa.Table:
        values = (
            self.centres.ravel(),
            self.previous.ravel(),
            np.int32(self.best),
            self.settled,
        )
        return pa.table(
            [key[:1], *([value] for value in values)], names=["key", *self._fields]
        )

    def tally(self, points: np.ndarray) -> np.ndarray:
        """Compute partial aggregates from rows of hash, weight and coordinates.

        Each restart and cluster gets two vectors. The first is additive: distinct point count,
        weight, cost, reassigned weight and weighted coordinate sums. The second describes the
        cluster's sampled point: it starts with the minimum sampling key and ends with that point's
        coordinates.
        """
        hashes = points[:, 0].astype(np.uint64)
        weight = points[:, 1]
        coords = points[:, 2:]
        num_restarts, k, num_features = self.centres.shape
        result = np.zeros((num_restarts, k, 2, 4 + num_features))
        result[:, :, 1, 0] = np.inf
        for restart in range(num_restarts):
            centroids = self.centres[restart]
            previous = self.previous[restart]
            sq_distances = _squared_distances(coords, centroids)
            cluster, num_centroids = (
                sq_distances.argmin(axis=0),
                np.isfinite(centroids[:, 0]).sum(),
            )
            cost = weight * sq_distances.min(axis=0) if num_centroids else weight
            reassigned = weight * (
                cluster != _squared_distances(coords, previous).argmin(axis=0)
            )
            terms = np.ones(len(hashes)), weight, cost, reassigned, *(weight * coords.T)
            result[restart, :, 0] = np.transpose(
                [np.bincount(cluster, term, k) for term in terms]
            )

            sample_keys = _draw_exponential(
                hashes, restart + num_restarts * num_centroids
            ) / np.maximum(cost, 1e-300)
            np.minimum.at(result[restart, :, 1, 0], cluster, sample_keys)
            sampled_idx = np.flatnonzero(sample_keys == result[restart, cluster, 1, 0])
            result[restart, cluster[sampled_idx], 1, 4:] = coords[sampled_idx]
        return result

    def advanced(self, partials: np.ndarray) -> Self:
        """Merge the partial aggregates of all slices and return the state after one iteration."""
        sums = partials[..., 0, :].sum(axis=0)
        samples = partials[..., 1, :]
        samples = np.take_along_axis(
            samples, samples[..., :1].argmin(axis=0)[None], axis=0
        )[0]
        counts, weight, cost, reassigned = np.moveaxis(sums[..., :4], -1, 0)
        is_valid = (counts > 0) & np.isfinite(self.centres[..., 0])
        # A singleton cluster uses its point as the exact mean, and that point is never resampled.
        means = sums[..., 4:] / np.maximum(weight, 1)[..., None]
        means = np.where(counts[..., None] > 1, means, samples[..., 4:])
        sample_keys = np.where(is_valid & (counts == 1), np.inf, samples[..., 0])

        centroids = np.full_like(self.centres, np.inf)
        needs_centroid = ~is_valid.all(axis=1) & np.isfinite(sample_keys.min(axis=1))
        for restart, valid_mask in enumerate(is_valid):
            centroids[restart, : valid_mask.sum()] = means[restart, valid_mask]
            if needs_centroid[restart]:
                centroids[restart, valid_mask.sum()] = samples[
                    restart, sample_keys[restart].argmin(), 4:
                ]

        best = np.lexsort((cost.sum(axis=1).astype(np.float32), needs_centroid))[0]
        same_cluster_count = (
            np.isfinite(self.previous[best, :, 0]).sum() == is_valid[best].sum()
        )
        within_tolerance = (
            reassigned[best].sum() <= CONVERGENCE_TOLERANCE * weight[best].sum()
        )
        converged = bool(
            same_cluster_count and within_tolerance and not needs_centroid.any()
        )
        return _KMeansState(
            centroids, self.previous if converged else self.centres, best, converged
        )


def _fit_small_groups(
    points: DataFrame, initial_state: _KMeansState, max_iter: int
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        group_points = _numbers(group.sort_by("lot")["point"])
        state = initial_state
        for _ in range(max_iter):
            if not state.settled:
                state = state.advanced(state.tally(group_points)[None])
        return state.as_row(group["key"])

    by_group = points.repartition(get_parallelism(points), "key").groupBy("key")
    return by_group.applyInArrow(fit_group, f"key {points.dtypes[0][1]}, {_FIT_SCHEMA}")


def _fit_large_groups(
    points: DataFrame, initial_state: _KMeansState, max_iter: int, points_per_slice: int
) -> DataFrame:
    slice_counts = points.groupBy("key").agg(
        F.ceil(F.count("*") / points_per_slice).alias("slices")
    )
    slices = materialize(
        lookup_join(points, slice_counts, ["key"])
        .groupBy("key", F.expr("lot % slices AS slice"))
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
    )

    def aggregate_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            aggregates = initial_state.read(row).tally(
                _numbers(row["points"].flatten())
            )
            yield row.drop_columns("points").append_column(
                "tally", pa.array([aggregates.ravel()])
            )

    def update_centroids(group: pa.Table) -> pa.Table:
        partials = _numbers(group.sort_by("slice")["tally"])
        shape = len(group), *initial_state.centres.shape[:2], 2, -1
        return (
            initial_state.read(group)
            .advanced(partials.reshape(shape))
            .as_row(group["key"])
        )

    key_ddl = f"key {points.dtypes[0][1]}"
    missing = F.array_repeat(F.lit(np.inf), initial_state.centres.size)
    state = IterationState()
    fits = slice_counts.select("key", missing, missing, F.lit(0), F.lit(False)).toDF(
        "key", *_KMeansState._fields
    )
    for _ in range(max_iter):
        unconverged = fits.filter("NOT settled").select("key", "centres", "previous")
        partials = lookup_join(slices, unconverged, ["key"], "inner").mapInArrow(
            aggregate_slices, f"{key_ddl}, {_PARTIAL_SUMS_SCHEMA}"
        )
        updated = partials.groupBy("key").applyInArrow(
            update_centroids, f"{key_ddl}, {_FIT_SCHEMA}"
        )
        fits, num_unconverged = state.replace(
            updated.union(fits.filter("settled")), "NOT settled"
        )
        if not num_unconverged:
            break
    return fits


def _numbers(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _squared_distances(coords: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        np.square(x - c[:, None]) for x, c in zip(coords.T, centroids.T, strict=True)
    )


def _draw_exponential(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Derive a deterministic exponential variate from each hash and the seed.

    Dividing the variates by weights and taking the minimum gives a weighted random sample.
    """
    bits = hashes + np.uint64(int(seed) % 4096 << 52)
    for _ in range(3):
        bits = (bits ^ bits >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return -np.log(((bits >> np.uint64(12)) + 0.5) / 2**52)


def _nearest_centre_index(
    centroids_col: str, feature_cols: Sequence[str], k: int
) -> Column:
    """Return the 1-based index of the nearest of ``k`` centroids stored in a flat array."""

    def squared_distance_sql(cluster: int) -> str:
        diffs = (
            f"{feature} - {centroids_col}[{cluster * len(feature_cols) + i}]"
            for i, feature in enumerate(feature_cols)
        )
        return " + ".join(f"({diff}) * ({diff})" for diff in diffs)

    distances = f"array({', '.join(map(squared_distance_sql, range(k)))})"
    return F.expr(f"int(array_position({distances}, array_min({distances})))")
