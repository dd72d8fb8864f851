"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Each document is represented by its set of distinct ``width``-word shingles, after ASCII
lowercasing. A shorter document has its whole word sequence as its only shingle. A document with no
words has an empty set and matches nothing.

Near-duplicate clusters can hold millions of documents, so no step emits a row per document pair:

1. ``prefixes`` computes each set's prefix. Identical sets are then deduplicated.
2. Sets are grouped into cohorts, with their first anchor as the blocking key. An anchor is at least
   as frequent as any prefix shingle, and frequent shingles are few, so even the hottest shingle
   appears in few cohorts.
3. A set is a candidate for a cohort only if its prefix has the required number of matches there.
4. Candidates are hash-partitioned into buckets (``pack``), and ``tiles`` filters and verifies each
   pair of buckets, called a tile.

When only the clusters are needed, sets with hot anchors are first linked within random buckets.
A large connected component found this way (``family``) is not compared with itself again.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.llm import tiles
from zonescout.llm.blocks import BLOCK_BYTES
from zonescout.llm.prefixes import build_prefix_sets
from zonescout.operators.components import connected_components
from zonescout.operators.skew import lookup_join, never_broadcast
from zonescout.storage.scratch import (
    materialize,
    materialize_and_count,
    releasing_shuffles,
)

# For bucket sizing, a set has a weight of 1, plus 1 per this many shingles.
_SHINGLES_PER_WEIGHT = 1024

# Shared cohort id for non-family sets compared with a family, so the family is replicated less.
_GUEST_SENTINEL = -(2**63)

_TILE_KEYS = ["cohort", "other", "pack", "other_pack"]
_LINKABLE_CONDITION = "prefix > 0 AND doc_id IS NOT NULL"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Only ``doc_id`` and ``text`` are read. Rows with the same id form one graph node, and rows with
    a null id match nothing. Shingles are compared by 64-bit hash. ``pack_weight`` (roughly the sets
    per bucket) and ``block_bytes`` bound task memory and never affect the result.
    """

    threshold: float = 0.75
    width: int = 5
    pack_weight: int = 512
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0.001 <= self.threshold <= 1 or min(self.width, self.pack_weight) < 1:
            raise ValueError(
                "threshold must be from 0.001 to 1, width and pack_weight positive"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id) per row."""
        with releasing_shuffles(docs.sparkSession):
            doc_sets, distinct_sets = self._sets(docs)
            families = self._families(distinct_sets)
            assignments = self._seats(distinct_sets.join(families, "doc_id", "left"))
            edges = (
                materialize(
                    self._verified(distinct_sets, assignments, tiles.spanning_links)
                )
                .select("source", "target")
                .union(families.select("family", "doc_id"))
                .union(
                    _exact_duplicate_edges(doc_sets, distinct_sets).select(
                        "source", "target"
                    )
                )
            )
            components = _find_components(edges).toDF("doc_id", "component_id")
        return doc_sets.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return ``(source, target, similarity)`` edges, with the smaller id first.

        Each distinct set is represented by its minimum ``doc_id``, and all edges between distinct
        sets are listed. Every other document has one edge, of similarity 1, to its representative.
        """
        with releasing_shuffles(docs.sparkSession):
            doc_sets, distinct_sets = self._sets(docs)
            assignments = self._seats(_with_null_family(distinct_sets))
        edges = self._verified(distinct_sets, assignments, tiles.links).filter(
            "source != target"
        )
        return edges.unionByName(_exact_duplicate_edges(doc_sets, distinct_sets))

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``n_links`` (count of other linked rows) per row.

        Exact duplicates and repeated rows are counted without generating pairs: each tile returns
        one sum per set. Unlike ``groups``, this must compare all distinct sets in a large cluster.
        """
        with releasing_shuffles(docs.sparkSession):
            doc_sets, distinct_sets = self._sets(docs)
            assignments = self._seats(_with_null_family(distinct_sets))
        tile_counts = self._verified(
            distinct_sets, assignments, tiles.partner_counts, tiles.COUNT_SCHEMA
        )
        counts = (
            tile_counts.union(distinct_sets.selectExpr("set_id", "copies - 1"))
            .groupBy("set_id")
            .agg(F.sum("partners").alias("n_links"))
            .join(distinct_sets.select("set_id", "digest"), "set_id")
        )
        linkable = lookup_join(_filter_linkable(doc_sets), counts, ["digest"], "inner")
        unlinkable = doc_sets.filter(f"NOT ({_LINKABLE_CONDITION})").selectExpr(
            "doc_id", "n_shingles", "0L"
        )
        return linkable.select("doc_id", "n_shingles", "n_links").union(unlinkable)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep each cluster's minimum-id row and all null-id rows, preserving all columns."""
        is_duplicate = F.col("doc_id") != F.col("component_id")
        duplicate_ids = materialize(
            self.groups(docs).filter(is_duplicate).select("doc_id")
        )
        canonical_docs = docs.filter("doc_id IS NOT NULL").join(
            duplicate_ids, "doc_id", "left_anti"
        )
        deduplicated = canonical_docs.dropDuplicates(["doc_id"])
        return docs.filter("doc_id IS NULL").unionByName(deduplicated)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: one row per document, and one row per distinct linkable set.

        ``reach`` is the size of the largest set that a set could match, given its shared shingles.
        """
        doc_sets = materialize(
            build_prefix_sets(docs, self.width, self._ratio, self.block_bytes)
        )
        set_columns = ("n_shingles", "shingles", "prefix", "matches", "anchors")
        size_factor = (1 + self._ratio) / self._ratio
        max_combined_size = (
            f"size(shingles) * {size_factor.numerator}L DIV {size_factor.denominator}"
        )
        distinct_sets = (
            _filter_linkable(doc_sets)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in set_columns),
            )
            .withColumns(
                {
                    "set_id": F.monotonically_increasing_id(),
                    "reach": F.expr(f"{max_combined_size} - n_shingles"),
                    "weight": 1 + F.size("shingles") / _SHINGLES_PER_WEIGHT,
                }
            )
        )
        return doc_sets, materialize(distinct_sets)

    def _packs(self) -> Column:
        return F.ceil(F.sum("weight") / self.pack_weight).alias("packs")

    def _families(self, distinct_sets: DataFrame) -> DataFrame:
        """Return ``(doc_id, family)`` for large connected components found with linear work.

        Sets with hot anchors are bucketed once for each of their two anchors. The second pass
        connects the buckets of the first, and the cohorts the first anchor splits a cluster into.
        """
        set_anchors = distinct_sets.select(
            "set_id", "weight", F.posexplode("anchors").alias("deal", "anchor")
        )
        hot_anchors, num_hot_anchors = materialize_and_count(
            set_anchors.groupBy("deal", "anchor").agg(self._packs()).filter("packs > 1")
        )
        if not num_hot_anchors:
            return distinct_sets.select(
                "doc_id", F.col("doc_id").alias("family")
            ).limit(0)
        hot_sets = never_broadcast(set_anchors).join(hot_anchors, ["deal", "anchor"])
        bucket = F.pmod(F.xxhash64("set_id", "deal"), "packs")
        assignments = hot_sets.select(
            "set_id", "anchor", "deal", bucket, bucket, F.lit(0)
        )
        edges = self._verified(
            distinct_sets,
            assignments.toDF("set_id", *_TILE_KEYS, "side"),
            tiles.spanning_links,
        )
        components = _find_components(edges).toDF("doc_id", "family")
        large_components = (
            components.groupBy("family")
            .count()
            .filter(F.col("count") * 4 >= self.pack_weight)
        )
        return materialize(
            lookup_join(
                components, large_components.select("family"), ["family"], "inner"
            )
        )

    def _seats(self, distinct_sets: DataFrame) -> DataFrame:
        """Assign each set to its tiles, with its join ``side`` in each: -1, 1, or 0 for both."""
        candidates = materialize(_find_candidate_cohorts(distinct_sets))
        bucket_counts = candidates.groupBy("cohort", "other").agg(self._packs())
        reverse_counts = bucket_counts.toDF("other", "cohort", "other_packs")
        cohort_pairs = bucket_counts.join(reverse_counts, ["cohort", "other"])
        assignments = lookup_join(
            candidates, cohort_pairs, ["cohort", "other"], "inner"
        ).select(
            "set_id",
            "cohort",
            "other",
            F.pmod(F.xxhash64("set_id"), "packs").alias("pack"),
            F.explode(F.sequence(F.lit(0), F.col("other_packs") - 1)).alias(
                "other_pack"
            ),
        )
        bucket_key = F.array("cohort", "pack")
        other_key = F.array("other", "other_pack")
        low = F.least(bucket_key, other_key)
        high = F.greatest(bucket_key, other_key)
        side = (
            F.when(bucket_key < other_key, -1)
            .when(bucket_key > other_key, 1)
            .otherwise(0)
        )
        assignments = assignments.select(
            "set_id", low[0], high[0], low[1], high[1], side
        )
        return assignments.toDF("set_id", *_TILE_KEYS, "side")

    def _verified(
        self,
        distinct_sets: DataFrame,
        assignments: DataFrame,
        verify: Callable[[pa.Table, Fraction], pa.Table],
        schema: str = tiles.LINK_SCHEMA,
    ) -> DataFrame:
        threshold = self._ratio
        return (
            distinct_sets.select(
                "set_id", "doc_id", "copies", "n_shingles", "shingles", "prefix"
            )
            .join(never_broadcast(assignments), "set_id")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(lambda tile: verify(tile, threshold), schema)
        )


def _find_candidate_cohorts(distinct_sets: DataFrame) -> DataFrame:
    """Pair each set with every cohort (``other``) in which its prefix has enough matches.

    Each family is its own cohort. Two sets can match only if each one's size is within the other's
    ``reach``, which also implies ``reach >= n_shingles`` for at least one of them.
    """
    postings = distinct_sets.select(
        "set_id",
        "n_shingles",
        "reach",
        "matches",
        "weight",
        F.coalesce("family", F.col("anchors")[0]).alias("cohort"),
        F.col("family").isNotNull().alias("in_family"),
        F.explode(F.slice("shingles", 1, F.col("prefix").cast("int"))).alias("shingle"),
    )
    inverted_index = postings.groupBy("shingle", F.col("cohort").alias("other")).agg(
        F.count("*").alias("holders"),
        F.bool_or("in_family").alias("meets_family"),
        F.min("matches").alias("least_matches"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.bool_or(F.expr("reach >= n_shingles")).alias("reaches_own_size"),
    )
    return (
        postings.join(never_broadcast(inverted_index), "shingle")
        .filter("cohort != other OR (holders > 1 AND NOT in_family)")
        .filter("least_size <= reach AND n_shingles <= most_reach")
        .filter("reach >= n_shingles OR reaches_own_size")
        .groupBy("set_id", "weight", "cohort", "in_family", "other", "meets_family")
        .agg(
            (F.count("*") >= F.min(F.least("matches", "least_matches"))).alias(
                "is_enough"
            )
        )
        .filter("is_enough")
        .selectExpr(
            "set_id",
            "weight",
            f"IF(meets_family AND NOT in_family, {_GUEST_SENTINEL}, cohort) AS cohort",
            f"IF(in_family AND NOT meets_family, {_GUEST_SENTINEL}, other) AS other",
        )
        .distinct()
    )


def _with_null_family(distinct_sets: DataFrame) -> DataFrame:
    return distinct_sets.withColumn("family", F.lit(None).cast("long"))


def _filter_linkable(doc_sets: DataFrame) -> DataFrame:
    return doc_sets.filter(_LINKABLE_CONDITION)


def _exact_duplicate_edges(doc_sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    members = _filter_linkable(doc_sets).select(
        "digest", F.col("doc_id").alias("target")
    )
    representatives = distinct_sets.select("digest", F.col("doc_id").alias("source"))
    duplicates = members.join(representatives, "digest").filter("source != target")
    return duplicates.select("source", "target", F.lit(1.0).alias("similarity"))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(materialize(edges), place="source")
