"""Bounded, deterministic stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescout.llm.expressions import empty_if_null

# Models are broadcast and grow with the number of labels, so exceeding this limit is an error.
MAX_LABELS = 200


def sample_ids(labels: DataFrame, per_label: int) -> DataFrame:
    """Return the ``per_label`` distinct ids with the smallest hashes for each non-null ``label``.

    Large classes are pre-filtered before the shuffle, so no task holds much more than the sample.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    if not counts:
        return labels
    label_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("label")
    ]
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    return (
        labels.filter(sample_key * label_count <= 1.25 * per_label + 50)
        .withColumn("place", rank)
        .filter(F.col("place") <= per_label)
        .select("doc_id", "label")
    )


def sample_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Return a stratified sample of ``doc_id``, ``label`` and ``text``, one row per id and label.

    The sampled ids are broadcast, so only their texts are shuffled. Null texts become empty strings.
    """
    texts_df = docs.select("doc_id", empty_if_null("text").alias("text"))
    matched_labels_df = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_df = texts_df.join(
        F.broadcast(sample_ids(matched_labels_df, per_label)), "doc_id"
    )
    return sampled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
