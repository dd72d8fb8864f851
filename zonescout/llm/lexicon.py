"""Find the words that distinguish positive documents (label 1), using only document-level labels.

Counts are aggregated by stem, which pools the inflected and compound forms of a word that are each
too rare to be significant. Common words mask rarer ones, such as those of a minority language, so
the search is repeated on the positive documents that the selected stems do not cover.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonescout.storage.scratch import materialize

_STEM_LENGTHS = range(5, 11)
_NUM_ROUNDS = 2

# A discriminative stem must meet all three minimums: its document frequency among positives, its
# frequency ratio of positives to negatives, and the log-likelihood ratio for that difference.
_MIN_DOC_FREQUENCY = 3
_MIN_FREQUENCY_RATIO = 8
_MIN_EVIDENCE_SCORE = 6.0

# If more words than this occur in exactly the same documents, they indicate duplicates rather than
# the label. They are dropped unless they occur in more than the given fraction of all positives.
_MAX_SIMILAR_WORDS = 2
_COMMON_DOC_FRACTION = 0.1


def find_discriminative_words(sample: DataFrame) -> DataFrame:
    """Return the sorted discriminative ``words`` of each positive document.

    ``sample`` needs ``doc_id``, ``label`` and ``words``. Documents with no such words are omitted.
    """
    stems = F.array_distinct(F.flatten(F.transform(F.array_distinct("words"), _stems)))
    doc_stems = sample.select("doc_id", "label", F.explode(stems).alias("stem"))
    negative_counts = materialize(
        doc_stems.filter("label = 0").groupBy("stem").agg(F.count("*").alias("others"))
    )
    positive_docs = sample.filter("label = 1")
    positive_stems = doc_stems.filter("label = 1")
    common_threshold = _COMMON_DOC_FRACTION * positive_docs.count()

    selected_stems = _find_discriminative_stems(
        positive_stems, negative_counts, common_threshold
    )
    for _ in range(_NUM_ROUNDS - 1):
        covered_ids = positive_stems.join(selected_stems, "stem", "left_semi").select(
            "doc_id"
        )
        uncovered = positive_stems.join(covered_ids, "doc_id", "left_anti")
        selected_stems = selected_stems.union(
            _find_discriminative_stems(uncovered, negative_counts, common_threshold)
        )
    return (
        positive_docs.select(
            "doc_id", F.explode(F.array_distinct("words")).alias("word")
        )
        .withColumn("stem", F.explode(_stems(F.col("word"))))
        .join(selected_stems, "stem", "left_semi")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("word")).alias("words"))
    )


def _stems(word: Column) -> Column:
    """Return a word's prefixes, plus the full word with a trailing space to distinguish it."""
    prefixes = (
        F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in _STEM_LENGTHS
    )
    return F.array_compact(F.array(F.concat(word, F.lit(" ")), *prefixes))


def _find_discriminative_stems(
    positive_stems: DataFrame, negative_counts: DataFrame, common_threshold: float
) -> DataFrame:
    """Return the stems that are far more frequent in positive documents than in negative ones.

    ``positive_stems`` has one row per document and stem.
    """
    counts = positive_stems.groupBy("stem").agg(
        F.count("*").alias("ours"), F.bit_xor(F.xxhash64("doc_id")).alias("holders")
    )
    counts = materialize(counts.join(negative_counts, "stem", "full").fillna(0))
    pos_total, neg_total = (
        total or 0 for total in counts.groupBy().sum("ours", "others").first()
    )
    pos_prior = (1 + pos_total) / (2 + pos_total + neg_total)
    pos_count = F.col("ours")
    neg_count = F.col("others")

    def llr_term(count: Column, prior: float) -> Column:
        return F.zeroifnull(count * F.ln(count / (pos_count + neg_count) / prior))

    distinct_prefixes = F.collect_set(F.substring("stem", 1, _STEM_LENGTHS.start))
    return materialize(
        counts.filter(pos_count >= _MIN_DOC_FREQUENCY)
        .filter(
            pos_count / pos_prior >= _MIN_FREQUENCY_RATIO * neg_count / (1 - pos_prior)
        )
        .filter(
            llr_term(pos_count, pos_prior) + llr_term(neg_count, 1 - pos_prior)
            >= _MIN_EVIDENCE_SCORE
        )
        .withColumn(
            "alike", F.size(distinct_prefixes.over(Window.partitionBy("holders")))
        )
        .filter((pos_count > common_threshold) | (F.col("alike") <= _MAX_SIMILAR_WORDS))
        .select("stem")
    )
