"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic ("ordinary") text. Every
window of a document is compressed with both. A window is a hit if the toxic dictionary saves
enough bytes over the ordinary one and its compressed size is small enough. Those two thresholds,
and the logistic model that maps hits to a probability, are calibrated on all labelled documents.

Labels apply to whole documents, and most of a toxic document is ordinary text. Dictionaries trained
on whole documents would differ only by chance, so the toxic one is trained only on words from toxic
documents whose stems are rare in ordinary ones (see ``lexicon``). Windows are short for the same
reason: each ordinary word in a window adds about as much noise as a toxic one adds signal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName
from zonescout.llm.arrays import (
    slice_by_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from zonescout.llm.expressions import bind_once, letters_only, split_words
from zonescout.llm.lexicon import find_discriminative_words
from zonescout.llm.regression import fit_logistic
from zonescout.llm.sampling import sample_texts
from zonescout.storage.scratch import materialize

ORDINARY_DICTIONARY_BYTES = 524_288
TOXIC_DICTIONARY_BYTES = 65_536

# Candidate thresholds for calibration, as (min bytes saved, max compressed size).
THRESHOLDS = tuple(product((1, 2, 3, 4, 5, 6), (3, 4, 5, 6, 9, 2**31 - 1)))

_TRAINING_WORDS = 300
_TRAINING_CHARACTERS = 4_000

# zstd stores tiny inputs uncompressed and does not search for matches in an input's last bytes.
_PADDING = b"\xff" * 24
_SLICE_BYTES = 8_000_000


class CompressionDictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes
    window_words: int

    def hits(self, text: ColumnOrName) -> Column:
        """Return an array of the text's total window count, then its hit count per threshold."""

        @F.arrow_udf("array<long>")
        def count_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = slice_by_bytes(texts, _SLICE_BYTES)
                counts = np.concatenate([self._hits(chunk) for chunk in chunks])
                rows = pa.FixedSizeListArray.from_arrays(
                    counts.ravel(), 1 + len(THRESHOLDS)
                )
                yield rows.cast(pa.list_(pa.int64()))

        return count_hits(letters_only(text))

    def _hits(self, texts: pa.Array) -> np.ndarray:
        windows, counts = _windows(texts, self.window_words)
        encoded = windows.cast(pa.binary()).dictionary_encode()
        distinct_windows = encoded.dictionary.to_pylist()
        indices = encoded.indices.to_numpy()
        sizes = compute_compressed_lengths(distinct_windows, self.toxic)
        savings = compute_compressed_lengths(distinct_windows, self.ordinary) - sizes

        candidates = np.flatnonzero((savings > 0)[indices])
        text_idx, savings, sizes = (
            segment_ids(counts)[candidates],
            savings[indices[candidates]],
            sizes[indices[candidates]],
        )
        hits = (
            text_idx[(savings >= min_savings) & (sizes <= max_size)]
            for min_savings, max_size in THRESHOLDS
        )
        return np.column_stack(
            [counts, *(np.bincount(h, minlength=len(texts)) for h in hits)]
        )


class Calibration(NamedTuple):
    """The selected threshold index and logistic coefficients for the log window and hit counts."""

    threshold: int
    base: float
    per_window: float
    per_hit: float

    def probability(self, counts: Column) -> Column:
        log_windows = F.log1p(counts[0])
        log_hits = F.log1p(counts[1 + self.threshold])
        return 1 / (
            1
            + F.exp(
                -self.base - self.per_window * log_windows - self.per_hit * log_hits
            )
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier. ``scores`` has ``doc_id`` and ``score`` for every row given to ``fit``."""

    dictionaries: CompressionDictionaries
    calibration: Calibration
    scores: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        samples_per_label: int = 3_000,
        window_words: int = 1,
    ) -> Self:
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 (toxic) in ``labels``.

        Dictionaries are trained on at most ``samples_per_label`` documents per label, each reduced
        to at most 4,000 characters. If there are no labels, every text scores 0.5.
        """
        labels = (
            labels.filter(F.col("label").isin(0, 1))
            .select("doc_id", "label")
            .distinct()
        )
        sample_df = sample_texts(docs, labels, samples_per_label)
        words_df = materialize(
            sample_df.withColumn("words", split_words(letters_only("text"))).drop(
                "text"
            )
        )
        dictionaries = CompressionDictionaries(
            _train_dictionary(words_df.filter("label = 0"), ORDINARY_DICTIONARY_BYTES),
            _train_dictionary(
                find_discriminative_words(words_df), TOXIC_DICTIONARY_BYTES
            ),
            window_words,
        )
        # Count hits before joining the labels to avoid shuffling the texts or compressing twice.
        counts_df = materialize(
            docs.select("doc_id", dictionaries.hits("text").alias("counts"))
        )
        calibration = _fit_calibration(counts_df.join(labels, "doc_id"))
        score = calibration.probability(F.col("counts")).alias("score")
        return cls(dictionaries, calibration, counts_df.select("doc_id", score))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 using only the full text. Null is treated as empty."""
        return bind_once(self.dictionaries.hits(text), self.calibration.probability)


def compute_compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    """Return the bytes that each window, with a space on either side, adds to a compressed frame."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=128,
        dict_size=len(dictionary),
        strategy=zstandard.STRATEGY_LAZY,
        search_log=6,
        min_match=4,
        write_content_size=False,
    )
    # Load as raw content, ignoring the entropy tables, so that only shared phrases save bytes.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=parameters
    ).compress
    lengths = [len(compress(b" %b %b" % (window, _PADDING))) for window in windows]
    return np.array(lengths, dtype=np.int64) - len(compress(_PADDING))


def _windows(texts: pa.Array, window_words: int) -> tuple[pa.Array, np.ndarray]:
    """Split texts into windows of ``window_words`` words; return them and the count per text."""
    words = pc.split_pattern(texts, " ")
    lengths = words.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    counts = -(-lengths // window_words)
    starts = offsets[segment_ids(counts)] + window_words * concat_ranges(0, counts)
    windows = pa.LargeListArray.from_arrays(
        np.append(starts, offsets[-1]), words.flatten()
    )
    return pc.binary_join(windows, " "), counts


def _train_dictionary(words_df: DataFrame, size: int) -> bytes:
    """Train a dictionary on one excerpt of each row's ``words``, taken at a hash-based offset."""
    max_offset = F.greatest(F.size("words") - _TRAINING_WORDS, F.lit(0))
    start = (1 + F.pmod(F.xxhash64("words"), max_offset + 1)).cast("int")
    excerpt = F.array_join(F.slice("words", start, _TRAINING_WORDS), " ")
    excerpts_df = words_df.select(
        F.left(excerpt, F.lit(_TRAINING_CHARACTERS)).alias("text")
    )
    shuffled_rows = sorted(excerpts_df.select(F.xxhash64("text"), "text").collect())
    samples = [f" {row['text']} ".encode() for row in shuffled_rows]
    try:
        return zstandard.train_dictionary(
            size, samples, k=48, d=6, f=18, split_point=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as the dictionary.
        return b"".join(samples)[-size:]


def _fit_calibration(labelled_df: DataFrame) -> Calibration:
    """Fit a logistic regression per threshold and return the one that best predicts the labels.

    Documents are bucketed by rounded log counts, which bounds the size of the histogram collected
    to the driver.
    """
    log_counts = F.transform("counts", lambda count: F.round(F.log1p(count) * 3) / 3)
    histogram_df = (
        labelled_df.withColumn("counts", log_counts)
        .select(
            "label",
            F.col("counts")[0],
            F.posexplode(F.slice("counts", 2, len(THRESHOLDS))),
        )
        .toDF("label", "windows", "threshold", "hits")
        .groupBy("threshold", "label", "windows", "hits")
        .count()
    )
    buckets = np.array(sorted(histogram_df.collect()), dtype=float).reshape(-1, 5)

    def fit_threshold(index: int) -> tuple[np.ndarray, float]:
        _, label, windows, hits, doc_counts = buckets[buckets[:, 0] == index].T
        return fit_logistic(
            np.column_stack([np.ones(len(hits)), windows, hits]), label, doc_counts
        )

    fits = [fit_threshold(index) for index in range(len(THRESHOLDS))]
    best_index = min(range(len(fits)), key=lambda index: fits[index][1])
    return Calibration(best_index, *fits[best_index][0].tolist())
