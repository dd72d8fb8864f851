"""Mix sources to target weights using weighted sampling without replacement.

A source whose target exceeds its size is first repeated for whole epochs. To fill the remainder,
each document gets an exponential sampling key divided by its quality weight (Efraimidis and
Spirakis, 2006), and documents are selected in key order until their cumulative size meets the
budget. This reduces to one cutoff key per source, so the texts themselves are never sorted.

Sources are never collected to the driver: there may be millions, and they may be heavily skewed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column, is_finite
from zonescout.llm.expressions import bind_once, empty_if_null, split_words
from zonescout.operators.sequences import with_row_number, with_running_total
from zonescout.operators.skew import lookup_join
from zonescout.storage.scratch import materialize

_MIN_QUALITY = 1e-6


def lexical_quality(text: ColumnOrName) -> Column:
    """Return a heuristic quality weight from 0 to 1: the fraction of letters and whitespace in the
    text, times its lexical diversity (Herdan's C, which is largely independent of length).
    """

    def lexical_diversity(words: Column) -> Column:
        return F.try_divide(
            F.log1p(F.size(F.array_distinct(words))), F.log1p(F.size(words))
        )

    alpha_text = F.regexp_replace(empty_if_null(text), r"[^\p{L}\p{M}\s]+", "")
    alpha_ratio = F.try_divide(
        F.octet_length(alpha_text), F.octet_length(as_column(text))
    )
    return F.coalesce(
        alpha_ratio * bind_once(split_words(text), lexical_diversity), F.lit(0.0)
    )


@dataclass(frozen=True)
class Mixture:
    """Configuration for a mixed corpus with ``budget`` times the word count of the input.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, or a sequence assigned
    round-robin to the sources, sorted by code point with nulls last. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Sources
    without a positive weight are excluded.

    ``quality`` is a per-document column and defaults to ``lexical_quality``. Documents whose
    quality is not a positive number get the minimum sampling weight. Sampling keys are derived from
    ``seed``, id and text, so reruns are deterministic and duplicate rows are sampled together. A
    null source is treated as its own source, and a null text has size 0.
    """

    weights: Sequence[float] | DataFrame = (5, 2, 1)
    budget: float = 1.0
    max_epochs: int = 3
    quality: ColumnOrName | None = None
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget may not be negative, and max_epochs must be positive"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and
        ``source``. ``taken`` is the number of words the row contributes to the mixture. Each source
        ends up within half a document of its target.
        """
        keyed_df = materialize(self._draws(docs))
        plan_df = lookup_join(keyed_df, self._quotas(keyed_df), ["source"])
        copies = _num_copies(F.col("key"), F.col("epochs"), F.col("cutoff"))
        return plan_df.withColumns(
            {"taken": copies * F.col("size"), "copies": copies}
        ).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row, with all its columns, repeated ``copies`` times."""
        quotas_df = self._quotas(materialize(self._draws(docs)))
        keyed_df = docs.select(
            F.struct("*").alias("row"), "source", self._key().alias("key")
        )
        copies = _num_copies(F.col("key"), F.col("epochs"), F.col("cutoff"))
        repeats = F.explode(F.array_repeat(F.lit(0), copies))
        return (
            lookup_join(keyed_df, quotas_df, ["source"])
            .select("row", repeats)
            .select("row.*")
        )

    def _key(self) -> Column:
        quality = (
            lexical_quality("text") if self.quality is None else as_column(self.quality)
        )
        finite_quality = bind_once(
            quality.cast("double"), lambda x: F.when(is_finite(x), x)
        )
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12
        )
        return -F.ln((hash_bits + 0.5) / 2.0**52) / F.greatest(
            finite_quality, F.lit(_MIN_QUALITY)
        )

    def _draws(self, docs: DataFrame) -> DataFrame:
        size = F.size(split_words("text")).cast("long")
        return docs.select(
            "doc_id", "source", size.alias("size"), self._key().alias("key")
        )

    def _quotas(self, keyed_df: DataFrame) -> DataFrame:
        """Return each source's size, target, whole ``epochs`` and partial-epoch ``cutoff`` key."""
        sizes_df = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast(
            "int"
        )
        targets_df = self._targets(materialize(self._weighted(sizes_df))).withColumn(
            "epochs", epochs
        )

        key_sizes_df = keyed_df.groupBy("source", "key").agg(
            F.sum("size").alias("size")
        )
        totals_df = with_running_total(
            key_sizes_df, "source", ["key"], F.col("size"), "so_far"
        )
        cutoffs_df = (
            lookup_join(totals_df, targets_df, ["source"])
            .filter("so_far - size / 2 < target - epochs * source_size")
            .groupBy("source")
            .agg(F.max("key").alias("cutoff"))
        )
        return materialize(lookup_join(targets_df, cutoffs_df, ["source"]))

    def _weighted(self, sizes_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, DataFrame):
            weights_df = self.weights.groupBy("source").agg(
                F.max("weight").alias("weight")
            )
            weighted_df = lookup_join(sizes_df, weights_df, ["source"])
        else:
            sortable_df = sizes_df.withColumns(
                {"all": F.lit(0), "is_null": F.isnull("source")}
            )
            numbered_df = with_row_number(
                sortable_df, "all", ["is_null", "source"], "number"
            )
            weight_index = ((F.col("number") - 1) % len(self.weights)).cast("int")
            weighted_df = numbered_df.withColumn(
                "weight", F.lit(list(map(float, self.weights)))[weight_index]
            )
        weight = F.when(
            is_finite("weight") & (F.col("weight") > 0), F.col("weight")
        ).otherwise(0.0)
        return weighted_df.select("source", "source_size", weight.alias("weight"))

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Allocate the budget by weight, redistributing until no further source hits its cap."""
        cap = F.col("source_size") * self.max_epochs
        is_capped, prev_capped_count = F.lit(False), -1
        while True:
            stats = sources_df.agg(
                F.sum("source_size").alias("words"),
                F.count_if(is_capped).alias("capped"),
                F.sum(F.when(is_capped, cap).otherwise(0)).alias("spent"),
                F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
            ).first()
            if not stats["weight"]:
                allocation = F.when(is_capped, cap).otherwise(0.0)
                break
            remaining_budget = self.budget * stats["words"] - stats["spent"]
            allocation = F.col("weight") * remaining_budget / stats["weight"]
            if stats["capped"] <= prev_capped_count:
                break
            is_capped = allocation > cap
            prev_capped_count = stats["capped"]
        return sources_df.select(
            "source", "source_size", F.least(allocation, cap).alias("target")
        )


def _num_copies(key: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + F.when(key <= cutoff, 1).otherwise(0)
