"""Translate Arabic location text and match it to zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.arabic import normalize_arabic, replace_phrases
from zonescout.functions.text import pad_separators, clean_whitespace
from zonescout.operators.parameters import paginate
from zonescout.operators.skew import (
    lookup_join,
    repartition_evenly,
    spread_if_few_files,
)
from zonescout.plans import zones as zoning
from zonescout.storage.scratch import materialize

PHRASES_PER_PASS = 5_000

# Matches one or more Arabic letters, U+0621 to U+064A.
_ARABIC_WORD = r"[\x{0621}-\x{064A}]+"


def translate(
    rows: DataFrame,
    phrase_book: DataFrame,
    source: str = "location_text",
    phrases_per_pass: int = PHRASES_PER_PASS,
) -> DataFrame:
    """Add ``location``: the ``source`` column with all known phrases translated into English.

    Longer phrases are replaced first, so a full street name takes precedence over its individual
    words; ties are broken by ``entry_no``. Unknown Arabic is kept in normalized form. The phrase
    book is inlined in the query plan to avoid a shuffle; a large one is applied in several passes.
    """
    entries = phrase_book.select(
        (-F.length("arabic")).alias("brevity"),
        "entry_no",
        normalize_arabic("arabic").alias("phrase"),
        "english",
    ).filter("phrase != ''")
    rows = rows.withColumn("location", normalize_arabic(source))
    for page_index, page in enumerate(
        paginate(entries, ["brevity", "entry_no"], phrases_per_pass)
    ):
        if page_index and not rows.isStreaming:
            rows = materialize(rows)
        phrases = [(entry.phrase, entry.english) for entry in page]
        rows = rows.withColumn("location", replace_phrases("location", phrases))
    return rows.withColumn("location", clean_whitespace(pad_separators("location")))


def translations(ads: DataFrame, phrase_book: DataFrame) -> DataFrame:
    """Return each distinct location text with its normalized form (``folded``) and translation."""
    texts = repartition_evenly(ads.select("location_text").dropna().distinct())
    return translate(
        texts.withColumn("folded", normalize_arabic("location_text")), phrase_book
    )


def find_untranslated_words(ads: DataFrame, phrase_book: DataFrame) -> DataFrame:
    """Return untranslated Arabic words with their distinct text, ad and city counts."""
    ad_locations = materialize(
        ads.select("location_text", "ad_id", "city_id").dropna().distinct()
    )
    arabic_words = F.array_distinct(
        F.regexp_extract_all("location", F.lit(_ARABIC_WORD), 0)
    )
    untranslated = translations(ad_locations, phrase_book).select(
        "location_text", F.explode(arabic_words)
    )
    return (
        lookup_join(
            ad_locations,
            untranslated.toDF("location_text", "word"),
            ["location_text"],
            "inner",
        )
        .groupBy("word")
        .agg(
            F.count_distinct("location_text").alias("texts"),
            F.count_distinct("ad_id").alias("ads"),
            F.count_distinct("city_id").alias("cities"),
            F.min("location_text").alias("example"),
        )
    )


def match_zones(ads: DataFrame, zones: DataFrame, phrase_book: DataFrame) -> DataFrame:
    """Return the ``zone_id`` and match ``method`` for each distinct city and location text."""
    # For large tables, the deduplication shuffle has already partitioned the texts evenly.
    texts = spread_if_few_files(
        ads.select("city_id", "location_text").dropna().distinct()
    )
    translated = translate(texts, phrase_book).withColumnRenamed("location", "text")
    return zoning.match_by_name(translated, zones)
