"""Match known names in free text, either exactly or at an edit distance of one.

Each text is joined to a single array of the names in its scope, so the text is shuffled once and
its phrases (word n-grams) are never shuffled.

If a scope has too many names for that, each text is exploded into one row per phrase and joined to
the names. These rows share the text's digest, and only the first carries the text itself, which
keeps the cost linear rather than quadratic in the length of the text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import with_pushdown_barrier
from zonescout.functions.text import normalize_words
from zonescout.operators.skew import (
    find_large_groups,
    lookup_join,
    never_broadcast,
    split_large_groups,
)
from zonescout.storage.scratch import materialize

MAX_LISTED_NAMES = 2_000

# Number of consecutive characters omitted from a fuzzy-match blocking key.
_GAP_LENGTH = 4


def match_names(
    texts: DataFrame, names: DataFrame, scope: str, max_listed: int = MAX_LISTED_NAMES
) -> DataFrame:
    """Return the ``target`` whose name each text mentions, and the match ``method``.

    ``texts`` has a non-null ``text`` and identifying columns, including ``scope``; these are
    returned without the text. ``names`` has ``scope``, ``name`` and ``target``. Texts and names are
    normalized to words, and names are matched against word n-grams within the same scope:

    - 'exact': the longest matching name, with ties broken by the smallest target;
    - 'fuzzy': otherwise, the only target with a name at Levenshtein distance 1;
    - 'none': the target is null.

    ``texts`` is read twice if any scope has more than ``max_listed`` names.
    """
    names = names.withColumn("name", normalize_words("name")).filter("name != ''")
    name_lookup = materialize(
        names.dropna(subset=[scope])
        .groupBy(F.col(scope).alias("scope"), "name")
        .agg(F.min("target").alias("least"), F.max("target").alias("greatest"))
    )
    normalized_texts = texts.select(
        F.col(scope).alias("scope"),
        F.struct(*texts.drop("text").columns).alias("given"),
        normalize_words("text").alias("words"),
    )

    large_scopes = find_large_groups(name_lookup, "scope", max_listed)
    small_scope_names, large_scope_names = split_large_groups(name_lookup, large_scopes)
    small_scope_texts, large_scope_texts = split_large_groups(
        normalized_texts, large_scopes
    )
    matched = _match_by_list(small_scope_texts, small_scope_names)
    if large_scopes is not None:
        matched = matched.unionByName(
            _match_by_join(large_scope_texts, large_scope_names)
        )
    return matched.selectExpr(
        "given.*",
        "coalesce(exact, near) AS target",
        "CASE WHEN exact IS NOT NULL THEN 'exact' WHEN near IS NOT NULL THEN 'fuzzy'"
        " ELSE 'none' END AS method",
    )


def _match_by_list(texts: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return ``(given, exact, near)`` using per-scope name arrays, for scopes with few names."""

    def phrases_sql(max_words: str) -> str:
        return f"""flatten(transform(sequence(1, size(list)), start -> transform(
            sequence(1, least(coalesce({max_words}, 1), size(list) - start + 1)),
            count -> array_join(slice(list, start, count), ' '))))"""

    best_name = f"get(array_intersect(spellings, {phrases_sql('most_words')}), 0)"
    exact_match = (
        f"get(names, int(array_position(spellings, {best_name})) - 1).least AS exact"
    )
    # Prefilter candidates: a single edit leaves at least one half of a name unchanged.
    candidates = """IF(exact IS NULL AND words != '',
        filter(names, n -> contains(words, n.head) OR contains(words, n.tail)), NULL)"""
    # A single edit can insert a space, so allow one extra word.
    fuzzy_matches = f"""IF(size(likely) > 0, flatten(transform({phrases_sql("most_words + 1")},
        phrase -> filter(likely, n -> abs(length(phrase) - length(n.name)) <= 1
            AND levenshtein(phrase, n.name) = 1))), NULL)"""
    is_unambiguous = "array_min(similar.least) = array_max(similar.greatest)"
    return (
        lookup_join(texts, _collect_name_lists(name_lookup), ["scope"])
        .selectExpr("*", "split(words, ' ') AS list")
        .selectExpr("*", exact_match)
        .withColumn("likely", with_pushdown_barrier(F.expr(candidates)))
        .withColumn("similar", with_pushdown_barrier(F.expr(fuzzy_matches)))
        .selectExpr(
            "given",
            "exact",
            f"IF({is_unambiguous}, array_min(similar.least), NULL) near",
        )
    )


def _collect_name_lists(name_lookup: DataFrame) -> DataFrame:
    """Collect each scope's names into arrays sorted by match priority.

    ``spellings`` holds the strings, and ``names`` also holds each name's targets and two halves.
    """
    midpoint = "int(length(n.name) / 2)"
    halves = f"left(n.name, {midpoint}) AS head, substr(n.name, {midpoint} + 1) AS tail"
    entry = (
        f"struct(n.name AS name, n.least AS least, n.greatest AS greatest, {halves})"
    )
    name_lists = name_lookup.groupBy("scope").agg(
        F.expr(
            "sort_array(collect_list(struct(-length(name), least, greatest, name))) AS ranked"
        ),
        F.expr("max(size(split(name, ' '))) AS most_words"),
    )
    names = f"transform(ranked, n -> {entry}) AS names"
    return name_lists.selectExpr(
        "scope", "most_words", "ranked.name AS spellings", names
    )


def _match_by_join(texts: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return ``(given, exact, near)`` by joining phrases to names, for scopes of any size."""
    max_words, max_length = name_lookup.selectExpr(
        "coalesce(max(size(split(name, ' '))), 1)", "coalesce(max(length(name)), 0)"
    ).first()
    name_lookup = name_lookup.withColumnRenamed("scope", "name_scope")
    texts = texts.withColumn("digest", F.unhex(F.sha2(F.to_json("given"), 256)))
    exact_df = _with_exact_match(
        _explode_phrases(texts, max_words, max_length), name_lookup
    )
    # Clear the words of matched texts instead of filtering them out, so the plan does not branch.
    pending_df = exact_df.withColumn("words", F.expr("IF(exact IS NULL, words, '')"))
    # A single edit can insert a character, which adds a word if it is a space.
    fuzzy_df = _with_fuzzy_match(
        _explode_phrases(pending_df, max_words + 1, max_length + 1), name_lookup
    )
    return fuzzy_df.select("given", "exact", "near")


def _explode_phrases(texts: DataFrame, max_words: int, max_length: int) -> DataFrame:
    """Explode ``words`` into one row per ``phrase`` that is short enough to be a name.

    The first word's row is always kept, and holds the text's other columns in ``carried``.
    """
    word_counts = f"sequence(1, least({max_words}, size(list) - start + 1))"
    is_first = "start = 1 AND count = 1"
    payload = f"IF({is_first}, struct({', '.join(texts.drop('digest', 'scope').columns)}), NULL)"
    return (
        texts.selectExpr("*", "split(words, ' ') AS list")
        .selectExpr("*", "explode(sequence(1, size(list))) AS start")
        .selectExpr("*", f"explode({word_counts}) AS count")
        .selectExpr("*", "array_join(slice(list, start, count), ' ') AS phrase")
        .filter(f"{is_first} OR length(phrase) <= {max_length}")
        .selectExpr("digest", "scope", "phrase", f"{payload} AS carried")
    )


def _with_exact_match(phrases: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return each text with ``exact``, the target of the longest name among its phrases."""
    # Adding the hash to the join keys forces a separate shuffle of the names, so that adaptive
    # query execution can split a skewed phrase such as the name of the city itself.
    join_condition = (
        "scope = name_scope AND xxhash64(phrase) = xxhash64(name) AND phrase = name"
    )
    matches = phrases.join(name_lookup, F.expr(join_condition), "left")
    return _aggregate_per_text(
        matches, "max_by(least, struct(length(name), -least))", "exact"
    )


def _with_fuzzy_match(phrases: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return each text with ``near``, the only target with a name one edit from any phrase."""
    lengths = "sequence(greatest(length(name) - 1, 1), length(name) + 1)"
    keyed_names = _with_blocking_keys(
        name_lookup.selectExpr("*", f"explode({lengths}) AS size"), "name", "size"
    )
    keyed_phrases = _with_blocking_keys(phrases, "phrase", "length(phrase)").selectExpr(
        "digest",
        "scope",
        "phrase",
        "IF(gap_at = 0, carried, NULL) AS carried",
        # Empty phrases never match, so salt their join key to avoid skew.
        "IF(phrase = '', xxhash64(digest), gap_key) AS phrase_key",
    )
    join_condition = (
        "scope = name_scope AND phrase_key = gap_key AND levenshtein(phrase, name) = 1"
    )
    matches = keyed_phrases.join(
        never_broadcast(keyed_names), F.expr(join_condition), "left"
    )
    return _aggregate_per_text(
        matches, "IF(min(least) = max(greatest), min(least), NULL)", "near"
    )


def _with_blocking_keys(df: DataFrame, text_col: str, length_sql: str) -> DataFrame:
    """Explode each row into its blocking keys, stored in ``gap_key``.

    Strings one edit apart share at least one key, and few others do. A phrase of ``length_sql``
    characters is split into segments of ``_GAP_LENGTH``. The edit falls within one segment and
    leaves the prefix before it and the suffix after it unchanged.
    """
    prefix = f"left({text_col}, gap_at)"
    suffix = f"right({text_col}, {length_sql} - gap_at - {_GAP_LENGTH})"
    gap_offsets = (
        f"explode(sequence(0, greatest({length_sql} - 1, 0), {_GAP_LENGTH})) AS gap_at"
    )
    blocking_key = f"xxhash64({length_sql}, {prefix}, {suffix}) AS gap_key"
    return df.selectExpr("*", gap_offsets).selectExpr("*", blocking_key)


def _aggregate_per_text(matches: DataFrame, agg_sql: str, output_col: str) -> DataFrame:
    """Collapse phrase rows into one row per text, applying ``agg_sql`` to its matched names."""
    return (
        matches.filter("carried IS NOT NULL OR name IS NOT NULL")
        .groupBy("digest", "scope")
        .agg(
            F.first("carried", ignorenulls=True).alias("carried"),
            F.expr(agg_sql).alias(output_col),
        )
        .select("digest", "scope", "carried.*", output_col)
    )
