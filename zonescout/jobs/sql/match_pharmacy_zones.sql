-- uses: store_branches, zone_names
WITH texts AS (
    SELECT city_id, name_key, address_key, locality AS text FROM store_branches),
names AS (
    SELECT zone_id, city_id,
        lower(array_to_string(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), ' ')) AS name
    FROM zone_names),
phrases AS (
    SELECT DISTINCT city_id, text, lower(array_to_string(words[first:last], ' ')) AS phrase
    FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{Nd}]+') AS words FROM texts),
        generate_series(1, len(words)) a(first), generate_series(first, len(words)) b(last)),
-- levenshtein counts bytes, so it only narrows down the pairs that are then checked by character.
close AS MATERIALIZED (
    SELECT * FROM phrases JOIN names USING (city_id)
    WHERE name != '' AND abs(length(name) - length(phrase)) <= 1
        AND levenshtein(name, phrase) <= 4),
matches AS (
    SELECT city_id, text,
        first(zone_id ORDER BY length(name) DESC, zone_id) FILTER (name = phrase) AS exact,
        IF(count(DISTINCT zone_id) = 1, min(zone_id), NULL) AS fuzzy
    FROM close, generate_series(0, length(name)) a(kept), (VALUES (1, 2), (2, 1), (2, 2)) b(n, p)
    WHERE left(name, kept) = left(phrase, kept)
        AND substr(name, kept + n) = substr(phrase, kept + p)
    GROUP BY city_id, text)
SELECT city_id, name_key, address_key, text AS locality, coalesce(exact, fuzzy) AS zone_id,
    CASE WHEN text IS NULL THEN 'no_locality' WHEN exact IS NOT NULL THEN 'exact'
        WHEN fuzzy IS NOT NULL THEN 'fuzzy' ELSE 'none' END AS method
FROM texts LEFT JOIN matches USING (city_id, text)
