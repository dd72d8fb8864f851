WITH space AS (SELECT '[\t-\r\x1c-\x1f\x85\p{Z}]' AS s),
folding AS (
    SELECT text, regexp_replace(
        regexp_replace(translate(text, 'أإآىة', 'ااايه'), s || '{2,}', ' ', 'g'),
        '^' || s || '|' || s || '$', '', 'g') AS folded
    FROM (SELECT location_text AS text FROM rent_ads UNION SELECT arabic FROM phrase_book), space),
book AS (
    SELECT coalesce(list([folded, english] ORDER BY length(arabic) DESC, entry_no), []) AS entries
    FROM phrase_book JOIN folding ON arabic = text
    WHERE folded != ''),
steps AS (
    SELECT text, folded, s,
        list_reduce(
            list_prepend([folded], entries),
            lambda done, entry: [replace(done[1], entry[1], entry[2])]
        )[1] AS replaced,
        regexp_replace(replaced, s || '*/' || s || '*', ' / ', 'g') AS slashed,
        regexp_replace(slashed, s || '*-' || s || '*', ' - ', 'g') AS dashed,
        regexp_replace(dashed, s || '{2,}', ' ', 'g') AS collapsed
    FROM folding, book, space
    WHERE text IN (SELECT location_text FROM rent_ads))
SELECT text AS location_text, folded,
    regexp_replace(collapsed, '^' || s || '|' || s || '$', '', 'g') AS location
FROM steps
