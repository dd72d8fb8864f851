WITH split AS (
    SELECT DISTINCT pharmacy_name,
        regexp_extract_all(pharmacy_name, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS words,
        list_position([lower(word) IN ('pharmacy', 'pharmacies') FOR word IN words], true) AS cut,
        lower(words[-1]) = 'branch' AND cut < len(words) - 1 AS is_branch
    FROM pharmacy_scrapes WHERE pharmacy_name IS NOT NULL)
SELECT * EXCLUDE (words, cut, is_branch),
    nullif(array_to_string(IF(is_branch, words[:cut], words), ' '), '') AS chain,
    IF(is_branch, array_to_string(words[cut + 1:-2], ' '), NULL) AS locality
FROM split
