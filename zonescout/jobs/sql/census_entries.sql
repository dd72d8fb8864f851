-- The census rows with their text trimmed and lower-cased, and their figures as numbers.
WITH trimmed AS (
    SELECT city_id, nullif(lower(regexp_replace(
        COLUMNS(* EXCLUDE (city_id)),
        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
    )), '') AS '\0'
    FROM census_rows)
SELECT city_id, district, neighborhood, replace(estimated_population, ',', '') AS digits,
    IF(regexp_full_match(digits, '[0-9]{1,12}'), TRY_CAST(digits AS BIGINT), NULL) AS figure,
    list_position(['low', 'medium', 'high', 'very high'], urban_activity) AS activity_level,
    district IS NOT NULL AND neighborhood IS NOT NULL AND figure IS NOT NULL AS usable
FROM trimmed
