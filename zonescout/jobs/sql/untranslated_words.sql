-- uses: translate_locations
SELECT word, count(DISTINCT location_text) AS texts, count(DISTINCT ad_id) AS ads,
    count(DISTINCT city_id) AS cities, min(location_text) AS example
FROM rent_ads JOIN (
    SELECT location_text, unnest(regexp_extract_all(location, '[\x{0621}-\x{064A}]+')) AS word
    FROM translate_locations) USING (location_text)
GROUP BY word
