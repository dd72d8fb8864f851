-- uses: census_entries, zone_names
-- The greatest figure and activity level of each zone that the census names.
SELECT zone_id, max(figure) AS population, max(activity_level) AS activity_level
FROM census_entries JOIN (
    SELECT city_id, min(zone_id) AS zone_id,
        lower(regexp_replace(
            name, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
            AS neighborhood
    FROM zone_names GROUP BY ALL) USING (city_id, neighborhood)
GROUP BY zone_id
