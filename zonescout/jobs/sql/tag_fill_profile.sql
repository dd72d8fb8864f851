-- uses: map_elements
WITH members AS (
    SELECT tags['amenity'] AS category, tags FROM map_elements
    WHERE tags['amenity'] IN ('cafe', 'pharmacy')
    UNION ALL
    SELECT 'gym', tags FROM map_elements
    WHERE tags['leisure'] IN ('fitness_centre', 'sports_centre') OR tags['sport'] = 'fitness')
SELECT category, tag_key, elements, count(*) AS filled, count(DISTINCT value) AS distinct_values,
    count(*) / elements AS fill_share
FROM (
    SELECT category, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS value
    FROM members)
JOIN (SELECT category, count(*) AS elements FROM members GROUP BY category) USING (category)
GROUP BY category, tag_key, elements
