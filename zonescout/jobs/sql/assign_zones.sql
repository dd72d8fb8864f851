-- uses: current_businesses, zone_edges
WITH inside AS (
    SELECT place_id, zone_id
    FROM current_businesses JOIN zone_edges ON y1 <= latitude AND latitude < y2
        AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
    GROUP BY place_id, zone_id HAVING count(*) % 2 = 1)
SELECT place_id, category, min(zone_id) AS zone_id, arg_min(city_id, zone_id) AS city_id,
    count(zone_id)::INT AS zone_count
FROM current_businesses LEFT JOIN inside USING (place_id) LEFT JOIN zones USING (zone_id)
GROUP BY place_id, category
