-- uses: current_businesses, road_arcs
WITH pairs AS (
    SELECT place_id, node_id, 2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(n.latitude - b.latitude) / 2), 2)
        + cos(radians(b.latitude)) * cos(radians(n.latitude))
        * pow(sin(radians(n.longitude - b.longitude) / 2), 2))) AS distance_m
    FROM current_businesses b
    JOIN (SELECT DISTINCT node_id, latitude, longitude FROM road_arcs) n
        ON n.latitude BETWEEN b.latitude - 0.003 AND b.latitude + 0.003
    WHERE distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY round(distance_m, 3), node_id) = 1)
SELECT place_id, node_id, distance_m FROM current_businesses LEFT JOIN pairs USING (place_id)
