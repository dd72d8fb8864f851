-- uses: current_businesses, zone_measures
WITH pairs AS (
    SELECT zone_id, category, place_id, 2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(b.latitude - z.latitude) / 2), 2)
        + cos(radians(z.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - z.longitude) / 2), 2))) AS distance_m
    FROM zone_measures z JOIN current_businesses b
        ON b.latitude BETWEEN z.latitude - 0.02 AND z.latitude + 0.02)
SELECT zone_id, category,
    row_number() OVER (PARTITION BY zone_id, category ORDER BY round(distance_m, 3), place_id)::INT
        AS nearness,
    place_id, distance_m
FROM pairs WHERE distance_m <= 2000
QUALIFY nearness <= 3
