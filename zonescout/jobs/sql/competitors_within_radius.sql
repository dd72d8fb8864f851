-- uses: current_businesses
SELECT a.place_id, b.place_id AS competitor_id, a.category,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_m
FROM current_businesses a JOIN current_businesses b USING (category)
WHERE a.place_id != b.place_id AND distance_m <= 500
