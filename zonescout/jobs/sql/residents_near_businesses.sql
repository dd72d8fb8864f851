-- uses: redistribute_population, current_businesses
-- Each business with the inhabited pixels up to a kilometre away.
SELECT place_id, category, grid_row, grid_col, population,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(p.latitude - b.latitude) / 2), 2)
        + cos(radians(b.latitude)) * cos(radians(p.latitude))
        * pow(sin(radians(p.longitude - b.longitude) / 2), 2))) AS distance_m
FROM redistribute_population JOIN night_pixels p USING (grid_row, grid_col)
JOIN current_businesses b ON b.latitude BETWEEN p.latitude - 0.01 AND p.latitude + 0.01
WHERE distance_m <= 1000
