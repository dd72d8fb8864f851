-- uses: night_pixels, zone_edges
-- The pixels that lie in a zone, with the lowest such zone.
SELECT grid_row, grid_col, radiance, min(zone_id) AS zone_id
FROM (
    SELECT grid_row, grid_col, radiance, zone_id
    FROM night_pixels JOIN zone_edges ON y1 <= latitude AND latitude < y2
        AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)
    GROUP BY ALL HAVING count(*) % 2 = 1)
GROUP BY grid_row, grid_col, radiance
