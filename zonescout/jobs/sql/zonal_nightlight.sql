-- uses: zone_pixels
SELECT zone_id, count(grid_row) AS pixels, count(radiance) AS valid_pixels,
    avg(radiance) AS mean_radiance, sum(radiance) AS total_radiance, max(radiance) AS max_radiance
FROM zones LEFT JOIN zone_pixels USING (zone_id)
GROUP BY zone_id
