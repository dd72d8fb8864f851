-- uses: zone_pixels, zone_census
SELECT zone_id, grid_row, grid_col,
    population * IF(total > 0, light / total, 1 / shares) AS population,
    CASE WHEN grid_row IS NULL THEN 'unallocated' WHEN total > 0 THEN 'light' ELSE 'even' END
        AS basis
FROM (
    SELECT *, IF(radiance > 0, radiance, 0) AS light,
        sum(light) OVER (PARTITION BY zone_id) AS total,
        count(*) OVER (PARTITION BY zone_id) AS shares
    FROM zone_census LEFT JOIN zone_pixels USING (zone_id)
    WHERE population IS NOT NULL)
