-- uses: zonal_nightlight, zone_census
SELECT zone_id, activity_level, coalesce(mean_radiance, by_label) AS nightlight,
    CASE WHEN mean_radiance IS NOT NULL THEN 'measured' WHEN by_label IS NOT NULL THEN 'label'
        ELSE 'none' END AS basis
FROM (
    SELECT *, avg(mean_radiance) FILTER (activity_level IS NOT NULL)
        OVER (PARTITION BY city_id, activity_level) AS by_label
    FROM zones JOIN zonal_nightlight USING (zone_id) LEFT JOIN zone_census USING (zone_id))
