-- uses: zone_census, zone_measures
SELECT zone_id, population, area_km2, population / area_km2 AS pop_density
FROM zone_measures LEFT JOIN zone_census USING (zone_id)
