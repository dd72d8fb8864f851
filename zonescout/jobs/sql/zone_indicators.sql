-- uses: competitor_density, zonal_nightlight, road_accessibility, affordability_index
SELECT zone_id, category, city_id, pop_density, mean_radiance AS nightlight, accessibility,
    zone_median AS rent, per_km2 AS competitors,
    pop_density + nightlight + accessibility + rent + competitors IS NOT NULL AS complete
FROM competitor_density
JOIN population_density USING (zone_id) JOIN zonal_nightlight USING (zone_id)
JOIN road_accessibility USING (zone_id) JOIN affordability_index USING (zone_id)
