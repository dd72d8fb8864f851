-- uses: assign_zones, population_density
SELECT zone_id, category, count(place_id) AS businesses, businesses / area_km2 AS per_km2,
    10000 * businesses / nullif(population, 0) AS per_10k_people
FROM (SELECT *, unnest(['cafe', 'gym', 'pharmacy']) AS category FROM population_density)
LEFT JOIN assign_zones USING (zone_id, category)
GROUP BY zone_id, category, area_km2, population
