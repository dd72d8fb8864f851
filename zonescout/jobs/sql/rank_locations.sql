-- uses: normalize_indicators
SELECT zone_id, category, city_id, zone_name,
    0.2 * (pop_density + nightlight + accessibility - rent - competitors) AS score,
    IF(score IS NULL, NULL, rank() OVER (
        PARTITION BY city_id, category ORDER BY round(score, 6) DESC NULLS LAST))::INT AS zone_rank
FROM normalize_indicators JOIN zones USING (zone_id, city_id)
