-- uses: rank_locations
WITH scored AS (
    SELECT scenario, zone_id, category, city_id,
        a * pop_density + b * nightlight + c * accessibility - d * rent - e * competitors AS score,
        rank() OVER (PARTITION BY scenario, city_id, category ORDER BY round(score, 6) DESC)::INT
            AS zone_rank
    FROM normalize_indicators, (VALUES
        ('equal', 0.2, 0.2, 0.2, 0.2, 0.2), ('residents', 0.6, 0.1, 0.1, 0.1, 0.1),
        ('activity', 0.1, 0.6, 0.1, 0.1, 0.1), ('access', 0.1, 0.1, 0.6, 0.1, 0.1),
        ('budget', 0.1, 0.1, 0.1, 0.6, 0.1), ('niche', 0.1, 0.1, 0.1, 0.1, 0.6)
    ) weights (scenario, a, b, c, d, e)
    WHERE score IS NOT NULL)
SELECT scored.*, rank_locations.zone_rank - scored.zone_rank AS rank_gain
FROM scored JOIN rank_locations USING (zone_id, category)
