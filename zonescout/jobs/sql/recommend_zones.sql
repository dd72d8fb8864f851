-- uses: rank_locations
SELECT city_id, category,
    row_number() OVER (PARTITION BY city_id, category ORDER BY zone_rank, zone_id)::INT AS choice,
    zone_id, score, 0.2 * pop_density AS pop_term, 0.2 * nightlight AS light_term,
    0.2 * accessibility AS access_term, 0 - 0.2 * rent AS rent_term,
    0 - 0.2 * competitors AS competitor_term
FROM rank_locations JOIN normalize_indicators USING (zone_id, category, city_id)
WHERE score IS NOT NULL
QUALIFY choice <= 5
