-- uses: rank_locations
SELECT city_id,
    ['district_category', 'district', 'category', 'city'][grouping(district, category) + 1] AS tier,
    district, category, count(DISTINCT zone_id) AS zone_count, count(score) AS scored_rows,
    avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
    first(zone_id ORDER BY round(score, 6) DESC, zone_id) FILTER (score IS NOT NULL) AS best_zone_id
FROM rank_locations JOIN zones USING (zone_id, city_id)
GROUP BY city_id, CUBE (district, category)
