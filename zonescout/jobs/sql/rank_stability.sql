-- uses: normalize_indicators
WITH ranked AS (
    SELECT zone_id, category, city_id,
        (a * pop_density + b * nightlight + c * accessibility - d * rent - e * competitors) / 5
            AS score,
        rank() OVER (PARTITION BY a, b, c, d, city_id, category ORDER BY round(score, 6) DESC)
            AS place
    FROM normalize_indicators, (
        SELECT a, b, c, d, 5 - a - b - c - d AS e
        FROM range(6) s(a), range(6) t(b), range(6) u(c), range(6) v(d) WHERE e >= 0)
    WHERE score IS NOT NULL)
SELECT zone_id, category, city_id, min(place)::INT AS best_rank, max(place)::INT AS worst_rank,
    avg(place) AS mean_rank, (count(*) FILTER (place <= 3))::INT AS top_three_sets
FROM ranked GROUP BY zone_id, category, city_id
