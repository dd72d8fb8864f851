-- uses: competitors_within_radius
WITH RECURSIVE counted AS (
    SELECT place_id, category, count(*) FILTER (distance_m <= 200) AS neighbours
    FROM current_businesses LEFT JOIN competitors_within_radius USING (place_id, category)
    GROUP BY place_id, category),
cores (place_id, label) USING KEY (place_id) AS (
    SELECT place_id, place_id FROM counted WHERE neighbours >= 4
    UNION ALL
    SELECT competitor_id, min(reached.label)
    FROM cores reached JOIN competitors_within_radius near
        ON near.place_id = reached.place_id AND distance_m <= 200
    JOIN recurring.cores known ON known.place_id = competitor_id
    WHERE reached.label < known.label
    GROUP BY competitor_id),
borders AS (
    SELECT competitor_id AS place_id, min(label) AS label
    FROM cores JOIN competitors_within_radius USING (place_id)
    WHERE distance_m <= 200 GROUP BY competitor_id)
SELECT place_id, category, neighbours,
    CASE WHEN neighbours >= 4 THEN 'core' WHEN borders.label IS NOT NULL THEN 'border'
        ELSE 'isolated' END AS standing,
    coalesce(cores.label, borders.label) AS cluster_id
FROM counted LEFT JOIN cores USING (place_id) LEFT JOIN borders USING (place_id)
