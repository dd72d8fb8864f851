-- uses: current_businesses
SELECT cells_per_degree, category, floor(longitude * cells_per_degree)::INT AS cell_x,
    floor(latitude * cells_per_degree)::INT AS cell_y, count(*) AS businesses,
    sum(coalesce(review_count, 0))::BIGINT AS reviews
FROM (SELECT *, unnest([16, 64, 256]) AS cells_per_degree FROM latest_places)
WHERE place_id IN (SELECT place_id FROM current_businesses)
GROUP BY ALL
