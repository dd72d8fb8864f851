-- uses: residents_near_businesses
SELECT place_id, category, count(grid_row) AS pixels, coalesce(sum(population), 0) AS population,
    coalesce(sum(population / rivals), 0) AS fair_share
FROM current_businesses LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY grid_row, grid_col, category) AS rivals
    FROM residents_near_businesses) USING (place_id, category)
GROUP BY place_id, category
