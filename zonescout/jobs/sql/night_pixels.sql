-- uses: monthly_light
SELECT grid_row, grid_col, 75 - (grid_row + 0.5::DOUBLE) / 240 AS latitude,
    -180 + (grid_col + 0.5::DOUBLE) / 240 AS longitude,
    count(value)::INT AS months, avg(value) AS radiance
FROM monthly_light GROUP BY grid_row, grid_col
