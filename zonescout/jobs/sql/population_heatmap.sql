-- uses: redistribute_population
SELECT block_row, block_col, 75 - (block_row + 0.5::DOUBLE) / 120 AS latitude,
    -180 + (block_col + 0.5::DOUBLE) / 120 AS longitude, count(*)::INT AS pixels,
    count(DISTINCT zone_id)::INT AS zone_count, sum(people) AS population,
    sum(people) / (pow(111.19508 / 120, 2) * cos(radians(latitude))) AS pop_density
FROM (
    SELECT floor(grid_row / 2)::INT AS block_row, floor(grid_col / 2)::INT AS block_col, zone_id,
        population AS people
    FROM redistribute_population WHERE grid_row IS NOT NULL)
GROUP BY block_row, block_col
