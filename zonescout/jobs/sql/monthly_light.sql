-- Each covered pixel's value per month, null where there is no data.
SELECT grid_row, (first_col + position - 1)::INT AS grid_col, light_month,
    max(value) FILTER (isfinite(value) AND value != -999) AS value
FROM (
    SELECT grid_row, first_col, light_month,
        generate_subscripts(radiance, 1) AS position, unnest(radiance) AS value
    FROM light_strips)
GROUP BY grid_row, grid_col, light_month
