-- uses: zone_pixels
SELECT zone_id, count(light)::INT AS months, arg_min(light, light_month) AS first_light,
    arg_max(light, light_month) AS last_light,
    IF(count(DISTINCT month_no) > 1, regr_slope(light, month_no), NULL) AS slope
FROM zones LEFT JOIN (
    SELECT zone_id, light_month, 12 * year(light_month) + month(light_month) AS month_no,
        avg(value) AS light
    FROM monthly_light JOIN zone_pixels USING (grid_row, grid_col)
    WHERE value IS NOT NULL GROUP BY zone_id, light_month) USING (zone_id)
GROUP BY zone_id
