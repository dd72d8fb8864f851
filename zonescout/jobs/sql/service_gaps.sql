-- uses: residents_near_businesses
SELECT zone_id, category, sum(people) AS population,
    count(*) FILTER (served IS NULL) AS unserved_pixels,
    coalesce(sum(people) FILTER (served IS NULL), 0) AS unserved_population,
    unserved_population / nullif(sum(people), 0) AS unserved_share
FROM (
    SELECT * RENAME (population AS people), unnest(['cafe', 'gym', 'pharmacy']) AS category
    FROM redistribute_population WHERE grid_row IS NOT NULL)
LEFT JOIN (
    SELECT DISTINCT grid_row, grid_col, category, true AS served
    FROM residents_near_businesses WHERE distance_m <= 500) USING (grid_row, grid_col, category)
GROUP BY zone_id, category
