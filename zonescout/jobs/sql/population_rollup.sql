-- uses: census_entries
SELECT city_id,
    ['neighborhood', 'district', NULL, 'city'][grouping(district, neighborhood) + 1] AS tier,
    district, neighborhood, sum(figure / districts) AS population,
    bool_or(districts > 1) AS has_split
FROM (
    SELECT DISTINCT city_id, district, neighborhood,
        max(figure) OVER place AS figure, count(DISTINCT district) OVER place AS districts
    FROM census_entries WHERE usable
    WINDOW place AS (PARTITION BY city_id, neighborhood))
GROUP BY city_id, ROLLUP (district, neighborhood)
