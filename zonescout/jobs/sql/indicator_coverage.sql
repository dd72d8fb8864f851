-- uses: zone_indicators
SELECT city_id, category, count(*) AS zones,
    count(*) - count(pop_density) AS without_pop_density,
    count(*) - count(nightlight) AS without_nightlight,
    count(*) - count(accessibility) AS without_accessibility,
    count(*) - count(rent) AS without_rent,
    count(*) - count(competitors) AS without_competitors,
    count(*) FILTER (complete) AS scored_zones, avg(complete::INT) AS scored_share
FROM zone_indicators
GROUP BY city_id, category
